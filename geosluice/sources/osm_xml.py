"""OpenStreetMap XML files: one row per node, way and relation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geosluice.functions.geometry import in_degrees
from geosluice.functions.sql import let
from geosluice.functions.times import parse_iso_timestamp
from geosluice.sources.documents import children, parse_xml

ELEMENT_TYPES = ("node", "way", "relation")

_ELEMENT_SCHEMA = """struct<_id: bigint, _lon: string, _lat: string,
    _version: string, _changeset: string, _timestamp: string, _uid: string, _user: string,
    tag: array<struct<_k: string, _v: string>>, nd: array<struct<_ref: bigint>>,
    member: array<struct<_ref: bigint, _role: string, _type: string>>>"""
_DOCUMENT_SCHEMA = ", ".join(
    f"{element_type}: array<{_ELEMENT_SCHEMA}>" for element_type in ELEMENT_TYPES
)
_MALFORMED_FILE_ERROR = (
    "not a complete OSM document with an id on every element and every node located"
)


def decode_osm_xml(files: DataFrame) -> DataFrame:
    """Decode all elements of each file in one pass. Ways keep their node ids for a downstream join."""
    element_arrays = (
        f"transform({children(f'osm.{element_type}')}, item -> struct('{element_type}' AS type, item AS xml))"
        for element_type in ELEMENT_TYPES
    )
    lon = "try_cast(element.xml._lon AS double)"
    lat = "try_cast(element.xml._lat AS double)"
    is_valid = f"element.xml._id IS NOT NULL AND (element.type != 'node' OR {in_degrees(lon, lat)})"
    document = parse_xml("file_bytes", "osm", _DOCUMENT_SCHEMA)
    elements = let(
        "elements",
        let(
            "osm",
            document,
            f"if(osm IS NULL, NULL, concat({', '.join(element_arrays)}))",
        ),
        f"if(forall(elements, element -> {is_valid}), elements, array(NULL))",
    )
    return files.selectExpr(
        "file", f"posexplode({elements}) AS (position, element)"
    ).selectExpr(
        "file",
        "position",
        "element.type",
        "element.xml._id AS id",
        f"{lon} AS lon",
        f"{lat} AS lat",
        "cast(element.xml.tag AS array<struct<k: string, v: string>>) AS tags",
        "element.xml.nd._ref AS node_refs",
        """transform(element.xml.member, member -> named_struct('ref', member._ref,
            'role', coalesce(member._role, ''), 'type', left(member._type, 1))) AS members""",
        "try_cast(element.xml._version AS int) AS osm_version",
        "try_cast(element.xml._changeset AS bigint) AS changeset",
        f"unix_micros({parse_iso_timestamp('element.xml._timestamp')}) AS edited_micros",
        "try_cast(element.xml._uid AS bigint) AS uid",
        "element.xml._user AS user_name",
        f"if(element IS NULL, '{_MALFORMED_FILE_ERROR}', NULL) AS error",
    )
