"""GPX 1.0 and 1.1 files: one row per waypoint and per track segment. Routes are not read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geosluice.functions.sql import let
from geosluice.functions.times import normalize_iso_text
from geosluice.sources.documents import children, parse_xml, xml_number

_POINT_FIELDS = "_lon: string, _lat: string, ele: string"
_DOCUMENT_SCHEMA = f"""wpt: array<struct<{_POINT_FIELDS}, name: string, time: string>>,
    trk: array<struct<name: string, trkseg: array<struct<trkpt: array<struct<{_POINT_FIELDS}>>>>>>"""
_MALFORMED_FILE_ERROR = "not a complete GPX document with a position on every point"


def _position_expr(point: str) -> str:
    return f"array({xml_number(f'{point}._lon')}, {xml_number(f'{point}._lat')})"


def _record_expr(
    driver: str, properties: str, geometry_type: str, coordinates: str
) -> str:
    return f"""named_struct('driver', '{driver}',
        'properties_json', to_json(named_struct({properties}), map('ignoreNullFields', 'false')),
        'geometry_json', to_json(named_struct('type', {geometry_type}, 'coordinates', {coordinates})))"""


def _waypoints_expr() -> str:
    time = let(
        "written", r"btrim(waypoint.time, ' \t\r\n')", normalize_iso_text("written")
    )
    properties = f"'name', waypoint.name, 'elevation', {xml_number('waypoint.ele')}, 'time', {time}"
    record = _record_expr(
        "gpx_waypoint", properties, "'Point'", _position_expr("waypoint")
    )
    return f"transform({children('gpx.wpt')}, waypoint -> {record})"


def _track_segments_expr() -> str:
    points = children("segment.trkpt")
    record = _record_expr(
        "gpx_track",
        f"""'name', track.name, 'segment_index', place,
            'elevations', transform({points}, point -> {xml_number("point.ele")})""",
        # A single point is not a valid LineString. A null type makes the geometry parse as null.
        f"if(size({points}) = 1, NULL, 'LineString')",
        f"transform({points}, point -> {_position_expr('point')})",
    )
    segment_records = (
        f"transform({children('track.trkseg')}, (segment, place) -> {record})"
    )
    return f"flatten(transform({children('gpx.trk')}, track -> {segment_records}))"


def decode_gpx(files: DataFrame) -> DataFrame:
    """Decode waypoints as Points and track segments as LineStrings, each with a fixed set of properties."""
    document = parse_xml("file_bytes", "gpx", _DOCUMENT_SCHEMA)
    parsed = let(
        "gpx",
        document,
        f"if(gpx IS NULL, NULL, concat({_waypoints_expr()}, {_track_segments_expr()}))",
    )
    # The geometry JSON contains a null only when a coordinate is missing or non-numeric.
    has_valid_coordinates = (
        "forall(found, record -> NOT contains(record.geometry_json, 'null'))"
    )
    records = let("found", parsed, f"if({has_valid_coordinates}, found, array(NULL))")
    return files.selectExpr(
        "file", f"posexplode({records}) AS (position, record)"
    ).selectExpr(
        "file",
        "position",
        "record.*",
        f"if(record IS NULL, '{_MALFORMED_FILE_ERROR}', NULL) AS error",
    )
