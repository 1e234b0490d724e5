"""Normalize decoded rows from all formats into a single feature table.

Every feature has these columns:

``file``        its file's ``source`` path, ``file_id`` and ``modified_at``
``position``    its order within the file
``driver``      the record type, such as ``geojson`` or ``gpx_track``; null for OSM
``layer``       the GeoPackage layer
``feature_id``  a GeoJSON Feature's own id, as a variant
``features``    the property map
``shape``       the geometry, see :mod:`geosluice.functions.geometry`

OSM elements also have ``type``, ``id`` and ``members``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.geometry import SHAPE_SCHEMA, make_shape, parse_geojson
from geosluice.functions.properties import PROPERTY_MAP_TYPE, parse_properties, tag_map
from geosluice.operators.relational import create_literal_frame, summarize, union_all
from geosluice.operators.ways import way_shape, with_points
from geosluice.sources.parts import FILE_COLUMN

# Decoder output schemas; each decoder omits the columns that its format lacks. Text formats emit
# geometry as JSON, and binary formats as a shape.
ROW_COLUMNS = f"""{FILE_COLUMN}, position bigint, driver string, layer string,
    feature_id_json string, properties_json string, geometry_json string, shape {SHAPE_SCHEMA},
    type string, error string"""
ELEMENT_COLUMNS = f"""{FILE_COLUMN}, position bigint, type string, id bigint, lon double, lat double,
    tags array<struct<k: string, v: string>>, node_refs array<bigint>,
    members array<struct<ref: bigint, role: string, type: string>>,
    osm_version int, changeset bigint, edited_micros bigint, uid bigint, user_name string"""

# Ways are classified separately from other OSM elements because only they require a join.
ROW_KIND = """CASE WHEN error IS NOT NULL THEN 'error' WHEN type IS NULL THEN 'feature'
    WHEN type = 'way' THEN 'way' ELSE 'element' END"""
STREET_MAP_KINDS = ("element", "way")


def to_features(spark: SparkSession, dfs_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Convert valid decoded rows, keyed by :data:`ROW_KIND`, to features."""
    osm_dfs = {
        kind: dfs_by_kind[kind] for kind in STREET_MAP_KINDS if kind in dfs_by_kind
    }
    feature_dfs = [_street_map_features(osm_dfs)] if osm_dfs else []
    if "feature" in dfs_by_kind:
        feature_dfs.append(_json_features(dfs_by_kind["feature"]))
    return union_all(
        feature_dfs or [_json_features(create_literal_frame(spark, ROW_COLUMNS))]
    )


def _json_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "file",
        "position",
        "driver",
        "layer",
        "parse_json(feature_id_json) AS feature_id",
        f"{parse_properties('properties_json')} AS features",
        f"if(geometry_json IS NULL, shape, {parse_geojson('geometry_json')}) AS shape",
    )


def _street_map_features(osm_dfs: dict[str, DataFrame]) -> DataFrame:
    shape_cases = f"WHEN 'node' THEN {make_shape('Point', 'array(lon, lat)')}"
    if "way" in osm_dfs and "element" in osm_dfs:
        nodes_df = summarize(
            osm_dfs["element"].filter("type = 'node'"),
            ["file.file_id", "id AS node_id"],
            "max_by(lon, position) AS lon",
            "max_by(lat, position) AS lat",
        )
        ways_df = osm_dfs["way"].selectExpr("*", "file.file_id")
        # Size estimates are unreliable after decoding, so force a sort-merge join to avoid broadcasting nodes.
        osm_dfs = {
            **osm_dfs,
            "way": with_points(ways_df, nodes_df.hint("merge"), "file_id", "position"),
        }
        shape_cases += f" WHEN 'way' THEN {way_shape('points')}"
    return union_all(osm_dfs.values()).selectExpr(
        "file",
        "position",
        "driver",
        "layer",
        "cast(NULL AS variant) AS feature_id",
        f"cast({tag_map('tags')} AS {PROPERTY_MAP_TYPE}) AS features",
        f"CASE type {shape_cases} END AS shape",
        "type",
        "id",
        "if(type = 'relation', coalesce(members, array()), NULL) AS members",
    )
