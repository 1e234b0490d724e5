"""Operators for a feed with one GeoJSON Feature per row, where changed files are resent in full.

A *version* is the set of rows sharing a ``(source_path, modified_at)``. A *replay* is a duplicate
with the same version and ``seq`` as a row with a lower ``record_id``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from geosluice.functions.geometry import (
    DEFAULT_DECIMALS,
    bounding_box,
    geojson_to_wkt,
    in_degrees,
    parse_geojson,
    flatten_positions,
    shape_invalid_reason,
)
from geosluice.functions.json_values import as_text
from geosluice.functions.paths import file_name
from geosluice.functions.properties import parse_properties
from geosluice.functions.sql import let, literal
from geosluice.functions.times import truncate_to_seconds
from geosluice.operators.relational import skew_aware_join, summarize, top_row_per_key

VERSION_KEY = ("source_path", "modified_at")


def drop_replays(feed: DataFrame) -> DataFrame:
    """Deduplicate Features within each version, keeping the lowest ``record_id``."""
    return top_row_per_key(feed, ["seq", *VERSION_KEY], ["~record_id"])


def latest_versions(feed: DataFrame) -> DataFrame:
    """Return the rows of each file's latest version, excluding replays."""
    latest_keys = summarize(feed, ["source_path"], "max(modified_at) AS modified_at")
    return drop_replays(skew_aware_join(feed, latest_keys, VERSION_KEY, "left_semi"))


def with_features(feed: DataFrame) -> DataFrame:
    """Add ``features``, the property map parsed from ``properties_json``."""
    return feed.selectExpr("*", f"{parse_properties('properties_json')} AS features")


def with_shape(feed: DataFrame) -> DataFrame:
    """Add ``shape``, which is null if the geometry cannot be parsed."""
    return feed.selectExpr("*", f"{parse_geojson('geometry_json')} AS shape")


def feed_records(
    feed: DataFrame, *passthrough_columns: str, decimals: int = DEFAULT_DECIMALS
) -> DataFrame:
    """Select ``passthrough_columns`` followed by the common record schema, with WKT geometry."""
    return feed.selectExpr(
        *passthrough_columns,
        f"{geojson_to_wkt('geometry_json', decimals)} AS geometry",
        f"{parse_properties('properties_json')} AS features",
        "struct(source_path AS source, 'geojson' AS driver) AS metadata",
        f"{truncate_to_seconds('modified_at')} AS _sdc_last_modified",
        f"{file_name('source_path')} AS _sdc_filename",
    )


def with_geometry_status(feed: DataFrame) -> DataFrame:
    """Add ``vertex_count`` and ``status``: ``ok``, or the reason a spatial database would reject the row."""
    status_expr = rf"""CASE WHEN shape IS NOT NULL THEN coalesce({shape_invalid_reason("shape")}, 'ok')
        WHEN geometry_json IS NULL OR btrim(geometry_json, ' \t\r\n') = 'null' THEN 'missing'
        ELSE 'unreadable' END"""
    return with_shape(feed).selectExpr(
        "* EXCEPT (shape)",
        f"{status_expr} AS status",
        f"array_size({flatten_positions('shape')}) AS vertex_count",
    )


def tile_of(shape: str, tile_degrees: int) -> str:
    """Build SQL for the tile id, such as ``-1_4``, of a shape's south-west corner; ``none`` without valid bounds."""
    has_valid_bounds = f"{in_degrees('box.min_x', 'box.min_y')} AND {in_degrees('box.max_x', 'box.max_y')}"
    tile_expr = (
        f"floor(box.min_x / {tile_degrees}) || '_' || floor(box.min_y / {tile_degrees})"
    )
    return let(
        "box", bounding_box(shape), f"if({has_valid_bounds}, {tile_expr}, 'none')"
    )


def with_key_value(
    feed: DataFrame, key_by_dataset: Mapping[str, str], default_key: str
) -> DataFrame:
    """Add ``key_value``, the value of the dataset's key property as a string."""
    key_name_expr = literal(default_key.lower())
    for dataset, key in key_by_dataset.items():
        key_name_expr = (
            f"if(dataset = {literal(dataset)}, {literal(key.lower())}, {key_name_expr})"
        )
    key_value_expr = as_text(f"{parse_properties('properties_json')}[{key_name_expr}]")
    return feed.selectExpr("*", f"{key_value_expr} AS key_value")


def _key_usage(keyed_df: DataFrame) -> DataFrame:
    return summarize(
        keyed_df,
        ["key_value", "dataset"],
        "count(*) AS uses",
        "min(source_path) < max(source_path) AS spread",
    )


def audit_keys(keyed_df: DataFrame) -> DataFrame:
    """Report per dataset whether ``key_value`` is a valid primary key, with missing and duplicate counts."""
    has_key = "key_value IS NOT NULL"
    return summarize(
        _key_usage(keyed_df),
        ["dataset"],
        "sum(uses) AS row_count",
        f"sum(if({has_key}, 0, uses)) AS missing_keys",
        "count(key_value) AS distinct_keys",
        f"count_if({has_key} AND uses > 1) AS repeated_keys",
        f"count_if({has_key} AND spread) AS cross_file_keys",
    ).selectExpr("*", "missing_keys = 0 AND repeated_keys = 0 AS is_valid")


def key_violations(keyed_df: DataFrame) -> DataFrame:
    """Return rows with a null or duplicate key, with ``problem`` set to ``missing`` or ``repeated``."""
    non_null_rows = keyed_df.filter("key_value IS NOT NULL")
    duplicate_keys = _key_usage(non_null_rows).filter("uses > 1")
    duplicate_rows = skew_aware_join(
        non_null_rows, duplicate_keys, ["dataset", "key_value"], "left_semi"
    )
    null_key_rows = keyed_df.filter("key_value IS NULL").selectExpr(
        "*", "'missing' AS problem"
    )
    return null_key_rows.unionByName(
        duplicate_rows.selectExpr("*", "'repeated' AS problem")
    )
