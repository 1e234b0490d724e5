"""Property transforms, geometry validation and change tracking for the feature feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.geometry import geometry_type, to_wkt
from geosluice.operators import changes, feed, records
from geosluice.operators.flatten import (
    flatten_values,
    collect_flat_names,
    map_to_columns,
)
from geosluice.operators.relational import create_literal_frame, union_all
from geosluice.queries import DECIMALS
from geosluice.queries.datasets import select_flat_columns
from geosluice.session import run_concurrently
from geosluice.sinks.target import Target
from geosluice.sources.tables import read_table
from geosluice.storage import StagingArea

SKIPPED_FIELDS = ("temp_field", "note", "operator", "phone")
TYPED_FIELDS = {
    "Name": "string",
    "capacity": "bigint",
    "rating": "double",
    "wheelchair": "boolean",
    "geometry": "string",
}


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feature feed."""
    return read_table(spark, data_dir, "geo_features")


def read_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(record_id, dataset, feature_id, features)`` for every row of the feed."""
    parsed_df = feed.with_features(read_feed(spark, data_dir))
    return parsed_df.selectExpr("record_id", "dataset", "feature_id", "features")


def normalize_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's properties as canonical JSON with lowercase names, for string comparison."""
    properties_df = read_properties(spark, data_dir)
    return select_flat_columns(
        properties_df, "record_id", "features", "size(features) AS property_count"
    )


def skip_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop skipped properties before promotion, so they cannot leak into promoted columns."""
    properties_df = read_properties(spark, data_dir).selectExpr(
        "*", "size(features) AS before"
    )
    pruned_df = records.skip_fields(properties_df, SKIPPED_FIELDS)
    counted_df = pruned_df.selectExpr("*", "before - size(features) AS skipped_count")
    field_types = {"note": "string", "code": "string"}
    promoted_df = records.cast_fields(
        records.expose_fields(counted_df, field_types), field_types
    )
    return select_flat_columns(
        promoted_df, "record_id", *field_types, "features", "skipped_count"
    )


def expose_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote properties to typed columns, counting type mismatches instead of coercing them."""
    declared_types = {
        name.lower(): data_type for name, data_type in TYPED_FIELDS.items()
    }
    field_types = {
        name: declared_types[name]
        for name in records.get_promotable_names(declared_types)
    }
    promoted_df = records.expose_fields(read_properties(spark, data_dir), field_types)
    typed_df = records.cast_fields(
        promoted_df, field_types, mismatches="mismatch_count"
    )
    return select_flat_columns(
        typed_df, "record_id", *field_types, "mismatch_count", "features"
    )


def flatten_records(
    spark: SparkSession, data_dir: str, output: str | None = None, depth: int = 2
) -> DataFrame:
    """Write one wide table per dataset with a column per nested property.

    The tables have different schemas, so the result lists their non-null values in long format.
    """
    flat_expr = flatten_values(
        {"features": "to_variant_object(features)"}, depth, keep_types=False
    )
    flat_df = read_properties(spark, data_dir).selectExpr(
        "record_id", "dataset", f"{flat_expr} AS flat"
    )
    with StagingArea(spark) as staging:
        by_dataset = staging.stage_by(flat_df, "dataset")
        wide_dfs = run_concurrently(
            spark, (partial(_to_wide_table, table) for table in by_dataset.values())
        )
        Target(spark, output).publish(**dict(zip(by_dataset, wide_dfs)))
        empty_df = create_literal_frame(
            spark, "record_id bigint, flat map<string, string>"
        )
        long_df = union_all([empty_df, *by_dataset.values()]).selectExpr(
            "record_id", "explode(flat) AS (column_name, value)"
        )
        return staging.keep(long_df.filter("value IS NOT NULL"))


def _to_wide_table(table: DataFrame) -> DataFrame:
    columns = map_to_columns("flat", collect_flat_names(table, "flat"), ["record_id"])
    return table.selectExpr("record_id", *columns)


def geometry_wkt(
    spark: SparkSession, data_dir: str, decimals: int = DECIMALS
) -> DataFrame:
    """Convert each row's GeoJSON geometry to WKT, or null if it cannot be parsed."""
    return feed.with_shape(read_feed(spark, data_dir)).selectExpr(
        "record_id",
        f"{geometry_type('shape')} AS geometry_type",
        f"{to_wkt('shape', decimals)} AS geometry",
    )


def validate_geometries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split rows into clean and quarantine tables by whether their geometry is valid for a spatial database."""
    validated_df = feed.with_geometry_status(read_feed(spark, data_dir))
    target = Target(spark, output)
    with target.change() as transaction:
        transaction.divide(validated_df, "status = 'ok'", "clean", "quarantine")
    return (
        target.read("clean")
        .union(target.read("quarantine"))
        .select("record_id", "status", "vertex_count")
    )


def primary_key_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check whether each dataset's primary key is a safe merge key, and write violations to a separate table."""
    latest_df = feed.latest_versions(read_feed(spark, data_dir))
    with StagingArea(spark) as staging:
        keyed_df = staging.stage(
            feed.with_key_value(latest_df, {"buildings": "building_id"}, "id")
        )
        Target(spark, output).publish(key_violations=feed.key_violations(keyed_df))
        return staging.keep(feed.audit_keys(keyed_df))


def feature_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full-file redeliveries into a change feed of feature inserts, updates and deletes."""
    return changes.change_events(read_feed(spark, data_dir), DECIMALS)


def feature_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table with the validity interval of each feature version."""
    history = changes.validity_history(read_feed(spark, data_dir), DECIMALS)
    return Target(spark, output).publish(history=history).read("history")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added properties, removed properties and type changes when a file is redelivered."""
    return changes.schema_changes(read_feed(spark, data_dir))
