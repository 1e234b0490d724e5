"""Jobs that validate and decode the raw geometry blobs in GeoPackage layer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.geometry import geometry_type, to_geojson, to_wkt
from geosluice.functions.geometry_blobs import (
    parse_blob_shape,
    blob_srs_id,
    blob_status,
)
from geosluice.operators.relational import summarize
from geosluice.queries import DECIMALS
from geosluice.sinks.target import Target
from geosluice.sources.tables import read_table


def decoded_layer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose blob header indicates a geometry, with the decoded ``shape`` (null for malformed WKB)."""
    valid_header_df = read_table(spark, data_dir, "layer_rows").filter(
        f"{blob_status('geom_blob')} = 'kept'"
    )
    return valid_header_df.withColumn("shape", parse_blob_shape("geom_blob"))


def screen_gpkg_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a load would keep or drop, grouped by layer, blob status and SRS ID."""
    return summarize(
        read_table(spark, data_dir, "layer_rows"),
        [
            "layer",
            f"{blob_status('geom_blob')} AS verdict",
            f"{blob_srs_id('geom_blob')} AS srs_id",
        ],
        "count(*) AS row_count",
        "count(DISTINCT source_path) AS source_count",
    )


def decode_gpkg_geometry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode geometry blobs to WKT, writing rows with malformed WKB to a separate table."""
    wkt_df = decoded_layer_rows(spark, data_dir).selectExpr(
        "row_id",
        "source_path",
        "layer",
        "fid",
        f"{to_wkt('shape', DECIMALS)} AS geometry",
    )
    target = Target(spark, output)
    with target.change() as transaction:
        transaction.divide(wkt_df, "geometry IS NOT NULL", "decoded", "broken_wkb")
    return target.read("decoded").drop("source_path")


def geometry_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode geometry blobs to canonical GeoJSON, preserving full coordinate precision."""
    decoded_df = decoded_layer_rows(spark, data_dir).filter("shape IS NOT NULL")
    return decoded_df.selectExpr(
        "row_id",
        f"{geometry_type('shape')} AS geometry_type",
        f"{to_geojson('shape')} AS geometry",
    )
