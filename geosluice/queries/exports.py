"""Export jobs that write file layouts suited to bulk loaders and map clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.geometry import to_wkt
from geosluice.functions.properties import canonical_properties
from geosluice.operators.feed import feed_records, tile_of, with_shape, drop_replays
from geosluice.operators.relational import summarize
from geosluice.queries import DECIMALS
from geosluice.queries.datasets import FILE_COLUMNS, select_flat_columns
from geosluice.queries.features import read_feed
from geosluice.queries.layers import decoded_layer_rows
from geosluice.sinks.batches import BatchConfig, read_batches, write_batches
from geosluice.sinks.files import FileLayout
from geosluice.sinks.target import Target

JSON_BATCHES = BatchConfig(prefix="features", format="jsonl", compression="gzip")
PARQUET_BATCHES = BatchConfig(prefix="layers", format="parquet", compression="zstd")


def export_batches_jsonl(
    spark: SparkSession, data_dir: str, config: BatchConfig = JSON_BATCHES
) -> DataFrame:
    """Export the feed as compressed JSON Lines batches per dataset and read the records back."""
    records = feed_records(
        read_feed(spark, data_dir), "record_id", "dataset", decimals=DECIMALS
    )
    exported = read_batches(write_batches(records, "dataset", config), config)
    return select_flat_columns(
        exported,
        "record_id",
        "dataset",
        "geometry",
        "features",
        "source",
        *FILE_COLUMNS,
    )


def export_batches_parquet(
    spark: SparkSession, data_dir: str, config: BatchConfig = PARQUET_BATCHES
) -> DataFrame:
    """Export decoded GeoPackage rows as Parquet batches per layer and return output statistics."""
    rows = decoded_layer_rows(spark, data_dir).filter("shape IS NOT NULL")
    records = rows.selectExpr(
        "* EXCEPT (geom_blob, shape)", f"{to_wkt('shape', DECIMALS)} AS geometry"
    )
    exported = read_batches(write_batches(records, "layer", config), config)
    file_stats = summarize(
        exported,
        ["layer", "batch_file"],
        "count(*) AS records",
        "sum(length(geometry)) AS characters",
    )
    layer_stats = summarize(
        file_stats,
        ["layer"],
        "sum(records) AS record_count",
        "sum(characters) AS geometry_chars",
        "count(*) AS file_count",
        "max(records) AS largest_batch",
    )
    source_counts = summarize(
        exported, ["layer"], "count(DISTINCT source_path) AS source_count"
    )
    return layer_stats.join(source_counts, "layer").select(
        "layer",
        "record_count",
        "source_count",
        "geometry_chars",
        "file_count",
        "largest_batch",
    )


def export_by_tile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tile_degrees: int = 10,
) -> DataFrame:
    """Write the feed partitioned by dataset and map tile, so readers can fetch a single area.

    Rebalancing writes one file for each small tile and splits skewed tiles across multiple tasks.
    """
    rows = with_shape(drop_replays(read_feed(spark, data_dir))).selectExpr(
        "dataset",
        f"{tile_of('shape', tile_degrees)} AS tile",
        "record_id",
        f"{to_wkt('shape', DECIMALS)} AS geometry",
        f"{canonical_properties('properties_json')} AS features",
        "source_path",
    )
    layout = FileLayout(folders=["dataset", "tile"])
    target = Target(spark, output).publish(
        layout, tiles=rows.hint("rebalance", *layout.folders)
    )
    return summarize(
        target.read("tiles"),
        layout.folders,
        "count(*) AS feature_count",
        "count(DISTINCT source_path) AS source_count",
        "min(record_id) AS first_record_id",
    )
