"""Streaming jobs that process all available data and then stop.

Rerunning a job with the same ``output`` resumes it from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosluice.operators.feed import feed_records
from geosluice.operators.records import (
    REPLICATION_KEY,
    expose_fields,
    skip_fields,
    cast_fields,
)
from geosluice.queries import DECIMALS
from geosluice.queries.datasets import MIXED_COLUMNS, WHOLE_STORE, select_flat_columns
from geosluice.queries.state import BASE_FOLDER
from geosluice.sinks.files import read_files
from geosluice.sinks.target import Target
from geosluice.sources.tables import stream_table
from geosluice.storage import new_output_folder
from geosluice.streaming import features, files
from geosluice.streaming.sink import run_available_now


def stream_landing_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Decode each new upload once, reading from the uploads table or from ``folder`` if given."""
    target = Target(spark, output)
    if folder:
        run_available_now(files.ingest_folder(folder, WHOLE_STORE, target, DECIMALS))
    else:
        uploads = stream_table(spark, data_dir, "geo_files")
        run_available_now(files.ingest_uploads(uploads, WHOLE_STORE, target, DECIMALS))
    return select_flat_columns(
        target.read(files.RECORDS_TABLE), "file_id", *MIXED_COLUMNS
    )


def stream_file_bookmarks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a high-water mark per file name from a stream of listing entries."""
    listing = stream_table(spark, data_dir, "store_listing")
    target = Target(spark, output)
    run_available_now(files.track_bookmarks(listing, BASE_FOLDER, target))
    return target.read(files.BOOKMARKS_TABLE)


def stream_shapefile_bundles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track when each Shapefile first becomes loadable, as its component files arrive separately."""
    uploads = stream_table(spark, data_dir, "geo_files")
    target = Target(spark, output)
    run_available_now(files.track_bundles(uploads, target))
    return target.read(files.BUNDLES_TABLE)


def stream_upsert_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each feature; rows without an id go to a reject folder."""
    feed = stream_table(spark, data_dir, "geo_features")
    target = Target(spark, output)
    run_available_now(features.upsert_features(feed, target, DECIMALS))
    columns = ("recency.record_id", "geometry", "features", "source", REPLICATION_KEY)
    return select_flat_columns(
        target.read(features.FEATURES_TABLE), "dataset", "feature_id", *columns
    )


def stream_export_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the deduplicated feed as JSON Lines per dataset, dropping ``note`` and ``temp_field``."""
    feed = features.deduplicate_feed(stream_table(spark, data_dir, "geo_features"))
    records = feed_records(feed, "dataset", "seq", "feature_id", decimals=DECIMALS)
    records = expose_fields(skip_fields(records, ["temp_field", "note"]), ["name"])
    records = cast_fields(records, {"name": "string"})
    output = output or new_output_folder(spark)
    run_available_now(features.export_records(records, output))
    exported_df = read_files(spark, [output], records.schema, features.EXPORT_LAYOUT)
    columns = (REPLICATION_KEY, "seq", "feature_id", "name", "geometry", "features")
    return select_flat_columns(exported_df, "dataset", "source", *columns)


def stream_ingest_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track ingestion metrics per dataset and day: volume, lateness and invalid rows."""
    feed = stream_table(spark, data_dir, "geo_features")
    target = Target(spark, output)
    run_available_now(features.track_metrics(feed, target))
    return target.read(features.METRICS_TABLE)
