"""Streaming jobs over a feature feed with late and replayed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from geosluice.functions.geometry import DEFAULT_DECIMALS, parse_geojson
from geosluice.functions.times import utc_date
from geosluice.operators.feed import feed_records
from geosluice.operators.relational import summarize, top_row_per_key
from geosluice.sinks.files import JSON_LINES, FileLayout, as_file_rows
from geosluice.sinks.target import Transaction, Target
from geosluice.streaming.sink import (
    CHECKPOINT_FOLDER,
    write_batches_to_target,
    upsert_aggregates,
    with_rocksdb_state_store,
)

FEATURES_TABLE = "features"
REJECTED_TABLE = "rejected"
METRICS_TABLE = "metrics"
EXPORT_LAYOUT = FileLayout("jsonl", folders=["dataset"])

_FEATURE_KEY = ["feature_id", "dataset"]


def upsert_features(
    feed: DataFrame, target: Target, decimals: int = DEFAULT_DECIMALS
) -> DataStreamWriter:
    """Upsert the latest row for each feature. A late row never overwrites a newer one.

    The target table holds the state, so executors keep none between batches.
    """

    def load_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        keyed_df = batch_df.filter("feature_id IS NOT NULL").selectExpr(
            "*", "struct(modified_at, source_path, seq, record_id) AS recency"
        )
        latest_df = top_row_per_key(keyed_df, _FEATURE_KEY, ["recency"])
        records = feed_records(latest_df, *_FEATURE_KEY, "recency", decimals=decimals)
        transaction.merge(FEATURES_TABLE, records, _FEATURE_KEY, order=["recency"])
        transaction.append(
            REJECTED_TABLE, batch_df.filter("feature_id IS NULL"), JSON_LINES
        )

    return write_batches_to_target(feed, target, load_batch)


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate rows across the stream's entire history, ignoring record ID and arrival time.

    The state store holds a digest of each distinct row rather than the row itself.
    """
    content_expr = """to_json(struct(dataset, source_path, unix_micros(modified_at) AS modified_at, seq,
        feature_id, properties_json, geometry_json))"""
    hashed_df = feed.selectExpr("*", f"unhex(sha2({content_expr}, 256)) AS digest")
    return with_rocksdb_state_store(hashed_df).dropDuplicates(["digest"]).drop("digest")


def export_records(records: DataFrame, folder: str) -> DataStreamWriter:
    """Append records as JSON lines to one subfolder per dataset."""
    return (
        as_file_rows(records, EXPORT_LAYOUT)
        .writeStream.format(EXPORT_LAYOUT.source)
        .partitionBy(*EXPORT_LAYOUT.folders)
        .options(**EXPORT_LAYOUT.writer_options)
        .options(path=folder, checkpointLocation=f"{folder}/{CHECKPOINT_FOLDER}")
    )


def track_metrics(
    feed: DataFrame, target: Target, late_after_hours: int = 24
) -> DataStreamWriter:
    """Maintain counts of records, late arrivals and invalid payloads per dataset and UTC day."""
    lag_micros = "(unix_micros(received_at) - unix_micros(modified_at))"
    metrics = summarize(
        feed.selectExpr(
            "*", f"{parse_geojson('geometry_json')} IS NULL AS bad_geometry"
        ),
        ["dataset", f"{utc_date('received_at')} AS day"],
        "count(*) AS record_count",
        f"count_if({lag_micros} > {late_after_hours * 3_600_000_000}) AS late_count",
        f"max(floor({lag_micros} / 1000000)) AS max_lag_seconds",
        "count_if(feature_id IS NULL) AS missing_id_count",
        "count_if(bad_geometry) AS bad_geometry_count",
    )
    return upsert_aggregates(metrics, ["dataset", "day"], target, METRICS_TABLE)
