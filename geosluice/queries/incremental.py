"""Repeated syncs into one target: incremental append, upsert, full refresh and failure recovery."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from geosluice.operators.records import DatasetSpec
from geosluice.operators.relational import skew_aware_join, summarize, union_all
from geosluice.plans.bookkeeping import QUARANTINE, read_state
from geosluice.plans.config import SyncConfig
from geosluice.plans.sync import DamagedFileError, sync
from geosluice.queries import DECIMALS, datasets
from geosluice.queries.datasets import (
    MIXED_COLUMNS,
    RECORD_COLUMNS,
    select_flat_columns,
    open_landing_store,
)
from geosluice.sinks.files import PARQUET
from geosluice.sinks.target import Target
from geosluice.sources.folders import FolderStore
from geosluice.sources.stores import UploadStore
from geosluice.sources.tables import read_table

log = logging.getLogger(__name__)


def _table_config(spec: DatasetSpec, **settings: object) -> SyncConfig:
    return SyncConfig([spec], layout=PARQUET, decimals=DECIMALS, **settings)


def _replay_deliveries(
    store: UploadStore, target: Target, config: SyncConfig
) -> Target:
    """Replay the store's history with one sync per delivery, tagging rows with the delivery number."""
    for delivery, snapshot in list(store.deliveries()) or [(0, store)]:
        sync(snapshot, config, target, labels={"delivery": delivery})
    return target


def _sync_each_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    spec: DatasetSpec,
    **settings: object,
) -> DataFrame:
    store = open_landing_store(spark, data_dir)
    target = Target(spark, output)
    return _replay_deliveries(store, target, _table_config(spec, **settings)).read(
        spec.name
    )


def sync_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append all records from each delivery's new and changed files, keeping a bookmark per file name."""
    records = _sync_each_delivery(spark, data_dir, output, datasets.WHOLE_STORE)
    return select_flat_columns(records, "delivery", *MIXED_COLUMNS)


def sync_upsert_by_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each delivery's places by id, so a redelivered feature replaces its existing row."""
    records = _sync_each_delivery(
        spark, data_dir, output, datasets.PLACES, load_mode="upsert"
    )
    return select_flat_columns(
        records, "id", "amenity", "name", *RECORD_COLUMNS, "delivery"
    )


def sync_replace_changed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync traces, which have no primary key, by replacing all records of each changed file."""
    settings = {"load_mode": "replace_files", "bookmark_by": "path"}
    records = _sync_each_delivery(spark, data_dir, output, datasets.TRACES, **settings)
    return select_flat_columns(records, "delivery", *RECORD_COLUMNS)


def sync_changed_sidecars(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Sync Shapefiles whose components change independently, reloading on any shp, dbf or cpg change.

    By default, replay the Shapefile uploads table one delivery at a time. If ``folder`` is set,
    sync its files once instead, and ``delivery`` is the run number for ``output``. Each record's
    ``changed_parts`` lists the components that triggered its load.
    """
    config = _table_config(
        datasets.SHAPEFILES, load_mode="replace_files", bookmark_by="parts"
    )
    target = Target(spark, output)
    if folder:
        sync(
            FolderStore(spark, folder),
            config,
            target,
            labels={"delivery": target.version + 1},
        )
    else:
        _replay_deliveries(
            UploadStore(read_table(spark, data_dir, "shapefile_uploads")),
            target,
            config,
        )
    changed_parts_df = read_state(target).selectExpr(
        "file_name AS source", "array_join(changed_parts, ',') AS changed_parts"
    )
    records = select_flat_columns(
        target.read(datasets.SHAPEFILES.name), "delivery", *RECORD_COLUMNS
    )
    return skew_aware_join(records, changed_parts_df, ["source"]).select(
        "delivery", "changed_parts", *RECORD_COLUMNS
    )


def sync_full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the first delivery's zones, then replace them with a full refresh from the current files.

    This captures changes that bookmarks miss: deleted files and rewrites without a newer timestamp.
    """
    store = open_landing_store(spark, data_dir)
    target = Target(spark, output)
    config = _table_config(datasets.ZONES)
    _, first_snapshot = next(store.deliveries(), (0, store))
    sync(first_snapshot, config, target, labels={"table_version": target.version + 1})
    sync(
        store,
        config,
        target,
        labels={"table_version": target.version + 1},
        full_refresh=True,
    )
    return select_flat_columns(
        target.read(datasets.ZONES.name), "table_version", *RECORD_COLUMNS
    )


def sync_restart_after_failure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the inbox in strict mode and, if a corrupt file fails the run, restart without quarantined files.

    The result reports each data file's load status, based on the target's final state.
    """
    store = open_landing_store(spark, data_dir)
    target = Target(spark, output)
    config = _table_config(datasets.INBOX, bookmark_by="path", strict=True)
    quarantined_files = None
    try:
        sync(store, config, target)
    except DamagedFileError as error:
        log.warning("Restarting without the damaged files: %s", error)
        quarantined_files = target.read(QUARANTINE).select("file_path").distinct()
    target = sync(
        store, config, Target(spark, target.folder.root), exclude=quarantined_files
    )

    audit_dfs = [
        read_state(target).selectExpr("file_name AS file_path", "bookmark"),
        target.read(datasets.INBOX.name).selectExpr(
            "metadata.source AS file_path", "1 AS record"
        ),
        *([] if quarantined_files is None else [quarantined_files]),
    ]
    return summarize(
        union_all(audit_dfs),
        ["file_path"],
        "if(max(bookmark) IS NULL, 'set_aside', 'loaded') AS status",
        "count(record) AS record_count",
        "max(bookmark) AS loaded_version",
    )
