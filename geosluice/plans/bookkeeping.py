"""Bookkeeping tables that a sync maintains in its target alongside the datasets."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from geosluice.functions.sql import literal
from geosluice.operators.bookmarks import STATE_SCHEMA
from geosluice.operators.relational import create_literal_frame, union_all
from geosluice.plans.selection import Selection
from geosluice.sinks.batches import build_batch_manifest
from geosluice.sinks.files import JSON_LINES, FileLayout
from geosluice.sinks.target import Transaction, Target

log = logging.getLogger(__name__)

BOOKMARKS = "_bookmarks"
QUARANTINE = "_quarantine"
UNSUPPORTED = "_unsupported"
BATCH_FILES = "_batch_files"
REJECTED_PREFIX = "_rejected_"


def is_bookkeeping_table(table: str) -> bool:
    """Return whether the name is reserved for a bookkeeping table."""
    return table in (
        BOOKMARKS,
        QUARANTINE,
        UNSUPPORTED,
        BATCH_FILES,
    ) or table.startswith(REJECTED_PREFIX)


def list_dataset_tables(target: Target) -> list[str]:
    """Return the target's table names, excluding bookkeeping tables."""
    return [name for name in target.tables if not is_bookkeeping_table(name)]


def read_state(target: Target) -> DataFrame:
    """Read the target's bookmarks in the format that a sync accepts as ``state``."""
    if BOOKMARKS in target.tables:
        return target.read(BOOKMARKS)
    return create_literal_frame(target.spark, STATE_SCHEMA)


def report_damaged(change: Transaction, selection: Selection) -> None:
    """Record files that cannot be fully read in the quarantine table, and log a warning for each."""
    if selection.decoded.has_damage():
        _report_files(change, QUARANTINE, selection.decoded.damaged())


def report_unsupported(change: Transaction, selection: Selection) -> None:
    """Record files that match a glob but have no decoder, and log a warning for each."""
    if selection.unsupported is not None:
        reason = "'the suffix names no supported format' AS reason"
        _report_files(
            change, UNSUPPORTED, selection.unsupported.selectExpr("file", reason)
        )


def report_batches(
    change: Transaction, tables: Sequence[str], layout: FileLayout
) -> None:
    """Record the tables' newly written files in the batch manifest, if the layout enables batching."""
    if layout.max_records and tables:
        manifests = (
            build_batch_manifest(change, t, layout).selectExpr(
                f"{literal(t)} AS dataset", "*"
            )
            for t in tables
        )
        batch_files = union_all(manifests).selectExpr(
            f"{change.version} AS version", "*"
        )
        change.append(BATCH_FILES, batch_files, JSON_LINES)


def _report_files(change: Transaction, table: str, files: DataFrame) -> None:
    """Log a warning for each file on every run, but record it only once per modification time and reason."""
    report = files.selectExpr(
        "file.source AS file_path", "file.modified_at", "file.datasets", "reason"
    )
    for file_path, reason in (
        report.select("file_path", "reason").hint("rebalance").toLocalIterator()
    ):
        log.warning("Not loading %s: %s", file_path, reason)
    if table in change.tables:
        report = report.join(change.target.read(table), report.columns, "left_anti")
        if report.isEmpty():
            return
    change.append(
        table, report.selectExpr(f"{change.version} AS version", "*"), JSON_LINES
    )
