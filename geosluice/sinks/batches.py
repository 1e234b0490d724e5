"""Export records as batch files of bounded size, with a manifest for a bulk loader."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from geosluice.functions.paths import file_name
from geosluice.functions.sql import identifier, literal
from geosluice.sinks.files import JSON_LINES, FileLayout
from geosluice.sinks.target import Transaction, Target

_GROUP = "batch_group"


@dataclass(frozen=True)
class BatchConfig:
    """Output location, format and size of batch files. If ``root`` is unset, a new folder is used."""

    root: str | None = None
    prefix: str = "batches"
    format: str = "jsonl"
    compression: str = "gzip"
    batch_size: int = 10_000

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError("a batch must hold at least one record")

    @property
    def list_table(self) -> str:
        """The name of the manifest table that lists the batch files."""
        return f"{self.prefix}-files"


def write_batches(
    records: DataFrame, partition_col: str, config: BatchConfig
) -> Target:
    """Write batch files partitioned by ``partition_col`` and publish them with their manifest.

    Each task splits its own output into files, so no shuffle is needed and a large group is written
    in parallel. On a repeated export, the manifest lists only that export's files.
    """
    layout = FileLayout(config.format, config.compression, config.batch_size, [_GROUP])
    target = Target(records.sparkSession, config.root)
    with target.change() as txn:
        # Partition by a copy of the column, so that each file keeps the original and is self-contained.
        txn.replace(
            config.prefix,
            records.selectExpr("*", f"{identifier(partition_col)} AS {_GROUP}"),
            layout,
        )
        manifest = build_batch_manifest(txn, config.prefix, layout).withColumnRenamed(
            _GROUP, partition_col
        )
        txn.replace(config.list_table, manifest, JSON_LINES)
    return target


def read_batches(target: Target, config: BatchConfig) -> DataFrame:
    """Read the files listed in the manifest, adding each record's file name as ``batch_file``."""
    manifest = target.read(config.list_table).selectExpr(
        "*", f"{file_name('path')} AS batch_file"
    )
    records = target.read(config.prefix).selectExpr(
        "*", "_metadata.file_name AS batch_file"
    )
    return records.drop(_GROUP).join(
        manifest, [manifest.columns[0], "batch_file"], "left_semi"
    )


def build_batch_manifest(txn: Transaction, table: str, layout: FileLayout) -> DataFrame:
    """List the files written for a table in this transaction, with their format and compression."""
    return txn.written_files(table).selectExpr(
        "*",
        f"{literal(layout.format)} AS format",
        f"string({literal(layout.compression)}) AS compression",
    )
