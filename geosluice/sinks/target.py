"""A directory of versioned tables with atomic multi-table commits.

Records and bookmarks must be committed together: a bookmark saved before its rows loses data, and
rows saved without their bookmark are loaded twice. A run therefore writes only to new folders, one
under each table's folder, then commits a small manifest listing the active folders. Readers use
the latest manifest. Committed folders are never modified or deleted, and a target supports only
one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geosluice.functions.sql import identifier
from geosluice.operators.relational import skew_aware_join, summarize, union_all
from geosluice.s3 import S3Settings
from geosluice.session import prepare_session, run_concurrently
from geosluice.sinks.files import (
    PARQUET,
    FileLayout,
    list_files,
    read_files,
    write_files,
)
from geosluice.storage import Folder, new_output_folder

_MERGES_BETWEEN_COMPACTIONS = 16


@dataclass(frozen=True)
class StoredTable:
    """Metadata for one table in a version manifest."""

    schema: dict
    layout: FileLayout
    folders: list[str]
    merge_keys: list[str] = field(default_factory=list)
    merge_order: list[str] = field(default_factory=list)


class Target:
    """Versioned tables stored under ``root``, which defaults to a new folder on shared storage."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        s3: S3Settings = S3Settings(),
    ) -> None:
        self.spark = prepare_session(spark)
        self.folder = Folder(
            spark, s3.for_spark(spark, str(root)) if root else new_output_folder(spark)
        )
        self.version = 0
        self.tables: dict[str, StoredTable] = {}
        self.notes: dict[str, object] = {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest committed version."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_version_file(version))

        step = 1
        while not is_missing(self.version + step):
            step *= 2
        if step > 1:
            candidate_versions = range(self.version + 1, self.version + step)
            self.version += bisect_left(candidate_versions, True, key=is_missing)
            manifest = json.loads(self.folder.read_text(_version_file(self.version)))
            self.notes = manifest["notes"]
            self.tables = {
                name: StoredTable(**{**table, "layout": FileLayout(**table["layout"])})
                for name, table in manifest["tables"].items()
            }

    def read(self, name: str) -> DataFrame:
        """Read a table at the currently loaded version."""
        if name not in self.tables:
            raise KeyError(
                f"{self.folder.root} has no table {name!r}, only {list(self.tables)}"
            )
        table = self.tables[name]
        stored_df = self.read_stored(table)
        if not table.merge_keys:
            return stored_df
        current_df = (
            _resolve_merges(stored_df, table) if len(table.folders) > 1 else stored_df
        )
        return current_df.filter("NOT _removed").drop("_version", "_removed")

    def read_stored(self, table: StoredTable) -> DataFrame:
        """Read all rows in the table's folders, including those superseded by merges."""
        paths = [self.folder.path(name) for name in table.folders]
        path_groups = [[path] for path in paths] if table.layout.folders else [paths]
        schema = StructType.fromJson(table.schema)
        return union_all(
            read_files(self.spark, group, schema, table.layout) for group in path_groups
        )

    def retired_folders(self, keep_versions: int = 1) -> list[str]:
        """Return committed folder paths that the latest ``keep_versions`` versions no longer reference.

        They can be deleted, or expired by a storage lifecycle rule, once no reader is on an older version.
        """
        retained_folders, old_folders = set(), set()
        for version in range(1, self.version + 1):
            tables = json.loads(self.folder.read_text(_version_file(version)))["tables"]
            is_retained = version > self.version - max(keep_versions, 1)
            (retained_folders if is_retained else old_folders).update(
                name for table in tables.values() for name in table["folders"]
            )
        return [
            self.folder.path(name)
            for name in sorted(old_folders - retained_folders)
            if self.folder.exists(name)
        ]

    def change(self) -> Transaction:
        """Begin a transaction for the next version."""
        return Transaction(self)

    def publish(self, layout: FileLayout = PARQUET, /, **tables: DataFrame) -> Target:
        """Overwrite the named tables in a single commit."""
        with self.change() as transaction:
            writes = (
                partial(transaction.replace, name, df, layout)
                for name, df in tables.items()
            )
            run_concurrently(self.spark, writes)
        return self


class Transaction:
    """A set of writes committed atomically when the ``with`` block exits without an error.

    Different tables may be written from different threads. ``notes`` holds small metadata values
    that are committed with the tables.
    """

    def __init__(self, target: Target) -> None:
        self.version = target.version + 1
        self.tables = dict(target.tables)
        self.notes = dict(target.notes)
        self.written: set[str] = set()
        self.target = target
        self._folder = Folder(target.spark, target.folder.root)

    def __enter__(self) -> Transaction:
        return self

    def __exit__(
        self, _exc_type: object, error: BaseException | None, _traceback: object
    ) -> None:
        if error is not None:
            self._folder.discard()
            return
        tables = dict(sorted(self.tables.items()))
        table_metadata = {name: asdict(table) for name, table in tables.items()}
        manifest_json = json.dumps({"tables": table_metadata, "notes": self.notes})
        self._folder.publish_text(_version_file(self.version), manifest_json)
        self.target.version, self.target.tables = self.version, tables
        self.target.notes = self.notes

    def retire(self, name: str) -> None:
        """Drop a table from the new version."""
        self.tables.pop(name, None)

    def replace(self, name: str, rows: DataFrame, layout: FileLayout = PARQUET) -> None:
        """Overwrite the table with ``rows``."""
        self.retire(name)
        self.append(name, rows, layout)

    def append(self, name: str, rows: DataFrame, layout: FileLayout = PARQUET) -> None:
        """Append rows. New columns are allowed, but existing columns cannot change type."""
        self._add(name, rows, StoredTable({}, layout, []))

    def divide(
        self, rows: DataFrame, condition: str, passed_table: str, failed_table: str
    ) -> None:
        """Overwrite two tables in a single pass: one with the rows matching ``condition``, one with the rest."""
        folder = self._reserve(f"{passed_table}-{failed_table}")
        flagged_df = rows.selectExpr("*", f"if({condition}, 'yes', 'no') AS passed")
        write_files(
            flagged_df, self._folder.path(folder), FileLayout(folders=["passed"])
        )
        for name, partition_path in (
            (passed_table, f"{folder}/passed=yes"),
            (failed_table, f"{folder}/passed=no"),
        ):
            folders = [partition_path] if self._folder.exists(partition_path) else []
            self.tables[name] = StoredTable(rows.schema.jsonValue(), PARQUET, folders)
            self.written.add(name)

    def merge(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        removed: DataFrame | None = None,
        layout: FileLayout = PARQUET,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same keys unless those rank higher by ``order``.

        Keys must not be null. Keys in ``removed`` are deleted even if they have no replacement rows.
        Only the changes are written (merge-on-read), so the cost of a merge scales with its input.
        The table is compacted periodically to keep reads cheap.
        """
        changes_df = rows.selectExpr("*", "FALSE AS _removed")
        if removed is not None:
            changes_df = union_all(
                [changes_df, removed.selectExpr("*", "TRUE AS _removed")]
            )
        changes_df = changes_df.selectExpr("*", f"{self.version} AS _version")
        self._add(
            name, changes_df, StoredTable({}, layout, [], list(keys), list(order))
        )
        if len(self.tables[name].folders) > _MERGES_BETWEEN_COMPACTIONS:
            self.compact(name)

    def compact(self, name: str) -> None:
        """Compact a table's incremental writes into a single folder with the same rows."""
        table = self.tables.pop(name)
        df = self.target.read_stored(table)
        if table.merge_keys:
            df = _resolve_merges(df, table).filter("NOT _removed")
        self._add(name, df, table)

    def written_files(self, name: str) -> DataFrame:
        """List the files from the latest write to a table."""
        table = self.tables[name]
        return list_files(
            self.target.spark, self._folder.path(table.folders[-1]), table.layout
        )

    def _reserve(self, table: str) -> str:
        # Escape dots too, to prevent path traversal through a table name.
        table_folder = quote(table, safe="").replace(".", "%2E") or "%"
        return self._folder.reserve(f"{table_folder}/{self.version:06d}")

    def _add(self, name: str, rows: DataFrame, table: StoredTable) -> None:
        schema, folders = rows.schema, []
        if existing := self.tables.get(name):
            _check_table_compatible(name, existing, table)
            schema = _merge_schemas(StructType.fromJson(existing.schema), schema)
            folders = existing.folders
        folder = self._reserve(name)
        write_files(rows, self._folder.path(folder), table.layout)
        self.tables[name] = replace(
            table, schema=schema.jsonValue(), folders=[*folders, folder]
        )
        self.written.add(name)


def _version_file(version: int) -> str:
    return f"_versions/{version:06d}.json"


def _check_table_compatible(
    name: str, existing: StoredTable, incoming: StoredTable
) -> None:
    def get_storage_config(table: StoredTable) -> tuple:
        return (
            table.layout.format,
            table.layout.folders,
            table.merge_keys,
            table.merge_order,
        )

    if get_storage_config(existing) != get_storage_config(incoming):
        raise ValueError(
            f"table {name!r} is stored with another format, folders or merge keys"
        )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    columns = {column.name: column for column in existing}
    for column in incoming:
        existing_type = columns.get(column.name, column).dataType.simpleString()
        if existing_type != column.dataType.simpleString():
            raise ValueError(
                f"column {column.name!r} is stored as {existing_type}; replace the table"
            )
        columns[column.name] = column
    return StructType(list(columns.values()))


def _resolve_merges(rows: DataFrame, table: StoredTable) -> DataFrame:
    order_columns = ", ".join([*map(identifier, table.merge_order), "_version"])
    ranked_df = rows.selectExpr("*", f"struct({order_columns}) AS _rank")
    max_rank_df = summarize(
        ranked_df, list(map(identifier, table.merge_keys)), "max(_rank) AS _rank"
    )
    current_df = skew_aware_join(
        ranked_df, max_rank_df, [*table.merge_keys, "_rank"], "left_semi"
    )
    return current_df.selectExpr(*map(identifier, rows.columns))
