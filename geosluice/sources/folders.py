"""Distributed listing and reading of files on shared file systems, object stores and HTTP servers."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, count, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from geosluice.functions.paths import (
    glob_folders,
    is_http_url,
    matches_any,
    may_contain_matches,
)
from geosluice.operators.relational import create_literal_frame, summarize, union_all
from geosluice.s3 import S3Settings
from geosluice.sources.access import URL, FileClient, Transport
from geosluice.sources.pieces import (
    PIECE_BYTES,
    WORK_BYTES_EXPR,
    read_file_pieces,
    estimate_task_count,
)
from geosluice.sources.shapefile import REQUIRED_SIDECARS
from geosluice.sources.stores import ALL_FILES, FileStore
from geosluice.storage import StagingArea

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": "string",
        "is_folder": "bool",
        "modified_ns": "int64",
        "size_bytes": "int64",
    }
)
_LISTING_SCHEMA = (
    "file_path string, file_id bigint, modified_at timestamp_ltz, size_bytes bigint"
)
# A task lists up to this many folders and defers the rest to the next pass; the limit quadruples each pass.
_FOLDERS_PER_TASK, _MOST_PASSES = 256, 32
_ENTRIES_PER_BATCH = 10_000


class FolderStore(FileStore):
    """A file store under ``root``: a path shared by all nodes, ``s3://``, ``gs://`` or ``hdfs://``.

    A glob may also be an absolute path or a full URL. HTTP directories cannot be listed, so an
    ``http`` or ``https`` glob is either a single file's URL or a filter on the ``address`` column
    of ``web_index``. Files larger than ``piece_bytes`` are split across tasks.

    Spark's ``binaryFile`` source would keep the whole listing on the driver, reread unchanged files,
    skip empty files and names starting with ``_`` or a dot, and read each file in a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str = ".",
        piece_bytes: int = PIECE_BYTES,
        *,
        s3: S3Settings = S3Settings(),
        web_index: DataFrame | None = None,
        transport: Transport = Transport(),
    ) -> None:
        super().__init__(spark, piece_bytes)
        self._root = str(root) if URL.match(str(root)) else os.path.abspath(root)
        if is_http_url(self._root):
            raise ValueError(
                "a web folder cannot be listed; give the addresses of its files as paths"
            )
        self._files = FileClient(self._root, s3.completed(spark), transport)
        self._web_index = web_index

    def listing(
        self, globs: Sequence[str] = ALL_FILES, scratch: StagingArea | None = None
    ) -> DataFrame:
        if not self._files.is_folder(""):
            raise FileNotFoundError(f"{self._root} is not a folder")
        scratch, fs_globs = scratch or StagingArea(self.spark), [
            glob for glob in globs if not is_http_url(glob)
        ]
        listing_dfs = [create_literal_frame(self.spark, _LISTING_SCHEMA)]

        def stage_entries(entries_df: DataFrame) -> DataFrame | None:
            metadata_df = entries_df.selectExpr(
                "*",
                f"monotonically_increasing_id() * {_MOST_PASSES} + {len(listing_dfs)} AS file_id",
                "timestamp_seconds(modified_ns div 1000000000) AS modified_at",
            )
            staged_dfs = scratch.stage_by(
                metadata_df, "if(is_folder, 'folders', 'files')"
            )
            if "files" in staged_dfs:
                listing_dfs.append(staged_dfs["files"].select(listing_dfs[0].columns))
            return staged_dfs.get("folders")

        folders_df = create_literal_frame(
            self.spark,
            "file_path string",
            [(folder,) for folder in glob_folders(fs_globs)],
        )
        for max_folders in (
            _FOLDERS_PER_TASK * 4**pass_index for pass_index in count()
        ):
            list_partition = partial(_list_folders, self._files, fs_globs, max_folders)
            if (
                folders_df := stage_entries(
                    folders_df.mapInArrow(
                        list_partition, from_arrow_schema(_ENTRY_SCHEMA)
                    )
                )
            ) is None:
                break
            folders_df = self._spread(folders_df.select("file_path"))
        if http_globs := [glob for glob in globs if is_http_url(glob)]:
            stage_entries(self._web_entries(http_globs))
        return union_all(listing_dfs)

    def read(self, files: DataFrame) -> DataFrame:
        (work_bytes,) = files.selectExpr(f"coalesce({WORK_BYTES_EXPR}, 0)").first()
        schema = StructType([*files.schema, StructField("file_bytes", BinaryType())])
        repartitioned_df = files.repartition(
            estimate_task_count(self.spark, work_bytes), "file_path"
        )
        return repartitioned_df.mapInArrow(
            partial(_with_file_contents, self._files), schema
        )

    def read_pieces(self, parts_df: DataFrame) -> dict[str, DataFrame]:
        # Spark would size partitions from the file listing, which is tiny compared to the file contents.
        size_stats = summarize(
            parts_df, ["format"], WORK_BYTES_EXPR, "max(size_bytes)"
        ).collect()
        return {
            file_format: read_file_pieces(
                file_format,
                parts_df.where(f"format = '{file_format}'"),
                self._files,
                self.piece_bytes,
                estimate_task_count(self.spark, work_bytes),
                max_file_bytes,
            )
            for file_format, work_bytes, max_file_bytes in sorted(size_stats)
        }

    def _web_entries(self, globs: Sequence[str]) -> DataFrame:
        url_dfs = [
            create_literal_frame(
                self.spark,
                "file_path string",
                [(glob,) for glob in globs if "*" not in glob],
            )
        ]
        if self._web_index is not None:
            url_dfs.append(
                self._web_index.where(matches_any("address", globs)).selectExpr(
                    "address AS file_path"
                )
            )
        entries_df = self._spread(union_all(url_dfs)).mapInArrow(
            partial(_probe_urls, self._files), from_arrow_schema(_ENTRY_SCHEMA)
        )
        return entries_df.dropDuplicates(["file_path"])

    def _spread(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.repartition(
            self.spark.sparkContext.defaultParallelism, "file_path"
        )


def _list_folders(
    files: FileClient,
    globs: Sequence[str],
    allowance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """List up to ``allowance`` folders breadth-first, yielding their files and any unvisited folders."""

    def iter_entries() -> Iterator[dict]:
        queue = [
            folder
            for batch in batches
            for folder in batch.column("file_path").to_pylist()
        ]
        for folder in islice(queue, allowance):
            for entry in files.entries(folder):
                if not entry.get("is_folder"):
                    yield entry
                elif may_contain_matches(entry["file_path"], globs):
                    queue.append(entry["file_path"])
        yield from (
            {"file_path": folder, "is_folder": True} for folder in queue[allowance:]
        )

    for entry_batch in batched(iter_entries(), _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(entry_batch, _ENTRY_SCHEMA)


def _probe_urls(
    files: FileClient, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield metadata for existing URLs and their Shapefile sidecars, trying uppercase then lowercase extensions."""
    for batch in batches:
        entries = []
        for url in batch.column("file_path").to_pylist():
            entries.append(files.web_entry(url))
            stem, _, suffix = url.rpartition(".")
            for sidecar_ext in (
                REQUIRED_SIDECARS if entries[-1] and suffix.lower() == "shp" else ()
            ):
                entries.append(
                    files.web_entry(f"{stem}.{sidecar_ext.upper()}")
                    or files.web_entry(f"{stem}.{sidecar_ext}")
                )
        yield pa.RecordBatch.from_pylist(
            [entry for entry in entries if entry], _ENTRY_SCHEMA
        )


def _with_file_contents(
    files: FileClient, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, path in enumerate(batch.column("file_path").to_pylist()):
            with files.open(path) as file:
                yield batch.slice(row_index, 1).append_column(
                    "file_bytes", pa.array([file.read()], pa.binary())
                )
