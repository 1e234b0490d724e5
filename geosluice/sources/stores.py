"""Geospatial file stores.

Listing is separate from reading, so that globs and bookmarks select files by their metadata
and only the selected files are transferred or decoded.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import DataFrame, Row, SparkSession

from geosluice.functions.paths import glob_folders
from geosluice.functions.sql import literal
from geosluice.functions.times import truncate_to_seconds
from geosluice.operators.relational import summarize
from geosluice.session import prepare_session, run_concurrently
from geosluice.sources.pieces import (
    PIECE_BYTES,
    WORK_BYTES_EXPR,
    union_by_format,
    needs_splitting,
    split_binary_values,
    estimate_task_count,
)
from geosluice.storage import StagingArea

ALL_FILES = ("**/*",)

# The IDs of the selected uploads are recorded in a bitmap of at most 16,384 words.
_WORD = "int(pmod(shiftright(file_id, 6), 16384))"
_BIT = "int(file_id & 63)"


class FileStore(ABC):
    """A set of files, each identified by its path relative to the store's root."""

    def __init__(self, spark: SparkSession, piece_bytes: int) -> None:
        self.spark = prepare_session(spark)
        self.piece_bytes = piece_bytes

    @abstractmethod
    def listing(
        self, globs: Sequence[str] = ALL_FILES, scratch: StagingArea | None = None
    ) -> DataFrame:
        """List candidate files for the globs as ``(file_path, file_id, modified_at, size_bytes)``.

        The listing includes every match and its sidecars, and may include other files too.
        Timestamps are in whole seconds. ``file_id`` is unique within the listing. If ``scratch`` is
        given, the listing is staged there, so it is computed once and all steps of a run see the same files.
        """

    @abstractmethod
    def read(self, files: DataFrame) -> DataFrame:
        """Add ``file_bytes`` to rows that have the listing's path, ID and size columns."""

    @abstractmethod
    def read_pieces(self, parts: DataFrame) -> dict[str, DataFrame]:
        """Return the pieces to decode for each format in the output of ``explode_file_parts``.

        File statistics are computed eagerly, but no contents are read until the pieces are used.
        """


class UploadStore(FileStore):
    """A store backed by a table with one row per upload, as of a given delivery or the latest one.

    For each path, the upload with the highest ``(delivery, file_id)`` is current; null bytes mark a deletion.
    The listing also includes each file's ``delivery`` and its sender-reported size, ``reported_bytes``.
    """

    def __init__(
        self,
        uploads: DataFrame,
        after_delivery: int | None = None,
        piece_bytes: int = PIECE_BYTES,
    ) -> None:
        super().__init__(uploads.sparkSession, piece_bytes)
        if after_delivery is not None:
            uploads = uploads.filter(f"delivery <= {literal(after_delivery)}")
        self._uploads = uploads

    def deliveries(self) -> Iterator[tuple[int, UploadStore]]:
        """Return each delivery number with a snapshot of the store after that delivery, oldest first."""
        deliveries = self._uploads.selectExpr(
            "sort_array(collect_set(delivery))"
        ).first()[0]
        return (
            (delivery, UploadStore(self._uploads, delivery, self.piece_bytes))
            for delivery in deliveries
        )

    def listing(
        self, globs: Sequence[str] = ALL_FILES, scratch: StagingArea | None = None
    ) -> DataFrame:
        prefix_filters = [
            f"startswith(file_path, {literal(folder)})"
            for folder in glob_folders(globs)
        ]
        uploads = self._uploads.filter(" OR ".join(prefix_filters) or "FALSE")
        upload_template = """struct(delivery, file_id, {} AS measured, bigint({}) AS size_bytes,
            size_bytes AS reported_bytes, modified_at) AS upload"""
        # Find deletions and unknown sizes with a filter that Parquet can check against its null
        # counts, so listing does not read file contents from row groups that contain neither.
        deleted_or_unsized = uploads.filter("file_bytes IS NULL OR size_bytes IS NULL")
        events = uploads.selectExpr(
            "file_path", upload_template.format("FALSE", "size_bytes")
        ).union(
            deleted_or_unsized.selectExpr(
                "file_path", upload_template.format("TRUE", "length(file_bytes)")
            )
        )
        current_files = (
            summarize(events, ["file_path"], "max(upload) AS upload")
            .filter("upload.size_bytes IS NOT NULL")
            .selectExpr(
                "file_path",
                "upload.file_id",
                f"{truncate_to_seconds('upload.modified_at')} AS modified_at",
                "upload.size_bytes",
                "upload.reported_bytes",
                "upload.delivery",
            )
        )
        return scratch.stage(current_files) if scratch else current_files

    def read(self, files: DataFrame) -> DataFrame:
        contents = self._uploads.selectExpr("file_id", "file_path", "file_bytes")
        return contents.join(files, ["file_id", "file_path"])

    def read_pieces(self, parts: DataFrame) -> dict[str, DataFrame]:
        """Return the pieces to decode for each format.

        Small text files are decoded where they are scanned; only the others are split and redistributed.
        """
        parts = parts.selectExpr(
            "*", f"{needs_splitting('format', 'size_bytes', self.piece_bytes)} AS cut"
        )
        summary = summarize(
            parts,
            ["format", "cut", f"{_WORD} AS word"],
            f"bit_or(shiftleft(1L, {_BIT})) AS bits",
            f"{WORK_BYTES_EXPR} AS work",
            *(
                f"array(min({column}), max({column})) AS {column}"
                for column in ("file_id", "delivery", "file_path")
            ),
        )

        def build_pieces(
            fmt: str, split: bool, word_stats: list[Row]
        ) -> tuple[str, DataFrame]:
            scanned = self._uploads.filter(_build_scan_filter(word_stats)).select(
                "file_id", "file_path", "file_bytes"
            )
            files = scanned.join(
                parts.filter(f"format = '{fmt}' AND cut = {split}"),
                ["file_id", "file_path"],
            )
            # A small input may fit in a single row group, which would leave the other cores idle.
            num_tasks = estimate_task_count(
                self.spark, sum(row.work for row in word_stats)
            )
            if 1 < num_tasks <= self.spark.sparkContext.defaultParallelism:
                files = files.repartition(num_tasks, "file")
            return fmt, (
                split_binary_values(fmt, files, self.piece_bytes)
                if split
                else files.select("file", "file_bytes")
            )

        groups = groupby(sorted(summary.collect()), lambda row: row[:2])
        return union_by_format(
            run_concurrently(
                self.spark,
                [partial(build_pieces, *key, list(rows)) for key, rows in groups],
            )
        )


def _build_scan_filter(word_stats: Sequence[Row]) -> str:
    """Build a SQL predicate that narrows the scan for the selected uploads.

    Min/max ranges and a path prefix let Parquet skip row groups; the bitmap drops other files before any shuffle.
    """
    file_ids, deliveries, paths = (
        [bound for row in word_stats for bound in row[column]]
        for column in ("file_id", "delivery", "file_path")
    )
    bitmap = [0] * (word_stats[-1].word + 1)
    for row in word_stats:
        bitmap[row.word] = row.bits
    word_expr = f"get(from_json('{json.dumps(bitmap)}', 'array<bigint>'), {_WORD})"
    return f"""file_id >= {min(file_ids)} AND file_id <= {max(file_ids)}
        AND delivery >= {min(deliveries)} AND delivery <= {max(deliveries)}
        AND startswith(file_path, {literal(commonprefix(paths))}) AND bit_get({word_expr}, {_BIT}) = 1"""
