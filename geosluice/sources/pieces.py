"""Split files into *pieces*: rows of bounded size that any task can decode independently.

A piece is a slice of shapes and rows for a Shapefile, one layer row for a GeoPackage, and a small
standalone file for any other format. For files in directories, splits are planned first and
distributed across tasks, so each task reads only its own range. Files stored as binary values in a
table are split by the task that scans them. Split boundaries never affect the decoded records.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.paths import suffix
from geosluice.functions.sql import is_one_of
from geosluice.operators.relational import summarize, union_all
from geosluice.sources import geopackage, shapefile
from geosluice.sources.access import FileClient
from geosluice.sources.binary_rows import Step, as_columns, read_rows_chained, read_rows
from geosluice.sources.splitting import PLAN_COLUMNS, Piece, split_file

# Pieces are small because Spark's XML parser slows down on long documents.
PIECE_BYTES = 2 << 20
# Total file size plus a per-file open cost, in bytes.
WORK_BYTES_EXPR = "sum(size_bytes + 4096)"

_TEXT_FORMATS = ("geojson", "gpx", "osm_xml")
_SMALLEST_TASK_BYTES = 512 << 10
_LARGEST_TASK_BYTES = 64 << 20
_MOST_TASKS = 100_000
_PIECE_COLUMNS = {"piece": pa.int64(), "file_bytes": pa.binary()}


def estimate_task_count(spark: SparkSession, work_bytes: int) -> int:
    """Estimate how many tasks are needed to use all cores while keeping each task short."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, work_bytes // _SMALLEST_TASK_BYTES
    )
    return max(1, usable_cores, min(work_bytes // _LARGEST_TASK_BYTES, _MOST_TASKS))


def needs_splitting(format_expr: str, size_expr: str, piece_bytes: int) -> str:
    """Return a SQL predicate for whether a file stored as a binary value must be split before decoding."""
    return (
        f"(NOT {is_one_of(format_expr, _TEXT_FORMATS)} OR {size_expr} > {piece_bytes})"
    )


def union_by_format(
    format_dfs: Iterable[tuple[str, DataFrame]],
) -> dict[str, DataFrame]:
    """Union each format's split and unsplit files. Unsplit files become piece 0 in the union."""
    pieces = {}
    for name, df in format_dfs:
        pieces[name] = (
            union_all([pieces[name], df]).fillna({"piece": 0}) if name in pieces else df
        )
    return pieces


def split_binary_values(name: str, parts_df: DataFrame, piece_bytes: int) -> DataFrame:
    """Split ``(file, file_path, file_bytes)`` rows of one format into pieces and rebalance them across tasks."""
    if name == "osm_pbf":
        return parts_df.select("file", "file_bytes")
    if name == "shapefile":
        split = partial(_split_shapefile, piece_bytes)
        return _rebalance_pieces(
            read_rows(
                _pivot_shapefile_parts(parts_df, "file_bytes"),
                split,
                shapefile.SLICE_COLUMNS,
            ),
            "first",
        )
    files_df = parts_df.select("file", "file_bytes")
    if name == "geopackage":
        return _rebalance_pieces(
            read_rows(files_df, _split_geopackage, geopackage.ROW_COLUMNS), "position"
        )
    return _rebalance_pieces(
        read_rows(
            files_df, partial(_split_document, name, piece_bytes), _PIECE_COLUMNS
        ),
        "piece",
    )


def read_file_pieces(
    name: str,
    parts_df: DataFrame,
    files: FileClient,
    piece_bytes: int,
    task_count: int,
    max_file_bytes: int,
) -> DataFrame:
    """Read ``(file, file_path)`` rows of one format as pieces, using ``task_count`` tasks."""

    def plan_and_read(
        df: DataFrame, plan_step: Step, index_column: str, read_step: Step
    ) -> DataFrame:
        df = df.repartition(task_count, "file")
        if max_file_bytes <= piece_bytes:
            return read_rows_chained(df, plan_step, read_step)
        return read_rows(
            read_rows(df, *plan_step).repartition(task_count, "file", index_column),
            *read_step,
        )

    if name == "shapefile":
        columns = {"shp": pa.string(), "dbf": pa.string(), **shapefile.PLAN_COLUMNS}
        plan_step = partial(_plan_shapefile, files, piece_bytes), columns
        read_step = partial(_read_shapefile, files), shapefile.SLICE_COLUMNS
        return plan_and_read(
            _pivot_shapefile_parts(parts_df, "file_path"), plan_step, "first", read_step
        )
    paths_df = parts_df.select("file", "file_path")
    if name == "geopackage":
        plan_step = partial(_plan_geopackage, files, piece_bytes), {
            "file_path": pa.string(),
            **geopackage.PLAN_COLUMNS,
        }
        df = plan_and_read(
            paths_df,
            plan_step,
            "first",
            (partial(_read_geopackage, files), geopackage.ROW_COLUMNS),
        )
        return _rebalance_pieces(df, "position") if max_file_bytes > piece_bytes else df
    columns = {"file_path": pa.string(), "piece": pa.int64(), **PLAN_COLUMNS}
    plan_step = partial(_plan_document, files, name, piece_bytes), columns
    pieces_df = plan_and_read(
        paths_df, plan_step, "piece", (partial(_read_document, files), _PIECE_COLUMNS)
    )
    return pieces_df if max_file_bytes > piece_bytes else pieces_df.drop("piece")


def _rebalance_pieces(pieces_df: DataFrame, index_column: str) -> DataFrame:
    return pieces_df.hint("rebalance", "file", index_column)


def _pivot_shapefile_parts(parts_df: DataFrame, column: str) -> DataFrame:
    """Pivot to one row per Shapefile, with each part's ``column`` value named after its file extension."""
    extensions = ("shp", *shapefile.REQUIRED_SIDECARS)
    agg_exprs = (
        f"any_value(if({suffix('file_path')} = '{ext}', {column}, NULL), TRUE) AS {ext}"
        for ext in extensions
    )
    return summarize(parts_df, ["file"], *agg_exprs)


def _split_document(name: str, piece_bytes: int, file_bytes: bytes) -> Iterator[dict]:
    file = pa.BufferReader(file_bytes)
    for index, piece in enumerate(split_file(file, name, piece_bytes)):
        yield {"piece": [index], "file_bytes": [piece.read(file)]}


def _plan_document(
    files: FileClient, name: str, piece_bytes: int, file_path: str
) -> Iterator[dict]:
    with files.open(file_path) as file:
        pieces = enumerate(split_file(file, name, piece_bytes))
        yield from as_columns(
            {"file_path": file_path, "piece": index, **piece._asdict()}
            for index, piece in pieces
        )


def _read_document(
    files: FileClient, file_path: str, piece: int, **plan: object
) -> Iterator[dict]:
    with files.open(file_path) as file:
        yield {"piece": [piece], "file_bytes": [Piece(**plan).read(file)]}


def _split_shapefile(piece_bytes: int, **contents: bytes | None) -> Iterator[dict]:
    readers = {
        ext: pa.BufferReader(data) for ext, data in contents.items() if data is not None
    }
    for plan in shapefile.plan_slices(piece_bytes, **readers):
        yield plan.read(readers["shp"], readers["dbf"])


def _plan_shapefile(
    files: FileClient, piece_bytes: int, **paths: str | None
) -> Iterator[dict]:
    with ExitStack() as stack:
        readers = {
            ext: stack.enter_context(files.open(path))
            for ext, path in paths.items()
            if path
        }
        plans = shapefile.plan_slices(piece_bytes, **readers)
        yield from as_columns(
            {"shp": paths["shp"], "dbf": paths["dbf"], **plan._asdict()}
            for plan in plans
        )


def _read_shapefile(
    files: FileClient, shp: str, dbf: str, **plan: object
) -> Iterator[dict]:
    with files.open(shp) as shp_file, files.open(dbf) as dbf_file:
        yield shapefile.Slice(**plan).read(shp_file, dbf_file)


def _split_geopackage(file_bytes: bytes) -> Iterator[dict]:
    with geopackage.connect(pa.BufferReader(file_bytes)) as database:
        yield from geopackage.RowRange().read(database)


def _plan_geopackage(
    files: FileClient, piece_bytes: int, file_path: str
) -> Iterator[dict]:
    """Plan row ranges. SQLite reads only mounted files in place, so others get one range and are fetched once."""
    row_ranges = [geopackage.RowRange()]
    with files.open(file_path) as file:
        if file.size() > piece_bytes and (
            mounted_path := files.mounted_path(file_path)
        ):
            with geopackage.connect(file, mounted_path) as database:
                row_ranges = list(
                    geopackage.plan_row_ranges(database, -(-file.size() // piece_bytes))
                )
    yield from as_columns(
        {"file_path": file_path, **row_range._asdict()} for row_range in row_ranges
    )


def _read_geopackage(
    files: FileClient, file_path: str, **plan: object
) -> Iterator[dict]:
    with files.open(file_path) as file, geopackage.connect(
        file, files.mounted_path(file_path)
    ) as database:
        yield from geopackage.RowRange(**plan).read(database)
