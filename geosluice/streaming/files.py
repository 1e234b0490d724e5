"""Streaming jobs over incoming files and listings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from geosluice.functions.geometry import DEFAULT_DECIMALS
from geosluice.functions.paths import (
    file_format,
    is_shapefile_part,
    matches_any,
    suffix,
    strip_suffix,
)
from geosluice.functions.times import truncate_to_seconds
from geosluice.operators.bookmarks import (
    STATE_KEY,
    data_file_entries,
    normalize_listing,
)
from geosluice.operators.records import ORIGIN, DatasetSpec, to_records
from geosluice.operators.relational import summarize, with_columns
from geosluice.session import prepare_session
from geosluice.sinks.files import JSON_LINES
from geosluice.sinks.target import Transaction, Target
from geosluice.sources.decoding import DECODERS, DecodedFiles, decode_store
from geosluice.sources.folders import FolderStore
from geosluice.sources.parts import file_column_expr
from geosluice.sources.pieces import (
    PIECE_BYTES,
    union_by_format,
    needs_splitting,
    split_binary_values,
)
from geosluice.storage import Folder, StagingArea
from geosluice.streaming.sink import write_batches_to_target, upsert_aggregates

RECORDS_TABLE = "records"
QUARANTINE_TABLE = "quarantine"
BOOKMARKS_TABLE = "bookmarks"
BUNDLES_TABLE = "bundles"


def watch_folder(
    spark: SparkSession, root: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream listing entries for new files under a folder, without reading their contents.

    Spark's file source processes each path once, and skips empty files and names that start
    with ``_`` or a dot. If files are overwritten in place, run repeated syncs instead.
    """
    files = prepare_session(spark).readStream.load(
        str(root),
        "binaryFile",
        "path string, modificationTime timestamp_ltz, length bigint, content binary",
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes,
        # By default a file over a week older than the newest one would be ignored.
        maxFileAge="36500d",
    )
    return files.selectExpr(
        "xxhash64(path) AS file_id",
        f"substr(path, {len(Folder(spark, root).qualified_root()) + 2}) AS file_path",
        "modificationTime AS modified_at",
        "length AS size_bytes",
    )


def ingest_uploads(
    uploads: DataFrame,
    spec: DatasetSpec,
    target: Target,
    decimals: int = DEFAULT_DECIMALS,
    piece_bytes: int = PIECE_BYTES,
) -> DataStreamWriter:
    """Decode each matching upload on arrival, append its records and quarantine corrupt uploads.

    Shapefiles must be loaded by a sync, because their sidecars arrive separately.
    """

    def decode_batch(batch_df: DataFrame, staging: StagingArea) -> DecodedFiles:
        # Filters are not pushed down to a micro-batch's scan, so read it once and partition it
        # by format and by whether each file needs splitting.
        format_expr = file_format("file.source")
        partition_expr = f"{format_expr} || if({needs_splitting(format_expr, 'length(file_bytes)', piece_bytes)}, '+', '')"
        partitions = staging.stage_by(
            batch_df.selectExpr(file_column_expr(), "file_bytes"), partition_expr
        )
        pieces = union_by_format(
            (
                (key[:-1], split_binary_values(key[:-1], files, piece_bytes))
                if key.endswith("+")
                else (key, files)
            )
            for key, files in partitions.items()
        )
        return DecodedFiles(target.spark, pieces, staging)

    return _ingest(
        uploads.filter("file_bytes IS NOT NULL"), decode_batch, spec, target, decimals
    )


def ingest_folder(
    root: str,
    spec: DatasetSpec,
    target: Target,
    decimals: int = DEFAULT_DECIMALS,
    piece_bytes: int = PIECE_BYTES,
) -> DataStreamWriter:
    """Like :func:`ingest_uploads`, but for files of any size discovered by :func:`watch_folder`."""
    store = FolderStore(
        target.spark, Folder(target.spark, root).qualified_root(), piece_bytes
    )

    def decode_batch(batch_df: DataFrame, staging: StagingArea) -> DecodedFiles:
        return decode_store(store, batch_df, staging, set(DECODERS) - {"shapefile"})

    return _ingest(
        watch_folder(target.spark, root), decode_batch, spec, target, decimals
    )


def _ingest(
    files: DataFrame,
    decode_batch: Callable[[DataFrame, StagingArea], DecodedFiles],
    spec: DatasetSpec,
    target: Target,
    decimals: int,
) -> DataStreamWriter:
    matched_df = files.filter(
        f"{file_format('file_path')} != 'shapefile' AND {matches_any('file_path', spec.paths)}"
    )

    def load_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        with StagingArea(target.spark) as staging:
            decoded = decode_batch(batch_df, staging)
            records = to_records(decoded.features(), spec, decimals)
            transaction.append(
                RECORDS_TABLE,
                records.selectExpr(f"{ORIGIN}.file_id", f"* EXCEPT ({ORIGIN})"),
            )
            if decoded.has_damage():
                columns = ("file.file_id", "file.source AS file_path", "reason")
                transaction.append(
                    QUARANTINE_TABLE, decoded.damaged().selectExpr(*columns), JSON_LINES
                )

    return write_batches_to_target(
        with_columns(matched_df, modified_at=truncate_to_seconds("modified_at")),
        target,
        load_batch,
    )


def track_bookmarks(
    listing: DataFrame, base_folder: str, target: Target
) -> DataStreamWriter:
    """Track the latest and earliest modification time per data file name in a stream of listings."""
    bookmarks = summarize(
        data_file_entries(normalize_listing(listing, base_folder)),
        STATE_KEY,
        "max(modified_at) AS bookmark",
        "min(modified_at) AS first_modified",
        "count(*) AS sightings",
    )
    return upsert_aggregates(bookmarks, STATE_KEY, target, BOOKMARKS_TABLE)


def track_bundles(uploads: DataFrame, target: Target) -> DataStreamWriter:
    """Track the delivery in which each Shapefile became loadable, or which required parts are missing."""
    upload_stats = summarize(
        uploads.filter(f"file_bytes IS NOT NULL AND {is_shapefile_part('file_path')}"),
        [f"{strip_suffix('file_path')} AS bundle"],
        "min(delivery) AS first_delivery",
        *(
            f"min(if({suffix('file_path')} = '{part}', delivery, NULL)) AS {part}"
            for part in ("shp", "dbf")
        ),
        "count(*) AS upload_count",
    )
    bundles = upload_stats.selectExpr(
        "bundle",
        "first_delivery",
        "if(shp IS NULL OR dbf IS NULL, NULL, greatest(shp, dbf)) AS ready_delivery",
        """CASE WHEN shp IS NULL AND dbf IS NULL THEN 'both'
            WHEN shp IS NULL THEN 'shp' WHEN dbf IS NULL THEN 'dbf' END AS waiting_for""",
        "upload_count",
    )
    return upsert_aggregates(bundles, ["bundle"], target, BUNDLES_TABLE)
