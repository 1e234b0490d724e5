"""Build file manifests for large stores and compare them with the saved bookmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosluice.operators import bookmarks
from geosluice.sinks.target import Target
from geosluice.sources.tables import read_table

# Base folder for relative paths in the listings, and the time the listings were taken.
BASE_FOLDER = "/srv/geo"
LISTED_AT = "2025-01-01T00:00:00Z"


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = read_table(spark, data_dir, "store_listing")
    return bookmarks.normalize_listing(listing, BASE_FOLDER, LISTED_AT)


def _read_bookmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookmarks.build_bookmark_state(read_table(spark, data_dir, "bookmarks"))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dataset and file, with its normalized path, size and UTC modification time."""
    return bookmarks.build_manifest(_entries(spark, data_dir))


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files pending for the next run: those that are new or modified since their bookmark."""
    pending = bookmarks.pending_files(
        file_manifest(spark, data_dir), _read_bookmarks(spark, data_dir)
    )
    reason = "if(bookmark IS NULL, 'new', 'changed') AS reason"
    return pending.selectExpr("dataset", "path", "modified_at", "bookmark", reason)


def advance_bookmarks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the updated bookmarks after a run that has read every pending data file."""
    # Only pending files can advance a bookmark, so there is no need to filter out the others.
    files = bookmarks.data_file_entries(_entries(spark, data_dir))
    state = bookmarks.advance(_read_bookmarks(spark, data_dir), files).selectExpr(
        "*", "old_bookmark IS DISTINCT FROM bookmark AS advanced"
    )
    return Target(spark, output).publish(bookmarks=state).read("bookmarks")


def sync_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending files, pending bytes and stale bookmarks per dataset."""
    return bookmarks.summarize_backlog(
        file_manifest(spark, data_dir), _read_bookmarks(spark, data_dir)
    )


def bookmark_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with the same name in different folders; they share a bookmark and may be skipped."""
    return bookmarks.find_name_collisions(
        file_manifest(spark, data_dir), _read_bookmarks(spark, data_dir)
    )
