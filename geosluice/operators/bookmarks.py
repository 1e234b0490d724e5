"""File manifests and the bookmarks that track which files have been processed.

The state has one ``bookmark`` per ``(dataset, file_name)``: the file's modification time when last read.
Part-level state also has ``part_times``, each part's modification time keyed by suffix, and the
``changed_parts`` that triggered that read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from geosluice.functions.paths import file_name, is_data_file, normalize_path, suffix
from geosluice.functions.sql import literal
from geosluice.functions.times import (
    epoch_to_timestamp,
    parse_iso_timestamp,
    truncate_to_seconds,
)
from geosluice.operators.relational import (
    filter_without_pushdown,
    skew_aware_join,
    summarize,
    union_all,
)

STATE_KEY = ("dataset", "file_name")
STATE_SCHEMA = "dataset string, file_name string, bookmark timestamp_ltz"

_IS_PENDING = "(bookmark IS NULL OR modified_at > bookmark)"


def normalize_listing(
    listing: DataFrame, base_folder: str, run_time: str | None = None
) -> DataFrame:
    """Normalize a raw listing's paths, derive ``file_name`` and truncate modification times to seconds.

    A missing modification time defaults to ``run_time``, an ISO timestamp string, so the file is read.
    Without ``run_time``, that file's ``modified_at`` is null.
    """
    reported_time = parse_iso_timestamp("last_modified")
    fallback_time = parse_iso_timestamp(f"string({literal(run_time)})")
    modified_at = truncate_to_seconds(
        f"coalesce({epoch_to_timestamp('mtime_epoch')}, {reported_time}, {fallback_time})"
    )
    return listing.selectExpr(
        "dataset",
        f"{normalize_path('raw_path', base_folder)} AS path",
        f"{file_name('path')} AS file_name",
        f"{modified_at} AS modified_at",
        "size_bytes",
    )


def data_file_entries(entries: DataFrame) -> DataFrame:
    """Keep the normalized entries that can advance a bookmark: data files with a known modification time."""
    return filter_without_pushdown(
        entries, f"modified_at IS NOT NULL AND {is_data_file('file_name')}"
    )


def build_manifest(entries: DataFrame) -> DataFrame:
    """Deduplicate normalized entries, keeping the latest per dataset and path."""
    files = summarize(
        entries, ["path", "dataset"], "max(struct(modified_at, size_bytes)) AS latest"
    )
    return files.selectExpr(
        "dataset", "path", f"{file_name('path')} AS file_name", "latest.*"
    )


def build_bookmark_state(entries: DataFrame) -> DataFrame:
    """Reduce raw entries to the latest bookmark per key, or null if the key has no valid timestamp."""
    if isinstance(entries.schema["bookmark"].dataType, StringType):
        entries = entries.selectExpr(
            *STATE_KEY, f"{parse_iso_timestamp('bookmark')} AS bookmark"
        )
    return summarize(entries, STATE_KEY, "max(bookmark) AS bookmark")


def pending_files(manifest: DataFrame, state: DataFrame) -> DataFrame:
    """Return files modified after their ``bookmark``, and files without one regardless of age."""
    return skew_aware_join(manifest, state, STATE_KEY).filter(_IS_PENDING)


def files_with_changed_parts(files: DataFrame, state: DataFrame) -> DataFrame:
    """Return files with an added, newer or removed part, along with ``part_times`` and ``changed_parts``."""
    saved_times = (
        "part_times"
        if "part_times" in state.columns
        else f"map({suffix('file_name')}, bookmark)"
    )
    current_times = f"map_from_entries(transform(parts, part -> struct({suffix('part.file_path')}, part.modified_at)))"
    change_flags = "map_zip_with(part_times, coalesce(saved, map()), (_, now, before) -> (now <= before) IS NOT TRUE)"
    joined = skew_aware_join(
        files.selectExpr("*", f"{current_times} AS part_times"),
        state.selectExpr(*STATE_KEY, f"{saved_times} AS saved"),
        STATE_KEY,
    )
    changed_parts = f"sort_array(map_keys(map_filter({change_flags}, (_, changed) -> changed))) AS changed_parts"
    return joined.selectExpr("* EXCEPT (saved)", changed_parts).filter(
        "size(changed_parts) > 0"
    )


def advance_part_bookmarks(state: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Upsert processed rows from :func:`files_with_changed_parts` into the state."""
    updates = processed_files.selectExpr(
        *STATE_KEY, "modified_at AS bookmark", "part_times", "changed_parts"
    )
    return union_all([updates, drop_bookmarks(state, updates)])


def drop_bookmarks(state: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Remove the bookmarks whose dataset and file name appear in ``keys_to_drop``."""
    return state.join(
        keys_to_drop.select(*STATE_KEY).distinct(), list(STATE_KEY), "left_anti"
    )


def advance(state: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Advance bookmarks monotonically for processed files, keeping each previous value as ``old_bookmark``."""
    bookmarks = union_all(
        [
            state.selectExpr(*STATE_KEY, "bookmark AS old_bookmark", "bookmark"),
            processed_files.selectExpr(*STATE_KEY, "modified_at AS bookmark"),
        ]
    )
    latest = summarize(
        bookmarks,
        STATE_KEY,
        "max(old_bookmark) AS old_bookmark",
        "max(bookmark) AS bookmark",
    )
    return latest.filter("bookmark IS NOT NULL")


def summarize_backlog(manifest: DataFrame, state: DataFrame) -> DataFrame:
    """Summarize each dataset's backlog for the next run and count bookmarks whose file is no longer listed."""
    file_statuses = skew_aware_join(manifest, state, STATE_KEY).selectExpr(
        "dataset",
        "modified_at",
        "size_bytes",
        f"""CASE WHEN NOT {is_data_file("file_name")} THEN 'unsupported'
            WHEN bookmark IS NULL THEN 'new'
            WHEN {_IS_PENDING} THEN 'changed' ELSE 'unchanged' END AS standing""",
    )
    orphaned_bookmarks = drop_bookmarks(state, manifest)
    stale_statuses = orphaned_bookmarks.selectExpr(
        "dataset", "if(bookmark IS NULL, NULL, 'stale') AS standing"
    )
    pending_filter = "FILTER (WHERE standing IN ('new', 'changed'))"
    return summarize(
        union_all([file_statuses, stale_statuses]),
        ["dataset"],
        *(
            f"count_if(standing = '{status}') AS {status}_files"
            for status in ("new", "changed", "unchanged", "unsupported")
        ),
        f"coalesce(sum(size_bytes) {pending_filter}, 0) AS pending_bytes",
        f"min(modified_at) {pending_filter} AS oldest_pending",
        "count_if(standing = 'stale') AS stale_bookmarks",
    )


def find_name_collisions(manifest: DataFrame, state: DataFrame) -> DataFrame:
    """Find names shared by multiple data files and count the files shadowed by their shared bookmark."""
    return summarize(
        skew_aware_join(manifest, state, STATE_KEY),
        STATE_KEY,
        f"count_if({is_data_file('file_name')}) AS path_count",
        "max(bookmark) AS bookmark",
        "count_if(modified_at < bookmark) AS shadowed_count",
        "min_by(path, struct(-unix_seconds(modified_at), path)) AS newest_path",
    ).filter("path_count > 1")
