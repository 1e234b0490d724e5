"""Run a sync: list, select and decode files, transform and write records, then update bookmarks."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from geosluice.functions.paths import file_name
from geosluice.functions.sql import is_one_of, literal
from geosluice.operators import bookmarks
from geosluice.operators.flatten import flatten
from geosluice.operators.records import ORIGIN, DatasetSpec, collect_globs, to_records
from geosluice.operators.relational import union_all, with_columns
from geosluice.operators.table_maps import apply_maps
from geosluice.plans import bookkeeping, load_modes
from geosluice.plans.catalog import Catalog
from geosluice.plans.config import SyncConfig
from geosluice.plans.discovery import build_catalog
from geosluice.plans.registry import check_specs, get_runnable_specs
from geosluice.plans.selection import Selection, match_dataset_files, select_files
from geosluice.session import run_concurrently
from geosluice.sinks.geoparquet import as_geoparquet_rows
from geosluice.sinks.target import Transaction, Target
from geosluice.sources.stores import FileStore
from geosluice.storage import StagingArea

log = logging.getLogger(__name__)


class DamagedFileError(RuntimeError):
    """Raised in strict mode when a file cannot be fully read."""


class NoFilesError(FileNotFoundError):
    """Raised in strict mode when a dataset matches no files on an initial load or full refresh."""


def sync(
    store: FileStore,
    config: SyncConfig,
    target: Target,
    *,
    state: DataFrame | None = None,
    catalog: Catalog | None = None,
    full_refresh: bool = False,
    exclude: DataFrame | None = None,
    labels: Mapping[str, object] | None = None,
) -> Target:
    """Load new and changed files from the store and commit them as the target's next version.

    Records, reports and bookmarks are committed atomically, so a failed run is safe to retry.

    :param state: ``(dataset, file_name, bookmark)`` rows to use instead of the target's saved state.
    :param catalog: limits the run to the selected datasets and columns.
    :param full_refresh: ignore bookmarks and overwrite the tables instead of loading incrementally.
    :param exclude: a DataFrame with a ``file_path`` column of files to skip.
    :param labels: constant columns to add to every record.
    :raises DamagedFileError: in strict mode, after committing progress up to the corrupt file.
    :raises NoFilesError: on a strict initial load or full refresh, before anything is written.
    """
    _check_target(config, target, full_refresh)
    with StagingArea(store.spark) as staging, target.change() as change:
        listing = store.listing(collect_globs(config.datasets), staging)
        if config.strict and (
            full_refresh or not bookkeeping.list_dataset_tables(target)
        ):
            _require_files(config, listing, catalog)
        specs = _specs_to_run(config, listing, catalog)
        current_files = _with_bookmark_key(match_dataset_files(listing, specs), config)

        saved = (
            bookkeeping.read_state(target)
            if state is None
            else bookmarks.build_bookmark_state(state)
        )
        if full_refresh:
            saved = saved.filter(f"NOT {_dataset_filter(specs)}")
        find_pending = (
            bookmarks.files_with_changed_parts
            if config.bookmark_by == "parts"
            else bookmarks.pending_files
        )
        pending = find_pending(current_files, saved)
        if exclude is not None:
            pending = pending.join(
                exclude.select("file_path").distinct(), "file_path", "left_anti"
            )
        selection, error = _stop_if_strict(
            select_files(store, pending, staging), config
        )

        deleted_files = None
        if config.load_mode == "replace_files":
            orphaned_bookmarks = bookmarks.drop_bookmarks(
                saved.filter(_dataset_filter(specs)), current_files
            )
            if not orphaned_bookmarks.isEmpty():
                deleted_files, saved = orphaned_bookmarks, bookmarks.drop_bookmarks(
                    saved, orphaned_bookmarks
                )

        tasks = []
        if not (error and full_refresh):
            loader = _Loader(
                config,
                catalog,
                labels or {},
                full_refresh,
                selection,
                deleted_files,
                change,
            )
            tasks += [
                partial(loader.load, spec)
                for spec in _resolve_field_types(specs, config, catalog, selection)
            ]
            uses_target_state = (
                state is None
                and not full_refresh
                and bookkeeping.BOOKMARKS in target.tables
            )
            if not (
                uses_target_state and deleted_files is None and selection.is_idle()
            ):
                tasks.append(
                    partial(_save_bookmarks, change, saved, pending, selection, config)
                )
        tasks.append(partial(bookkeeping.report_damaged, change, selection))
        tasks.append(partial(bookkeeping.report_unsupported, change, selection))
        run_concurrently(store.spark, tasks)
        loaded_tables = [
            name
            for name in sorted(change.written)
            if not bookkeeping.is_bookkeeping_table(name)
        ]
        bookkeeping.report_batches(change, loaded_tables, config.layout)
    if error:
        raise error
    return target


def _check_target(config: SyncConfig, target: Target, full_refresh: bool) -> None:
    target.refresh()
    saved_bookmark_by = target.notes.get("bookmark_by", config.bookmark_by)
    if saved_bookmark_by != config.bookmark_by and not full_refresh:
        raise ValueError(
            f"the target keeps bookmarks by {saved_bookmark_by}; changing that needs a full refresh"
        )


def _is_selected(
    spec: DatasetSpec, config: SyncConfig, catalog: Catalog | None
) -> bool:
    return bool(
        config.maps.maps_of(spec.name or "")
        and (catalog is None or catalog.selected(spec.name))
    )


def _require_files(
    config: SyncConfig, listing: DataFrame, catalog: Catalog | None
) -> None:
    for result in check_specs(config.datasets, listing):
        if not result.file_count and _is_selected(result.spec, config, catalog):
            raise NoFilesError(
                f"dataset {result.spec.name!r} matches no file with {list(result.spec.paths)}"
            )


def _specs_to_run(
    config: SyncConfig, listing: DataFrame, catalog: Catalog | None
) -> list[DatasetSpec]:
    specs = [
        spec
        for spec in get_runnable_specs(config.datasets, listing)
        if _is_selected(spec, config, catalog)
    ]
    name_counts = Counter(
        table_map.output
        for spec in specs
        for table_map in config.maps.maps_of(spec.name)
    )
    for name, count in name_counts.items():
        if count > 1 or bookkeeping.is_bookkeeping_table(name):
            raise ValueError(f"the table name {name!r} is reserved or used twice")
    return specs


def _resolve_field_types(
    specs: list[DatasetSpec],
    config: SyncConfig,
    catalog: Catalog | None,
    selection: Selection,
) -> list[DatasetSpec]:
    """Apply the catalog's column types for Parquet output.

    GeoParquet does not support variants, so its types are inferred if no catalog is provided.
    """
    if catalog is None and config.layout.format == "geoparquet":
        catalog = build_catalog(selection.decoded, specs)
    return (
        specs
        if catalog is None or config.layout.format == "jsonl"
        else list(map(catalog.typed, specs))
    )


def _dataset_filter(specs: Sequence[DatasetSpec]) -> str:
    return is_one_of("dataset", [spec.name for spec in specs])


def _with_bookmark_key(files: DataFrame, config: SyncConfig) -> DataFrame:
    key = file_name("file_path") if config.bookmark_by == "name" else "file_path"
    return files.selectExpr("*", f"{key} AS file_name")


def _stop_if_strict(
    selection: Selection, config: SyncConfig
) -> tuple[Selection, DamagedFileError | None]:
    if not (config.strict and selection.decoded.has_damage()):
        return selection, None
    path, reason = (
        selection.decoded.damaged()
        .selectExpr("min(struct(file.source, reason))")
        .first()[0]
    )
    # When bookmarking by name, exclude all files: advancing a shared bookmark could skip an
    # unprocessed file with the same name.
    truncated_selection = selection.stopped_at(
        "" if config.bookmark_by == "name" else path
    )
    return truncated_selection, DamagedFileError(f"{path} is damaged: {reason}")


def _save_bookmarks(
    change: Transaction,
    saved: DataFrame,
    pending: DataFrame,
    selection: Selection,
    config: SyncConfig,
) -> None:
    processed = _with_bookmark_key(selection.finished_files(), config)
    if config.bookmark_by == "parts":
        updated = bookmarks.advance_part_bookmarks(
            saved, pending.join(processed, list(bookmarks.STATE_KEY), "left_semi")
        )
    else:
        updated = bookmarks.advance(saved, processed).drop("old_bookmark")
    change.replace(bookkeeping.BOOKMARKS, updated)
    change.notes["bookmark_by"] = config.bookmark_by


@dataclass(frozen=True)
class _Loader:
    """Loads a run's decoded files into target tables.

    ``vanished`` holds any deleted source files in ``replace_files`` mode.
    """

    config: SyncConfig
    catalog: Catalog | None
    labels: Mapping[str, object]
    full_refresh: bool
    selection: Selection
    vanished: DataFrame | None
    change: Transaction

    def load(self, spec: DatasetSpec) -> None:
        layout = self.config.layout
        is_empty = not self.selection.decoded.has_rows(spec.name)
        for name, records in self._tables(spec).items():
            if self.full_refresh:
                self.change.retire(name)
            if is_empty and name not in self.change.tables:
                log.warning(
                    "Table %r starts empty; there is nothing to load from %s",
                    name,
                    list(spec.paths),
                )
            elif is_empty and self.vanished is None:
                continue

            if self.config.load_mode == "upsert":
                load_modes.upsert(self.change, name, records, layout)
            elif self.config.load_mode == "replace_files":
                deleted = (
                    []
                    if self.vanished is None
                    else [self.vanished.withColumnRenamed("file_name", "file_path")]
                )
                affected_files = union_all(
                    [*deleted, self.selection.finished_files()]
                ).filter(_dataset_filter([spec]))
                load_modes.replace_files(
                    self.change, name, records, layout, affected_files
                )
            else:
                self.change.append(name, records.drop(ORIGIN), layout)

    def _tables(self, spec: DatasetSpec) -> dict[str, DataFrame]:
        """Build the dataset's records, then apply column selection, table maps, flattening and labels."""
        is_json = self.config.layout.format == "jsonl"
        depth = self.config.flatten_depth
        is_geoparquet = self.config.layout.format == "geoparquet"
        records = to_records(
            self.selection.features(spec.name),
            spec,
            self.config.decimals,
            rendered=not is_geoparquet,
        )
        if self.catalog is not None:
            records = self.catalog.deliver(spec.name, records)
        tables = apply_maps({spec.name: records}, self.config.maps)
        if depth is not None:
            tables = {
                name: flatten(table, depth, keep_types=is_json)
                for name, table in tables.items()
            }
        if is_geoparquet:
            tables = {name: as_geoparquet_rows(table) for name, table in tables.items()}
        labels = {name: literal(value) for name, value in self.labels.items()}
        return {name: with_columns(table, **labels) for name, table in tables.items()}
