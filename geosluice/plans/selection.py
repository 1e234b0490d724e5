"""Select and decode the files for a run, and track which were fully processed."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from geosluice.functions.paths import formats_for_globs, matches_any
from geosluice.functions.sql import literal
from geosluice.operators.records import DatasetSpec, collect_globs
from geosluice.operators.relational import summarize
from geosluice.sources.decoding import DecodedFiles
from geosluice.sources.parts import explode_file_parts, with_parts
from geosluice.sources.stores import FileStore
from geosluice.storage import StagingArea


def match_dataset_files(listing: DataFrame, specs: Sequence[DatasetSpec]) -> DataFrame:
    """Return one row per file and ``dataset`` whose globs match it, with sidecars attached."""
    match_exprs = (
        f"if({matches_any('file_path', s.paths)}, {literal(s.name)}, NULL)"
        for s in specs
    )
    names = f"array_compact(array({', '.join(['string(NULL)', *match_exprs])}))"
    return with_parts(listing, formats_for_globs(collect_globs(specs))).selectExpr(
        "*", f"explode({names}) AS dataset"
    )


@dataclass(frozen=True)
class Selection:
    """The files selected for a run. ``unsupported`` holds any files in unsupported formats.

    ``in_reach`` is a SQL predicate on ``file`` that excludes files at or after the point where a
    run stopped.
    """

    decoded: DecodedFiles
    parts: DataFrame
    unsupported: DataFrame | None
    in_reach: str = "TRUE"

    def stopped_at(self, path: str) -> Selection:
        """Return a copy limited to files that sort before ``path``, as if reading had stopped there."""
        return replace(self, in_reach=f"file.source < {literal(path)}")

    def features(self, dataset: str) -> DataFrame:
        """Return the features from the dataset's fully processed files."""
        return self.decoded.features(dataset).filter(self.in_reach)

    def is_idle(self) -> bool:
        """Return True if no file was fully processed."""
        return not self.decoded.has_rows() and self.finished_files().isEmpty()

    def finished_files(self) -> DataFrame:
        """Return ``(dataset, file_path, modified_at)`` for fully processed files, including empty ones."""
        files = self.parts.filter(f"file_path = file.source AND {self.in_reach}")
        if self.decoded.has_damage():
            files = files.join(self.decoded.damaged(), "file", "left_anti")
        return files.selectExpr(
            "explode(file.datasets) AS dataset", "file_path", "file.modified_at"
        )


def select_files(
    store: FileStore,
    matched_files: DataFrame,
    staging: StagingArea,
    only_properties: Collection[str] | None = None,
) -> Selection:
    """Materialize the given rows from :func:`match_dataset_files`, then decode each file once."""
    files = summarize(
        matched_files,
        ["file_path", "file_id", "modified_at", "parts"],
        "sort_array(collect_set(dataset)) AS datasets",
    )
    parts = explode_file_parts(files, "datasets")
    staged = staging.stage_by(parts, "if(format IS NULL, 'unsupported', 'data')")
    splits = store.read_pieces(staged["data"]) if "data" in staged else {}
    decoded = DecodedFiles(store.spark, splits, staging, only_properties)
    return Selection(
        decoded, staged.get("data", parts.limit(0)), staged.get("unsupported")
    )
