"""Dataset registration: resolve table names, match files and check which datasets can run."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from geosluice.functions.geometry import DEFAULT_DECIMALS
from geosluice.functions.paths import (
    file_format,
    file_name,
    formats_for_globs,
    matches_any,
    strip_suffix,
)
from geosluice.functions.sql import identifier, literal
from geosluice.operators.records import ORIGIN, DatasetSpec, collect_globs, to_records
from geosluice.operators.relational import summarize
from geosluice.plans.catalog import Catalog
from geosluice.session import run_concurrently
from geosluice.sources.decoding import read_features
from geosluice.sources.stores import FileStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Registration:
    """A dataset spec with its resolved name and validation status.

    ``status`` is ``ok`` or the reason it cannot run: ``no_paths``, ``no_files`` or ``duplicate_name``.
    """

    spec: DatasetSpec
    status: str
    file_count: int
    formats: frozenset[str]


def specs_from_table(specs_df: DataFrame) -> dict[int, DatasetSpec]:
    """Convert a config table with one row per dataset to specs, keyed and ordered by ``spec_id``."""
    return {
        row.spec_id: DatasetSpec(
            paths=[glob for glob in row.paths if glob is not None],
            name=row.dataset,
            primary_keys=row.primary_keys,
            expose_fields=row.expose_fields,
            skip_fields=row.skip_fields,
            geometry_format=(
                "wkt" if row.geometry_format in (None, "wkt") else "geojson"
            ),
        )
        for row in sorted(specs_df.collect(), key=lambda row: row.spec_id)
    }


def match_files(listing: DataFrame, specs: Mapping[int, DatasetSpec]) -> DataFrame:
    """Return one row per file and matching spec, with ``spec_id`` and the matching ``globs``."""

    def matching_globs_expr(spec: DatasetSpec) -> str:
        match_exprs = (
            f"if({matches_any('file_path', [g])}, {literal(g)}, NULL)"
            for g in spec.paths
        )
        return f"array_compact(array({', '.join(['string(NULL)', *match_exprs])}))"

    candidates = ", ".join(
        f"struct({spec_id}L, {matching_globs_expr(spec)})"
        for spec_id, spec in specs.items()
    )
    candidate_array = f"cast(array({candidates}) AS array<struct<spec_id: bigint, globs: array<string>>>)"
    return listing.selectExpr(
        "*", f"inline(filter({candidate_array}, spec -> size(spec.globs) > 0))"
    )


def check_specs(specs: Sequence[DatasetSpec], listing: DataFrame) -> list[Registration]:
    """Resolve each spec's name and check whether it can run, using only the file listing."""
    summary = summarize(
        match_files(listing, dict(enumerate(specs))),
        ["spec_id"],
        "count(*)",
        strip_suffix(file_name("min(file_path)")),
        f"collect_set({file_format('file_path')})",
    )
    stats_by_spec = {spec_id: stats for spec_id, *stats in summary.collect()}
    registrations, used_names = [], set()
    for spec_id, spec in enumerate(specs):
        file_count, first_stem, formats = stats_by_spec.get(spec_id, (0, None, ()))
        name = spec.name or first_stem
        if not file_count:
            status = "no_files" if spec.paths else "no_paths"
        else:
            status = "duplicate_name" if name in used_names else "ok"
            used_names.add(name)
        if status != "ok":
            log.warning(
                "Dataset %r with paths %s has the status %s",
                name,
                list(spec.paths),
                status,
            )
        named_spec = replace(spec, name=name)
        registrations.append(
            Registration(named_spec, status, file_count, frozenset(formats))
        )
    return registrations


def get_runnable_specs(
    specs: Sequence[DatasetSpec], listing: DataFrame
) -> list[DatasetSpec]:
    """Return the specs to sync, with their names resolved.

    Named specs without files are included because their files may have been deleted. The listing
    is therefore only needed when a name is missing or duplicated.
    """
    if len({spec.name for spec in specs if spec.name and spec.paths}) == len(specs):
        return list(specs)
    registrations = check_specs(specs, listing)
    specs_without_files = {
        r.spec.name: r.spec
        for r in registrations
        if r.status == "no_files" and r.spec.name
    }
    return list(
        (
            specs_without_files
            | {r.spec.name: r.spec for r in registrations if r.status == "ok"}
        ).values()
    )


def read_dataset(
    store: FileStore, spec: DatasetSpec, decimals: int = DEFAULT_DECIMALS
) -> DataFrame:
    """Return a dataset's records as a lazy DataFrame. Corrupt files produce no rows."""
    features = read_features(
        store, store.listing(spec.paths), spec.paths, formats_for_globs(spec.paths)
    )
    return to_records(features, spec, decimals).drop(ORIGIN)


def register_views(
    store: FileStore,
    specs: Sequence[DatasetSpec],
    catalog: Catalog | None = None,
    decimals: int = DEFAULT_DECIMALS,
) -> list[Registration]:
    """Register each runnable dataset as a temporary view, using the catalog's types if provided.

    No file is decoded until a view is queried. Names that differ only in case raise an error unless
    ``spark.sql.caseSensitive`` is enabled for the session.
    """
    listing = store.listing(collect_globs(specs))
    registrations = check_specs(specs, listing)
    if store.spark.conf.get("spark.sql.caseSensitive").lower() != "true":
        name_counts = Counter(
            r.spec.name.lower() for r in registrations if r.status == "ok"
        )
        if duplicates := sorted(
            name for name, count in name_counts.items() if count > 1
        ):
            raise ValueError(
                f"datasets named like {duplicates} differ only in case, which this session ignores"
            )

    def register_view(registration: Registration) -> None:
        spec = catalog.typed(registration.spec) if catalog else registration.spec
        records = to_records(
            read_features(store, listing, spec.paths, registration.formats),
            spec,
            decimals,
        )
        records.drop(ORIGIN).createOrReplaceTempView(identifier(spec.name))

    run_concurrently(
        store.spark,
        (partial(register_view, r) for r in registrations if r.status == "ok"),
    )
    return registrations
