"""Schema discovery: determine each dataset's columns, types and keys using all of its records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from geosluice.functions.sql import identifier, literal
from geosluice.operators.profiling import infer_property_types
from geosluice.operators.records import (
    REPLICATION_KEY,
    DatasetSpec,
    collect_globs,
    to_records,
)
from geosluice.operators.relational import union_all
from geosluice.plans.catalog import Catalog, CatalogColumn
from geosluice.plans.registry import check_specs
from geosluice.plans.selection import match_dataset_files, select_files
from geosluice.session import run_concurrently
from geosluice.sources.decoding import DecodedFiles
from geosluice.sources.stores import FileStore
from geosluice.storage import StagingArea

_OSM_TYPES = {"id": "string", "type": "string", "members": "array"}


def discover(store: FileStore, specs: Sequence[DatasetSpec]) -> Catalog:
    """Return a catalog of runnable datasets with all columns selected, without loading any tables."""
    with StagingArea(store.spark) as staging:
        listing = store.listing(collect_globs(specs), staging)
        specs = [
            registration.spec
            for registration in check_specs(specs, listing)
            if registration.status == "ok"
        ]
        promoted = {name for spec in specs for name in spec.promoted}
        return build_catalog(
            select_files(
                store, match_dataset_files(listing, specs), staging, promoted
            ).decoded,
            specs,
        )


def build_catalog(decoded: DecodedFiles, specs: Sequence[DatasetSpec]) -> Catalog:
    """Build a catalog for named datasets from their decoded files."""
    value_dfs = run_concurrently(
        decoded.spark,
        (partial(_promoted_values, decoded, s) for s in specs if s.promoted),
    )
    # Safe to collect: the result has only one row per configured field.
    profile = infer_property_types(union_all(value_dfs)).collect() if value_dfs else []
    osm_datasets = {spec.name for spec in specs if _has_elements(decoded, spec)}

    inferred_types = {(row.dataset, row.property): row.inferred_type for row in profile}
    columns = []
    for spec in specs:
        types = {
            name: inferred_types.get((spec.name, name), "string")
            for name in spec.promoted
        }
        types |= _OSM_TYPES if spec.name in osm_datasets else {}
        types |= {
            "geometry": "string" if spec.geometry_format == "wkt" else "object",
            "features": "object",
            "metadata": "object",
            REPLICATION_KEY: "timestamp",
            "_sdc_filename": "string",
        }
        columns += [
            CatalogColumn(spec.name, name, column_type, name in spec.primary_keys)
            for name, column_type in types.items()
        ]
    return Catalog(columns)


def _has_elements(decoded: DecodedFiles, spec: DatasetSpec) -> bool:
    return (
        decoded.has_street_map(spec.name) and not decoded.elements(spec.name).isEmpty()
    )


def _promoted_values(decoded: DecodedFiles, spec: DatasetSpec) -> DataFrame:
    records = to_records(decoded.features(spec.name), replace(spec, field_types={}))
    entries = ", ".join(
        f"{literal(name)}, {identifier(name)}" for name in spec.promoted
    )
    return records.selectExpr(
        f"{literal(spec.name)} AS dataset", f"map({entries}) AS features"
    )
