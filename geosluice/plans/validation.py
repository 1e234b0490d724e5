"""Validate every file in a store before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geosluice.functions.paths import SIDECAR_SUFFIXES, bundle_key, is_data_file, suffix
from geosluice.functions.sql import is_one_of
from geosluice.operators.relational import summarize
from geosluice.sinks.target import Target
from geosluice.sources.decoding import decode_store
from geosluice.sources.stores import FileStore
from geosluice.storage import StagingArea

REPORT = "file_report"
QUARANTINE = "quarantine"


def validate_store(store: FileStore, target: Target) -> Target:
    """Publish a report of each file's status and record counts, and a list of corrupt files.

    The status is ``ok`` or ``damaged`` for a data file, ``sidecar`` for a Shapefile sidecar with a
    matching ``.shp``, ``orphan`` for one without, and ``unsupported`` for any other file.
    """
    with StagingArea(store.spark) as staging:
        listing = store.listing(scratch=staging)
        decoded = decode_store(store, listing, staging)
        corrupt_files = decoded.damaged().selectExpr(
            "file.source AS file_path", "reason"
        )
        report = _build_report(listing, decoded.features(), corrupt_files)
        return target.publish(**{REPORT: report, QUARANTINE: corrupt_files})


def _build_report(
    listing: DataFrame, features: DataFrame, corrupt_files: DataFrame
) -> DataFrame:
    files = listing.selectExpr(
        "file_path", f"{suffix('file_path')} AS suffix"
    ).selectExpr(
        "*",
        f"bool_or(suffix = 'shp') OVER (PARTITION BY {bundle_key('file_path')}) AS has_shp",
    )
    counts = summarize(
        features,
        ["file.source AS file_path"],
        "count(*) AS records",
        "count_if(shape IS NULL) AS shapeless",
    )
    status = f"""CASE WHEN reason IS NOT NULL THEN 'damaged'
        WHEN {is_data_file("file_path")} THEN 'ok'
        WHEN {is_one_of("suffix", SIDECAR_SUFFIXES)} THEN if(has_shp, 'sidecar', 'orphan')
        ELSE 'unsupported' END"""
    joined = files.join(counts, "file_path", "left").join(
        corrupt_files, "file_path", "left"
    )
    return joined.selectExpr("*", f"{status} AS status").selectExpr(
        "file_path",
        "suffix",
        "status",
        "if(status = 'ok', coalesce(records, 0), NULL) AS record_count",
        "if(status = 'ok', coalesce(shapeless, 0), NULL) AS null_geometries",
    )
