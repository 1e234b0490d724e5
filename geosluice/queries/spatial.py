"""Spatial joins between loaded datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.geometry import to_wkt
from geosluice.functions.json_values import canonical_json
from geosluice.operators.containment import filter_points_and_areas, points_in_areas
from geosluice.queries import DECIMALS
from geosluice.queries.datasets import resolve_store
from geosluice.sinks.target import Target
from geosluice.sources.decoding import decode_store
from geosluice.storage import StagingArea

POINTS_IN_AREAS = "points_in_areas"


def join_points_to_areas(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Run a point-in-polygon join across all files, returning one row per point and containing area."""
    store = resolve_store(spark, data_dir, folder)
    target = Target(spark, output)
    with StagingArea(spark) as staging:
        features = filter_points_and_areas(
            decode_store(store, store.listing(scratch=staging), staging).features()
        )
        records = features.selectExpr(
            "file.source", "layer", f"{canonical_json('features')} AS features", "shape"
        )
        joined = points_in_areas(records, staging).selectExpr(
            "point.source",
            f"{to_wkt('point.shape', DECIMALS)} AS geometry",
            "point.features",
            *(
                f"area.{name} AS area_{name}"
                for name in ("source", "layer", "features")
            ),
        )
        return target.publish(**{POINTS_IN_AREAS: joined}).read(POINTS_IN_AREAS)
