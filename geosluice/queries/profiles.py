"""Schema discovery and statistics over the feature feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosluice.operators import profiling
from geosluice.operators.feed import with_features, with_shape
from geosluice.operators.relational import summarize
from geosluice.queries.features import read_feed, read_properties
from geosluice.storage import StagingArea


def infer_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a column type for each property of each dataset, using all rows."""
    return profiling.infer_property_types(read_properties(spark, data_dir))


def infer_nested_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of object and array properties, to promote or flatten them into typed columns."""
    return profiling.nested_schema(read_feed(spark, data_dir))


def property_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spelling variants of each property name and how many values merging them would lose."""
    return profiling.profile_name_variants(read_feed(spark, data_dir))


def first_record_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dataset against the schema inferred from its first record."""
    feed = read_feed(spark, data_dir)
    first_properties = (
        "min_by(properties_json, struct(source_path, modified_at, seq, record_id))"
    )
    first_records = summarize(
        feed, ["dataset"], f"{first_properties} AS properties_json"
    )
    return profiling.check_against_example(
        with_features(feed), with_features(first_records)
    )


def sampled_schema_discovery(
    spark: SparkSession, data_dir: str, sample_size: int = 5_000
) -> DataFrame:
    """Find each dataset's common properties from a deterministic sample; only the sample is parsed."""
    feed = read_feed(spark, data_dir).select("record_id", "dataset", "properties_json")
    with StagingArea(spark) as staging:
        sample = staging.keep(
            profiling.sample_per_dataset(feed, sample_size, "record_id", staging)
        )
    return profiling.compute_property_frequencies(with_features(sample))


def approx_property_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each property's distinct count, to find candidate keys and columns."""
    return profiling.estimate_cardinality(read_properties(spark, data_dir))


def approx_vertex_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vertex count quantiles per dataset and geometry type, to size batches and find outliers."""
    shapes = with_shape(read_feed(spark, data_dir))
    return profiling.estimate_vertex_quantiles(
        shapes, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
