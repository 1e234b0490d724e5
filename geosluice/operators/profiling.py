"""Profile dataset properties and geometries to help choose columns, types and keys.

Unless noted, every input row has a ``dataset`` and a ``features`` property map. All profiles
use map-side partial aggregation, so skew in datasets or properties adds no extra cost.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from geosluice.functions.geometry import geometry_type, flatten_positions
from geosluice.functions.json_values import (
    as_array,
    as_map,
    as_text,
    has_value,
    is_whole_number,
    json_kind,
)
from geosluice.functions.properties import parse_properties, raw_property_names
from geosluice.functions.sql import let
from geosluice.operators.relational import skew_aware_join, summarize
from geosluice.storage import StagingArea

# Aggregates a ``kind`` column into a comma-separated list of its distinct non-null JSON types.
DISTINCT_KINDS_SQL = "array_join(sort_array(collect_set(nullif(kind, 'null'))), ',')"


def _explode_properties(records: DataFrame) -> DataFrame:
    return records.selectExpr("dataset", "explode(features) AS (property, value)")


def infer_property_types(records: DataFrame) -> DataFrame:
    """Return each property's counts, JSON types and the column type that fits all of its values."""
    type_counts = summarize(
        _explode_properties(records),
        ["dataset", "property", f"{json_kind('value')} AS kind"],
        "count(*) AS uses",
        f"bool_and({is_whole_number('value')}) AS whole",
    )
    profile = summarize(
        type_counts,
        ["dataset", "property"],
        "sum(uses) AS present_count",
        "sum(if(kind = 'null', uses, 0)) AS null_count",
        f"{DISTINCT_KINDS_SQL} AS kinds",
        "bool_or(kind = 'number' AND whole) AS whole",
    )
    return profile.selectExpr(
        "* EXCEPT (whole)",
        """CASE WHEN kinds = '' THEN 'string' WHEN contains(kinds, ',') THEN 'mixed'
            WHEN whole THEN 'integer' ELSE kinds END AS inferred_type""",
    )


def _nested_path_kinds(properties: str, max_depth: str) -> str:
    """Build SQL listing ``(value_path, kind)`` for every value in the property map, breadth-first."""
    children_expr = f"""coalesce(
        transform(map_entries({as_map("node.value")}),
            member -> struct(node.key || '.' || member.key AS key, member.value)),
        transform({as_array("node.value")},
            element -> struct(node.key || '[]' AS key, element AS value)),
        array())"""
    path_type_expr = (
        f"struct(node.key AS value_path, {json_kind('node.value')} AS kind)"
    )
    return f"""aggregate(array_repeat(0, {max_depth}),
        struct(cast(array() AS array<struct<value_path: string, kind: string>>) AS seen,
            map_entries({properties}) AS level),
        (walk, _) -> if(size(walk.level) = 0, walk, struct(
            concat(walk.seen, transform(walk.level, node -> {path_type_expr})) AS seen,
            flatten(transform(walk.level, node -> {children_expr})) AS level)),
        walk -> walk.seen)"""


def nested_schema(feed: DataFrame) -> DataFrame:
    """Count the JSON types at each path in ``properties_json``, such as ``entrances[].side``."""
    path_types = _nested_path_kinds(
        parse_properties("properties_json"), r"regexp_count(properties_json, r'[{\[]')"
    )
    occurrences = let(
        "found",
        path_types,
        """concat(transform(found, item -> struct(item AS item, FALSE AS once_per_row)),
            transform(array_distinct(found), item -> struct(item AS item, TRUE AS once_per_row)))""",
    )
    return summarize(
        feed.selectExpr("dataset", f"inline({occurrences})"),
        ["dataset", "item.value_path", "item.kind"],
        "count_if(NOT once_per_row) AS value_count",
        "count_if(once_per_row) AS record_count",
    )


def profile_name_variants(feed: DataFrame) -> DataFrame:
    """Profile the case variants of each name in ``properties_json`` and count values lost by lowercasing."""
    flagged_names = """transform(names, (name, place) -> struct(name AS spelling, lowered[place] AS property,
        array_position(lowered, lowered[place]) = place + 1 AS is_first))"""
    spellings = let(
        "names",
        raw_property_names("properties_json"),
        let("lowered", "transform(names, name -> lower(name))", flagged_names),
    )
    spelling_counts = summarize(
        feed.selectExpr("dataset", f"inline({spellings})"),
        ["dataset", "property", "spelling"],
        "count(*) AS uses",
        "count_if(is_first) AS records",
    )
    return summarize(
        spelling_counts,
        ["dataset", "property"],
        "sum(records) AS record_count",
        "count(*) AS spelling_count",
        "min_by(spelling, struct(-uses, spelling)) AS usual_spelling",
        "sum(uses - records) AS lost_values",
    )


def check_against_example(records: DataFrame, examples: DataFrame) -> DataFrame:
    """Count the values that a schema inferred from one example record per dataset would miss or reject."""
    # This single-record schema inference does not distinguish booleans from numbers.
    type_expr = f"replace({json_kind('value')}, 'boolean', 'number')"
    declared_types = _explode_properties(examples).selectExpr(
        "dataset", "property", f"replace({type_expr}, 'null', 'any') AS declared_type"
    )
    observed_types = summarize(
        _explode_properties(records),
        ["dataset", "property", f"{type_expr} AS type"],
        "count(*) AS uses",
    )
    return summarize(
        observed_types.join(declared_types, ["dataset", "property"], "left"),
        [
            "dataset",
            "property",
            "coalesce(declared_type, 'undeclared') AS declared_type",
        ],
        "sum(if(type = 'null', 0, uses)) AS value_count",
        "sum(if(type = 'null' OR declared_type IN (type, 'any'), 0, uses)) AS misfit_count",
    )


def estimate_cardinality(records: DataFrame) -> DataFrame:
    """Estimate each property's distinct count with HyperLogLog, with a standard error under 1 percent."""
    values = _explode_properties(records).filter(has_value("value"))
    value_hash = f"xxhash64(schema_of_variant(value) = 'STRING', {as_text('value')})"
    return summarize(
        values,
        ["dataset", "property"],
        "count(*) AS value_count",
        f"hll_sketch_estimate(hll_sketch_agg({value_hash}, 14)) AS approx_distinct",
    )


def estimate_vertex_quantiles(
    shapes: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles of the vertex count of ``shape`` per dataset and geometry type."""
    vertex_counts = shapes.selectExpr(
        "dataset",
        f"{geometry_type('shape')} AS geometry_type",
        f"array_size({flatten_positions('shape')}) AS vertices",
    )
    probabilities = ", ".join(map(str, quantiles.values()))
    summary = summarize(
        vertex_counts,
        ["dataset", "geometry_type"],
        "count(vertices) AS geometry_count",
        "max(vertices) AS max_vertices",
        f"percentile_approx(vertices, array({probabilities}), 10000) AS estimates",
    )
    return summary.filter("geometry_count > 0").selectExpr(
        "* EXCEPT (estimates)",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)),
    )


def sample_per_dataset(
    df: DataFrame, sample_size: int, row_id: str, staging: StagingArea, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of ``sample_size`` rows per dataset, or all rows if it has fewer.

    The sample is the rows with the lowest ``row_id`` hashes. A threshold based on each dataset's count
    pre-filters it to slightly more than ``sample_size`` rows, to avoid ranking the full dataset. The
    oversampling margin keeps the probability of an undersized sample below one in 10**20.
    """
    oversample_size = sample_size + 10 * math.sqrt(sample_size) + 100
    # Staging gives Spark size statistics for the counts, so it can join them without shuffling the input.
    totals = staging.stage(summarize(df, ["dataset"], "count(*) AS _total"))
    hashed = skew_aware_join(df, totals, ["dataset"], "inner").selectExpr(
        "*", f"xxhash64({seed}, {row_id}) AS _draw"
    )
    ranked = hashed.filter(
        f"_draw / pow(2, 64) + 0.5 <= {oversample_size}D / _total"
    ).selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY dataset ORDER BY _draw, {row_id}) AS _rank",
    )
    return ranked.filter(f"_rank <= {sample_size}").selectExpr(
        "* EXCEPT (_total, _draw, _rank)",
        f"least(_total, {sample_size}) AS sample_size",
    )


def compute_property_frequencies(sample: DataFrame) -> DataFrame:
    """Compute the fraction of each dataset's ``sample_size`` sampled records that contain each property."""
    property_names = sample.selectExpr(
        "dataset", "explode(map_keys(features)) AS property", "sample_size"
    )
    return summarize(
        property_names, property_names.columns, "count(*) / sample_size AS approx_share"
    )
