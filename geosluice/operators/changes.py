"""Change data capture for a feature feed. Versions are ordered by file modification time, not arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geosluice.functions.geometry import DEFAULT_DECIMALS, geojson_to_wkt
from geosluice.functions.json_values import json_kind
from geosluice.functions.properties import canonical_properties
from geosluice.operators.feed import VERSION_KEY, with_features, drop_replays
from geosluice.operators.profiling import DISTINCT_KINDS_SQL
from geosluice.operators.relational import (
    Ordering,
    skew_aware_join,
    summarize,
    top_row_per_key,
    with_adjacent_value,
)


def _diff_versions(feed: DataFrame, states: DataFrame, key: str) -> DataFrame:
    """Return the ``before`` and ``after`` values for each version and ``key`` whose ``state`` changed.

    Each state is emitted for both its own version and the file's next version, so a single
    aggregation pairs them and the expensive states are computed only once.
    """
    versions = feed.select(*VERSION_KEY).distinct()
    time_order = Ordering.by_time("modified_at")
    versions_with_next = with_adjacent_value(
        versions, ["source_path"], time_order, "modified_at", "next_at", later=True
    )
    before_after_states = skew_aware_join(
        states, versions_with_next, VERSION_KEY, "inner"
    ).selectExpr(
        "source_path",
        key,
        "state",
        """inline(array(struct(modified_at, TRUE AS is_after),
            struct(next_at AS modified_at, FALSE AS is_after)))""",
    )
    return summarize(
        before_after_states.filter("modified_at IS NOT NULL"),
        [key, *VERSION_KEY],
        "max(state) FILTER (WHERE NOT is_after) AS before",
        "max(state) FILTER (WHERE is_after) AS after",
    ).filter("before IS DISTINCT FROM after")


def change_events(feed: DataFrame, decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """Return the feature insert, update and delete events for each version.

    Values are compared in canonical form, ignoring whitespace, key order and the case of names.
    """
    digests = feed.selectExpr(
        "record_id",
        *VERSION_KEY,
        "seq",
        "feature_id",
        f"""struct(unhex(sha2({canonical_properties("properties_json")}, 256)) AS properties,
            unhex(sha2({geojson_to_wkt("geometry_json", decimals)}, 256)) AS geometry) AS state""",
    )
    keyed_records = drop_replays(digests).filter("feature_id IS NOT NULL")
    states = summarize(
        keyed_records, ["feature_id", *VERSION_KEY], "max_by(state, seq) AS state"
    )
    change_flag_template = "if(change = 'update', before.{0} IS DISTINCT FROM after.{0}, NULL) AS {0}_changed"
    return _diff_versions(feed, states, "feature_id").selectExpr(
        *VERSION_KEY,
        "feature_id",
        "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END"
        " AS change",
        change_flag_template.format("properties"),
        change_flag_template.format("geometry"),
    )


def schema_changes(feed: DataFrame) -> DataFrame:
    """Detect schema drift between file versions: added or removed properties and changed JSON types."""
    records = with_features(
        drop_replays(feed.select("record_id", *VERSION_KEY, "seq", "properties_json"))
    )
    property_kinds = records.selectExpr(
        *VERSION_KEY, "explode(features) AS (property, value)"
    ).selectExpr(*VERSION_KEY, "property", f"{json_kind('value')} AS kind")
    schemas = summarize(
        property_kinds.distinct(),
        ["property", *VERSION_KEY],
        f"{DISTINCT_KINDS_SQL} AS state",
    )
    first_versions = summarize(feed, ["source_path"], "min(modified_at) AS modified_at")
    changes = skew_aware_join(
        _diff_versions(feed, schemas, "property"),
        first_versions,
        VERSION_KEY,
        "left_anti",
    )
    return changes.selectExpr(
        *VERSION_KEY,
        "property",
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'retyped' END"
        " AS change",
        "before AS old_kinds",
        "after AS new_kinds",
    )


def validity_history(feed: DataFrame, decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """Build an SCD Type 2 history of each feature across all files, with a validity interval per state.

    Only digests are grouped and sorted. Payloads are then joined back to the rows that start an interval.
    """
    feature_key = ["feature_id", "dataset"]
    state_expr = f"""struct({canonical_properties("properties_json")} AS features,
        {geojson_to_wkt("geometry_json", decimals)} AS geometry)"""
    digests = feed.selectExpr(
        "record_id",
        *VERSION_KEY,
        "seq",
        *feature_key,
        f"unhex(sha2(to_json({state_expr}), 256)) AS digest",
    )
    keyed_records = drop_replays(digests).filter("feature_id IS NOT NULL")
    states = top_row_per_key(
        keyed_records, [*feature_key, "modified_at"], ["source_path", "seq"]
    ).selectExpr(*feature_key, "modified_at AS valid_from", "record_id", "digest")
    time_order = Ordering.by_time("valid_from")
    states_with_previous = with_adjacent_value(
        states, feature_key, time_order, "digest", "earlier"
    )
    interval_starts = states_with_previous.filter("earlier IS DISTINCT FROM digest")
    intervals = with_adjacent_value(
        interval_starts, feature_key, time_order, "valid_from", "valid_to", later=True
    )
    payloads = intervals.join(
        feed.select("record_id", "properties_json", "geometry_json"), "record_id"
    )
    return payloads.selectExpr("*", f"{state_expr} AS state").select(
        "dataset", "feature_id", "valid_from", "valid_to", "state.*"
    )
