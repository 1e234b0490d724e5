"""OpenStreetMap extracts stored as node, way and relation tables.

Ids are scoped to an ``extract_id`` and an element type. Rows with the same id in one
extract are duplicates of the same element.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from geosluice.functions.geometry import in_degrees, make_shape, to_geojson
from geosluice.functions.properties import get_property, tag_map, drop_properties
from geosluice.functions.sql import identifier, literal
from geosluice.operators.relational import (
    create_literal_frame,
    skew_aware_join,
    summarize,
    top_row_per_key,
    union_all,
)
from geosluice.operators.ways import way_shape, with_points
from geosluice.sources.osm_xml import ELEMENT_TYPES

HAS_VALID_COORDINATES = f"coalesce({in_degrees('lon', 'lat')}, FALSE)"
# Last-edit metadata of a decoded element. Unknown values are zero or empty in the files, as in anonymous edits.
LAST_EDIT_COLUMNS = (
    "nullif(osm_version, 0) AS osm_version",
    "nullif(changeset, 0) AS changeset",
    "timestamp_micros(nullif(edited_micros, 0)) AS edited_at",
    "nullif(uid, 0) AS uid",
    "nullif(user_name, '') AS user_name",
)


def deduplicate_elements(df: DataFrame, element_type: str) -> DataFrame:
    """Deduplicate a table of one element type by element id and extract."""
    return df.dropDuplicates([f"{element_type}_id", "extract_id"])


@dataclass(frozen=True)
class Extracts:
    """Accessor for the element tables; ``table`` returns the stored rows of one type, including duplicates."""

    table: Callable[[str], DataFrame]

    def elements(self, element_type: str, condition: str = "TRUE") -> DataFrame:
        """Return the deduplicated elements of one type that match ``condition``."""
        return deduplicate_elements(
            self.table(element_type).filter(condition), element_type
        )

    def located_nodes(self) -> DataFrame:
        """Return ``(extract_id, node_id, lon, lat)`` for nodes with valid coordinates."""
        return self.elements("node", HAS_VALID_COORDINATES).select(
            "extract_id", "node_id", "lon", "lat"
        )

    def with_points(self, ways: DataFrame) -> DataFrame:
        """Add ``points`` to deduplicated ways, using their nodes with valid coordinates."""
        return with_points(ways, self.located_nodes(), "extract_id", "way_id")

    def stacked(self, *columns: str) -> DataFrame:
        """Union all three tables, selecting ``(type, id, extract_id)`` and the given expressions."""
        return union_all(
            self.table(element_type).selectExpr(
                f"'{element_type}' AS type",
                f"{element_type}_id AS id",
                "extract_id",
                *columns,
            )
            for element_type in ELEMENT_TYPES
        )


def tables_from_files(elements: DataFrame) -> dict[str, DataFrame]:
    """Split decoded elements into one table per type, using each file's id as its ``extract_id``.

    If an id repeats within a file, keep the last occurrence, so rows sharing an id never conflict.
    """
    members_expr = """transform(members, member -> struct(
        map('n', 'node', 'w', 'way', 'r', 'relation')[member.type] AS member_type,
        member.ref AS member_id, member.role AS member_role)) AS members"""
    tables = {}
    for element_type, type_columns in {
        "node": ["lon", "lat"],
        "way": ["node_refs"],
        "relation": [members_expr],
    }.items():
        df = elements.filter(f"type = '{element_type}'").selectExpr(
            f"id AS {element_type}_id",
            "file.file_id AS extract_id",
            *type_columns,
            "tags",
            *LAST_EDIT_COLUMNS,
            "position",
        )
        tables[element_type] = top_row_per_key(
            df, [f"{element_type}_id", "extract_id"], ["position"]
        ).drop("position")
    return tables


def element_records(extracts: Extracts, promoted_tags: Sequence[str]) -> DataFrame:
    """Combine all elements into one table with GeoJSON geometry and ``promoted_tags`` as columns."""
    members_expr = """transform(coalesce(members, array()), member -> struct(member.member_id AS ref,
        member.member_role AS role, left(member.member_type, 1) AS type))"""
    expr_by_type = {
        "node": f"if({HAS_VALID_COORDINATES}, {make_shape('Point', 'array(lon, lat)')}, NULL) AS shape",
        "way": f"{way_shape('points')} AS shape",
        "relation": f"{members_expr} AS members",
    }
    elements = {
        element_type: extracts.elements(element_type) for element_type in expr_by_type
    }
    elements["way"] = extracts.with_points(elements["way"])
    all_elements = union_all(
        df.selectExpr(
            "extract_id",
            f"'{element_type}' AS type",
            f"string({element_type}_id) AS id",
            f"{tag_map('tags')} AS tags",
            expr_by_type[element_type],
        )
        for element_type, df in elements.items()
    )
    return all_elements.selectExpr(
        "extract_id",
        "type",
        "id",
        *(
            f"{get_property('tags', name)} AS {identifier(name)}"
            for name in promoted_tags
        ),
        "members",
        f"{to_geojson('shape')} AS geometry",
        f"{drop_properties('tags', promoted_tags)} AS features",
    )


def latest_elements(extracts: Extracts, element_type: str) -> DataFrame:
    """Return one row per id across extracts, by highest version, then latest edit, then lowest extract id."""
    elements = extracts.elements(element_type)
    id_column = f"{element_type}_id"
    value_columns = ", ".join(name for name in elements.columns if name != id_column)
    return summarize(
        elements,
        [id_column],
        f"max_by(struct({value_columns}), struct(osm_version, edited_at, ~extract_id)) AS newest",
        "count(*) AS copy_count",
        "coalesce(min(osm_version) < max(osm_version), FALSE) AS versions_differ",
    ).selectExpr(id_column, "newest.*", "copy_count", "versions_differ")


def explode_members(relations: DataFrame, *columns: str) -> DataFrame:
    """Explode each relation's ``members`` into one row per member, with its ``position``."""
    exploded = relations.selectExpr(
        "extract_id", "relation_id", "members", *columns
    ).selectExpr("* EXCEPT (members)", "posexplode(members) AS (position, member)")
    return exploded.selectExpr("* EXCEPT (member)", "member.*")


def resolve_members(members: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``resolved``: whether the referenced element exists in the member's own extract."""
    element_keys = (
        extracts.stacked().distinct().toDF("member_type", "member_id", "extract_id")
    )
    joined = skew_aware_join(
        members, element_keys.selectExpr("*", "TRUE AS held"), element_keys.columns
    )
    return joined.selectExpr(*members.columns, "held IS NOT NULL AS resolved")


def audit_references(extracts: Extracts) -> DataFrame:
    """Count elements, missing geometries and dangling references per extract."""
    nodes = (
        extracts.table("node")
        .selectExpr("node_id", "extract_id", f"{HAS_VALID_COORDINATES} AS located")
        .distinct()
    )
    ways = extracts.elements("way")
    relations = extracts.elements("relation")
    node_refs = ways.selectExpr(
        "extract_id", "way_id", "posexplode_outer(node_refs) AS (place, node_id)"
    )
    way_metrics = summarize(
        skew_aware_join(node_refs, nodes, ["extract_id", "node_id"]),
        ["way_id", "extract_id"],
        "1 AS way_count",
        "count_if(place IS NOT NULL AND located IS NULL) AS missing_node_refs",
        "int(count_if(located) < 2) AS ways_without_geometry",
    )
    members = resolve_members(explode_members(relations), extracts)
    metrics = union_all(
        [
            nodes.selectExpr(
                "extract_id", "1 AS node_count", "int(NOT located) AS unlocated_nodes"
            ),
            way_metrics,
            relations.selectExpr("extract_id", "1 AS relation_count"),
            members.selectExpr("extract_id", "int(NOT resolved) AS missing_members"),
        ]
    )
    metric_columns = (
        "node_count",
        "way_count",
        "relation_count",
        "unlocated_nodes",
        "missing_node_refs",
        "ways_without_geometry",
        "missing_members",
    )
    return summarize(
        metrics,
        ["extract_id"],
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metric_columns),
    )


def tag_profile(extracts: Extracts) -> DataFrame:
    """Compute the frequency, cardinality and most common value per element type and tag key."""
    tagged = (
        extracts.stacked("tags")
        .filter("size(tags) > 0")
        .dropDuplicates(["id", "extract_id", "type"])
    )
    tags = tagged.selectExpr("type", f"explode({tag_map('tags')})")
    value_counts = summarize(
        tags, ["type", "key AS tag_key", "value"], "count(*) AS uses"
    )
    key_stats = summarize(
        value_counts,
        ["type", "tag_key"],
        "sum(uses) AS element_count",
        "count(*) AS distinct_values",
        "min_by(value, struct(-uses, value)) AS top_value",
        "max(uses) AS top_count",
    )
    # Safe to broadcast: one row per element type, so at most three rows.
    totals = summarize(extracts.stacked().distinct(), ["type"], "count(*) AS total")
    return key_stats.join(totals.hint("broadcast"), "type").selectExpr(
        "type",
        "tag_key",
        "element_count",
        "element_count / total AS share",
        "distinct_values",
        "top_value",
        "top_count",
    )


def frequent_tags(extracts: Extracts, min_support: float) -> DataFrame:
    """Return the key-value pairs whose fraction of all tags is at least ``min_support``.

    A Misra-Gries sketch with ``2 / min_support`` counters finds candidates, and a second pass counts
    only those. The long tail of rare pairs, such as names, is never shuffled.
    """
    tags = extracts.stacked("tags").selectExpr(
        f"explode({tag_map('tags')}) AS (tag_key, tag_value)"
    )
    hashed = tags.selectExpr("*", "xxhash64(tag_key, tag_value) AS pair")
    candidates = hashed.stat.freqItems(
        ["pair"], 1 / math.ceil(2 / min_support)
    ).first()[0]
    if not candidates:
        schema = (
            "tag_key string, tag_value string, approx_count bigint, total_tags bigint"
        )
        return create_literal_frame(tags.sparkSession, schema)
    is_candidate = f"pair IN ({', '.join(map(literal, candidates))})"
    counts = summarize(
        hashed,
        [f"if({is_candidate}, {name}, NULL) AS {name}" for name in tags.columns],
        "count(*) AS approx_count",
    )
    # Non-candidates collapse into one null group, so the sketch size bounds the collected list.
    report = counts.selectExpr(
        "collect_list(struct(*)) AS pairs", "sum(approx_count) AS total_tags"
    )
    return report.selectExpr("inline(pairs)", "total_tags").filter(
        f"tag_key IS NOT NULL AND approx_count >= {min_support} * total_tags"
    )
