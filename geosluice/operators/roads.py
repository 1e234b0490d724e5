"""Road network analysis for OSM extracts. Roads are ways with a ``highway`` tag."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geosluice.functions.geometry import line_length_m
from geosluice.functions.properties import tag_value
from geosluice.operators.extracts import Extracts
from geosluice.operators.graphs import group_by_shared_keys
from geosluice.operators.relational import skew_aware_join, summarize
from geosluice.storage import StagingArea

_ROAD_CLASS = tag_value("tags", "highway")
_IS_ROAD = f"{_ROAD_CLASS} IS NOT NULL"


def compute_road_lengths(extracts: Extracts) -> DataFrame:
    """Sum road length per extract and road class, bridging missing nodes with a straight line."""
    roads = extracts.with_points(extracts.elements("way", _IS_ROAD))
    return summarize(
        roads,
        ["extract_id", f"{_ROAD_CLASS} AS highway"],
        "count(*) AS way_count",
        "count_if(size(points) < 2 OR size(points) < size(node_refs)) AS incomplete_ways",
        f"sum({line_length_m('points')}) AS length_m",
    )


def find_road_components(extracts: Extracts, scratch: StagingArea) -> DataFrame:
    """Label each road with its connected component's id (the smallest way id) and size."""
    roads = extracts.elements("way", _IS_ROAD)
    way_nodes = roads.selectExpr(
        "extract_id", "way_id AS item", "explode(array_distinct(node_refs)) AS joint"
    )
    components = group_by_shared_keys(
        way_nodes, ["extract_id"], scratch
    ).withColumnRenamed("item", "way_id")
    labelled_roads = roads.join(
        components, ["way_id", "extract_id"], "left"
    ).selectExpr("extract_id", "way_id", "coalesce(group_id, way_id) AS component_id")
    component_sizes = summarize(
        components, ["group_id AS component_id", "extract_id"], "count(*) AS size"
    )
    return skew_aware_join(
        labelled_roads, component_sizes, ["extract_id", "component_id"]
    ).selectExpr(
        "extract_id", "way_id", "component_id", "coalesce(size, 1) AS component_ways"
    )
