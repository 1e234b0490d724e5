"""Build OSM way geometries by joining node references to node coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geosluice.functions.geometry import make_shape
from geosluice.operators.relational import skew_aware_join, summarize


def with_points(
    ways: DataFrame, nodes: DataFrame, scope_key: str, way_key: str
) -> DataFrame:
    """Add ``points``: the (lon, lat) of each ``node_refs`` entry found in ``nodes``, in order.

    ``nodes`` has one ``(node_id, lon, lat)`` row per node and ``scope_key``, the extract or file within
    which ids resolve. The join is keyed by node and the aggregation by way, so no task holds a
    whole extract, and group size is bounded by a single way's node list.
    """
    node_refs = ways.selectExpr(
        scope_key, way_key, "posexplode(node_refs) AS (place, node_id)"
    )
    points = summarize(
        skew_aware_join(node_refs, nodes, [scope_key, "node_id"], "inner"),
        [way_key, scope_key],
        """transform(sort_array(collect_list(struct(place, lon, lat))),
            node -> array(node.lon, node.lat)) AS points""",
    )
    return ways.join(points, [way_key, scope_key], "left").selectExpr(
        "* EXCEPT (points)", "coalesce(points, array()) AS points"
    )


def way_shape(points: str) -> str:
    """Build SQL for a LineString, even if the way is closed; null if it has fewer than two points."""
    return f"if(size({points}) > 1, {make_shape('LineString', points)}, NULL)"
