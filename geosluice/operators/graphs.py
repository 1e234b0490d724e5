"""Reachability and connected components in a logarithmic number of iterations.

``scope`` lists the integer columns that namespace vertex ids, such as the extract id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geosluice.operators.relational import skew_aware_join, summarize
from geosluice.storage import StagingArea

EDGES_PER_TASK = 500_000


def shortest_paths(
    edges: DataFrame, scope: Sequence[str], staging: StagingArea
) -> DataFrame:
    """Return ``(source, target, depth)`` for every pair connected by a directed path of one or more edges.

    Uses path doubling: once all distances up to ``max_depth`` are known, joining the pairs at exactly
    that distance to the known paths gives all distances up to ``2 * max_depth``.
    """
    path_key = ["source", "target", *scope]
    known_paths = new_paths = staging.stage(
        edges.select(*path_key).distinct().selectExpr("*", "1 AS depth")
    )
    max_depth = 1
    while not (frontier := new_paths.filter(f"depth = {max_depth}")).isEmpty():
        extended_paths = skew_aware_join(
            frontier.selectExpr(*scope, "source", "target AS via"),
            known_paths.selectExpr(*scope, "source AS via", "target", "depth"),
            [*scope, "via"],
            "inner",
        )
        min_depths = summarize(
            extended_paths, path_key, f"{max_depth} + min(depth) AS depth"
        )
        new_paths = staging.stage(min_depths.join(known_paths, path_key, "left_anti"))
        known_paths = known_paths.unionByName(new_paths)
        max_depth *= 2
    return known_paths


def group_by_shared_keys(
    item_keys: DataFrame,
    scope: Sequence[str],
    staging: StagingArea,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return ``(item, group_id)`` for items that share a ``joint`` key with another, grouped transitively.

    ``item_keys`` contains ``(item, joint)``, and a group's id is its smallest item. Each item is linked
    only to the smallest item for a key, so a hot key produces a star graph instead of all pairs.
    """
    join_keys = ["joint", *scope]
    hubs = summarize(
        item_keys, join_keys, "min(item) AS a", "max(item) AS last"
    ).filter("a < last")
    edges = (
        skew_aware_join(item_keys, hubs, join_keys, "inner")
        .filter("a < item")
        .selectExpr(*scope, "a", "item AS b")
    )
    return connected_components(edges, scope, staging, edges_per_task).selectExpr(
        *scope, "vertex AS item", "component AS group_id"
    )


def connected_components(
    edges: DataFrame,
    scope: Sequence[str],
    staging: StagingArea,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return ``(vertex, component)`` for undirected edges ``(a, b)``; a component's id is its smallest vertex.

    Each iteration hash-partitions the edges into tasks of bounded size, which reduce them to star graphs.
    Every vertex is then contracted into the centre with the lowest hash, removing a constant
    fraction of the vertices regardless of topology. This repeats until no edges remain.
    """
    edges = staging.stage(
        edges.selectExpr(*(f"bigint({name})" for name in [*scope, "a", "b"]))
    )
    contractions = []
    while num_edges := edges.count():
        stars = staging.stage(
            _local_star_edges(
                edges, scope, math.ceil(num_edges / edges_per_task), len(contractions)
            )
        )
        contractions.append(
            staging.stage(_pick_representatives(stars, scope, len(contractions)))
        )
        edges = stars
        for endpoint in ("a", "b"):
            vertex_mapping = contractions[-1].selectExpr(
                *scope, f"vertex AS {endpoint}", "representative"
            )
            edges = skew_aware_join(
                edges, vertex_mapping, [*scope, endpoint], "inner"
            ).selectExpr(
                f"* EXCEPT ({endpoint}, representative)",
                f"representative AS {endpoint}",
            )
        edges = edges.filter("a != b").selectExpr(
            *scope, "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = staging.stage(edges.distinct())
    return (
        _propagate_labels(contractions, scope, staging)
        if contractions
        else edges.toDF(*scope, "vertex", "component")
    )


def _local_star_edges(
    edges: DataFrame, scope: Sequence[str], num_buckets: int, seed: int
) -> DataFrame:
    """Link each vertex ``a`` to the lowest-hash vertex of its local component within each bucket."""
    bucketed_edges = edges.selectExpr(
        "*",
        f"xxhash64({seed}, a) AS a_hash",
        f"xxhash64({seed}, b) AS b_hash",
        f"pmod(xxhash64({', '.join([*scope, 'a', 'b'])}), {num_buckets}) AS bucket",
    )
    return bucketed_edges.groupBy("bucket").applyInArrow(_label_in_memory, edges.schema)


def _pick_representatives(
    stars: DataFrame, scope: Sequence[str], seed: int
) -> DataFrame:
    return summarize(
        stars,
        ["a AS vertex", *scope],
        f"min_by(b, xxhash64({seed}, b)) AS representative",
    )


def _propagate_labels(
    contractions: Sequence[DataFrame], scope: Sequence[str], staging: StagingArea
) -> DataFrame:
    """Propagate labels back through the contractions, then relabel each component with its smallest vertex."""
    labels = contractions[-1].selectExpr(
        *scope, "vertex", "representative AS component"
    )
    for contraction in reversed(contractions[:-1]):
        parent_labels = labels.withColumnRenamed("vertex", "representative")
        labels = skew_aware_join(
            contraction, parent_labels, [*scope, "representative"]
        ).selectExpr(
            *scope, "vertex", "coalesce(component, representative) AS component"
        )
    labels = staging.stage(labels)
    component_ids = summarize(labels, ["component", *scope], "min(vertex) AS smallest")
    joined = skew_aware_join(labels, component_ids, [*scope, "component"], "inner")
    return joined.selectExpr(*scope, "vertex", "smallest AS component")


def _label_in_memory(edges: pa.Table) -> pa.Table:
    scope = edges.column_names[: edges.column_names.index("a")]
    endpoints = np.array(
        [np.tile(edges[name].to_numpy(), 2) for name in scope]
        + [
            np.concatenate([edges[f"a{suffix}"], edges[f"b{suffix}"]])
            for suffix in ("_hash", "")
        ]
    )
    order = np.lexsort(endpoints[::-1])
    is_new_vertex = np.concatenate([[True], np.diff(endpoints[:, order]).any(axis=0)])
    vertices = endpoints[:, order[is_new_vertex]]
    vertex_indices = np.empty(len(order), np.int64)
    vertex_indices[order] = np.cumsum(is_new_vertex) - 1

    parent = np.arange(vertices.shape[1])
    a, b = vertex_indices.reshape(2, -1)
    while (needs_union := a != b).any():
        a, b = a[needs_union], b[needs_union]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        a, b = parent[a], parent[b]
    return pa.table(
        [*vertices[:-2], vertices[-1], vertices[-1][parent]], names=[*scope, "a", "b"]
    )
