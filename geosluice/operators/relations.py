"""Resolve the members and geometry of OSM relations, which are left unresolved on load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geosluice.functions.geometry import make_shape
from geosluice.functions.properties import tag_value
from geosluice.functions.sql import let
from geosluice.operators.containment import join_covering_polygons, ring_area
from geosluice.operators.extracts import Extracts, explode_members
from geosluice.operators.graphs import group_by_shared_keys, shortest_paths
from geosluice.operators.relational import skew_aware_join, summarize, union_all
from geosluice.storage import StagingArea

_RELATION_KEYS = ["relation_id", "extract_id"]
_WAY_KEYS = ["way_id", "extract_id"]


def _members_of_type(relations: DataFrame, member_type: str) -> DataFrame:
    members = explode_members(relations).filter(f"member_type = '{member_type}'")
    return members.withColumnRenamed(
        "member_id", "child_id" if member_type == "relation" else f"{member_type}_id"
    )


def _relations_of_type(extracts: Extracts, relation_type: str) -> DataFrame:
    return extracts.elements(
        "relation", f"{tag_value('tags', 'type')} = '{relation_type}'"
    )


def _member_ways(extracts: Extracts, members: DataFrame) -> DataFrame:
    """Return the distinct ways referenced by ``members``, to avoid assembling unused ways."""
    return extracts.elements("way").join(
        members.select(*_WAY_KEYS).distinct(), _WAY_KEYS, "left_semi"
    )


def compute_relation_closure(extracts: Extracts, scratch: StagingArea) -> DataFrame:
    """Return each relation's descendant relations at any depth; a relation in a cycle includes itself."""
    relations = extracts.table("relation")
    existing_ids = relations.selectExpr(
        "relation_id AS child_id", "extract_id"
    ).distinct()
    edges = skew_aware_join(
        _members_of_type(relations, "relation"),
        existing_ids,
        existing_ids.columns,
        "left_semi",
    )
    paths = shortest_paths(
        edges.selectExpr("extract_id", "relation_id AS source", "child_id AS target"),
        ["extract_id"],
        scratch,
    )
    return paths.selectExpr(
        "extract_id", "source AS relation_id", "target AS descendant_id", "depth"
    )


def compute_relation_extents(extracts: Extracts, scratch: StagingArea) -> DataFrame:
    """Compute the count and bounding box of the nodes with coordinates reachable from each relation.

    Relations in a strongly connected component reach the same nodes, so each component is computed
    once. Bounding boxes are pre-aggregated, and only distinct node ids are shuffled for the count.
    """
    relations = extracts.elements("relation")
    way_members = (
        _members_of_type(relations, "way").select(*_RELATION_KEYS, "way_id").distinct()
    )
    ways = extracts.elements("way").select(*_WAY_KEYS, "node_refs")
    member_nodes = union_all(
        [
            _members_of_type(relations, "node").select(*_RELATION_KEYS, "node_id"),
            skew_aware_join(way_members, ways, _WAY_KEYS, "inner").selectExpr(
                *_RELATION_KEYS, "explode(array_distinct(node_refs)) AS node_id"
            ),
        ]
    )
    self_pairs = relations.selectExpr(*_RELATION_KEYS, "relation_id AS descendant_id")
    closure = self_pairs.unionByName(
        compute_relation_closure(extracts, scratch).drop("depth")
    )
    reversed_pairs = closure.selectExpr(
        "extract_id", "descendant_id AS relation_id", "relation_id AS descendant_id"
    )
    mutual_pairs = closure.join(reversed_pairs, closure.columns, "left_semi")
    components = scratch.stage(
        summarize(mutual_pairs, _RELATION_KEYS, "min(descendant_id) AS circle")
    )
    component_keys = ["circle", "extract_id"]

    node_ids = (
        skew_aware_join(member_nodes, components, _RELATION_KEYS, "inner")
        .select(*component_keys, "node_id")
        .distinct()
    )
    node_coords = scratch.stage(
        skew_aware_join(
            node_ids, extracts.located_nodes(), ["extract_id", "node_id"], "inner"
        )
    )
    representatives = skew_aware_join(
        closure, components.filter("relation_id = circle"), _RELATION_KEYS, "left_semi"
    )
    reachable = representatives.selectExpr(
        "extract_id", "relation_id AS leader", "descendant_id AS circle"
    )
    bounds = [(bound, axis) for bound in ("min", "max") for axis in ("lon", "lat")]
    bboxes = summarize(
        node_coords,
        component_keys,
        *(f"{bound}({axis}) AS {bound}_{axis}" for bound, axis in bounds),
    )
    nodes = (
        skew_aware_join(reachable, node_coords, component_keys, "inner")
        .select("leader", "extract_id", "node_id")
        .distinct()
    )
    extents = summarize(
        union_all(
            [
                nodes,
                skew_aware_join(reachable, bboxes, component_keys, "inner").drop(
                    "circle"
                ),
            ]
        ),
        ["leader AS circle", "extract_id"],
        "count(node_id) AS node_count",
        *(f"{bound}({bound}_{axis}) AS {bound}_{axis}" for bound, axis in bounds),
    )
    return skew_aware_join(components, extents, component_keys).selectExpr(
        "extract_id",
        "relation_id",
        "coalesce(node_count, 0) AS node_count",
        *map("_".join, bounds),
    )


def build_route_lines(extracts: Extracts) -> DataFrame:
    """Build each route relation's MultiLineString ``shape`` from its member ways, in member order."""
    routes = _relations_of_type(extracts, "route")
    members = _members_of_type(routes, "way")
    ways = extracts.with_points(_member_ways(extracts, members)).filter(
        "size(points) > 1"
    )
    lines = summarize(
        skew_aware_join(members, ways.select(*_WAY_KEYS, "points"), _WAY_KEYS, "inner"),
        _RELATION_KEYS,
        "sort_array(collect_list(struct(position, points))).points AS lines",
    )
    return routes.join(lines, _RELATION_KEYS, "left").selectExpr(
        "extract_id",
        "relation_id",
        f"{tag_value('tags', 'route')} AS route",
        "coalesce(array_size(filter(members, member -> member.member_type = 'way')), 0) AS way_members",
        "coalesce(array_size(lines), 0) AS line_count",
        f"if(lines IS NULL, NULL, {make_shape('MultiLineString', 'lines')}) AS shape",
    )


def build_multipolygon_chains(extracts: Extracts, scratch: StagingArea) -> DataFrame:
    """Chain each multipolygon's ways by shared endpoints per role, with a ``shape`` for closed chains."""
    scope_keys = [*_RELATION_KEYS, "is_inner"]
    chain_keys = ["chain_id", *scope_keys]
    members = (
        _members_of_type(_relations_of_type(extracts, "multipolygon"), "way")
        .selectExpr(
            *_RELATION_KEYS, "bigint(member_role <=> 'inner') AS is_inner", "way_id"
        )
        .distinct()
    )
    ways = _member_ways(extracts, members).selectExpr(
        *_WAY_KEYS, "array_compact(node_refs) AS node_refs"
    )
    lines = extracts.with_points(ways.filter("size(node_refs) > 1")).selectExpr(
        *_WAY_KEYS,
        "array(node_refs[0], element_at(node_refs, -1)) AS ends",
        "if(size(points) = size(node_refs), points, NULL) AS points",
    )
    segments = scratch.stage(skew_aware_join(members, lines, _WAY_KEYS, "inner"))

    endpoints = segments.selectExpr(
        *scope_keys, "way_id AS item", "explode(ends) AS joint"
    )
    components = group_by_shared_keys(endpoints, scope_keys, scratch).withColumnRenamed(
        "item", "way_id"
    )
    chain_segments = segments.join(
        components, ["way_id", *scope_keys], "left"
    ).selectExpr("*", "coalesce(group_id, way_id) AS chain_id")
    # Safe to collect: a chain is a subset of one relation's member list, already a single input value.
    chains = summarize(
        chain_segments,
        chain_keys,
        "sort_array(collect_list(struct(way_id, ends, points))) AS ways",
    )
    paired_chains = chains.selectExpr("*", f"{_pair_endpoints('ways')} AS partners")
    is_complete_ring = (
        "partners IS NOT NULL AND forall(ways, way -> way.points IS NOT NULL)"
    )
    polygon = let(
        "rings",
        f"array({_traverse_ring('ways', 'partners')})",
        make_shape("Polygon", "rings"),
    )
    return paired_chains.selectExpr(
        "extract_id",
        "relation_id",
        "if(is_inner = 1, 'inner', 'outer') AS role",
        "chain_id",
        "size(ways) AS way_count",
        "partners IS NOT NULL AS closed",
        f"if({is_complete_ring}, {polygon}, NULL) AS shape",
    )


def build_area_polygons(extracts: Extracts, scratch: StagingArea) -> DataFrame:
    """Build each multipolygon relation's ``shape``: one polygon per outer ring, with inner rings as holes.

    An inner ring is assigned to the smallest outer ring that covers all its vertices. Unmatched
    inner rings are counted in ``orphan_holes``, and incomplete rings in ``broken_rings``.
    """
    ring_coords = "shape[0].coordinates[0][0]"
    chains = build_multipolygon_chains(extracts, scratch).selectExpr(
        *_RELATION_KEYS,
        "role",
        "chain_id",
        f"if(size({ring_coords}) >= 4, {ring_coords}, NULL) AS ring",
    )
    chains = scratch.stage(chains)
    outer_rings, inner_rings = (
        chains.filter(f"role = '{role}' AND ring IS NOT NULL")
        for role in ("outer", "inner")
    )
    vertices = inner_rings.selectExpr(
        *_RELATION_KEYS, "chain_id", "size(ring) AS corners", "explode(ring) AS corner"
    )
    covered_vertices = join_covering_polygons(
        vertices.selectExpr(
            *_RELATION_KEYS, "chain_id", "corners", "corner[0] AS x", "corner[1] AS y"
        ),
        outer_rings.selectExpr(
            *_RELATION_KEYS,
            f"struct({ring_area('ring')} AS area, chain_id) AS polygon",
            "array(ring) AS rings",
        ),
        _RELATION_KEYS,
    )
    hole_keys = ["chain_id", *_RELATION_KEYS]
    shells = summarize(
        covered_vertices, [*hole_keys, "polygon"], "count(*) = min(corners) AS whole"
    ).filter("whole")
    holes = inner_rings.join(
        summarize(shells, hole_keys, "min(polygon).chain_id AS shell"),
        hole_keys,
        "left",
    )
    all_rings = union_all(
        [
            outer_rings.selectExpr("*", "chain_id AS shell"),
            holes,
            chains.filter("ring IS NULL"),
        ]
    )
    polygons = summarize(
        all_rings,
        [*_RELATION_KEYS, "shell"],
        """sort_array(collect_list(struct(role = 'inner', chain_id, ring))
            FILTER (WHERE shell IS NOT NULL)).ring AS rings""",
        "count_if(shell IS NULL AND ring IS NOT NULL) AS orphans",
        "count_if(ring IS NULL) AS broken",
    )
    areas = summarize(
        union_all(
            [
                _relations_of_type(extracts, "multipolygon").select(*_RELATION_KEYS),
                polygons,
            ]
        ),
        ["extract_id", "relation_id"],
        "int(count(shell)) AS polygon_count",
        "int(coalesce(sum(array_size(rings)), 0) - count(shell)) AS hole_count",
        "int(coalesce(sum(orphans), 0)) AS orphan_holes",
        "int(coalesce(sum(broken), 0)) AS broken_rings",
        "sort_array(collect_list(struct(shell, rings)) FILTER (WHERE shell IS NOT NULL)).rings AS polygons",
    )
    shape = f"if(polygon_count > 0, {make_shape('MultiPolygon', 'polygons')}, NULL) AS shape"
    return areas.selectExpr("* EXCEPT (polygons)", shape)


def _pair_endpoints(ways: str) -> str:
    """Build SQL pairing way endpoints that share a node; null unless each such node has exactly two.

    Way ``w`` has endpoints ``2w`` and ``2w + 1``. Sorting by node makes paired endpoints adjacent.
    """
    sorted_endpoints = f"""sort_array(transform(flatten({ways}.ends),
        (node, way_end) -> struct(node AS node, way_end AS way_end)))"""
    all_paired = """2 * size(array_distinct(sorted.node)) = size(sorted)
        AND forall(transform(sorted, (item, at) -> item.node = sorted[at ^ 1].node), same -> same)"""
    paired_endpoints = """sort_array(transform(sorted,
        (item, at) -> struct(item.way_end, sorted[at ^ 1].way_end AS partner))).partner"""
    return let(
        "sorted", sorted_endpoints, f"if({all_paired}, {paired_endpoints}, NULL)"
    )


def _traverse_ring(ways: str, paired_endpoints: str) -> str:
    """Build SQL for a closed chain's coordinates, traversing from the start of its first way."""
    entry_endpoints = f"""aggregate(array_repeat(0, size({ways}) - 1), array(0),
        (walk, _) -> array_append(walk, {paired_endpoints}[element_at(walk, -1) ^ 1]))"""
    points = f"{ways}[shiftright(way_end, 1)].points"
    segments = f"""transform({entry_endpoints},
        way_end -> slice(if(way_end % 2 = 0, {points}, reverse({points})), 2, size({points})))"""
    return f"array_prepend(flatten({segments}), {ways}[0].points[0])"
