"""Reference implementations of the OSM extract jobs that SQL cannot express, using dicts and graph traversal."""

from collections import Counter
from datetime import UTC, datetime

from tests.model import values as v
from tests.model.formats import area

ELEMENT_TYPES = ("node", "way", "relation")


def elements(tables, kind):
    return {(row.extract_id, row[0]): row for row in getattr(tables, f"osm_{kind}s")}


def tags(row):
    return {
        tag["k"]: tag["v"] for tag in row.tags or [] if tag and None not in tag.values()
    }


def get_node_refs(way):
    return [ref for ref in way.node_refs or [] if ref is not None]


def members(relation):
    return [
        tuple(member.values()) if member else (None,) * 3
        for member in relation.members or []
    ]


def places(tables):
    nodes = elements(tables, "node")
    return {
        key: [row.lon, row.lat]
        for key, row in nodes.items()
        if v.is_valid_lon_lat(row.lon, row.lat)
    }


def osm_extract_records(tables):
    node_coords = places(tables)
    for kind in ELEMENT_TYPES:
        for (extract_id, osm_id), row in elements(tables, kind).items():
            properties = tags(row)
            member_list = None
            geometry = None
            if kind == "relation":
                member_list = [
                    {"ref": ref, "role": role, "type": t and t[0]}
                    for t, ref, role in members(row)
                ]
            elif kind == "way":
                points = [
                    node_coords[extract_id, ref]
                    for ref in get_node_refs(row)
                    if (extract_id, ref) in node_coords
                ]
                geometry = v.shape("LineString", points) if len(points) > 1 else None
            elif (extract_id, osm_id) in node_coords:
                geometry = v.shape("Point", node_coords[extract_id, osm_id])
            promoted = (properties.pop("name", None), properties.pop("highway", None))
            yield extract_id, kind, str(osm_id), *promoted, v.text(
                member_list
            ), v.geojson(geometry), v.to_canonical_json(properties)


def merge_osm_extracts(tables):
    def recency_key(row):
        version = float("-inf") if row.osm_version is None else row.osm_version
        return (
            version,
            row.edited_at or datetime.min.replace(tzinfo=UTC),
            -row.extract_id,
        )

    for kind in ELEMENT_TYPES:
        for osm_id, rows in v.group_by(
            elements(tables, kind).values(), lambda row: row[0]
        ).items():
            latest = max(rows, key=recency_key)
            has_version_conflict = len({row.osm_version for row in rows} - {None}) > 1
            features = v.to_canonical_json(tags(latest))
            yield kind, osm_id, latest.extract_id, latest.osm_version, features, len(
                rows
            ), has_version_conflict


def osm_relation_closure(tables):
    relations = elements(tables, "relation")
    for extract_id, root_id in relations:
        depths, frontier, depth = {}, {root_id}, 0
        while frontier:
            depth += 1
            children = (
                member
                for relation_id in frontier
                for member in members(relations[extract_id, relation_id])
            )
            frontier = {
                ref
                for t, ref, _ in children
                if t == "relation" and (extract_id, ref) in relations
            }
            frontier -= set(depths)
            depths |= dict.fromkeys(frontier, depth)
        yield from ((extract_id, root_id, *descendant) for descendant in depths.items())


def osm_relation_extents(tables):
    relations = elements(tables, "relation")
    ways = elements(tables, "way")
    node_coords = places(tables)
    descendants = v.group_by(osm_relation_closure(tables), lambda row: row[:2])
    for extract_id, root_id in relations:
        node_ids = set()
        for relation_id in [
            root_id,
            *(row[2] for row in descendants[extract_id, root_id]),
        ]:
            for kind, ref, _ in members(relations[extract_id, relation_id]):
                if kind == "node":
                    node_ids.add(ref)
                elif kind == "way" and (extract_id, ref) in ways:
                    node_ids.update(get_node_refs(ways[extract_id, ref]))
        points = [
            node_coords[extract_id, node_id]
            for node_id in node_ids
            if (extract_id, node_id) in node_coords
        ]
        bbox = (
            agg((p[axis] for p in points), default=None)
            for agg in (min, max)
            for axis in (0, 1)
        )
        yield extract_id, root_id, len(points), *bbox


def find_connected_components(nodes_by_way):
    """Yield each connected component as a sorted list of ways linked by shared nodes."""
    ways_by_node = {}
    for way, nodes in nodes_by_way.items():
        for node in nodes:
            ways_by_node.setdefault(node, []).append(way)
    unvisited = set(nodes_by_way)
    while unvisited:
        component = [unvisited.pop()]
        for way in component:
            neighbors = {
                other
                for node in nodes_by_way[way]
                for other in ways_by_node.pop(node, [])
            } & unvisited
            unvisited -= neighbors
            component += neighbors
        yield sorted(component)


def osm_road_components(tables):
    roads = {
        key: row
        for key, row in elements(tables, "way").items()
        if "highway" in tags(row)
    }
    for component in find_connected_components(
        {key: [(key[0], r) for r in get_node_refs(row)] for key, row in roads.items()}
    ):
        yield from ((*key, component[0][1], len(component)) for key in component)


def stitch_ring(lines):
    ring, *remaining = lines
    while remaining:
        line = remaining.pop(
            next(i for i, x in enumerate(remaining) if ring[-1] in (x[0], x[-1]))
        )
        ring = ring + (line if line[0] == ring[-1] else line[::-1])[1:]
    return ring


def iter_multipolygon_chains(tables):
    ways = elements(tables, "way")
    node_coords = places(tables)
    for (extract_id, relation_id), row in elements(tables, "relation").items():
        if tags(row).get("type") != "multipolygon":
            continue
        way_members = [
            m for m in members(row) if m[0] == "way" and (extract_id, m[1]) in ways
        ]
        for role, role_members in v.group_by(
            way_members, lambda m: "inner" if m[2] == "inner" else "outer"
        ).items():
            lines = {
                ref: line
                for _, ref, _ in role_members
                if len(line := get_node_refs(ways[extract_id, ref])) > 1
            }
            endpoints = {way: (line[0], line[-1]) for way, line in lines.items()}
            for chain in find_connected_components(endpoints):
                is_closed = set(
                    Counter(
                        endpoint for way in chain for endpoint in endpoints[way]
                    ).values()
                ) == {2}
                ring = stitch_ring([lines[way] for way in chain]) if is_closed else []
                points = [node_coords.get((extract_id, node_id)) for node_id in ring]
                yield extract_id, relation_id, role, chain[0], len(chain), is_closed, (
                    points if all(points) else []
                )


def osm_multipolygon_rings(tables):
    return [
        (*chain, v.wkt(v.shape("Polygon", [ring])) if ring else None)
        for *chain, ring in iter_multipolygon_chains(tables)
    ]


def osm_area_polygons(tables):
    by_relation = v.group_by(
        sorted(iter_multipolygon_chains(tables)), lambda chain: chain[:2]
    )
    for key, row in elements(tables, "relation").items():
        if tags(row).get("type") != "multipolygon":
            continue
        outer, inner = (
            [c[-1] for c in by_relation[key] if c[2] == role and len(c[-1]) > 3]
            for role in ("outer", "inner")
        )
        polygons = [[ring] for ring in outer]
        for ring in inner:
            enclosing = [
                polygon
                for polygon in polygons
                if all(v.covers(polygon[:1], point) for point in ring)
            ]
            min(
                enclosing, key=lambda polygon: abs(area(polygon[0])), default=[]
            ).append(ring)
        hole_count = sum(map(len, polygons)) - len(outer)
        invalid_count = len(by_relation[key]) - len(outer + inner)
        geometry = v.wkt(v.shape("MultiPolygon", polygons)) if polygons else None
        yield *key, len(outer), hole_count, len(
            inner
        ) - hole_count, invalid_count, geometry
