"""Pure-Python reference helpers for JSON values, geometries and file paths."""

import json
import math
import re
import struct
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

COORDINATE_DEPTH = {
    "Point": 0,
    "LineString": 1,
    "MultiPoint": 1,
    "Polygon": 2,
    "MultiLineString": 2,
    "MultiPolygon": 3,
}
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def kind(value):
    return JSON_TYPE_NAMES.get(type(value), "number")


def to_canonical_json(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{to_canonical_json(k)}:{to_canonical_json(value[k])}"
                for k in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(to_canonical_json, value)) + "]"
    if isinstance(value, float):
        return format(Decimal(repr(value + 0.0)).normalize(), "f")
    return json.dumps(value, ensure_ascii=False)


def text(value):
    return (
        value if value is None or isinstance(value, str) else to_canonical_json(value)
    )


def number(value):
    return float(value) if kind(value) == "number" else None


def whole(value):
    is_int64 = (
        kind(value) == "number" and value == int(value) and -(2**63) <= value < 2**63
    )
    return int(value) if is_int64 else None


def column_type(values):
    values = [value for value in values if value is not None]
    json_types = {kind(value) for value in values}
    if json_types == {"number"} and all(value == int(value) for value in values):
        return "integer"
    return "mixed" if len(json_types) > 1 else min(json_types, default="string")


def load(document):
    """Parse JSON, or return ``None`` if it is invalid. Duplicate keys keep their last value and position."""

    def deduplicate_keys(pairs):
        last_index = {key: i for i, (key, _) in enumerate(pairs)}
        return dict(pairs[i] for i in sorted(last_index.values()))

    try:
        return json.loads(
            document, parse_constant=int, object_pairs_hook=deduplicate_keys
        )
    except (TypeError, ValueError):
        return None


def lowered(properties):
    return (
        {name.lower(): value for name, value in properties.items()}
        if isinstance(properties, dict)
        else {}
    )


def _flatten_positions(coordinates, depth):
    if not isinstance(coordinates, list) or not coordinates:
        raise ValueError("badly nested")
    if depth:
        return [
            point
            for inner in coordinates
            for point in _flatten_positions(inner, depth - 1)
        ]
    if any(kind(ordinate) != "number" for ordinate in coordinates):
        raise ValueError("not a position")
    return [coordinates]


def get_positions(geometry):
    if geometry["type"] == "GeometryCollection":
        if not isinstance(geometry["geometries"], list):
            raise ValueError("no members")
        return [
            point
            for member in geometry["geometries"]
            for point in get_positions(member)
        ]
    depth = COORDINATE_DEPTH[geometry["type"]]
    return (
        []
        if geometry["coordinates"] == []
        else _flatten_positions(geometry["coordinates"], depth)
    )


def valid_geometry_or_none(geometry):
    try:
        dimensions = set(map(len, get_positions(geometry)))
    except (KeyError, TypeError, ValueError):
        return None
    return geometry if dimensions in (set(), {2}, {3}) else None


def wkt(geometry, decimals=7):
    if geometry is None:
        return None
    geom_type = geometry["type"]
    points = get_positions(geometry)
    if not points:
        return f"{geom_type.upper()} EMPTY"

    def format_coordinates(coordinates):
        if isinstance(coordinates[0], list):
            return "(" + ", ".join(map(format_coordinates, coordinates)) + ")"
        position_text = " ".join(f"{ordinate:.{decimals}f}" for ordinate in coordinates)
        return f"({position_text})" if geom_type.endswith("Point") else position_text

    if geom_type == "GeometryCollection":
        body = (
            "("
            + ", ".join(wkt(member, decimals) for member in geometry["geometries"])
            + ")"
        )
    else:
        body = format_coordinates(geometry["coordinates"])
    return f"{geom_type.upper()}{' Z' if len(points[0]) == 3 else ''} {body}"


def geojson(geometry):
    def drop_extra_keys(geom):
        if geom["type"] == "GeometryCollection":
            return {
                "type": geom["type"],
                "geometries": list(map(drop_extra_keys, geom["geometries"])),
            }
        return {"type": geom["type"], "coordinates": geom["coordinates"]}

    return geometry and to_canonical_json(drop_extra_keys(geometry))


def wkb(geometry, ndim=None):
    geom_type = geometry["type"]
    points = get_positions(geometry)
    ndim = ndim or (len(points[0]) if points else 2)
    type_names = "- Point LineString Polygon MultiPoint MultiLineString MultiPolygon GeometryCollection".split()

    def pack(item):
        if isinstance(item, dict):
            return wkb(item, ndim)
        if item and kind(item[0]) == "number":
            return struct.pack(f"<{ndim}d", *item)
        return struct.pack("<I", len(item)) + b"".join(map(pack, item))

    content = geometry[
        "geometries" if geom_type == "GeometryCollection" else "coordinates"
    ]
    if not points:
        content = [math.nan] * ndim if geom_type == "Point" else []
    elif geom_type.startswith("Multi"):
        content = [shape(geom_type.removeprefix("Multi"), member) for member in content]
    return struct.pack(
        "<BI", 1, type_names.index(geom_type) + 1000 * (ndim - 2)
    ) + pack(content)


def covers(rings, point):
    x = Fraction(point[0])
    y = Fraction(point[1])
    inside = []
    for ring in rings:
        crossings = 0
        for a, b in pairwise([*ring, ring[0]]):
            if min(a[1], b[1]) <= point[1] <= max(a[1], b[1]):
                x1, y1, x2, y2 = map(Fraction, [*a[:2], *b[:2]])
                edge_x = (
                    min(max(x, min(x1, x2)), max(x1, x2))
                    if y1 == y2
                    else x1 + (y - y1) * (x2 - x1) / (y2 - y1)
                )
                if edge_x == x:
                    return True
                crossings += (y1 > y) != (y2 > y) and x < edge_x
        inside.append(crossings % 2)
    return inside[0] and not any(inside[1:])


def shape(geom_type, coordinates):
    return {"type": geom_type, "coordinates": coordinates}


def is_valid_lon_lat(x, y):
    return x is not None and y is not None and abs(x) <= 180 and abs(y) <= 90


def length_m(points):
    total = 0.0
    for start, end in pairwise(points):
        x1, y1, x2, y2 = map(math.radians, [*start, *end])
        haversine = (
            math.sin((y2 - y1) / 2) ** 2
            + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
        )
        total += 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(haversine)))
    return total


def get_file_name(path):
    return path.rpartition("/")[2]


def get_file_suffix(path):
    return (
        get_file_name(path).rpartition(".")[2].lower()
        if "." in get_file_name(path)
        else ""
    )


def matches_glob(glob, path):
    if glob.startswith("**/"):
        starts = [0, *(slash.end() for slash in re.finditer("/", path))]
        return any(matches_glob(glob[3:], path[start:]) for start in starts)
    if glob.startswith("*"):
        return any(
            matches_glob(glob[1:], path[n:])
            for n in range(len(path.partition("/")[0]) + 1)
        )
    if not glob or not path:
        return glob == path
    return (path[0] != "/" if glob[0] == "?" else path[0] == glob[0]) and matches_glob(
        glob[1:], path[1:]
    )


def truncate_to_seconds(timestamp):
    return timestamp.replace(microsecond=0)
