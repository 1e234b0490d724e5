"""Reading, checking, measuring and rendering geometries with built-in expressions.

A *shape* is an array of ``(type, coordinates)`` parts. Coordinates always nest four deep, as
polygons of lines of positions of numbers, with simpler types wrapped in one-element arrays,
so that one expression serves all types. A collection is its members between an opening and a
closing part, which lets collections nest to any depth. Nothing is reprojected or repaired.
"""

from __future__ import annotations

from geosluice.functions.json_values import (
    STRICT_OPTIONS,
    parse_strict,
    normalize_numbers,
)
from geosluice.functions.sql import let, repeat_while

SHAPE_SCHEMA = (
    "array<struct<type: string, coordinates: array<array<array<array<double>>>>>>"
)
COLLECTION = "GeometryCollection"
COLLECTION_END = "CollectionEnd"
DEFAULT_DECIMALS = 16
# Mean radius of the Earth in metres.
EARTH_RADIUS_M = 6_371_008.8

# How many levels of lists GeoJSON gives the coordinates of each type.
_NESTING_DEPTH_BY_TYPE = {
    "Point": 1,
    "LineString": 2,
    "Polygon": 3,
    "MultiPoint": 2,
    "MultiLineString": 3,
    "MultiPolygon": 4,
}
_MAX_NESTING_DEPTH = 4


def _pad_coordinates(kind: str, coordinates: str) -> str:
    padding = _MAX_NESTING_DEPTH - _NESTING_DEPTH_BY_TYPE[kind]
    return f"if(size({coordinates}) = 0, array(), {'array(' * padding}{coordinates}{')' * padding})"


def make_shape(kind: str, coordinates: str) -> str:
    """A shape of one of the six simple types, from coordinates nested as in GeoJSON."""
    return f"array(named_struct('type', '{kind}', 'coordinates', {_pad_coordinates(kind, coordinates)}))"


def _collection_members(json: str) -> str:
    """A collection as ``(type, json)`` parts, opening one level of nesting per step."""

    def marker(kind: str) -> str:
        return f"array(named_struct('type', '{kind}', 'json', string(NULL)))"

    children = """transform(from_json(member.json, 'geometries array<string>').geometries,
        child -> named_struct('type', from_json(child, 'type string').type, 'json', child))"""
    unopened = f"member.type = '{COLLECTION}' AND member.json IS NOT NULL"
    opened = f"concat({marker(COLLECTION)}, {children}, {marker(COLLECTION_END)})"
    return repeat_while(
        "members",
        f"cast(array(struct('{COLLECTION}', {json})) AS array<struct<type: string, json: string>>)",
        f"exists(members, member -> {unopened})",
        f"flatten(transform(members, member -> if({unopened}, {opened}, array(member))))",
        most_steps=f"octet_length({json}) div {len('{geometries:[]}')}",
    )


def _member_coordinates() -> str:
    cases = []
    for kind, depth in _NESTING_DEPTH_BY_TYPE.items():
        schema = f"coordinates {'array<' * depth}double{'>' * depth}"
        listed = (
            f"from_json(member.json, '{schema}', map({STRICT_OPTIONS})).coordinates"
        )
        cases.append(
            f"WHEN '{kind}' THEN {let('listed', listed, _pad_coordinates(kind, 'listed'))}"
        )
    is_marker = "member.json IS NULL AND member.type IS NOT NULL"
    return f"if({is_marker}, array(), CASE member.type {' '.join(cases)} END)"


def parse_geojson(json: str) -> str:
    """The shape of a GeoJSON geometry, null if the text is not a readable one.

    Readable means a known type, coordinates nested as that type demands with no empty inner
    list, and positions that all have two numbers or all three.
    """
    members = let(
        "head",
        parse_strict(json, "struct<type: string>"),
        f"""if(head.type = '{COLLECTION}', {_collection_members(json)},
            array(named_struct('type', head.type, 'json', {json})))""",
    )
    parts = f"""transform({members},
        member -> named_struct('type', member.type, 'coordinates', {_member_coordinates()}))"""
    readable = let(
        "width",
        _shape_dimensions("parts"),
        """forall(parts, part -> forall(part.coordinates, polygon ->
            size(polygon) > 0 AND forall(polygon, line ->
                size(line) > 0 AND width IN (2, 3) AND forall(line, point ->
                    size(point) = width AND forall(point, n -> abs(n) < double('inf'))))))""",
    )
    return let("parts", parts, f"if({readable}, parts, NULL)")


def _part_dimensions(part: str) -> str:
    return f"array_size(get(get(get({part}.coordinates, 0), 0), 0))"


def _shape_dimensions(shape: str) -> str:
    return f"array_max(transform({shape}, part -> {_part_dimensions('part')}))"


def geometry_type(shape: str) -> str:
    """The GeoJSON name of the shape's outermost type."""
    return f"{shape}[0].type"


def _format_fixed_point(decimals: int) -> str:
    """The double ``n`` with that many decimals, rounded to nearest.

    Java formats a double from its shortest digits and pads them with zeros. Where that would
    show, the fraction is scaled by the twos of the power of ten, which is exact, and by its fives
    in whole numbers with 20 binary places.
    """
    formatted = f"""format_number(n, '{("0." + "0" * decimals).rstrip(".")}')"""
    if not 7 < decimals <= 18:
        return formatted
    unit, fives = 10**decimals, 5**decimals
    low = "(bigint(places) & 1048575)"
    beyond = "(places - bigint(places))"
    rounded = f"shiftright({low} * {fives} + bigint({beyond} * {fives}) + 524288, 20)"
    half_up = f"shiftright(bigint(places), 20) * {fives} + {rounded}"
    half_even = f"({half_up}) & if({low} = 524288 AND {beyond} = 0, -2L, -1L)"
    digits = let("places", f"abs(n - bigint(n)) * {2 ** (decimals + 20)}", half_even)
    sign = "if(n < 0 OR n = 0 AND startswith(string(n), '-'), '-', '')"
    text = f"concat({sign}, abs(bigint(n)) + digits div {unit}, '.', lpad(digits % {unit}, {decimals}, '0'))"
    return f"if(abs(n) BETWEEN 1e{14 - decimals} AND 4e18, {let('digits', digits, text)}, {formatted})"


def _part_to_wkt(decimals: int) -> str:
    point = f"array_join(transform(point, n -> {_format_fixed_point(decimals)}), ' ')"
    line = f"""'(' || array_join(transform(line, point -> {point}),
        if(part.type = 'MultiPoint', '), (', ', ')) || ')'"""
    body = f"""array_join(transform(part.coordinates,
        polygon -> array_join(transform(polygon, line -> {line}), ', ')), '), (')"""
    brackets = """CASE WHEN part.type IN ('Point', 'LineString') THEN 0
        WHEN part.type = 'MultiPolygon' THEN 2 ELSE 1 END"""
    return f"""upper(part.type) || if(size(part.coordinates) = 0, ' EMPTY', concat(
        if({_part_dimensions("part")} = 3, ' Z ', ' '),
        repeat('(', {brackets}), {body}, repeat(')', {brackets})))"""


def to_wkt(shape: str, decimals: int = DEFAULT_DECIMALS) -> str:
    """The shape as WKT with a fixed number of decimals and no exponents."""
    opening = (
        f"'GEOMETRYCOLLECTION' || if({_shape_dimensions('parts')} = 3, ' Z (', ' (')"
    )
    joined = f"""array_join(transform(parts, part -> CASE part.type
        WHEN '{COLLECTION}' THEN opening WHEN '{COLLECTION_END}' THEN ')'
        ELSE {_part_to_wkt(decimals)} END), ', ')"""
    # A collection whose members have no brackets has no position, so it is empty itself.
    hollow = r"r'COLLECTION( Z)? \([^()]*+\)'"
    collection = repeat_while(
        "text",
        "replace(replace(wkt, '(, ', '('), ', )', ')')",
        f"text RLIKE {hollow}",
        f"regexp_replace(text, {hollow}, 'COLLECTION EMPTY')",
        most_steps="size(parts)",
    )
    rendered = let("opening", f"if(size(parts) > 1, {opening}, NULL)", joined)
    return let(
        "parts", shape, let("wkt", rendered, f"if(size(parts) > 1, {collection}, wkt)")
    )


def geojson_to_wkt(json: str, decimals: int = DEFAULT_DECIMALS) -> str:
    """GeoJSON text as WKT, null if it is not a readable geometry."""
    return to_wkt(parse_geojson(json), decimals)


def to_geojson(shape: str) -> str:
    """The shape as canonical GeoJSON text, each number as its shortest plain decimal."""
    unpadded = " ".join(
        f"WHEN part.type = '{kind}' THEN to_json(part.coordinates{'[0]' * (_MAX_NESTING_DEPTH - depth)})"
        for kind, depth in _NESTING_DEPTH_BY_TYPE.items()
    )
    coordinates = f"CASE WHEN size(part.coordinates) = 0 THEN '[]' {unpadded} END"
    joined = f"""array_join(transform({shape}, part -> CASE part.type
        WHEN '{COLLECTION}' THEN '{{"geometries":['
        WHEN '{COLLECTION_END}' THEN '],"type":"{COLLECTION}"}}'
        ELSE concat('{{"coordinates":', {coordinates}, ',"type":"', part.type, '"}}') END), ',')"""
    return normalize_numbers(f"replace(replace({joined}, '[,', '['), ',]', ']')")


def flatten_positions(shape: str) -> str:
    """All positions of the shape in order, closing ones included."""
    return f"flatten(flatten(flatten({shape}.coordinates)))"


def bounding_box(shape: str) -> str:
    """``(vertex_count, min_x, min_y, max_x, max_y)``; the limits are null without positions."""
    xs, ys = (f"transform(points, point -> point[{axis}])" for axis in (0, 1))
    return let(
        "points",
        flatten_positions(shape),
        f"""named_struct('vertex_count', array_size(points), 'min_x', array_min({xs}),
            'min_y', array_min({ys}), 'max_x', array_max({xs}), 'max_y', array_max({ys}))""",
    )


def in_degrees(x: str, y: str) -> str:
    """Whether a position is a valid longitude and latitude."""
    return f"(abs({x}) <= 180 AND abs({y}) <= 90)"


def shape_invalid_reason(shape: str) -> str:
    """The first reason why a spatial database would refuse a readable shape, or null."""

    def any_line(kind: str, condition: str) -> str:
        return f"""exists(parts, part -> endswith(part.type, '{kind}')
            AND exists(flatten(part.coordinates), line -> {condition}))"""

    return let(
        "parts",
        shape,
        f"""CASE
        WHEN forall(parts, part -> size(part.coordinates) = 0) THEN 'empty'
        WHEN {any_line("LineString", "size(line) < 2")}
          OR {any_line("Polygon", "size(line) < 4")} THEN 'too_few_points'
        WHEN {any_line("Polygon", "line[0] != element_at(line, -1)")} THEN 'open_ring'
        WHEN exists({flatten_positions("parts")}, point -> NOT {in_degrees("point[0]", "point[1]")})
            THEN 'out_of_range' END""",
    )


def sum_pairwise(values: str, step: str) -> str:
    """The sum of ``step``, an expression of ``here`` and ``there``, over neighbouring values."""
    leading, trailing = (f"slice(run, {start}, size(run) - 1)" for start in (1, 2))
    steps = f"zip_with({leading}, {trailing}, (here, there) -> {step})"
    return let(
        "run", values, f"if(size(run) > 1, aggregate({steps}, 0D, (a, b) -> a + b), 0D)"
    )


def line_length_m(points: str) -> str:
    """The haversine length in metres of a line of (lon, lat) positions; 0 under two points."""
    haversine = """pow(sin(radians(there[1] - here[1]) / 2), 2)
        + cos(radians(here[1])) * cos(radians(there[1]))
        * pow(sin(radians(there[0] - here[0]) / 2), 2)"""
    angle = f"2 * asin(sqrt(least(greatest({haversine}, 0D), 1D)))"
    return sum_pairwise(points, f"{EARTH_RADIUS_M}D * {angle}")
