"""Which polygons cover which points, in the plane, by equi-joins and built-in expressions.

Each polygon is entered in a grid whose cells are half to twice its size, so it takes at most nine
cells whether it is a shed in degrees or a county in metres. A point looks into one cell of each
grid in use, and is shuffled only to those that a bitmap does not know to be empty. Only boxes meet
there. A point inside a box is then tested against the edges of one horizontal strip of the
polygon, so a long outline is neither copied nor walked for every point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geosluice.functions.geometry import geometry_type
from geosluice.functions.sql import let, literal
from geosluice.operators.relational import (
    filter_without_pushdown,
    prefilter_by_bitmap,
    skew_aware_join,
)
from geosluice.storage import StagingArea

# Cells stay wide enough, next to their distance from the origin, to be numbered exactly.
_MIN_CELL_SIZE = 2.0**-40
# Measured from the point, so that it is as precise near one end of the edge as near the other.
_CROSS_PRODUCT = "((e[0] - x) * (e[3] - y) - (e[2] - x) * (e[1] - y))"
_ON_EDGE = f"""y BETWEEN least(e[1], e[3]) AND greatest(e[1], e[3])
    AND x BETWEEN least(e[0], e[2]) AND greatest(e[0], e[2]) AND {_CROSS_PRODUCT} = 0"""
_RAY_CROSSES_EDGE = (
    f"(e[1] > y) != (e[3] > y) AND ({_CROSS_PRODUCT} > 0) = (e[3] > e[1])"
)
_GEOMETRY_ROLE = f"""CASE WHEN size(shape[0].coordinates) > 0 THEN CASE {geometry_type("shape")}
    WHEN 'Point' THEN 'point' WHEN 'Polygon' THEN 'area' WHEN 'MultiPolygon' THEN 'area' END END"""


def _ring_edges(ring: str) -> str:
    """Each edge as the four numbers of its two ends; the last one closes the ring."""
    end = f"{ring}[(place + 1) % size({ring})]"
    return f"transform({ring}, (start, place) -> array(start[0], start[1], {end}[0], {end}[1]))"


def ring_area(ring: str) -> str:
    """Twice the area of a closed ring of degrees, in decimals, so that equal rings tie exactly."""
    x1, y1, x2, y2 = (f"cast(e[{place}] AS decimal(15, 12))" for place in range(4))
    total = (
        f"(total, e) -> cast(total + ({x1} * {y2} - {x2} * {y1}) AS decimal(36, 24))"
    )
    return f"abs(aggregate({_ring_edges(ring)}, cast(0 AS decimal(36, 24)), {total}))"


def join_covering_polygons(
    points: DataFrame, polygons: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Each row of ``points`` (x, y) once per ``polygon`` of ``polygons`` (polygon, rings) that covers it.

    A polygon covers the points on any of its rings, and those inside its first ring and no other
    by the even-odd rule. Open rings count as closed. Only rows equal in ``scope`` are compared.
    """
    key = [*scope, "polygon"]
    limits = (
        f"array_{end}(transform(flatten(rings), p -> p[{place}])) AS {end}_{axis}"
        for end in ("min", "max")
        for place, axis in enumerate("xy")
    )
    finest = f"greatest(abs(min_x), abs(min_y), 1) * {literal(_MIN_CELL_SIZE)}"
    size = f"greatest(max_x / 2 - min_x / 2, max_y / 2 - min_y / 2, {finest})"
    boxed = polygons.selectExpr("*", *limits).selectExpr(
        "*",
        f"2 * int(ceil(log2({size}) / 2)) AS grid",
        "int(ceil(sqrt(size(flatten(rings))) / 4)) AS strips",
    )
    # A grid is an even binary exponent, so there are about five hundred at most.
    grids = [grid for (grid,) in boxed.select("grid").distinct().collect()]

    def cell(value: str) -> str:
        return f"floor(greatest(least({value} / pow(2, grid), 1e18), -1e18))"

    def strip(y: str) -> str:
        return f"least(int(coalesce(try_divide({y} / 2 - min_y / 2, max_y / 2 - min_y / 2), 0) * strips), strips - 1)"

    entries = boxed.drop("rings")
    for axis in "xy":
        entries = entries.selectExpr(
            "*",
            f"explode(sequence({cell('min_' + axis)}, {cell('max_' + axis)})) AS cell_{axis}",
        )
    seekers = points.selectExpr(
        "*", f"explode(cast({literal(grids)} AS array<int>)) AS grid"
    ).selectExpr("*", f"{cell('x')} AS cell_x", f"{cell('y')} AS cell_y")
    cell_hash = "xxhash64(grid, cell_x, cell_y) AS cell_hash"
    seekers = prefilter_by_bitmap(
        seekers.selectExpr("*", cell_hash), entries.selectExpr(cell_hash), "cell_hash"
    )
    near = skew_aware_join(
        seekers, entries, [*scope, "grid", "cell_x", "cell_y"], "inner"
    )
    in_box = near.filter("x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y")
    candidates = in_box.selectExpr(*points.columns, "polygon", f"{strip('y')} AS strip")

    reaches = (
        f"n BETWEEN {strip('least(e[1], e[3])')} AND {strip('greatest(e[1], e[3])')}"
    )
    cut = let(
        "outlines",
        f"transform(rings, ring -> {_ring_edges('ring')})",
        f"transform(sequence(0, strips - 1), n -> transform(outlines, edges -> filter(edges, e -> {reaches})))",
    )
    # Cutting multiplies the rows beyond any estimate, so they must not be broadcast on one.
    strips = boxed.selectExpr(
        *key, f"posexplode_outer({cut}) AS (strip, outlines)"
    ).hint("merge")
    inside = f"transform(outlines, edges -> size(filter(edges, e -> {_RAY_CROSSES_EDGE})) % 2 = 1)"
    covers = f"""exists(outlines, edges -> exists(edges, e -> {_ON_EDGE}))
        OR {let("inside", inside, "inside[0] AND size(filter(inside, it -> it)) = 1")}"""
    return (
        skew_aware_join(candidates, strips, [*key, "strip"], "inner")
        .filter(covers)
        .select(*points.columns, "polygon")
    )


def filter_points_and_areas(features: DataFrame) -> DataFrame:
    """The rows that :func:`points_in_areas` uses, so that costly columns need not be made for the others."""
    return filter_without_pushdown(features, f"{_GEOMETRY_ROLE} IS NOT NULL")


def points_in_areas(features: DataFrame, scratch: StagingArea) -> DataFrame:
    """``(point, area)`` for every Point and area that covers it: rows of ``features``, the area without its shape.

    Areas are the rows whose ``shape`` is a Polygon or MultiPolygon. Coordinates compare as they
    are stored, without Z. Repeats on either side are kept, and ``area`` is null for a point in none.
    """
    numbered = features.selectExpr(
        "struct(*) AS feature",
        f"{_GEOMETRY_ROLE} AS role",
        "monotonically_increasing_id() AS number",
    )
    rows = scratch.stage(numbered.filter("role IS NOT NULL"))
    points, areas = (
        rows.filter(f"role = '{name}'").selectExpr(
            f"feature AS {name}", f"number AS {name}_id"
        )
        for name in ("point", "area")
    )
    position = "point.shape[0].coordinates[0][0][0]"
    polygons = areas.selectExpr(
        "area_id", "posexplode(area.shape[0].coordinates) AS (member, rings)"
    )
    covered = join_covering_polygons(
        points.selectExpr("point_id", f"{position}[0] AS x", f"{position}[1] AS y"),
        polygons.selectExpr("struct(area_id, member) AS polygon", "rings"),
    )
    pairs = covered.select("point_id", "polygon.area_id").distinct()
    described = skew_aware_join(
        pairs,
        areas.withColumn("area", areas.area.dropFields("shape")),
        ["area_id"],
        "inner",
    )
    return points.join(described, "point_id", "left").select("point", "area")
