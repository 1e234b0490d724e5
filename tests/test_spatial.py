"""Tests for point-in-polygon joins, hole assignment, cyclic relation extents and GeoParquet output."""

import json
import math
import random

import pyarrow.parquet as pq

from geosluice import GEOPARQUET, DatasetSpec, FolderStore, SyncConfig, Target, sync
from geosluice.operators.containment import join_covering_polygons
from geosluice.queries import spatial, street_maps
from tests import builders as b
from tests.model import values as v
from tests.support import (
    assert_rows,
    get_physical_plan,
    write_files,
    settings,
    write_table,
)


def write_extract(folder, nodes, ways, relations, relation_type):
    metadata = [None] * 5
    write_table(
        folder / "osm_nodes.parquet",
        "osm_nodes",
        [(n, 1, *coords, None, *metadata) for n, coords in enumerate(nodes)],
    )
    write_table(
        folder / "osm_ways.parquet",
        "osm_ways",
        [(n, 1, refs, None, *metadata) for n, refs in enumerate(ways)],
    )
    rows = [
        (n, 1, members, [("type", relation_type)], *metadata)
        for n, members in enumerate(relations)
    ]
    write_table(folder / "osm_relations.parquet", "osm_relations", rows)


def test_grid_join_matches_brute_force(spark):
    rng = random.Random(0)

    def make_star(x, y, radius, num_vertices):
        polar_coords = [
            (2 * math.pi * n / num_vertices, radius * rng.uniform(0.3, 1))
            for n in range(num_vertices)
        ]
        return [
            [
                float(round(x + distance * math.cos(angle))),
                float(round(y + distance * math.sin(angle))),
            ]
            for angle, distance in polar_coords
        ]

    sizes = [(2, 3), (6, 9), (15, 200), (1e6, 5), (0, 1), (1e300, 7)] * 3
    centres = [(rng.randrange(-9, 9), rng.randrange(-9, 9)) for _ in sizes]
    polygons = [
        (n, [make_star(*centre, *size), make_star(*centre, 4, 5)])
        for n, (centre, size) in enumerate(zip(centres, sizes))
    ]
    points = [(float(x), float(y)) for x in range(-12, 12) for y in range(-12, 12)] + [
        (1e299, -3.0),
        (0.5, 0.25),
    ]
    joined_df = join_covering_polygons(
        spark.createDataFrame(points, "x double, y double"),
        spark.createDataFrame(
            polygons, "polygon int, rings array<array<array<double>>>"
        ),
    )
    assert_rows(
        joined_df,
        [
            (*point, n)
            for point in points
            for n, rings in polygons
            if v.covers(rings, point)
        ],
    )
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)


def test_points_are_not_shuffled_to_cells_without_polygons(spark):
    def count_shuffled_rows(node):
        row_count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return row_count + sum(
            count_shuffled_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    polygons = [(n, [[[0.0, 0.0], [2.0**n, 0.0], [0.0, 2.0**n]]]) for n in range(10)]
    points = spark.range(2_000).selectExpr("id * 5000D + 0.25 AS x", "0.25D AS y")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = join_covering_polygons(
            points,
            spark.createDataFrame(
                polygons, "polygon int, rings array<array<array<double>>>"
            ),
        )
        assert sorted(joined_df.collect()) == [(0.25, 0.25, n) for n in range(10)]
        assert (
            0
            < count_shuffled_rows(joined_df._jdf.queryExecution().executedPlan())
            < 500
        )


def test_joins_points_to_areas_across_files(spark, tmp_path):
    overlapping = {
        "type": "MultiPolygon",
        "coordinates": [[b.square(0, 0, 2)[:-1]], [b.square(1, 1, 2)]],
    }
    points = [
        b.feature({"at": name}, b.point(n, n))
        for name, n in (("both", 1.5), ("rim", 4), ("hole", 5), ("far", 99))
    ]
    files = {
        "p.json": b.feature_collection(*points, points[1]),
        "zone.json": b.feature_collection(b.feature({"z": 1}, overlapping)),
    }
    files |= {
        "lot.shp": b.shp(b.shape(5, b.square(0, 0, 9), b.square(4, 4, 2, False))),
        "lot.dbf": b.dbf([], (" ",)),
    }
    write_files(tmp_path, files)
    joined_df = spatial.join_points_to_areas(spark, "", folder=tmp_path).selectExpr(
        "get_json_object(features, '$.at')", "area_source"
    )
    assert_rows(
        joined_df,
        [
            ("both", "zone.json"),
            ("both", "lot.shp"),
            *[("rim", "lot.shp")] * 2,
            ("hole", None),
            ("far", None),
        ],
    )


def test_holes_are_assigned_to_smallest_enclosing_shell(spark, tmp_path):
    squares = {
        "outer": [(0, 0, 20), (4, 4, 8), (4, 4, 8)],
        "inner": [(2, 2, 14), (4, 4, 1), (19, 19, 5)],
    }
    rings = [
        (role, list(map(list, b.square(*square))))
        for role in squares
        for square in squares[role]
    ]
    ways = [[4 * n + corner % 4 for corner in range(5)] for n in range(len(rings))] + [
        [1, 5]
    ]
    members = [("way", n, role) for n, (role, _) in enumerate(rings)] + [
        ("way", 6, "outer")
    ]
    write_extract(
        tmp_path,
        [coords for _, ring in rings for coords in ring[:4]],
        ways,
        [members, members[3:4], []],
        "multipolygon",
    )
    expected = v.wkt(
        v.shape(
            "MultiPolygon",
            [[rings[n][1] for n in polygon] for polygon in ([0, 3], [1, 4], [2])],
        )
    )
    areas_df = street_maps.osm_area_polygons(spark, tmp_path)
    assert_rows(
        areas_df,
        [
            (1, 0, 3, 2, 1, 1, expected),
            (1, 1, 0, 0, 1, 0, None),
            (1, 2, 0, 0, 0, 0, None),
        ],
    )


def test_relation_extents_avoid_join_explosion_on_long_cycle(spark, tmp_path):
    # Joining all pairs of these relations to their nodes would produce 100 million rows.
    nodes = [(n % 100, n // 2_000) for n in range(100_000)]
    ways = [list(range(100 * n, 100 * n + 100)) for n in range(1_000)]
    cycle = [[("way", n, ""), ("relation", (n + 1) % 1_000, "")] for n in range(1_000)]
    write_extract(
        tmp_path,
        [*nodes, (-1, -1)],
        ways,
        [*cycle, [("relation", 5, ""), ("node", 100_000, "")]],
        "site",
    )
    expected = [(1, n, 100_000, 0.0, 0.0, 99.0, 49.0) for n in range(1_000)] + [
        (1, 1_000, 100_001, -1.0, -1.0, 99.0, 49.0)
    ]
    assert_rows(street_maps.osm_relation_extents(spark, tmp_path), expected)


def test_geoparquet_files_include_geo_metadata(spark, tmp_path):
    line = {"type": "LineString", "coordinates": [[3, 1, 7], [-2, 4, 7]]}
    lon_lat_geojson = b.feature_collection(
        b.feature({"n": 1, "a.b": [1]}), b.feature({"n": 2.0}, line), {"geometry": None}
    )
    write_files(
        tmp_path / "in",
        {
            "degrees.json": lon_lat_geojson,
            "metres.json": b.feature_collection(b.feature({}, b.point(5e5, 0))),
        },
    )
    specs = [
        DatasetSpec([f"{name}.json"], name, expose_fields=["n", "a.b"])
        for name in ("degrees", "metres", "none")
    ]
    sync(
        FolderStore(spark, tmp_path / "in"),
        SyncConfig(specs, layout=GEOPARQUET),
        Target(spark, tmp_path / "out"),
    )

    files = {
        spec.name: pq.ParquetFile(*(tmp_path / "out" / spec.name).glob("*/*"))
        for spec in specs
    }
    geo_meta = {
        name: json.loads(file.metadata.metadata[b"geo"]) for name, file in files.items()
    }
    covering = {
        "bbox": {
            bound: ["_sdc_bbox", bound] for bound in ("xmin", "ymin", "xmax", "ymax")
        }
    }
    for name, geometry_types in (
        ("degrees", ["Point", "LineString Z"]),
        ("metres", ["Point"]),
        ("none", []),
    ):
        column_meta = {
            "encoding": "WKB",
            "geometry_types": geometry_types,
            "covering": covering,
        } | ({"crs": None} if name == "metres" else {})
        assert geo_meta[name] == {
            "version": "1.1.0",
            "primary_column": "geometry",
            "columns": {"geometry": column_meta},
        }
    stored = files["degrees"].read().to_pydict()
    assert (stored["n"], stored["a.b"], stored["features"]) == (
        [1, 2, None],
        ["[1]", None, None],
        ["{}"] * 3,
    )
    assert stored["geometry"] == [
        b.wkb(1, (1.5, 2.5)),
        b.wkb(1002, [(3, 1, 7), (-2, 4, 7)]),
        None,
    ]
    assert stored["_sdc_bbox"][1:] == [
        {"xmin": -2, "ymin": 1, "xmax": 3, "ymax": 4},
        None,
    ]
