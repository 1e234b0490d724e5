"""Example-based and property-based tests for the scalar functions."""

import json

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from geosluice.functions import geometry, json_values, paths, properties, times
from geosluice.functions.sql import literal
from geosluice.session import prepare_session
from tests.model import values as v

hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
number_strategy = st.integers(-(10**20), 10**20) | st.floats(-1e36, 1e36).map(
    lambda x: float(f"{x:.15g}")
)
json_value = st.recursive(
    st.none()
    | st.booleans()
    | number_strategy.filter(lambda x: not 0 < abs(x) < 1e-300)
    | st.text(max_size=6),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=6,
)


@st.composite
def simple_shapes(draw):
    geometry_type = draw(st.sampled_from(sorted(v.COORDINATE_DEPTH)))
    coordinates = st.lists(
        st.integers(-(10**12), 10**12).map(lambda n: n / 1e8), min_size=2, max_size=2
    )
    for _ in range(v.COORDINATE_DEPTH[geometry_type]):
        coordinates = st.lists(coordinates, min_size=1, max_size=2)
    return v.shape(geometry_type, draw(coordinates | st.just([])))


shapes = st.recursive(
    simple_shapes(),
    lambda children: st.lists(children, max_size=3).map(
        lambda m: {"type": "GeometryCollection", "geometries": m}
    ),
    max_leaves=4,
)


def evaluate(spark, expression, inputs):
    df = (
        prepare_session(spark)
        .range(1)
        .selectExpr(f"explode({literal(list(inputs))}) AS text")
    )
    return [row[0] for row in df.selectExpr(expression).collect()]


def assert_expression_results(spark, expression, expected):
    assert dict(zip(expected, evaluate(spark, expression, expected))) == expected


def test_sql_literal_round_trips_special_characters(spark):
    inputs = [
        "it's",
        "back\\slash\\'",
        "${spark.app.name}",
        "\\u0041",
        "line\nbreak",
        '%_`"',
        "🌲",
    ]
    assert evaluate(spark, "text", inputs) == inputs


@hypothesis_settings
@given(values=st.lists(json_value, min_size=30, max_size=30))
def test_canonical_json_is_exact_and_idempotent(spark, values):
    expression = properties.canonical_properties("text")
    canonical = evaluate(
        spark, expression, [json.dumps({"Value": value}, indent=1) for value in values]
    )
    assert canonical == [v.to_canonical_json({"value": value}) for value in values]
    assert evaluate(spark, expression, canonical) == canonical


@hypothesis_settings
@given(geometries=st.lists(shapes, min_size=20, max_size=20))
def test_geometry_renders_as_wkt_and_round_trips_as_geojson(spark, geometries):
    geometry_expr = geometry.parse_geojson("text")
    expression = f"array({geometry.to_wkt(geometry_expr, 7)}, {geometry.to_geojson(geometry_expr)})"
    rendered = evaluate(spark, expression, map(json.dumps, geometries))
    assert rendered == [[v.wkt(geom), v.geojson(geom)] for geom in geometries]


def test_wkt_formatting(spark):
    line = {"type": "LineString", "coordinates": [[1, 2], [3, 4]]}
    cases = {
        "POINT Z (1.0 2.0 3.0)": {"type": "Point", "coordinates": [1, 2, 3]},
        "MULTIPOINT ((1.0 2.0), (3.0 4.0))": {**line, "type": "MultiPoint"},
        "MULTIPOLYGON (((1.0 2.0), (3.0 4.0)), ((5.0 6.0)))": v.shape(
            "MultiPolygon", [[[[1, 2]], [[3, 4]]], [[[5, 6]]]]
        ),
        "GEOMETRYCOLLECTION (POLYGON EMPTY, LINESTRING (1.0 2.0, 3.0 4.0))": {
            "type": "GeometryCollection",
            "geometries": [v.shape("Polygon", []), line],
        },
    }
    assert_expression_results(
        spark,
        geometry.geojson_to_wkt("text", 1),
        {json.dumps(geom): wkt for wkt, geom in cases.items()},
    )


def test_wkt_defaults_to_sixteen_decimals_without_scientific_notation(spark):
    point = json.dumps(v.shape("Point", [1e-6, 1.2e7]))
    full_precision_wkt = "POINT (0.0000010000000000 12000000.0000000000000000)"
    assert_expression_results(
        spark, geometry.geojson_to_wkt("text"), {point: full_precision_wkt}
    )
    assert_expression_results(
        spark, geometry.geojson_to_wkt("text", 0), {point: "POINT (0 12000000)"}
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "bigint",
            {
                "12.0": 12,
                "1e2": 100,
                "2.5": None,
                '"7"': None,
                "true": None,
                "1e19": None,
            },
        ),
        ("double", {"2": 2.0, '"2"': None, "false": None}),
        ("boolean", {"false": False, '"true"': None, "1": None}),
        (
            "string",
            {
                '" a "': " a ",
                "2.50": "2.5",
                '{"b":1,"a":2}': '{"a":2,"b":1}',
                "null": None,
            },
        ),
        ("array<bigint>", {"[1, 2.0]": [1, 2], "[1, 2.5]": None, "[]": [], "1": None}),
        ("array<array<string>>", {'[["a"], []]': [["a"], []], '[["a"], [1]]': None}),
    ],
)
def test_as_type_does_not_coerce_mismatched_values(spark, data_type, expected):
    assert_expression_results(
        spark, json_values.as_type("parse_json(text)", data_type), expected
    )


@pytest.mark.parametrize(
    ("glob", "expected"),
    [
        (
            "a/**/*.shp",
            {"a/x.shp": True, "a/b/c/x.shp": True, "a/x.SHP": False, "ab/x.shp": False},
        ),
        (
            "a/*/q?.json",
            {"a/b/q1.json": True, "a/b/c/q1.json": False, "a/b/q/.json": False},
        ),
        ("[a]+{b} %20$.(x)", {"[a]+{b} %20$.(x)": True, "aab %20$.x": False}),
    ],
)
def test_glob_matching(spark, glob, expected):
    assert_expression_results(spark, paths.matches_any("text", [glob]), expected)


def test_glob_folders_returns_only_outermost_literal_prefixes():
    assert paths.glob_folders(["a/b/*.x", "a/**/y", "ab/c/d.json"]) == ["a/", "ab/c/"]
    assert paths.glob_folders(["a/*", "*.json"]) == [""]
    other_roots = ["../", "../../a/", "./", "/a/", "s3://b/"]
    assert paths.glob_folders(["*", *(folder + "*" for folder in other_roots)]) == [
        "",
        *other_roots,
    ]


def test_folders_that_cannot_match_any_glob_are_pruned():
    globs = ["*.json", "a/b/**/*.shp", "c/*/x.gpx"]
    folders = ["", "a/", "a/b/", "a/b/1/2/", "a/z/", "c/", "c/1/", "c/1/2/", "d/"]
    assert [f for f in folders if not paths.may_contain_matches(f, globs)] == [
        "a/z/",
        "c/1/2/",
        "d/",
    ]


def test_timestamp_parsing_ignores_session_time_zone(spark):
    expected = {
        "1970-01-01T00:00:01": 1,
        "1970-01-01T01:00:00+01:00": 0,
        "1970-01-01": None,
    }
    assert_expression_results(
        spark, f"unix_seconds({times.parse_iso_timestamp('text')})", expected
    )


@pytest.mark.parametrize("decimals", [8, 16, 18])
def test_high_precision_wkt_rounds_from_exact_double_value(spark, decimals):
    numbers = [
        46.1,
        11.4646872,
        -0.0,
        1 - 2**-53,
        2**-9,
        3 * 2**-17,
        5e-17,
        1e-300,
        2.0**60,
    ]
    numbers += [(-1.37) ** n for n in range(-130, 100)]
    line = json.dumps(
        {"type": "LineString", "coordinates": [[number, 0] for number in numbers]}
    )
    (rendered,) = (
        spark.range(1)
        .selectExpr(geometry.geojson_to_wkt(literal(line), decimals))
        .first()
    )
    assert (
        rendered
        == f"LINESTRING ({', '.join(f'{number:.{decimals}f} {0:.{decimals}f}' for number in numbers)})"
    )
