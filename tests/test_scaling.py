"""Scalability tests: skew handling, graph contraction, scan pruning and avoiding per-row Python."""

import json
import random
import re
import time
from functools import reduce
from itertools import pairwise

import pytest

from geosluice.functions.geometry import geojson_to_wkt
from geosluice.operators.graphs import group_by_shared_keys, shortest_paths
from geosluice.operators.relational import (
    Ordering,
    prefilter_by_bitmap,
    with_adjacent_value,
)
from geosluice.operators.ways import with_points
from geosluice.plans.registry import read_dataset
from geosluice.queries import datasets, features, mapping, profiles, state, street_maps
from geosluice.storage import StagingArea
from tests.builders import point
from tests.model.street_map_jobs import find_connected_components
from tests.model.values import wkt
from tests.support import assert_rows, get_physical_plan, settings

UNTRUNCATED_PLAN_SETTINGS = {
    "spark.sql.maxMetadataStringLength": "10000",
    "spark.sql.debug.maxToStringFields": "1000",
}


def test_hot_node_key_triggers_skew_join(spark):
    ways_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id % 1 AS extract", "id AS way", "array(0, id, id + 1) AS node_refs"
    )
    nodes_df = spark.range(60_001).selectExpr(
        "id % 1 AS extract", "id AS node_id", "0D AS lon", "0D AS lat"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, skew_join_conf):
        lines_df = with_points(
            ways_df, nodes_df.dropDuplicates(["extract", "node_id"]), "extract", "way"
        )
        total_df = lines_df.selectExpr("sum(size(points))")
        assert total_df.collect() == [(180_000,)]
    assert "skew=true" in get_physical_plan(total_df)


def test_join_keys_match_across_integer_types(spark):
    ways_df = spark.sql("SELECT 1 AS extract, 1 AS way, array(1L, 2L) AS node_refs")
    nodes_df = spark.range(3).selectExpr(
        "1L AS extract", "int(id) AS node_id", "double(id) AS lon", "0D AS lat"
    )
    assert with_points(ways_df, nodes_df, "extract", "way").first().points == [
        [1, 0],
        [2, 0],
    ]


def test_bitmap_prefilter_keeps_matching_rows(spark):
    keys_df = spark.createDataFrame([(-7,), (5,), (5,), (None,), (2**40,)], "id bigint")
    df = spark.range(-100, 100).union(spark.range(2**40, 2**40 + 9))
    assert_rows(prefilter_by_bitmap(df, keys_df, "id"), [(-7,), (5,), (2**40,)])


def test_geometry_collection_rendering_scales_linearly(spark):
    def make_collection(*members):
        return {"type": "GeometryCollection", "geometries": list(members)}

    deeply_nested = reduce(
        lambda acc, _: make_collection(make_collection(), acc), range(100), point(1, 2)
    )
    geometries = [
        make_collection(*[point(1, 2)] * 20_000),
        make_collection(*[make_collection(point(1, 2)), make_collection()] * 5_000),
        deeply_nested,
    ]
    start = time.perf_counter()
    geojson_df = spark.createDataFrame(
        [(json.dumps(geom),) for geom in geometries], "text_in string"
    )
    assert_rows(
        geojson_df.selectExpr(geojson_to_wkt("text_in", 7)),
        [(wkt(geom),) for geom in geometries],
    )
    assert time.perf_counter() - start < 30


@pytest.mark.parametrize("later", [False, True])
def test_adjacent_values_match_lag_and_lead_across_minute_and_day_boundaries(
    spark, later
):
    df = spark.range(3_000).selectExpr(
        "id % 3 AS k",
        "timestamp_millis(id * id * 7 + id * id * id div 20 - 200000) AS time",
        "nullif(id % 5, 0) AS value",
    )
    window_expr = (
        f"{'lead' if later else 'lag'}(value) OVER (PARTITION BY k ORDER BY time)"
    )
    result_df = with_adjacent_value(
        df, ["k"], Ordering.by_time("time"), "value", "other", later=later
    )
    assert_rows(result_df, df.selectExpr("*", window_expr).collect())


@pytest.mark.parametrize(
    "edges_per_task", [100, 100_000], ids=["many tasks", "one task"]
)
def test_connected_components_match_reference_model(spark, edges_per_task):
    rng = random.Random(0)
    chain = rng.sample(range(-500, 500), 600)
    edges = [
        (1, item, shared_key)
        for shared_key, pair in enumerate(pairwise(chain))
        for item in pair
    ]
    edges += [(1, item, -1) for item in range(1_000, 1_500)]
    edges += [(2, rng.randrange(400), rng.randrange(700)) for _ in range(600)]
    keys_by_item = {}
    for scope, item, shared_key in edges:
        keys_by_item.setdefault((scope, item), []).append((scope, shared_key))
    expected = [
        (*member, group[0][1])
        for group in find_connected_components(keys_by_item)
        if len(group) > 1
        for member in group
    ]

    edges_df = spark.createDataFrame(edges, "scope bigint, item bigint, joint bigint")
    assert_rows(
        group_by_shared_keys(edges_df, ["scope"], StagingArea(spark), edges_per_task),
        expected,
    )


def test_shortest_paths_on_long_cycle(spark):
    edges_df = spark.range(40).selectExpr(
        "1 AS scope", "id AS source", "(id + 1) % 40 AS target"
    )
    expected = [(a, b, (b - a - 1) % 40 + 1) for a in range(40) for b in range(40)]
    assert_rows(
        shortest_paths(edges_df, ["scope"], StagingArea(spark)).drop("scope"), expected
    )


def test_text_format_and_feed_plans_avoid_python_udfs_and_cross_joins(spark, sample):
    store = datasets.open_landing_store(spark, sample)
    specs = (datasets.PLACES, datasets.TRACES, datasets.STREET_MAP_XML)
    jobs = (
        features.feature_changes,
        profiles.infer_nested_schema,
        street_maps.osm_route_lines,
    )
    jobs += (state.sync_backlog,)
    for df in [
        *(read_dataset(store, spec) for spec in specs),
        *(job(spark, sample) for job in jobs),
    ]:
        assert not re.search(
            "Python|Arrow|Cartesian|NestedLoop|SinglePartition", get_physical_plan(df)
        )


def test_scans_prune_columns_and_push_down_filters(spark, sample):
    with settings(spark, UNTRUNCATED_PLAN_SETTINGS):
        geometry_plan = get_physical_plan(features.geometry_wkt(spark, sample))
        listing_plan = get_physical_plan(
            datasets.open_landing_store(spark, sample).listing(["osm/**/*"])
        )
    assert "ReadSchema: struct<record_id:bigint,geometry_json:string>" in geometry_plan
    scans = [line for line in listing_plan.splitlines() if "FileScan" in line]
    assert all("StringStartsWith(file_path,osm/)" in scan for scan in scans)
    assert all("IsNull(file_bytes)" in scan for scan in scans if "file_bytes" in scan)


def test_property_filter_does_not_reparse_json(spark, sample):
    with settings(spark, UNTRUNCATED_PLAN_SETTINGS):
        plan = get_physical_plan(mapping.map_filter_rows(spark, sample))
    assert plan.count("from_json") == plan.count("FileScan")
