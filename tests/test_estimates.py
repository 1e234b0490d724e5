"""Check that approximate and ML jobs stay within their documented bounds."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from geosluice import Target
from geosluice.operators.learning import learn_centres
from geosluice.operators.profiling import estimate_cardinality, sample_per_dataset
from geosluice.queries import features, models, profiles, street_maps
from geosluice.storage import StagingArea
from tests.model import feed_jobs, street_map_jobs
from tests.model import values as v
from tests.support import assert_rows, get_data_folder, load_tables


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_cardinality_is_close_to_exact_count(spark, folder):
    property_values = feed_jobs.collect_property_values(load_tables(folder))
    json_values = {
        key: [v.to_canonical_json(x) for x in values if x is not None]
        for key, values in property_values.items()
    }
    rows = profiles.approx_property_cardinality(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in json_values.items() if values
    )
    for row in rows:
        assert row.approx_distinct == pytest.approx(
            len(set(json_values[row[:2]])), rel=0.05, abs=2
        )


def test_approx_cardinality_stays_accurate_beyond_sketch_size(spark):
    records_df = spark.range(400_000).selectExpr(
        "'d' AS dataset", "map('p', cast(id div 2 AS variant)) AS features"
    )
    assert estimate_cardinality(records_df).first().approx_distinct == pytest.approx(
        200_000, rel=0.05
    )


def test_vertex_quantiles_are_within_rank_tolerance(spark, folder):
    geometries = [
        (row.dataset, feed_jobs.geometry(row))
        for row in load_tables(folder).geo_features
    ]
    groups = v.group_by(
        (item for item in geometries if item[1]),
        lambda item: (item[0], item[1]["type"]),
    )
    rows = profiles.approx_vertex_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        vertex_counts = np.array(
            [len(v.get_positions(geom)) for _, geom in groups[row[:2]]]
        )
        assert (row.geometry_count, row.max_vertices) == (
            len(vertex_counts),
            vertex_counts.max(),
        )
        for probability, quantile in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert quantile in vertex_counts
            assert (vertex_counts < quantile).sum() <= (probability + 0.005) * len(
                vertex_counts
            ) + 1
            assert (vertex_counts <= quantile).sum() >= (probability - 0.005) * len(
                vertex_counts
            ) - 1


def test_frequent_tags_are_all_found_and_counted(spark, folder):
    tables = load_tables(folder)
    rows = [*tables.osm_nodes, *tables.osm_ways, *tables.osm_relations]
    counts = Counter(tag for row in rows for tag in street_map_jobs.tags(row).items())
    expected = [
        (*tag, n, counts.total())
        for tag, n in counts.items()
        if n >= 0.005 * counts.total()
    ]
    assert_rows(street_maps.approx_frequent_tags(spark, folder), expected)


def test_sample_larger_than_dataset_gives_exact_frequencies(spark, folder):
    tables = load_tables(folder)
    row_counts = Counter(row.dataset for row in tables.geo_features)
    expected = [
        (dataset, name, row_counts[dataset], len(values) / row_counts[dataset])
        for (dataset, name), values in feed_jobs.collect_property_values(tables).items()
    ]
    assert_rows(profiles.sampled_schema_discovery(spark, folder), expected)


def test_sample_has_exact_size_is_uniform_and_ignores_partitioning(spark):
    df = spark.range(100_000).selectExpr(
        "id", "if(id < 10, 'small', 'large') AS dataset"
    )
    sampled_rows = sample_per_dataset(df, 5_000, "id", StagingArea(spark)).collect()
    assert Counter(row[:1] + row[2:] for row in sampled_rows) == {
        ("large", 5_000): 5_000,
        ("small", 10): 10,
    }
    assert np.mean([row.id < 30_000 for row in sampled_rows]) == pytest.approx(
        0.3, abs=0.03
    )
    assert_rows(
        sample_per_dataset(df.repartition(7), 5_000, "id", StagingArea(spark)),
        sampled_rows,
    )


def test_amenity_model_beats_majority_class_baseline(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    places = [
        row
        for row in feed_jobs.deduplicate_records(load_tables(folder))
        if row.dataset == "places"
    ]
    labels = {
        row.record_id: feed_jobs.category(feed_jobs.bag(row).get("amenity"))
        for row in places
    }
    train_ids = {
        row.record_id
        for row in places
        if labels[row.record_id] and not (row.feature_id or "").endswith(("0", "5"))
    }
    label_counts = Counter(labels[key] for key in train_ids)

    rows = models.learn_missing_amenity(spark, folder, str(tmp_path)).collect()
    assert {row.record_id: row.label for row in rows} == {
        k: labels[k] for k in set(labels) - train_ids
    }
    assert {row.predicted for row in rows} <= set(label_counts)
    held_out = [row for row in rows if row.label]
    accuracy = np.mean([row.label == row.predicted for row in held_out])
    assert (
        accuracy
        > np.mean(
            [row.label == max(label_counts, key=label_counts.get) for row in held_out]
        )
        + 0.15
    )

    saved_model = PipelineModel.load(str(tmp_path / models.AMENITY_MODEL))
    scoring_df = models.build_amenity_examples(features.read_feed(spark, folder))
    predictions = dict(
        saved_model.transform(scoring_df).select("record_id", "predicted").collect()
    )
    assert all(predictions[row.record_id] == row.predicted for row in rows)


def test_spatial_partitions_are_compact_and_assign_points_to_nearest_centroid(
    spark, folder, tmp_path
):
    geometries = {
        row.record_id: feed_jobs.geometry(row)
        for row in feed_jobs.deduplicate_records(load_tables(folder))
    }
    points = {
        (key, *geom["coordinates"][:2])
        for key, geom in geometries.items()
        if geom
        and geom["type"] == "Point"
        and geom["coordinates"]
        and v.is_valid_lon_lat(*geom["coordinates"][:2])
    }
    rows = models.learn_spatial_partitions(spark, folder, str(tmp_path)).collect()
    assert sorted(row[:3] for row in rows) == sorted(points)

    centroids = np.array(
        sorted(Target(spark, tmp_path).read(models.CENTRES).collect())
    )[:, 1:]
    coordinates = np.array([(row.x, row.y) for row in rows])
    squared_distances = ((coordinates[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) <= 16
    assert [row[3:] for row in rows] == [
        (index, *centroids[index]) for index in squared_distances.argmin(axis=1)
    ]
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.15 * ((coordinates - coordinates.mean(axis=0)) ** 2).sum()
    )


def test_centroids_split_dense_cluster_despite_outlier_and_ignore_partitioning(spark):
    rng = random.Random(0)
    coordinates = [(rng.gauss(11, 0.1), rng.gauss(46, 0.1)) for _ in range(20_000)] + [
        (15.0, 50.0)
    ]
    points_df = spark.createDataFrame(coordinates, "x double, y double")
    centroids = learn_centres(points_df, 16)
    mean_squared_distance = (
        ((np.array(coordinates)[:, None] - centroids) ** 2)
        .sum(axis=2)
        .min(axis=1)
        .mean()
    )
    assert mean_squared_distance <= 0.15 * np.var(coordinates, axis=0).sum()
    assert learn_centres(points_df.repartition(5), 16) == centroids
    assert learn_centres(points_df.limit(0), 16) == []
