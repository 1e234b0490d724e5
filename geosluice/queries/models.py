"""Train and save models on the feature feed so that later loads can apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosluice.functions.geometry import geometry_type, in_degrees, flatten_positions
from geosluice.functions.json_values import as_string
from geosluice.operators import learning
from geosluice.operators.feed import with_features, with_shape, drop_replays
from geosluice.operators.relational import create_literal_frame, filter_without_pushdown
from geosluice.queries.features import read_feed
from geosluice.sinks.target import Target
from geosluice.storage import StagingArea, new_output_folder

AMENITY_MODEL = "amenity_model"
CENTRES = "centres"

_EXCLUDED_PROPERTIES = ("amenity", "id", "@id")


def build_amenity_examples(feed: DataFrame) -> DataFrame:
    """Build the amenity model's input from the places dataset: ``tokens`` and a nullable ``label``."""
    places = with_features(
        drop_replays(feed.drop("geometry_json")).filter("dataset = 'places'")
    )
    amenity = as_string("features['amenity']")
    return places.selectExpr(
        "record_id",
        "feature_id",
        f"nullif(lower(trim({amenity})), '') AS label",
        f"{learning.feature_tokens('features', 'name', _EXCLUDED_PROPERTIES)} AS tokens",
    )


def learn_missing_amenity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the amenity of unlabelled places from their names and properties.

    Labelled places whose id ends in 0 or 5 are held out and also predicted, to measure accuracy.
    """
    train_flag_expr = "label IS NOT NULL AND (right(feature_id, 1) IN ('0', '5')) IS NOT TRUE AS trains"
    with StagingArea(spark) as staging:
        places = staging.stage(
            build_amenity_examples(read_feed(spark, data_dir)).selectExpr(
                "*", train_flag_expr
            )
        )
        train_df = places.filter("trains")
        inference_df = places.filter("NOT trains")
        if train_df.isEmpty():
            return staging.keep(
                inference_df.selectExpr(
                    "record_id", "label", "string(NULL) AS predicted"
                )
            )
        model = learning.train_classifier(train_df)
        model.save(f"{output or new_output_folder(spark)}/{AMENITY_MODEL}")
        return staging.keep(
            model.transform(inference_df).select("record_id", "label", "predicted")
        )


def learn_spatial_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None, num_regions: int = 16
) -> DataFrame:
    """Cluster points into compact regions so that output can be partitioned by location."""
    shapes = with_shape(
        drop_replays(read_feed(spark, data_dir).drop("properties_json"))
    )
    point = f"if({geometry_type('shape')} = 'Point', get({flatten_positions('shape')}, 0), NULL)"
    coordinates = shapes.selectExpr("record_id", f"{point}[0] AS x", f"{point}[1] AS y")
    with StagingArea(spark) as staging:
        points = staging.stage(
            filter_without_pushdown(coordinates, in_degrees("x", "y"))
        )
        centres = learning.learn_centres(points, num_regions)
        centre_rows = [(region, x, y) for region, (x, y) in enumerate(centres)]
        centres_df = create_literal_frame(
            spark, "region int, x double, y double", centre_rows
        )
        Target(spark, output).publish(**{CENTRES: centres_df})
        return staging.keep(learning.with_region(points, centres))
