"""Small models trained on loaded features. Model size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from geosluice.functions.json_values import as_string
from geosluice.functions.properties import get_property
from geosluice.functions.sql import literal
from geosluice.operators.relational import summarize

Centroids = list[tuple[float, float]]

# Less smoothing would overfit to proper names, and more buckets would bias the model towards common labels.
_TOKEN_BUCKETS, _SMOOTHING = 1 << 12, 0.15
_CELLS_PER_DEVIATION = 16


def feature_tokens(
    properties: str, text_property: str, excluded_keys: Sequence[str]
) -> str:
    """Build SQL for tokens: the words of ``text_property`` and each property name not in ``excluded_keys``."""
    text_expr = (
        f"lower(coalesce({as_string(get_property(properties, text_property))}, ''))"
    )
    keys_expr = f"array_except(map_keys({properties}), {literal(list(excluded_keys))})"
    return rf"""concat(array_distinct(regexp_extract_all({text_expr}, r'\p{{L}}+', 0)),
        transform({keys_expr}, name -> 'has ' || name))"""


def train_classifier(training_df: DataFrame) -> PipelineModel:
    """Train a naive Bayes model that predicts ``label`` from ``tokens`` into a ``predicted`` column.

    Training only sums integer counts, so it does not depend on row order. Feature hashing covers
    every token, so the model has a fixed number of weights per label and no vocabulary.
    """
    label_indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(
        training_df
    )
    stages = [
        HashingTF(numFeatures=_TOKEN_BUCKETS, inputCol="tokens", outputCol="counts"),
        NaiveBayes(
            featuresCol="counts",
            labelCol="label_index",
            smoothing=_SMOOTHING,
            probabilityCol="",
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(training_df))


def learn_centres(points: DataFrame, num_clusters: int, seed: int = 0) -> Centroids:
    """Fit k-means to the ``(x, y)`` points and return at most ``num_clusters`` sorted centroids.

    Points are pre-aggregated into grid cells that widen with distance from the mean. This limits the
    grid to a few hundred cells per axis regardless of outliers, so k-means iterates over this
    summary instead of the full data. Exact sums make the result independent of partitioning.
    """
    mean_x_expr, mean_y_expr = (
        f"double(avg(cast({axis} AS decimal(27, 9))))" for axis in "xy"
    )
    mean_square_expr = "double(avg(cast(x * x + y * y AS decimal(34, 16))))"
    mean_x, mean_y, mean_square = points.selectExpr(
        mean_x_expr, mean_y_expr, mean_square_expr
    ).first()
    if mean_x is None:
        return []
    stddev = max(mean_square - mean_x * mean_x - mean_y * mean_y, 1e-12) ** 0.5
    cell_keys = [
        f"floor({_CELLS_PER_DEVIATION} * asinh(({axis} - {literal(mean)}) / {literal(stddev)}))"
        for axis, mean in (("x", mean_x), ("y", mean_y))
    ]
    cells = summarize(
        points,
        cell_keys,
        f"array({mean_x_expr}, {mean_y_expr}) AS middle",
        "count(*) AS weight",
    )
    summary = cells.repartition(1).sortWithinPartitions("middle")
    summary = summary.withColumn("features", array_to_vector(summary.middle))
    model = KMeans(k=num_clusters, seed=seed, weightCol="weight", tol=stddev / 100).fit(
        summary
    )
    return sorted({(float(x), float(y)) for x, y in model.clusterCenters()})


def with_region(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add ``region``, the index of each point's nearest centroid, and that centroid's coordinates."""
    candidates = [
        f"""struct(hypot(x - {literal(x)}, y - {literal(y)}) AS distance, {region} AS region,
            {literal(x)} AS centre_x, {literal(y)} AS centre_y)"""
        for region, (x, y) in enumerate(centroids or [(0.0, 0.0)])
    ]
    nearest = points.selectExpr(
        "*", f"array_min(array({', '.join(candidates)})) AS nearest"
    )
    return nearest.selectExpr("* EXCEPT (nearest)", "nearest.* EXCEPT (distance)")
