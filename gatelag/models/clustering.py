"""K-means clustering on standardized columns."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gatelag.concurrency import map_concurrently
from gatelag.functions.draws import SEED
from gatelag.operators.profile import describe_columns
from gatelag.workspace import materialize

POINTS_PER_TASK = 100_000


def cluster_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    n_clusters: int,
    output_col: str,
    n_starts: int = 3,
) -> DataFrame:
    """Add a zero-based cluster id as ``output_col``, based on ``feature_cols``, which must have no missing values.

    Features are standardized so that their units do not matter. K-means can converge to a poor local optimum, so
    the best of ``n_starts`` runs is kept. Rows are sorted by ``key_cols`` to make initialization reproducible.
    """
    df = materialize(df)
    column_stats = {
        row.column_name: row for row in describe_columns(df, feature_cols).collect()
    }
    n_rows = column_stats[feature_cols[0]].n_values
    if n_rows == 0:
        return df.withColumn(output_col, F.lit(0))

    feature_vector = array_to_vector(
        F.array(*[_standardize(column_stats[name]) for name in feature_cols])
    )
    points = df.repartition(
        math.ceil(n_rows / POINTS_PER_TASK), *key_cols
    ).sortWithinPartitions(*key_cols)
    points = materialize(points.withColumn("point", feature_vector))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            featuresCol="point",
            predictionCol=output_col,
            k=n_clusters,
            seed=seed,
            tol=0.01,
        ).fit(points)

    models = map_concurrently(df.sparkSession, fit, range(SEED, SEED + n_starts))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("point")
    )


def _standardize(stats: Row) -> Column:
    """Return the z-score, or 0 if the column is constant up to rounding error (e.g. means of identical values)."""
    if math.isclose(stats.min_value, stats.max_value, rel_tol=1e-12):
        return F.lit(0.0)
    return (F.col(stats.column_name) - stats.mean_value) / stats.stddev_value
