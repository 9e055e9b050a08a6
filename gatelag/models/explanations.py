"""Decompose a regression forest's predictions into per-feature contributions.

The change in node mean at each split is attributed to the split feature (Saabas path attribution).
The mean of the root nodes plus all contributions equals the prediction.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from gatelag.columns import FLIGHT_ID
from gatelag.models.encoding import FLIGHT_FEATURES, FeatureSet
from gatelag.models.nodes import ForestNodes, forest_nodes, slot_values, sum_over_trees


def explain_predictions(
    model: PipelineModel,
    df: DataFrame,
    features: FeatureSet = FLIGHT_FEATURES,
    key: str = FLIGHT_ID,
) -> DataFrame:
    """Return each row's key, ``prediction``, the forest's ``baseline`` and one ``<feature>_effect`` per feature."""
    spark = df.sparkSession
    forest = forest_nodes(spark, model.stages[-1])
    broadcast_contributions = spark.sparkContext.broadcast(
        _compute_path_contributions(forest)
    )
    baseline = float(forest.outputs[forest.roots, -1].mean())
    output_cols = [
        "prediction",
        "baseline",
        *[f"{name}_effect" for name in features.columns],
    ]

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(forest.codes(batch.column(1)))
            contributions = sum_over_trees(broadcast_contributions.value, leaves) / len(
                forest.roots
            )
            outputs = [
                baseline + contributions.sum(axis=1),
                np.full(len(contributions), baseline),
                *contributions.T,
            ]
            yield pa.record_batch(
                [batch.column(0), *outputs], names=[key, *output_cols]
            )

    indexed_df = (
        model.stages[0].transform(df).select(key, slot_values(model).alias("vector"))
    )
    schema = StructType(
        [df.schema[key], *[StructField(name, DoubleType()) for name in output_cols]]
    )
    return indexed_df.mapInArrow(explain_batches, schema)


def _compute_path_contributions(forest: ForestNodes) -> np.ndarray:
    """Return each feature slot's cumulative contribution to the mean along the path from the root to each node."""
    means = forest.outputs[:, -1]
    parents = forest.roots
    contributions = np.zeros((len(means), len(forest.cuts)))
    for _ in range(forest.depth):
        parents = parents[forest.children[parents, 0] != parents]
        for child in forest.children[parents].T:
            contributions[child] = contributions[parents]
            contributions[child, forest.slot[parents]] += means[child] - means[parents]
        parents = forest.children[parents].ravel()
    return contributions
