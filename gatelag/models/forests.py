"""Fast, reproducible random forest training."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.session import get_cache_capacity
from gatelag.workspace import materialize, scratch_folder

Forest = RandomForestClassifier | RandomForestRegressor
ForestModel = RandomForestClassificationModel | RandomForestRegressionModel

MIN_ROWS_PER_TASK = 1_000
MAX_ROWS_PER_TASK = 500_000
TASKS_PER_WAVE = 8
CACHED_ROWS_PER_CORE = 1_000_000
MIN_HISTOGRAM_MB, MAX_HISTOGRAM_MB = 24, 256
PASSES_PER_CHECKPOINT = 25

_WEIGHT_COLUMN = "row_weight"
_BYTES_PER_ROW, _BYTES_PER_NUMBER = 140, 4
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def sort_for_cache_locality(
    df: DataFrame, encoder: PipelineModel, *tiebreak_cols: str
) -> DataFrame:
    """Sort each partition by the first numeric feature, then by the categorical features.

    Adjacent rows then follow the same paths through the trees, which improves CPU cache locality. This
    saves far more time than the sort costs, in both training and scoring.
    """
    indexer, assembler, *_ = encoder.stages
    numeric_cols = [
        name for name in assembler.getInputCols() if name not in indexer.getOutputCols()
    ]
    return df.sortWithinPartitions(
        *numeric_cols[:1], *indexer.getInputCols(), *tiebreak_cols
    )


def get_max_concurrent_fits(spark: SparkSession, n_rows: int, limit: int = 4) -> int:
    """Return how many fits of ``n_rows`` rows each should run concurrently.

    Each fit caches its own copy of the data, and a forest also stores a sample count per tree. Copies that are
    evicted from memory are read from disk on every pass.
    """
    row_capacity = spark.sparkContext.defaultParallelism * CACHED_ROWS_PER_CORE
    return max(1, min(limit, row_capacity // max(n_rows, 1)))


class ForestTrainer:
    """Train any number of forests on vectors that are hash-partitioned by key, sorted and checkpointed once.

    Spark samples rows for each tree by their position in the partition. The layout depends only on the data, so a
    given seed produces the same forest on any cluster, even when a failed task is retried.
    """

    def __init__(
        self,
        train: DataFrame,
        n_rows: int,
        encoder: PipelineModel,
        key: str,
        label_cols: Sequence[str],
    ):
        n_waves = math.ceil(n_rows / (TASKS_PER_WAVE * MAX_ROWS_PER_TASK))
        n_tasks = min(n_waves * TASKS_PER_WAVE, math.ceil(n_rows / MIN_ROWS_PER_TASK))
        # Spark requires a row per bin, including the unseen-category bin. A zero-weight row affects no statistics.
        padding_df = train.orderBy(key).limit(1).withColumn(_WEIGHT_COLUMN, F.lit(0.0))
        weighted_df = train.withColumn(_WEIGHT_COLUMN, F.lit(1.0)).unionByName(
            padding_df
        )
        sorted_df = sort_for_cache_locality(
            weighted_df.repartition(n_tasks, key), encoder, key, _WEIGHT_COLUMN
        )

        self._vectors = materialize(
            encoder.transform(sorted_df).select("features", _WEIGHT_COLUMN, *label_cols)
        )
        self._histogram_mb = max(
            MIN_HISTOGRAM_MB,
            MAX_HISTOGRAM_MB * math.ceil(n_rows / n_tasks) // MAX_ROWS_PER_TASK,
        )
        self._n_rows = n_rows
        self._n_features = len(encoder.stages[1].getInputCols())
        self._most_categories = max(map(len, encoder.stages[0].labelsArray)) + 1

    def fit(self, forest: Forest) -> ForestModel:
        """Train a forest with enough bins for every category.

        Each pass over the data splits as many nodes as fit in histogram memory. Large tasks get more memory to
        reduce the number of passes; small tasks would spend longer allocating it than rescanning their rows.
        """
        vectors_df = self._vectors
        if isinstance(forest, RandomForestClassifier):
            # Declaring both classes avoids a scan and gives a class that is absent from the data probability 0.
            vectors_df = vectors_df.withMetadata(
                forest.getLabelCol(), _BINARY_LABEL_METADATA
            )
        params = {
            forest.maxBins: self._n_bins(forest),
            forest.maxMemoryInMB: self._histogram_mb,
            forest.weightCol: _WEIGHT_COLUMN,
        }
        if self._has_room_for_nodes(forest):
            params |= {
                forest.cacheNodeIds: True,
                forest.checkpointInterval: PASSES_PER_CHECKPOINT,
            }
        return forest.fit(vectors_df, params)

    def deepest_holding(
        self, forest: Forest, candidates: Sequence[Estimator]
    ) -> Forest:
        """Return the deepest candidate that can be truncated to exactly ``forest``, or ``forest`` itself.

        Features are sampled in the order in which nodes are split. That order is independent of the depth limit as
        long as each level fits in histogram memory and is therefore split in a single pass.
        """
        uses_sqrt = (
            isinstance(forest, RandomForestClassifier)
            and forest.getFeatureSubsetStrategy() == "auto"
        )
        subset_size = (
            math.ceil(math.sqrt(self._n_features))
            if uses_sqrt and forest.getNumTrees() > 1
            else self._n_features
        )
        node_bytes = (
            8
            * (2 if isinstance(forest, RandomForestClassifier) else 3)
            * subset_size
            * self._n_bins(forest)
        )
        if (
            not 0
            < forest.getNumTrees() * (2 ** forest.getMaxDepth() // 2) * node_bytes
            <= self._histogram_mb * 2**20
        ):
            return forest
        compatible = [
            est
            for est in candidates
            if type(est) is type(forest)
            and _get_params_except_depth(est) == _get_params_except_depth(forest)
        ]
        return max([forest, *compatible], key=lambda est: est.getMaxDepth())

    def _has_room_for_nodes(self, forest: Forest) -> bool:
        """Return whether the node ID cache fits in memory. It avoids traversing the trees from the root on each pass.

        Caching does not change the fitted forest. For each tree, a row stores its sample count and its node ID for
        two passes; spilling these to disk would cancel the benefit.
        """
        spark = self._vectors.sparkSession
        row_bytes = _BYTES_PER_ROW + _BYTES_PER_NUMBER * (
            self._n_features + 3 * forest.getNumTrees()
        )
        return get_max_concurrent_fits(
            spark, self._n_rows
        ) * self._n_rows * row_bytes <= get_cache_capacity(spark)

    def _n_bins(self, forest: Forest) -> int:
        return max(forest.getMaxBins(), self._most_categories)


def truncate_forest(
    spark: SparkSession, forest: ForestModel, max_depth: int
) -> ForestModel:
    """Truncate a forest to ``max_depth`` by editing its saved Parquet data, PySpark's only access to the nodes."""

    def prune_subtree(tree_id: int, node_id: int, remaining_depth: int) -> dict:
        node = nodes[tree_id, node_id]
        if remaining_depth and node["leftChild"] >= 0:
            left, right = (
                prune_subtree(tree_id, node[side], remaining_depth - 1)
                for side in ("leftChild", "rightChild")
            )
            # Merge sibling leaves with the same prediction, as Spark does during training.
            if (
                left["leftChild"] >= 0
                or right["leftChild"] >= 0
                or left["prediction"] != right["prediction"]
            ):
                return node
            node["prediction"] = left["prediction"]
        node["leftChild"] = node["rightChild"] = -1
        return node

    with scratch_folder(spark, "forest") as tmp_dir:
        forest.save(f"{tmp_dir}/model")
        node_table = spark.read.parquet(f"{tmp_dir}/model/data").toArrow()
        rows = node_table.to_pylist()
        nodes = {
            (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in rows
        }
        for tree_id in range(forest.getNumTrees):
            prune_subtree(tree_id, 0, max_depth)
        pruned_df = spark.createDataFrame(pa.Table.from_pylist(rows, node_table.schema))
        pruned_df.write.parquet(f"{tmp_dir}/model/data", "overwrite")
        truncated_model = type(forest).load(f"{tmp_dir}/model")
    return truncated_model.copy({truncated_model.maxDepth: max_depth})


def _get_params_except_depth(forest: Forest) -> dict:
    """Return all params except ``maxDepth``, keyed by name."""
    return {
        param.name: value
        for param, value in forest.extractParamMap().items()
        if param != forest.maxDepth
    }
