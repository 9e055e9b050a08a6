"""Encode feature columns as vectors. Category indices and scaling factors are always fit on training data only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from gatelag.operators.categories import build_category_index
from gatelag.operators.lookup import broadcast_if_small
from gatelag.operators.profile import describe_columns


def index_name(category: str) -> str:
    """Return the name of the index column for a categorical column."""
    return f"{category}_idx"


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns: numeric features first, then categorical features."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The input columns in feature vector order."""
        return [*self.numeric, *self.categorical]

    @property
    def slots(self) -> list[str]:
        """The slot names of the feature vector."""
        return [*self.numeric, *map(index_name, self.categorical)]


FLIGHT_FEATURES = FeatureSet(NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def fit_indexer(train_df: DataFrame, columns: Sequence[str]) -> StringIndexerModel:
    """Fit one indexer for all ``columns`` by descending frequency; unseen and null values share the last index."""
    indexer = StringIndexer(
        inputCols=list(columns),
        outputCols=list(map(index_name, columns)),
        handleInvalid="keep",
    )
    return indexer.fit(train_df)


def index_categories(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Index categorical columns like ``fit_indexer``, but using joins to support any cardinality."""
    category_index = broadcast_if_small(build_category_index(train_df, columns))
    unseen_indices = {
        row.column_name: row.category_idx
        for row in category_index.filter(F.col("category").isNull()).collect()
    }
    for name in columns:
        index_col = F.col("category_idx").cast("double").alias(index_name(name))
        lookup = category_index.filter(F.col("column_name") == name).select(
            F.col("category").alias(name), index_col
        )
        df = df.join(lookup, name, "left")
    return df.fillna({index_name(name): unseen_indices[name] for name in columns})


def build_assembler(features: FeatureSet = FLIGHT_FEATURES) -> VectorAssembler:
    """Build the ``features`` assembler. Index slots keep their categorical metadata, so trees treat them as unordered."""
    return VectorAssembler(
        inputCols=features.slots, outputCol="features", handleInvalid="keep"
    )


def fit_encoder(
    train_df: DataFrame, features: FeatureSet = FLIGHT_FEATURES
) -> PipelineModel:
    """Fit a pipeline that indexes categorical columns and assembles the ``features`` vector column."""
    return PipelineModel(
        [fit_indexer(train_df, features.categorical), build_assembler(features)]
    )


def fit_scaler(encoded_df: DataFrame) -> StandardScalerModel:
    """Fit a scaler that adds ``scaled_features``: unit sample standard deviation, no centering, 0 for constant slots."""
    return StandardScaler(inputCol="features", outputCol="scaled_features").fit(
        encoded_df
    )


def scale_columns(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Scale scalar columns as ``fit_scaler`` does vectors. With fewer than two training rows, all values become 0."""
    non_constant_stats = describe_columns(train_df, columns).filter(
        F.col("min_value") < F.col("max_value")
    )
    stddevs = {
        row.column_name: row.stddev_value for row in non_constant_stats.collect()
    }
    return df.withColumns(
        {
            name: F.col(name) / stddevs[name] if name in stddevs else F.lit(0.0)
            for name in columns
        }
    )
