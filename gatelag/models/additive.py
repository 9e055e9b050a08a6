"""Logistic regression with one-hot encoded categories, for weak signals on which deep trees overfit."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.functions.missing import number, quote_identifier
from gatelag.models.encoding import FeatureSet
from gatelag.models.fitting import count_training_rows
from gatelag.workspace import cached


def fit_additive_classifier(
    train_df: DataFrame,
    features: FeatureSet,
    shrinkage: float = 0.5,
    max_iterations: int = 30,
) -> PipelineModel:
    """Fit a logistic regression for ``label`` on numeric and one-hot encoded categorical features.

    The L1 penalty scales inversely with the square root of the row count, like sampling noise. At any table size,
    a rare airport gets a nonzero coefficient only when there is enough evidence for it.
    """
    with cached(train_df.select(*features.columns, "label")) as cached_df:
        reg_param = shrinkage / count_training_rows(cached_df) ** 0.5
        classifier = LogisticRegression(
            elasticNetParam=1.0, regParam=reg_param, maxIter=max_iterations
        )
        return Pipeline(stages=[*_build_one_hot_stages(features), classifier]).fit(
            cached_df
        )


def add_missing_indicators(
    df: DataFrame, features: FeatureSet
) -> tuple[DataFrame, FeatureSet]:
    """Impute missing numeric values with 0 and add a ``_gap`` indicator per column to learn their effect.

    Categorical columns need no imputation: missing values already have their own one-hot slot.
    """
    indicators = {
        f"{name}_gap": number(name).isNull().cast("double") for name in features.numeric
    }
    imputed = {name: F.zeroifnull(number(name)) for name in features.numeric}
    return df.withColumns(indicators | imputed), FeatureSet(
        (*features.numeric, *indicators), features.categorical
    )


def _build_one_hot_stages(features: FeatureSet) -> list:
    """Build one-hot stages with a slot per training category, plus one per column for missing and unseen values."""
    level_cols, index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in features.categorical]
        for suffix in ("level", "idx", "is")
    )
    # Prefix the values because slots are named after their categories, and Spark rejects empty names.
    prefixed_exprs = [
        f"'=' || {quote_identifier(name)} AS {quote_identifier(level_col)}"
        for name, level_col in zip(features.categorical, level_cols)
    ]
    return [
        SQLTransformer(
            statement=f"SELECT *, {', '.join(prefixed_exprs)} FROM __THIS__"
        ),
        StringIndexer(
            inputCols=level_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=False),
        VectorAssembler(
            inputCols=[*features.numeric, *one_hot_cols], outputCol="features"
        ),
    ]
