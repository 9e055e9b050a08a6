"""Fit estimators together with their feature encoding."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame

from gatelag.columns import FLIGHT_ID
from gatelag.concurrency import map_concurrently
from gatelag.models.encoding import FLIGHT_FEATURES, FeatureSet, fit_encoder, fit_scaler
from gatelag.models.forests import (
    Forest,
    ForestTrainer,
    truncate_forest,
    get_max_concurrent_fits,
)
from gatelag.workspace import cached


def fit_pipeline(
    train_df: DataFrame,
    estimator: Estimator,
    features: FeatureSet = FLIGHT_FEATURES,
    key: str = FLIGHT_ID,
) -> PipelineModel:
    """Fit one estimator and its encoder, returning a pipeline that scores the raw feature columns."""
    return fit_pipelines(train_df, [estimator], features, key)[0]


def fit_pipelines(
    train_df: DataFrame,
    estimators: Sequence[Estimator],
    features: FeatureSet = FLIGHT_FEATURES,
    key: str = FLIGHT_ID,
) -> list[PipelineModel]:
    """Fit estimators concurrently with a shared encoder, adding a scaler for those that read ``scaled_features``.

    A forest that matches the top levels of a deeper one is derived by truncation instead of being trained.
    Concurrency is limited so that the cached training data fits in memory.
    """
    spark = train_df.sparkSession
    label_cols = sorted({est.getLabelCol() for est in estimators})
    with cached(train_df.select(key, *features.columns, *label_cols)) as cached_df:
        n_rows = count_training_rows(cached_df)
        encoder = fit_encoder(cached_df, features)
        has_forest = any(isinstance(est, Forest) for est in estimators)
        trainer = (
            ForestTrainer(cached_df, n_rows, encoder, key, label_cols)
            if has_forest
            else None
        )
        if all(isinstance(est, Forest) for est in estimators):
            # Forests read from the trainer's checkpoint, so free the memory for their own copies of the data.
            cached_df.unpersist()

        def fit_stages(estimator: Estimator) -> list[Model]:
            return (
                [trainer.fit(estimator)]
                if isinstance(estimator, Forest)
                else _fit_single_estimator(cached_df, encoder, estimator)
            )

        sources = [
            trainer.deepest_holding(est, estimators) if isinstance(est, Forest) else est
            for est in estimators
        ]
        unique_sources = list(dict.fromkeys(sources))
        fitted = dict(
            zip(
                unique_sources,
                map_concurrently(
                    spark,
                    fit_stages,
                    unique_sources,
                    get_max_concurrent_fits(spark, n_rows),
                ),
            )
        )

    def get_stages(estimator: Estimator, source: Estimator) -> list[Model]:
        return (
            fitted[source]
            if source is estimator
            else [truncate_forest(spark, *fitted[source], estimator.getMaxDepth())]
        )

    return [
        PipelineModel([*encoder.stages, *get_stages(*pair)])
        for pair in zip(estimators, sources)
    ]


def count_training_rows(train_df: DataFrame) -> int:
    """Return the row count, raising ``ValueError`` on empty input because Spark's own error is unclear."""
    if not (n_rows := train_df.count()):
        raise ValueError("there are no rows to train on")
    return n_rows


def _fit_single_estimator(
    train_df: DataFrame, encoder: PipelineModel, estimator: Estimator
) -> list[Model]:
    with cached(
        encoder.transform(train_df).select("features", estimator.getLabelCol())
    ) as encoded_df:
        if estimator.getFeaturesCol() != "scaled_features":
            return [estimator.fit(encoded_df)]
        scaler = fit_scaler(encoded_df)
        return [scaler, estimator.fit(scaler.transform(encoded_df))]
