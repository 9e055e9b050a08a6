"""Fit individual models on the training set and score the test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.columns import (
    DEPARTURE_DELAY_COLUMNS,
    FEATURES,
    FLIGHT_ID,
    NUMERIC_FEATURES,
)
from gatelag.functions.delays import ground_band
from gatelag.functions.missing import is_complete
from gatelag.functions.times import month_label
from gatelag.models import scoring
from gatelag.models.additive import fit_additive_classifier, add_missing_indicators
from gatelag.models.encoding import FLIGHT_FEATURES, FeatureSet
from gatelag.models.estimators import (
    forest_classifier,
    forest_regressor,
    logistic_classifier,
)
from gatelag.models.fitting import fit_pipeline
from gatelag.models.rows import (
    select_labelled_rows,
    select_model_rows,
    split_train_test,
)
from gatelag.operators.comparison import classifier_metrics, regressor_metrics
from gatelag.operators.sampling import split_rows
from gatelag.operators.selection import drop_null_or_nan_rows
from gatelag.sources.tables import read_flights, write_table
from gatelag.workspace import new_scratch_path

# Month and turnaround time have nonlinear effects, so they are also encoded as categorical features.
SCHEDULE_FEATURES = FeatureSet(
    tuple(name for name in NUMERIC_FEATURES if name not in DEPARTURE_DELAY_COLUMNS),
    (*FLIGHT_FEATURES.categorical, "month_name", "ground_band"),
)


def forest_classifier_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict late arrivals on the test set with a random forest; write ``clf_predictions`` and ``clf_metrics``."""
    output_dir = output_dir or new_scratch_path(spark, "predictions")
    train, test = split_train_test(read_flights(spark, data_dir))
    scored = scoring.score_test_flights(fit_pipeline(train, forest_classifier()), test)
    scoring.export_class_predictions(scored, f"{output_dir}/clf_predictions")
    forecast_log = scoring.as_forecast_log(scored, scoring.FOREST_CLASSIFIER)
    write_table(classifier_metrics(forecast_log), f"{output_dir}/clf_metrics")
    return scored


def logistic_classifier_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict late arrivals on the test set with the logistic regression baseline; write ``logistic_metrics``."""
    output_dir = output_dir or new_scratch_path(spark, "predictions")
    train, test = split_train_test(read_flights(spark, data_dir))
    scored = scoring.score_test_flights(
        fit_pipeline(train, logistic_classifier()), test
    )
    forecast_log = scoring.as_forecast_log(scored, scoring.LOGISTIC_CLASSIFIER)
    write_table(classifier_metrics(forecast_log), f"{output_dir}/logistic_metrics")
    return scored.drop(*scoring.EXPORT_COLUMNS)


def forest_regressor_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test set arrival delay in minutes with a random forest; write ``reg_predictions`` and ``reg_metrics``."""
    output_dir = output_dir or new_scratch_path(spark, "predictions")
    train, test = split_train_test(read_flights(spark, data_dir))
    scored = scoring.score_test_flights(fit_pipeline(train, forest_regressor()), test)
    scoring.export_delay_predictions(scored, f"{output_dir}/reg_predictions")
    forecast_log = scoring.as_forecast_log(scored, scoring.FOREST_REGRESSOR)
    write_table(
        regressor_metrics(forecast_log, "arr_delay"), f"{output_dir}/reg_metrics"
    )
    return scored


def pre_departure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test flight's late-arrival probability before departure, using only schedule and weather."""
    binned_features = {
        "month_name": month_label(F.col("month")),
        "ground_band": ground_band(F.col("scheduled_turnarnd")),
    }
    model_df = (
        select_model_rows(read_flights(spark, data_dir))
        .drop(*DEPARTURE_DELAY_COLUMNS)
        .withColumns(binned_features)
    )
    train, test = split_rows(model_df, FLIGHT_ID)
    model = fit_additive_classifier(train, SCHEDULE_FEATURES)
    return scoring.score(model, test).select(FLIGHT_ID, "label", "probability")


def incomplete_flight_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late-arrival probability for all test flights, including those with missing feature values."""
    labelled = drop_null_or_nan_rows(
        select_labelled_rows(read_flights(spark, data_dir)), ["arr_delay"]
    )
    labelled, features = add_missing_indicators(
        labelled.withColumn("is_complete", is_complete(labelled, FEATURES)),
        FLIGHT_FEATURES,
    )
    train, test = split_rows(labelled, FLIGHT_ID)
    model = fit_additive_classifier(train, features)
    return scoring.score(model, test).select(
        FLIGHT_ID, "is_complete", "label", "probability"
    )
