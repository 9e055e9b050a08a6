"""Model evaluation on logged predictions. Rows and cases are not deduplicated unless a query says otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions.delays import delay_bucket
from gatelag.operators import classification_metrics, comparison, regression_metrics
from gatelag.operators.comparison import MODEL
from gatelag.operators.sampling import split_rows
from gatelag.sources.tables import read_table

ERROR_SEGMENTS = ("mkt_carrier", "origin", "month")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each classifier."""
    return classification_metrics.exact_auc(
        _read_class_forecasts(spark, data_dir), [MODEL]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per classifier and month using sketches, which is cheap enough for monitoring large logs."""
    return classification_metrics.approx_auc(
        _read_class_forecasts(spark, data_dir), [MODEL, "month"]
    )


def classifier_accuracy_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and weighted F1 for each classifier."""
    return classification_metrics.confusion_metrics(
        _read_class_forecasts(spark, data_dir), [MODEL]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's full ROC and precision-recall curves, with one point per distinct score."""
    return classification_metrics.threshold_curve(
        _read_class_forecasts(spark, data_dir), [MODEL]
    )


def best_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximizes F1 for late-arrival alerts, per classifier and carrier."""
    return classification_metrics.best_f1_threshold(
        _read_class_forecasts(spark, data_dir), [MODEL, "mkt_carrier"]
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's predicted probability of a late arrival with the observed rate, per bin."""
    return classification_metrics.calibration_bins(
        _read_class_forecasts(spark, data_dir), [MODEL]
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of classifier pairs with McNemar's test, counting each shared case once."""
    return comparison.mcnemar_tests(_read_class_forecasts(spark, data_dir), "case_id")


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R2 for each delay regressor."""
    return regression_metrics.error_metrics(
        _read_delay_forecasts(spark, data_dir), "arr_delay", [MODEL]
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delay regressor's error metrics by carrier, origin and month."""
    return regression_metrics.segment_errors(
        _read_delay_forecasts(spark, data_dir), "arr_delay", [MODEL], ERROR_SEGMENTS
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 80% prediction intervals per regressor and forecast category, and evaluate them on a holdout set."""
    forecasts_df = _read_delay_forecasts(spark, data_dir).withColumn(
        "forecast_category", delay_bucket(F.col("prediction"))
    )
    calibration_df, holdout_df = split_rows(forecasts_df, "case_id")
    return regression_metrics.error_intervals(
        calibration_df, holdout_df, "arr_delay", [MODEL, "forecast_category"]
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all classifiers and regressors on each of their metrics, formatted for the report."""
    classifier_metrics_df = comparison.classifier_metrics(
        _read_class_forecasts(spark, data_dir)
    )
    regressor_metrics_df = comparison.regressor_metrics(
        _read_delay_forecasts(spark, data_dir), "arr_delay"
    )
    return comparison.rank_models(
        comparison.metric_rows(classifier_metrics_df).unionByName(
            comparison.metric_rows(regressor_metrics_df)
        )
    )


def _read_class_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_forecasts")


def _read_delay_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delay_forecasts")
