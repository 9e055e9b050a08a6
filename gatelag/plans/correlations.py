"""Correlations of arrival delay with weather, turnaround and other numeric features."""

from operator import lt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.columns import MEASURE_COLUMNS, TURNAROUND_SIGNAL_COLUMNS, WEATHER_COLUMNS
from gatelag.functions.formatting import threshold_flag
from gatelag.models.clustering import cluster_rows
from gatelag.operators.correlation import (
    correlate_with,
    correlate_by_group,
    spearman_correlation,
)
from gatelag.operators.correlation_matrix import pairwise_correlations
from gatelag.operators.ranking import sort_by_measure
from gatelag.operators.selection import (
    drop_null_or_nan_rows,
    filter_by_min_support,
    drop_null_rows,
)
from gatelag.operators.summaries import delay_aggregates
from gatelag.plans.delays import BUSY_ORIGIN_THRESHOLD
from gatelag.sources.tables import read_flights

RANKED_FEATURES = (*WEATHER_COLUMNS, "dep_delay", "diff_in_turnarnd")


def turnaround_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate turnaround overruns and long turnarounds with arrival delay."""
    return correlate_with(
        read_flights(spark, data_dir), TURNAROUND_SIGNAL_COLUMNS, "arr_delay"
    )


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each weather feature with arrival delay and rank the results in ascending order."""
    return rank_by_correlation(
        correlate_with(read_flights(spark, data_dir), WEATHER_COLUMNS, "arr_delay")
    )


def weather_correlations_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weather feature's correlation with arrival delay and slope (minutes per unit) per busy origin."""
    flights_df = drop_null_rows(read_flights(spark, data_dir), ["origin"])
    correlations_df = correlate_by_group(
        flights_df, "origin", WEATHER_COLUMNS, "arr_delay"
    )
    return filter_by_min_support(correlations_df, BUSY_ORIGIN_THRESHOLD, "n_rows").drop(
        "n_rows"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between all measure columns to detect redundant features and target leakage."""
    return pairwise_correlations(read_flights(spark, data_dir), MEASURE_COLUMNS)


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations with arrival delay, which are robust to outliers."""
    return spearman_correlation(
        read_flights(spark, data_dir), RANKED_FEATURES, "arr_delay"
    )


def weather_regimes(
    spark: SparkSession, data_dir: str, n_regimes: int = 6
) -> DataFrame:
    """Cluster airport-days on weather features only, keeping each day's mean delay to compare the clusters."""
    airport_days = drop_null_or_nan_rows(
        read_flights(spark, data_dir), ["origin", "fl_date", *WEATHER_COLUMNS]
    ).groupBy("origin", "fl_date")
    flight_count, mean_delay, _ = delay_aggregates()
    airport_days = airport_days.agg(
        flight_count, mean_delay, *[F.avg(name).alias(name) for name in WEATHER_COLUMNS]
    )
    return cluster_rows(
        airport_days, ["origin", "fl_date"], WEATHER_COLUMNS, n_regimes, "regime"
    ).drop(*WEATHER_COLUMNS)


def rank_by_correlation(correlations_df: DataFrame) -> DataFrame:
    """Rank zero-filled correlations in ascending order and flag negative ones. Null correlations get a null rank."""
    correlation = F.col("corr_zero_filled")
    flagged_df = correlations_df.withColumn(
        "is_negative", threshold_flag(correlation, lt, 0)
    )
    ranked_df = sort_by_measure(
        flagged_df, "corr_zero_filled", "feature", descending=False
    )
    return ranked_df.withColumn(
        "rank_no", F.when(correlation.isNotNull(), F.col("rank_no"))
    )
