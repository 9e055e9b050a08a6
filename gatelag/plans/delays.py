"""The standard delay report: arrival delay by category, weekday, month, carrier, airport and cause."""

from operator import gt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.columns import DELAY_CAUSE_COLUMNS
from gatelag.functions.delays import ALERT_THRESHOLD_MINUTES, delay_bucket
from gatelag.functions.formatting import threshold_flag
from gatelag.functions.missing import number
from gatelag.functions.times import month_label
from gatelag.operators.profile import column_means
from gatelag.operators.ranking import sort_by_key, sort_by_measure, top_k
from gatelag.operators.selection import filter_by_min_support
from gatelag.operators.summaries import delay_summary
from gatelag.sources.tables import read_flights

BUSY_ORIGIN_THRESHOLD = 100
REPORT_MEASURES = ("avg_arr_delay", "pct_delayed_15min", "flight_count")


def delay_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, on-time, slightly late and very late flights. Missing delays form their own group."""
    category = delay_bucket(F.col("arr_delay")).alias("category")
    counts_df = (
        read_flights(spark, data_dir)
        .groupBy(category)
        .agg(F.count("*").alias("flight_count"))
    )
    return sort_by_measure(counts_df, "flight_count", "category")


def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean arrival delay and late-arrival rate per weekday, flagging means above ten minutes."""
    return build_weekday_series(
        delay_summary(read_flights(spark, data_dir), "day_of_week")
    )


def delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean arrival delay and late-arrival rate by the ``month`` column, in calendar order."""
    return build_month_series(delay_summary(read_flights(spark, data_dir), "month"))


def delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank marketing carriers by mean arrival delay, in descending order."""
    return rank_carriers(delay_summary(read_flights(spark, data_dir), "mkt_carrier"))


def top_delayed_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 busy origin airports with the highest mean arrival delay."""
    return rank_origins(delay_summary(read_flights(spark, data_dir), "origin"))


def delay_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank delay causes by mean minutes, in ascending order. Each mean covers the flights that report the cause."""
    return rank_causes(column_means(read_flights(spark, data_dir), DELAY_CAUSE_COLUMNS))


def turnaround_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean scheduled turnaround, actual turnaround and turnaround overrun.

    Each mean skips its own missing values, so the mean overrun may not equal the difference of the other two.
    """
    return read_flights(spark, data_dir).agg(
        F.avg(number("scheduled_turnarnd")).alias("avg_scheduled_turnaround"),
        F.avg(number("actual_turnarnd")).alias("avg_actual_turnaround"),
        F.avg(number("diff_in_turnarnd")).alias("avg_turnaround_diff"),
    )


def build_weekday_series(
    summary_df: DataFrame, alert_threshold: float = ALERT_THRESHOLD_MINUTES
) -> DataFrame:
    """Sort a weekday delay summary alphabetically by day name and flag means above ``alert_threshold``."""
    above_alert = threshold_flag(F.col("avg_arr_delay"), gt, alert_threshold).alias(
        "above_alert"
    )
    return sort_by_key(
        summary_df.select("day_of_week", *REPORT_MEASURES, above_alert), "day_of_week"
    )


def build_month_series(summary_df: DataFrame) -> DataFrame:
    """Add month names to a monthly delay summary and sort it in calendar order."""
    labeled_df = summary_df.select(
        "month", month_label(F.col("month")).alias("month_name"), *REPORT_MEASURES
    )
    return sort_by_key(labeled_df, "month")


def rank_carriers(summary_df: DataFrame) -> DataFrame:
    """Rank the marketing carriers in a delay summary by mean arrival delay, in descending order."""
    return sort_by_measure(
        summary_df.select("mkt_carrier", *REPORT_MEASURES),
        "avg_arr_delay",
        "mkt_carrier",
    )


def rank_origins(
    summary_df: DataFrame, count_threshold: int = BUSY_ORIGIN_THRESHOLD, k: int = 20
) -> DataFrame:
    """Return the top ``k`` origins by mean arrival delay, among those with more than ``count_threshold`` flights."""
    busy_origins_df = filter_by_min_support(
        summary_df.select("origin", "avg_arr_delay", "flight_count"), count_threshold
    )
    return top_k(busy_origins_df, "avg_arr_delay", "origin", k)


def rank_causes(means_df: DataFrame) -> DataFrame:
    """Select the delay causes from a table of column means and rank them by mean minutes, in ascending order."""
    causes_df = means_df.filter(F.col("column_name").isin(*DELAY_CAUSE_COLUMNS))
    causes_df = causes_df.select(
        F.col("column_name").alias("cause"),
        "n_values",
        F.col("mean_value").alias("avg_minutes"),
    )
    return sort_by_measure(causes_df, "avg_minutes", "cause", descending=False)
