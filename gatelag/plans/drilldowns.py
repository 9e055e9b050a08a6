"""Delay drill-downs: subtotals and breakdowns by route, day, hour, cause and turnaround time."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelag.columns import DELAY_CAUSE_COLUMNS
from gatelag.functions.delays import ALERT_THRESHOLD_MINUTES, ground_band
from gatelag.functions.missing import number
from gatelag.functions.times import clock_hour
from gatelag.operators.intervals import sessionize_intervals
from gatelag.operators.selection import (
    drop_null_or_nan_rows,
    filter_by_min_support,
    drop_null_rows,
)
from gatelag.operators.summaries import delay_aggregates, delay_subtotals
from gatelag.sources.tables import read_flights

CUBE_KEYS = ("mkt_carrier", "origin", "month", "day_of_week")


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of delay metrics over carrier, origin, month and weekday, including all subtotals."""
    grouping_sets = [
        list(subset)
        for size in range(len(CUBE_KEYS) + 1)
        for subset in combinations(CUBE_KEYS, size)
    ]
    cube_df = delay_subtotals(read_flights(spark, data_dir), CUBE_KEYS, grouping_sets)
    return cube_df.select(
        "grouped_by", *CUBE_KEYS, "flight_count", "avg_arr_delay", "pct_delayed_15min"
    )


def worst_routes_per_origin(
    spark: SparkSession, data_dir: str, more_than: int = 10, k: int = 3
) -> DataFrame:
    """Return each origin's top ``k`` routes by mean arrival delay, with the origin's mean across all routes.

    Only routes whose flight count exceeds ``more_than`` are ranked.
    """
    routes_df = _aggregate_delays(read_flights(spark, data_dir), "origin", "dest")
    origin_window = Window.partitionBy("origin")
    routes_df = routes_df.withColumn(
        "origin_avg_delay",
        F.sum("delay_sum").over(origin_window) / F.sum("n_flights").over(origin_window),
    )
    return (
        filter_by_min_support(routes_df, more_than, "n_flights")
        .withColumn(
            "rank_no",
            F.row_number().over(origin_window.orderBy(F.desc("avg_arr_delay"), "dest")),
        )
        .filter(F.col("rank_no") <= k)
        .select(
            "origin",
            "dest",
            "rank_no",
            "n_flights",
            "avg_arr_delay",
            "origin_avg_delay",
        )
    )


def origin_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin's daily mean arrival delay and its flight-weighted, trailing 7-day rolling mean."""
    arr_delay = number("arr_delay")
    daily_df = (
        drop_null_rows(read_flights(spark, data_dir), ["origin", "fl_date"])
        .groupBy("origin", "fl_date")
        .agg(
            F.count("*").alias("flight_count"),
            F.sum(arr_delay).alias("delay_sum"),
            F.count(arr_delay).alias("n_delays"),
        )
    )
    rolling_window = (
        Window.partitionBy("origin").orderBy(F.unix_date("fl_date")).rangeBetween(-6, 0)
    )
    return daily_df.select(
        "origin",
        "fl_date",
        "flight_count",
        F.try_divide("delay_sum", "n_delays").alias("avg_arr_delay"),
        F.sum("flight_count").over(rolling_window).alias("week_flight_count"),
        F.try_divide(
            F.sum("delay_sum").over(rolling_window),
            F.sum("n_delays").over(rolling_window),
        ).alias("week_avg_delay"),
    )


def disruption_spells(
    spark: SparkSession, data_dir: str, alert: float = ALERT_THRESHOLD_MINUTES
) -> DataFrame:
    """Find streaks of two or more consecutive days on which an origin's mean arrival delay exceeded ``alert``."""
    disrupted_days_df = _aggregate_delays(
        read_flights(spark, data_dir), "origin", "fl_date"
    ).filter(F.col("avg_arr_delay") > alert)
    epoch_day = F.unix_date("fl_date")
    streaks_df = sessionize_intervals(
        disrupted_days_df, ["origin"], epoch_day, epoch_day, max_gap=1
    ).agg(
        F.min("fl_date").alias("first_date"),
        F.max("fl_date").alias("last_date"),
        F.count("*").cast("int").alias("n_days"),
        F.sum("n_flights").alias("n_flights"),
        (F.sum("delay_sum") / F.sum("n_flights")).alias("avg_arr_delay"),
        F.max_by("fl_date", F.struct("avg_arr_delay", -epoch_day)).alias("worst_date"),
    )
    return streaks_df.filter(F.col("n_days") >= 2).drop("run_no")


def delay_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay and airport traffic by scheduled departure hour. Unparseable times get a null hour."""
    grouped_by_hour = read_flights(spark, data_dir).groupBy(
        clock_hour(F.col("scheduled_dep")).alias("dep_hour")
    )
    return grouped_by_hour.agg(
        *delay_aggregates(), F.avg(number("dep_1hrpre_num")).alias("avg_traffic")
    )


def cause_share_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's delay minutes by cause, and count the flights where each was the primary cause.

    The primary cause is the one with the most minutes. Ties go to the first in ``DELAY_CAUSE_COLUMNS``.
    """
    flights_df = read_flights(spark, data_dir).withColumns(
        {cause: F.zeroifnull(number(cause)) for cause in DELAY_CAUSE_COLUMNS}
    )
    max_minutes = F.greatest(*DELAY_CAUSE_COLUMNS)
    flights_df = flights_df.withColumn(
        "leader_no",
        F.when(
            max_minutes > 0,
            F.array_position(F.array(*DELAY_CAUSE_COLUMNS), max_minutes),
        ),
    )
    carrier_total_minutes = sum(map(F.sum, DELAY_CAUSE_COLUMNS))
    cause_structs = [
        F.struct(
            F.lit(cause).alias("cause"),
            F.sum(cause).alias("total_minutes"),
            F.try_divide(F.sum(cause), carrier_total_minutes).alias("minute_share"),
            F.count_if(F.col("leader_no") == cause_index).alias("n_led"),
        )
        for cause_index, cause in enumerate(DELAY_CAUSE_COLUMNS, start=1)
    ]
    carriers_df = flights_df.groupBy("mkt_carrier").agg(
        F.array(*cause_structs).alias("causes")
    )
    return carriers_df.select("mkt_carrier", F.inline("causes"))


def turnaround_buffer_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay by scheduled turnaround bucket and late-inbound flag to show how much buffer absorbs a delay."""
    grouped_flights = read_flights(spark, data_dir).groupBy(
        ground_band(F.col("scheduled_turnarnd")).alias("ground_band"),
        F.col("late_airjet_when_turnaround_within_180").alias("late_inbound"),
    )
    flight_count, *arrival_aggs = delay_aggregates()
    # Use dep_delay_new (clipped at zero): it is null for cancelled flights, whereas the signed dep_delay is 0.
    return grouped_flights.agg(
        flight_count,
        F.avg(number("dep_delay_new")).alias("avg_dep_delay"),
        *arrival_aggs
    )


def _aggregate_delays(flights: DataFrame, *keys: str) -> DataFrame:
    """Compute the count, sum and mean of arrival delay by ``keys``, excluding rows with a missing key or delay."""
    grouped_flights = drop_null_or_nan_rows(flights, [*keys, "arr_delay"]).groupBy(
        *keys
    )
    totals_df = grouped_flights.agg(
        F.count("*").alias("n_flights"), F.sum("arr_delay").alias("delay_sum")
    )
    return totals_df.withColumn(
        "avg_arr_delay", F.col("delay_sum") / F.col("n_flights")
    )
