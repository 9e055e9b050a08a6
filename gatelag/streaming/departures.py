"""Streaming aggregations of the departure feed: an hourly summary, and bursts of delayed departures.

Staleness is determined from each message's own departure and receipt timestamps, because a watermark would make it
depend on arrival order. Aggregates are therefore kept in stored tables, where any hour can still be updated,
and each micro-batch rewrites only the affected weekly partitions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from gatelag.functions.delays import LATE_THRESHOLD_MINUTES
from gatelag.functions.times import (
    is_at_most_after,
    to_microseconds,
    period_index,
    period_start,
)
from gatelag.operators.intervals import sessionize_intervals
from gatelag.sources.tables import write_table
from gatelag.sources.versioned import VersionedTable
from gatelag.streaming.replays import run_without_replays
from gatelag.streaming.running import AVAILABLE_NOW, StreamOptions, read_feed
from gatelag.workspace import materialize, new_scratch_path

STALE_AFTER = timedelta(hours=2)
BURST_SESSION_GAP = timedelta(minutes=60)

_HOUR = timedelta(hours=1)
_WEEK = timedelta(weeks=1)
_HOURLY_TOTAL_COLUMNS = ("n_legs", "n_delayed", "n_delays", "delay_sum")
_BURST_SCHEMA = (
    "origin string, first_departed_at timestamp, last_departed_at timestamp, n_legs bigint, "
    "total_dep_delay bigint, max_dep_delay int"
)


def is_fresh() -> Column:
    """Return a predicate for messages that have a departure time and were received at most two hours after it."""
    return is_at_most_after(
        F.col("received_at"), F.col("departed_at"), STALE_AFTER
    ).eqNullSafe(True)


def hourly_table(spark: SparkSession, store: str) -> VersionedTable:
    """Return the table of additive totals per origin and UTC hour."""
    schema = "origin string, hour_start timestamp, " + ", ".join(
        f"{name} bigint" for name in _HOURLY_TOTAL_COLUMNS
    )
    return VersionedTable(
        spark, f"{store}/hourly", schema, period_index(F.col("hour_start"), _WEEK)
    )


def read_hourly_summary(spark: SparkSession, store: str) -> DataFrame:
    """Read the leg count, delayed leg count and mean departure delay per origin and hour."""
    mean_delay = F.try_divide("delay_sum", "n_delays").alias("avg_dep_delay")
    return (
        hourly_table(spark, store)
        .read()
        .select("origin", "hour_start", "n_legs", "n_delayed", mean_delay)
    )


def update_hourly_summary(
    departures: DataFrame, store: str, options: StreamOptions = AVAILABLE_NOW
) -> DataFrame:
    """Update and return the hourly summary. Stale messages are written once each to ``<store>/set_aside``."""
    spark = departures.sparkSession
    delay = F.col("dep_delay")
    table = hourly_table(spark, store)

    def sum_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy("origin", "hour_start").agg(
            *[F.sum(name).alias(name) for name in _HOURLY_TOTAL_COLUMNS]
        )

    def process_batch(legs: DataFrame, batch_id: int) -> None:
        write_table(legs.filter(~is_fresh()), f"{store}/set_aside/batch_id={batch_id}")
        hourly_groups = legs.filter(is_fresh()).groupBy(
            "origin", period_start(F.col("departed_at"), _HOUR).alias("hour_start")
        )
        totals = hourly_groups.agg(
            F.count("*").alias("n_legs"),
            F.count_if(delay >= LATE_THRESHOLD_MINUTES).alias("n_delayed"),
            F.count(delay).alias("n_delays"),
            F.sum(delay).alias("delay_sum"),
        )
        table.merge(materialize(totals), sum_totals, batch_id)

    run_without_replays(departures, process_batch, store, "hourly", options)
    return read_hourly_summary(spark, store)


def burst_table(spark: SparkSession, store: str) -> VersionedTable:
    """Return the table of all bursts, including open ones, partitioned by the week of their last departure."""
    return VersionedTable(
        spark,
        f"{store}/bursts",
        _BURST_SCHEMA,
        period_index(F.col("last_departed_at"), _WEEK),
    )


def track_bursts(
    departures: DataFrame, store: str, options: StreamOptions = AVAILABLE_NOW
) -> DataFrame:
    """Update and return the burst table. A late-arriving message may extend a burst or merge two.

    Delayed legs with the same origin and clock hour always belong to the same burst, so they are pre-aggregated.
    Sessionization then sorts at most one partial burst per hour, regardless of the airport's traffic.
    """
    table = burst_table(departures.sparkSession, store)
    start = F.col("first_departed_at")
    end = F.col("last_departed_at")

    def process_batch(legs: DataFrame, batch_id: int) -> None:
        partial_bursts = materialize(
            _merge_bursts(
                legs.groupBy("origin", period_index(start, BURST_SESSION_GAP))
            )
        )
        lookback_start = F.timestamp_micros(
            F.unix_micros(F.min(start)) - to_microseconds(BURST_SESSION_GAP)
        )
        first_week = partial_bursts.agg(period_index(lookback_start, _WEEK)).first()[0]
        if first_week is not None:
            affected_weeks = {week for week in table.partitions() if week >= first_week}
            intervals = table.read(affected_weeks).unionByName(partial_bursts)
            sessions = sessionize_intervals(
                intervals,
                ["origin"],
                F.unix_micros(start),
                F.unix_micros(end),
                to_microseconds(BURST_SESSION_GAP),
            )
            table.replace(_merge_bursts(sessions), affected_weeks, batch_id)

    delayed_legs = departures.filter(
        is_fresh()
        & F.col("origin").isNotNull()
        & (F.col("dep_delay") >= LATE_THRESHOLD_MINUTES)
    )
    single_leg_bursts = delayed_legs.select(
        "leg_id",
        "received_at",
        "origin",
        F.col("departed_at").alias("first_departed_at"),
        F.col("departed_at").alias("last_departed_at"),
        F.lit(1).alias("n_legs"),
        F.col("dep_delay").alias("total_dep_delay"),
        F.col("dep_delay").alias("max_dep_delay"),
    )
    run_without_replays(single_leg_bursts, process_batch, store, "bursts", options)
    return table.read()


def stream_hourly_departures(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate the departure feed into departure counts and mean delay per airport and hour."""
    departures = read_feed(spark, data_dir, "departures", options)
    return update_hourly_summary(
        departures, store or new_scratch_path(spark, "stream"), options
    )


def stream_delay_bursts(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize departures delayed by 15 or more minutes into bursts per airport, using a one-hour session gap."""
    departures = read_feed(spark, data_dir, "departures", options)
    return track_bursts(departures, store or new_scratch_path(spark, "stream"), options)


def _merge_bursts(grouped_bursts: GroupedData) -> DataFrame:
    """Merge the partial bursts in each group into a single burst."""
    agg_funcs = {
        "first_departed_at": F.min,
        "last_departed_at": F.max,
        "n_legs": F.sum,
        "total_dep_delay": F.sum,
        "max_dep_delay": F.max,
    }
    return grouped_bursts.agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    ).select("origin", *agg_funcs)
