"""Reliability metrics that mean delay does not capture: cancellations, diversions, schedule padding and feed latency."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions.delays import LATE_THRESHOLD_MINUTES
from gatelag.functions.missing import number
from gatelag.operators.quantiles import exact_quantiles
from gatelag.operators.selection import filter_by_min_support, drop_null_rows
from gatelag.sources.tables import read_flights, read_table


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled and diverted flights per carrier and month.

    Mean delay excludes these flights, which favors carriers that cancel. A flight with no arrival delay counts as
    diverted if it has a ``dep_delay_new`` value, and as cancelled otherwise. ``disrupted_share`` includes both,
    plus flights that arrived 15 or more minutes late.
    """
    arr_delay = number("arr_delay")
    has_departed = number("dep_delay_new").isNotNull()
    conditions = {
        "n_cancelled": arr_delay.isNull() & ~has_departed,
        "n_diverted": arr_delay.isNull() & has_departed,
        "n_late": arr_delay >= LATE_THRESHOLD_MINUTES,
    }
    return (
        read_flights(spark, data_dir)
        .groupBy("mkt_carrier", "month")
        .agg(
            F.count("*").alias("flight_count"),
            *[F.count_if(cond).alias(name) for name, cond in conditions.items()]
        )
        .withColumn(
            "disrupted_share", sum(map(F.col, conditions)) / F.col("flight_count")
        )
    )


def schedule_padding(
    spark: SparkSession, data_dir: str, more_than: int = 10
) -> DataFrame:
    """Compute the padding, in minutes per route, needed for 50% and 80% of flights to meet the scheduled duration.

    Negative values indicate slack. Durations exclude departure delay, so this evaluates only the schedule.
    """
    flights = drop_null_rows(read_flights(spark, data_dir), ["origin", "dest"])
    overruns = flights.withColumn(
        "overrun", F.col("actual_elapsed_time") - F.col("crs_elapsed_time")
    )
    probabilities = {"p50_overrun": Fraction(1, 2), "p80_overrun": Fraction(4, 5)}
    routes = exact_quantiles(overruns, ["origin", "dest"], "overrun", probabilities)
    return filter_by_min_support(
        routes.withColumnRenamed("n_values", "n_flights"), more_than, "n_flights"
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure feed latency percentiles per origin, in seconds, to help tune the staleness threshold."""
    lag = (F.unix_micros("received_at") - F.unix_micros("departed_at")) / 1e6
    legs = (
        read_table(spark, data_dir, "departures")
        .select("leg_id", "origin", lag.alias("lag"))
        .distinct()
    )
    probabilities = {
        "p50_seconds": Fraction(1, 2),
        "p99_seconds": Fraction(99, 100),
        "max_seconds": Fraction(1),
    }
    return exact_quantiles(legs, ["origin"], "lag", probabilities).withColumnRenamed(
        "n_values", "n_legs"
    )
