"""Grouped flight delay aggregations.

The three metrics intentionally use different denominators: the count includes flights with missing delay
data, while each mean ignores the missing values in its own column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.missing import number


def delay_aggregates() -> list[Column]:
    """Return aggregate expressions for ``flight_count``, ``avg_arr_delay`` and ``pct_delayed_15min`` (a fraction)."""
    return [
        F.count("*").alias("flight_count"),
        F.avg(number("arr_delay")).alias("avg_arr_delay"),
        F.avg(number("arr_del15")).alias("pct_delayed_15min"),
    ]


def delay_summary(flights_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the delay metrics grouped by ``keys``. Null keys form their own group."""
    return flights_df.groupBy(*keys).agg(*delay_aggregates())


def delay_subtotals(
    flights_df: DataFrame, keys: Sequence[str], grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute the delay metrics for several grouping sets of ``keys`` in a single scan.

    ``grouped_by`` lists each row's grouping set, which distinguishes a null in the data from a rolled-up key.
    Flights are pre-aggregated by all keys, so only the aggregated rows are expanded for each grouping set.
    """
    arr_delay = number("arr_delay")
    late_flag = number("arr_del15")
    preaggregated_df = flights_df.groupBy(*keys).agg(
        F.count("*").alias("n_flights"),
        F.sum(arr_delay).alias("delay_sum"),
        F.count(arr_delay).alias("n_delays"),
        F.sum(late_flag).alias("late_sum"),
        F.count(late_flag).alias("n_flags"),
    )
    return preaggregated_df.groupingSets(grouping_sets, *keys).agg(
        F.concat_ws(",", *[F.when(F.grouping(key) == 0, key) for key in keys]).alias(
            "grouped_by"
        ),
        F.sum("n_flights").alias("flight_count"),
        F.try_divide(F.sum("delay_sum"), F.sum("n_delays")).alias("avg_arr_delay"),
        F.try_divide(F.sum("late_sum"), F.sum("n_flags")).alias("pct_delayed_15min"),
    )
