"""Skew-tolerant time series operators: previous non-null values and point-in-time sums over intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.operators.cumulative import running_totals
from gatelag.operators.selection import drop_null_rows


def with_previous_non_null(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    period: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` among the preceding rows for the same key.

    ``order_cols`` must have no ties within a key, and ``period`` (e.g. the day) must be non-decreasing in that order.
    The window is partitioned by key and period to limit skew. The last value from earlier periods is computed from
    one aggregated row per period and prepended to each window partition as a carry-forward row.
    """
    rows_df = df.withColumns({"period": period, output_col: value})
    last_value = F.max_by(
        output_col, F.when(F.col(output_col).isNotNull(), F.struct(*order_cols))
    )
    prior_periods_window = (
        Window.partitionBy(key)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = rows_df.groupBy(key, "period").agg(last_value.alias(output_col))
    carry_forward_df = carry_forward_df.withColumns(
        {
            output_col: F.last(output_col, True).over(prior_periods_window),
            "is_carry": F.lit(True),
        }
    )

    period_window = Window.partitionBy(key, "period").orderBy(
        F.desc_nulls_last("is_carry"), *order_cols
    )
    return (
        rows_df.unionByName(carry_forward_df, allowMissingColumns=True)
        .withColumn(
            output_col,
            F.last(output_col, True).over(
                period_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(F.col("is_carry").isNull())
        .drop("period", "is_carry")
    )


def sum_active_intervals(
    intervals_df: DataFrame, probes_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """For each distinct key and ``moment`` in ``probes_df``, sum ``value_cols`` over the key's active intervals.

    Intervals are half-open integer ranges, ``[start, end)``. Null keys and times never match. A sweep-line algorithm
    avoids a range join: each interval adds its values at ``start`` and subtracts them at ``end``, and
    ``running_totals`` computes the cumulative sums in parallel. Use integer or decimal values, which cancel exactly.
    """
    boundary_events = [
        F.struct(
            F.col(boundary_col).alias("moment"),
            *[delta_fn(name).alias(name) for name in value_cols],
        )
        for boundary_col, delta_fn in (("start", F.col), ("end", F.negative))
    ]
    deltas_df = intervals_df.filter(F.col("start") < F.col("end")).select(
        key, F.inline(F.array(*boundary_events))
    )
    events_df = deltas_df.unionByName(
        probes_df.select(key, "moment", F.lit(True).alias("is_probe")),
        allowMissingColumns=True,
    )
    sum_aggs = [F.zeroifnull(F.sum(name)).alias(name) for name in value_cols]
    grouped_events = drop_null_rows(events_df, [key, "moment"]).groupBy(key, "moment")
    cumulative_df = running_totals(
        grouped_events.agg(F.max("is_probe").alias("is_probe"), *sum_aggs),
        [key],
        "moment",
        value_cols,
    )
    return cumulative_df.filter("is_probe").select(
        key, "moment", *[F.col(f"{name}_so_far").alias(name) for name in value_cols]
    )
