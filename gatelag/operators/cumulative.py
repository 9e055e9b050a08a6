"""Running totals over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelag.session import get_shuffle_partitions
from gatelag.workspace import materialize

MAX_RANGES = 20_000


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add an inclusive running total ``<col>_so_far`` and a group total ``<col>_total`` for each value column.

    ``df`` must have one row per group and value of ``order_col``, which must be numeric and never missing.

    A plain window would sort each group in a single task. Instead, the values are split into range buckets of
    roughly equal size. A small table of bucket sums gives each bucket its starting offset, which is prepended
    as an extra row, so the buckets are summed in parallel without a join.
    """
    bucketed_df = _with_range_bucket(materialize(df), order_col)
    direction = F.desc if descending else F.asc

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(direction("value_range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_sums_df = bucketed_df.groupBy(*keys, "value_range").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets_df = bucket_sums_df.select(
        *keys,
        "value_range",
        *[F.sum(name).over(preceding_window).alias(name) for name in value_cols],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols],
    )

    offset_first_order = (
        F.desc_nulls_first(order_col) if descending else F.asc_nulls_first(order_col)
    )
    bucket_window = Window.partitionBy(*keys, "value_range").orderBy(offset_first_order)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in value_cols
    }
    group_totals = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in value_cols
    }
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_sums | group_totals)
        .filter(F.col(order_col).isNotNull())
        .drop("value_range")
    )


def _with_range_bucket(df: DataFrame, order_col: str) -> DataFrame:
    """Assign range buckets, a few per shuffle partition. Splits are computed eagerly so recomputation is stable."""
    n_buckets = min(4 * get_shuffle_partitions(df.sparkSession), MAX_RANGES)
    quantiles = df.approxQuantile(
        order_col, [k / n_buckets for k in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    return Bucketizer(
        splits=splits, inputCol=order_col, outputCol="value_range"
    ).transform(df)
