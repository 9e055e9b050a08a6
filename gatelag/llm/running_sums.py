"""Distributed running sums for any sort order and group size, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.workspace import materialize_compacted


def add_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<value_col>_before``, the sum over the preceding rows in each group. ``order_cols`` must have no ties.

    Rows are range-partitioned, which spreads even a single huge group over many tasks, and materialized so that
    later stages and retries see the same partition boundaries. The total of the preceding partitions is computed
    from subtotals per group and partition, then prepended to each partition as a carry row.
    """
    partitioned = materialize_compacted(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "sort_range", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(*group_cols, "sort_range").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy("sort_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = subtotals.withColumns(
        {name: F.sum(name).over(preceding_partitions) for name in value_cols}
    )

    combined = partitioned.unionByName(
        carry_rows.withColumn("is_carry", F.lit(True)), allowMissingColumns=True
    )
    partition_window = Window.partitionBy(*group_cols, "sort_range").orderBy(
        F.desc_nulls_last("is_carry"), *order_cols
    )
    preceding_rows = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    sums = {
        f"{name}_before": F.coalesce(F.sum(name).over(preceding_rows), F.lit(0))
        for name in value_cols
    }
    return (
        combined.withColumns(sums)
        .filter(F.col("is_carry").isNull())
        .drop("sort_range", "is_carry")
    )
