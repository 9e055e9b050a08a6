"""Mergeable descriptive statistics that can be stored per partition and combined later."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.missing import number
from gatelag.operators.reshape import (
    aggregate_numeric_columns,
    slot_name,
    stack_expressions,
)

MOMENTS_SCHEMA = "column_name string, n bigint, mean double, squares double, least double, greatest double"


def table_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sum of squared deviations, min and max, ignoring null and NaN."""
    return aggregate_numeric_columns(df, columns, _moment_aggregates())


def partial_moments(
    df: DataFrame, partition_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the ``table_moments`` statistics grouped by ``partition_cols``."""
    moments_df = (
        stack_expressions(df, map(number, columns), partition_cols)
        .groupBy(*partition_cols, "slot")
        .agg(*_moment_aggregates())
    )
    return moments_df.withColumn("slot", slot_name(columns)).withColumnRenamed(
        "slot", "column_name"
    )


def merge_moments(moments_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial moments into each column's mean, sample standard deviation, min, max and any ``extra_aggs``.

    Uses the parallel variance algorithm of Chan, Golub and LeVeque, which adds the within-partition and
    between-partition squared deviations. This is numerically stable, unlike a naive sum of squares.
    """
    n = F.col("n")
    means_df = moments_df.groupBy("column_name").agg(
        F.try_divide(F.sum(n * F.col("mean")), F.sum(n)).alias("overall")
    )
    sum_squared_deviations = F.sum(
        F.col("squares") + n * F.pow(F.col("mean") - F.col("overall"), 2)
    )
    return (
        moments_df.join(means_df, "column_name")
        .groupBy("column_name")
        .agg(
            *extra_aggs,
            F.first("overall").alias("mean_value"),
            F.sqrt(F.try_divide(sum_squared_deviations, F.sum(n) - 1)).alias(
                "stddev_value"
            ),
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
        )
    )


def _moment_aggregates() -> list[Column]:
    return [
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("squares"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    ]
