"""Unpivot columns from wide to long format and compute per-column aggregates."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions.missing import number


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    name: str = "name",
    value: str = "value",
) -> DataFrame:
    """Unpivot numeric columns to one row per input row and column, casting to double and converting NaN to null."""
    structs = [
        F.struct(F.lit(col_name).alias(name), number(col_name).alias(value))
        for col_name in columns
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def stack_expressions(
    df: DataFrame, exprs: Iterable[Column], id_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per input row and expression, with the expression's index as ``slot`` and result as ``value``.

    Grouping the result by slot computes a statistic for many columns in one scan. Unlike one aggregate per
    column, the plan stays narrow enough for whole-stage code generation, and partial aggregation combines
    the extra rows before the shuffle.
    """
    return df.select(*id_cols, F.posexplode(F.array(*exprs)).alias("slot", "value"))


def slot_name(names: Iterable[str], slot_col: str = "slot") -> Column:
    """Map a slot index to its name. Apply this after aggregating, since grouping by integers is faster."""
    return F.get(F.lit(list(names)), slot_col)


def slots(spark: SparkSession, n_slots: int) -> DataFrame:
    """Return one row per ``slot`` index, from 0 to ``n_slots - 1``."""
    return spark.range(0, n_slots, 1, 1).select(F.col("id").cast("int").alias("slot"))


def pad_slots(stacked_df: DataFrame, n_slots: int) -> DataFrame:
    """Add a null placeholder row per slot, flagged ``is_blank``, so that empty slots still appear after grouping."""
    placeholders_df = slots(stacked_df.sparkSession, n_slots).withColumn(
        "is_blank", F.lit(True)
    )
    return stacked_df.withColumn("is_blank", F.lit(False)).unionByName(
        placeholders_df, allowMissingColumns=True
    )


def aggregate_columns(
    df: DataFrame,
    named_exprs: Mapping[str, Column],
    aggs: Sequence[Column],
    name: str = "column_name",
) -> DataFrame:
    """Apply ``aggs`` to each named expression, returning one row per expression even for empty input.

    The aggregates must read the ``value`` column and ignore nulls.
    """
    stacked_df = pad_slots(
        stack_expressions(df, named_exprs.values()), len(named_exprs)
    )
    return (
        stacked_df.groupBy("slot")
        .agg(*aggs)
        .select(slot_name(named_exprs).alias(name), "*")
        .drop("slot")
    )


def aggregate_numeric_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggs: Sequence[Column],
    name: str = "column_name",
) -> DataFrame:
    """Apply ``aggregate_columns`` to numeric columns, treating NaN as null."""
    return aggregate_columns(
        df, {col_name: number(col_name) for col_name in columns}, aggs, name
    )
