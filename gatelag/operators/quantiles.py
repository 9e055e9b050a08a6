"""Exact and approximate quantiles."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.missing import number
from gatelag.operators.cumulative import running_totals
from gatelag.operators.reshape import pad_slots, slot_name, stack_expressions
from gatelag.operators.selection import drop_null_or_nan_rows
from gatelag.operators.sketches import sketch_quantiles


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences (``n``) of each value of ``value_col`` per group, excluding null and NaN."""
    return (
        drop_null_or_nan_rows(df, [value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n"))
    )


def quantiles_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute ``n_values`` and nearest-rank quantiles per group from the output of ``value_counts``.

    The quantile for probability p is the value at rank ceil(p * n_values).
    """
    cumulative_df = running_totals(counts_df, keys, value_col, ["n"])

    def quantile_expr(probability: Fraction) -> Column:
        is_at_or_above_rank = (
            F.col("n_so_far") * probability.denominator
            >= F.col("n_total") * probability.numerator
        )
        return F.min(F.when(is_at_or_above_rank, F.col(value_col)))

    quantile_aggs = [
        quantile_expr(probability).alias(label)
        for label, probability in probabilities.items()
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.sum("n").alias("n_values"), *quantile_aggs
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute nearest-rank quantiles per group, without interpolating or collecting a whole group in one task."""
    return quantiles_from_counts(
        value_counts(df, keys, value_col), keys, value_col, probabilities
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    sketch_size: int = 10_000,
) -> DataFrame:
    """Return one ``estimate`` per column and percentile (``pct``), computed in a single scan.

    The rank error is about 0.03% at the default sketch size.
    """
    stacked_df = pad_slots(stack_expressions(df, map(number, columns)), len(columns))
    estimates_df = sketch_quantiles(
        stacked_df,
        ["slot"],
        "value",
        [percentile / 100 for percentile in percentiles],
        sketch_size,
    )
    return estimates_df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct")
    ).select(
        slot_name(columns).alias("column_name"),
        "pct",
        "n_values",
        F.get("estimates", "position").alias("estimate"),
    )
