"""Correlate multiple columns with one target in a single scan.

A correlation is null if there are fewer than two rows or either column is constant. In ANSI mode, Spark's
``corr`` raises an error in these cases, which would fail the query for all other columns too.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.missing import number
from gatelag.operators.cumulative import running_totals
from gatelag.operators.lookup import broadcast_if_small
from gatelag.operators.reshape import pad_slots, slot_name, stack_expressions
from gatelag.operators.selection import drop_null_rows
from gatelag.workspace import materialize


def n_pairs(x: Column, y: Column) -> Column:
    """Aggregate function: count the rows where both values are non-null."""
    return F.count_if(x.isNotNull() & y.isNotNull())


def pearson(x: Column, y: Column) -> Column:
    """Aggregate function: compute the Pearson correlation over the rows where both values are non-null."""
    x, y = _mask_incomplete_pairs(x, y)
    return F.when(
        _both_non_constant(x, y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def slope(x: Column, y: Column) -> Column:
    """Aggregate function: compute the least-squares slope of ``y`` on ``x``; null whenever ``pearson`` is null."""
    x, y = _mask_incomplete_pairs(x, y)
    return F.when(
        _both_non_constant(x, y), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    )


def correlate_with(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Return the zero-filled and pairwise Pearson correlations of each ``feature`` with the target.

    ``corr_zero_filled`` treats missing values as 0, as ``DataFrame.stat.corr`` does with nulls.
    ``corr_pairwise`` uses only the ``n_pairs`` rows that have both values, and is the more reliable estimate.
    """
    long_df = pad_slots(
        stack_expressions(df, map(number, features), [number(target).alias("target")]),
        len(features),
    )
    x, y = F.col("value"), F.col("target")
    fill_value = F.when(~F.col("is_blank"), 0.0)
    stats_df = long_df.groupBy("slot").agg(
        pearson(F.coalesce(x, fill_value), F.coalesce(y, fill_value)).alias(
            "corr_zero_filled"
        ),
        pearson(x, y).alias("corr_pairwise"),
        n_pairs(x, y).alias("n_pairs"),
    )
    return stats_df.select(slot_name(features).alias("feature"), "*").drop("slot")


def correlate_by_group(
    df: DataFrame, key: str, features: Sequence[str], target: str
) -> DataFrame:
    """Return ``n_rows``, ``n_pairs`` and the pairwise ``correlation`` and ``slope`` per group and ``feature``."""
    long_df = stack_expressions(
        df, map(number, features), [key, number(target).alias("target")]
    )
    x, y = F.col("value"), F.col("target")
    stats_df = long_df.groupBy(key, "slot").agg(
        F.count("*").alias("n_rows"),
        n_pairs(x, y).alias("n_pairs"),
        pearson(x, y).alias("correlation"),
        slope(x, y).alias("slope"),
    )
    return stats_df.withColumn("slot", slot_name(features)).withColumnRenamed(
        "slot", "feature"
    )


def spearman_correlation(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return each ``feature``'s Spearman ``correlation`` with the target over the ``n_pairs`` rows with both values.

    To avoid sorting the input, rows are counted per value pair and the average rank of each distinct value is
    derived from running totals. The correlation is then a weighted sum over the pair counts.
    """
    long_df = stack_expressions(
        df, map(number, features), [number(target).alias("target")]
    )
    pair_counts = drop_null_rows(long_df, ["value", "target"]).groupBy(
        "slot", "value", "target"
    )
    pair_counts = materialize(pair_counts.agg(F.count("*").alias("n")))

    exploded_df = pair_counts.select(
        "slot", "n", F.posexplode(F.array("value", "target")).alias("side", "level")
    )
    level_counts_df = exploded_df.groupBy("slot", "side", "level").agg(
        F.sum("n").alias("n")
    )
    centred_rank = (2 * F.col("n_so_far") - F.col("n") - F.col("n_total")) / 2
    ranks_df = running_totals(level_counts_df, ["slot", "side"], "level", ["n"])
    ranks_df = broadcast_if_small(
        ranks_df.select("slot", "side", "level", centred_rank.alias("rank"))
    )
    for side, name in enumerate(("value", "target")):
        side_ranks_df = ranks_df.filter(F.col("side") == side).drop("side")
        pair_counts = pair_counts.join(
            side_ranks_df.withColumnsRenamed({"level": name, "rank": f"{name}_rank"}),
            ["slot", name],
        )

    n = F.col("n")
    x = F.col("value_rank")
    y = F.col("target_rank")
    correlation = F.try_divide(
        F.sum(n * x * y), F.sqrt(F.sum(n * x * x) * F.sum(n * y * y))
    )
    stats = pad_slots(pair_counts, len(features)).groupBy("slot")
    stats = stats.agg(
        F.zeroifnull(F.sum(n)).alias("n_pairs"), correlation.alias("correlation")
    )
    return stats.select(slot_name(features).alias("feature"), "n_pairs", "correlation")


def _mask_incomplete_pairs(x: Column, y: Column) -> tuple[Column, Column]:
    return F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)


def _both_non_constant(x: Column, y: Column) -> Column:
    """Compare min and max, because rounding error can give a constant column a slightly positive variance."""
    return (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
