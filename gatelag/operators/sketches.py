"""Mergeable sketches for approximate quantiles and distinct counts per group.

Each task emits one sketch per group. On a large table, merging them all in one task would be a bottleneck,
so they are merged with a two-level tree aggregation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_LEVEL_MERGE_BUCKETS = 256


def sketch_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    sketch_size: int,
) -> DataFrame:
    """Compute the exact count (``n_values``) and approximate quantiles (``estimates``) of a double column per group.

    Estimates are observed values from a KLL sketch, with a normalized rank error below ``3 / sketch_size``
    at 99% confidence. ``estimates`` is null for groups with no values.
    """
    sketch_agg = F.kll_sketch_agg_double(value_col, sketch_size)
    merged_df = _tree_merge_sketches(
        df,
        keys,
        value_col,
        sketch_agg,
        lambda sketch_col: F.kll_merge_agg_double(sketch_col, sketch_size),
    )
    ranks = F.expr(
        f"array({', '.join(f'{probability!r}D' for probability in probabilities)})"
    )
    estimates = F.when(
        F.col("n_values") > 0, F.kll_sketch_get_quantile_double("sketch", ranks)
    )
    return merged_df.select(*keys, "n_values", estimates.alias("estimates"))


def sketch_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str, precision: int = 14
) -> DataFrame:
    """Compute the exact count (``n_values``) and HyperLogLog ``distinct_estimate`` of an integer column per group.

    The default precision uses 2^14 registers, which gives a standard error of 0.8%.
    """
    merged_df = _tree_merge_sketches(
        df, keys, value_col, F.hll_sketch_agg(value_col, precision), F.hll_union_agg
    )
    return merged_df.select(
        *keys, "n_values", F.hll_sketch_estimate("sketch").alias("distinct_estimate")
    )


def _tree_merge_sketches(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sketch_agg: Column,
    merge_fn: Callable[[str], Column],
) -> DataFrame:
    buckets = df.withColumn(
        "merger", F.spark_partition_id() % FIRST_LEVEL_MERGE_BUCKETS
    ).groupBy(*keys, "merger")
    buckets = buckets.agg(
        F.count(value_col).alias("n_values"), sketch_agg.alias("sketch")
    )
    return buckets.groupBy(*keys).agg(
        F.sum("n_values").alias("n_values"), merge_fn("sketch").alias("sketch")
    )
