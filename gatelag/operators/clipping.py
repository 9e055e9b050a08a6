"""Sigma clipping: iteratively remove each group's outliers until none remain.

The input is scanned once and aggregated to counts per distinct value. A group's retained values always form a
contiguous range, so each pass is a single aggregation over the counts of the groups that have not converged.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.operators.lookup import broadcast_if_small, null_safe_join
from gatelag.operators.quantiles import value_counts
from gatelag.workspace import materialize


def sigma_clip(
    df: DataFrame, key: str, value_col: str, n_sigmas: float = 3
) -> DataFrame:
    """Return ``n_rows``, ``n_kept``, ``n_passes`` and the mean, minimum and maximum retained value per group.

    Each pass removes values strictly more than ``n_sigmas`` sample standard deviations from the mean.
    ``n_passes`` counts only the passes that removed at least one value.
    """
    if n_sigmas < 1:
        raise ValueError("clipping below one standard deviation can remove every value")
    counts_df = materialize(
        value_counts(
            df.select(key, F.col(value_col).cast("double").alias("value")),
            [key],
            "value",
        )
    )

    # Compute moments about the group's approximate median, which preserves precision and keeps integers exact.
    centres_df = counts_df.groupBy(key).agg(
        F.sum("n").alias("n_rows"), F.percentile_approx("value", 0.5).alias("centre")
    )
    remaining_df = null_safe_join(counts_df, broadcast_if_small(centres_df), [key])
    converged_dfs = []
    value = F.col("value")
    low = F.col("kept_min")
    high = F.col("kept_max")
    has_outliers = (low < high) & (
        _is_outlier(low, n_sigmas) | _is_outlier(high, n_sigmas)
    )
    while True:
        moments_df = broadcast_if_small(_compute_moments(remaining_df, key))
        converged_dfs.append(
            moments_df.filter(~has_outliers).withColumn(
                "n_passes", F.lit(len(converged_dfs))
            )
        )
        unconverged_df = moments_df.filter(has_outliers)
        if unconverged_df.isEmpty():
            break
        remaining_df = null_safe_join(counts_df, unconverged_df, [key]).filter(
            value.between(low, high) & ~_is_outlier(value, n_sigmas)
        )

    mean = (F.col("centre") + F.col("total") / F.col("n_kept")).alias("kept_mean")
    return reduce(DataFrame.unionByName, converged_dfs).select(
        key, "n_rows", "n_kept", "n_passes", mean, low, high
    )


def _compute_moments(counts_df: DataFrame, key: str) -> DataFrame:
    n = F.col("n")
    offset = F.col("value") - F.col("centre")
    return counts_df.groupBy(key, "n_rows", "centre").agg(
        F.sum(n).alias("n_kept"),
        F.sum(n * offset).alias("total"),
        F.sum(n * offset * offset).alias("squares"),
        F.min("value").alias("kept_min"),
        F.max("value").alias("kept_max"),
    )


def _is_outlier(value: Column, n_sigmas: float) -> Column:
    """Test for outliers without division or square roots, so integers on the threshold are compared exactly."""
    n = F.col("n_kept").cast("double")
    total = F.col("total")
    scaled_deviation = n * (value - F.col("centre")) - total
    return scaled_deviation * scaled_deviation * (n - 1) > n_sigmas**2 * n * (
        n * F.col("squares") - total * total
    )
