"""Equal-width histograms, computed in Spark."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.functions.missing import column, finite
from gatelag.operators.reshape import pad_slots


def histogram(
    df: DataFrame, value_col: str, n_bins: int = 100, count_col: str = "n_rows"
) -> DataFrame:
    """Count a column's finite values in equal-width bins from its minimum to its maximum, including empty bins.

    Each bin includes its lower edge, and the last bin also includes its upper edge. A constant column produces
    one bin, and a column with no finite values produces none.
    """
    values_df = df.select(finite(column(value_col)).alias("value")).dropna()
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    if low is None:
        low, high, n_bins = 0.0, 0.0, 0
    elif low == high:
        n_bins = 1
    edges = F.lit(_compute_bin_edges(low, high, max(n_bins, 1)))

    # Floating-point division can be off by one bin, so correct the estimate against the exact edges.
    value = F.col("value")
    estimated_bin = F.col("guess")
    slot = F.col("slot")
    scaled_value = F.zeroifnull(F.try_divide((value - low) * n_bins, F.lit(high - low)))
    correction = (
        F.when(value < edges[estimated_bin], -1)
        .when(value >= edges[estimated_bin + 1], 1)
        .otherwise(0)
    )
    binned_df = values_df.withColumn(
        "guess", F.least(scaled_value.cast("int"), F.lit(n_bins - 1))
    ).select(
        F.least(estimated_bin + correction, F.lit(n_bins - 1)).alias("slot"), "value"
    )
    counts_df = (
        pad_slots(binned_df, n_bins)
        .groupBy("slot")
        .agg(F.count("value").alias(count_col))
    )
    return counts_df.select(
        slot.alias("bin_no"),
        edges[slot].alias("low_edge"),
        edges[slot + 1].alias("high_edge"),
        count_col,
    )


def _compute_bin_edges(low: float, high: float, n_bins: int) -> list[float]:
    """Return the bin edges, each rounded up to the nearest double so that comparisons against it are exact."""
    width = (Fraction(high) - Fraction(low)) / n_bins
    exact_edges = [Fraction(low) + width * k for k in range(n_bins + 1)]
    return [
        float(edge) if float(edge) >= edge else math.nextafter(float(edge), math.inf)
        for edge in exact_edges
    ]
