"""Measure distribution drift between the columns of two tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.functions.missing import number
from gatelag.operators.cumulative import running_totals
from gatelag.operators.reshape import pad_slots, slot_name, stack_expressions

MIN_BIN_SHARE = 0.0001


def population_stability_index(
    reference_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    n_bins: int = 10,
) -> DataFrame:
    """Return ``n_known``, ``n_new`` and the population stability index ``psi`` for each ``feature``.

    Bin edges are the exact quantiles of the reference data, and a value's bin is the number of edges strictly
    below it. That number can be derived from the count of smaller reference values, so one running total over
    the distinct values of both tables assigns all bins without a join against the edges.
    """
    is_new = F.col("is_new")
    reference_long_df = stack_expressions(
        reference_df, map(number, columns), [F.lit(False).alias("is_new")]
    )
    current_long_df = stack_expressions(
        current_df, map(number, columns), [F.lit(True).alias("is_new")]
    )
    counts = (
        reference_long_df.unionByName(current_long_df).dropna().groupBy("slot", "value")
    )
    counts = counts.agg(
        F.count_if(~is_new).alias("n_known"), F.count_if(is_new).alias("n_new")
    )

    n_below = F.col("n_known_so_far") - F.col("n_known")
    n_edges_below = F.call_function(
        "div", n_below * n_bins, F.greatest("n_known_total", F.lit(1))
    )
    bins_df = (
        running_totals(counts, ["slot"], "value", ["n_known"])
        .groupBy("slot", F.least(n_edges_below, F.lit(n_bins - 1)).alias("bin_no"))
        .agg(F.sum("n_known").alias("n_known"), F.sum("n_new").alias("n_new"))
    )

    def compute_bin_share(count_col: str) -> Column:
        total = F.sum(count_col).over(Window.partitionBy("slot"))
        return F.when(
            total > 0, F.greatest(F.try_divide(count_col, total), F.lit(MIN_BIN_SHARE))
        )

    p, q = F.col("p"), F.col("q")
    shares_df = pad_slots(bins_df, len(columns)).withColumns(
        {"p": compute_bin_share("n_known"), "q": compute_bin_share("n_new")}
    )
    totals = [
        F.zeroifnull(F.sum(count_col)).alias(count_col)
        for count_col in ("n_known", "n_new")
    ]
    psi_df = shares_df.groupBy("slot").agg(
        *totals, F.sum((q - p) * F.log(q / p)).alias("psi")
    )
    return psi_df.select(slot_name(columns).alias("feature"), "n_known", "n_new", "psi")
