"""Pearson correlation matrix, using pairwise-complete observations.

Hundreds of column pairs would need far too many aggregates for code generation. Instead, each partition is
reduced to one set of co-moments with a few matrix products, and Spark merges these per pair.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.functions.missing import column
from gatelag.operators.reshape import slot_name

_MOMENT_NAMES = (
    "n",
    "product",
    "mean_a",
    "square_a",
    "min_a",
    "max_a",
    "mean_b",
    "square_b",
    "min_b",
    "max_b",
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_pairs`` and ``correlation`` for each pair where ``column_a`` precedes ``column_b`` in ``columns``."""
    values_df = df.select(*[column(name).cast("double") for name in columns])
    # An all-null row affects no statistics, but ensures every pair is output even when the input is empty.
    values_df = values_df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).drop("id"), allowMissingColumns=True
    )
    schema = "a int, b int, " + ", ".join(f"{name} double" for name in _MOMENT_NAMES)
    moments_df = values_df.mapInArrow(
        partial(_compute_partition_moments, width=len(columns)), schema
    )

    n = F.col("n")
    pair_window = Window.partitionBy("a", "b")

    def subtract_global_mean(mean: Column) -> Column:
        return mean - F.try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def merge_moment(moment: str, left: str, right: str) -> Column:
        return F.sum(
            F.col(moment) + n * F.col(f"offset_{left}") * F.col(f"offset_{right}")
        )

    moments_df = moments_df.withColumns(
        {
            "offset_a": subtract_global_mean(F.col("mean_a")),
            "offset_b": subtract_global_mean(F.col("mean_b")),
        }
    )
    both_non_constant = (F.min("min_a") < F.max("max_a")) & (
        F.min("min_b") < F.max("max_b")
    )
    denominator = F.sqrt(
        merge_moment("square_a", "a", "a") * merge_moment("square_b", "b", "b")
    )
    stats_df = moments_df.groupBy("a", "b").agg(
        F.sum(n).cast("bigint").alias("n_pairs"),
        F.when(
            both_non_constant,
            F.try_divide(merge_moment("product", "a", "b"), denominator),
        ).alias("correlation"),
    )
    pair_names = slot_name(columns, "a").alias("column_a"), slot_name(
        columns, "b"
    ).alias("column_b")
    return stats_df.select(*pair_names, "n_pairs", "correlation")


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's co-moments. Matrix entry [a, b] describes column a over the rows where b is present.

    Each column is shifted by its mean in the first batch where it has values. This avoids catastrophic
    cancellation when the values are large relative to their spread.
    """
    count, total, sum_squares, sum_products = np.zeros((4, width, width))
    mins = np.full((width, width), np.inf)
    maxs = np.full((width, width), -np.inf)
    centre = np.zeros(width)
    for batch in batches:
        values = np.array(
            [array.to_numpy(zero_copy_only=False) for array in batch.columns]
        )
        present = ~np.isnan(values)
        for col_idx in np.flatnonzero((count.diagonal() == 0) & present.any(axis=1)):
            centre[col_idx] = np.nanmean(values[col_idx])
        centred = np.where(present, values - centre[:, None], 0.0)
        mask = present.astype(float)
        count += mask @ mask.T
        total += centred @ mask.T
        sum_squares += centred**2 @ mask.T
        sum_products += centred @ centred.T
        # Min and max are only used to detect constant columns, so stop updating them once they differ.
        for b in range(width):
            maybe_constant = np.flatnonzero(mins[:, b] >= maxs[:, b])
            paired_values = values[np.ix_(maybe_constant, present[b])]
            mins[maybe_constant, b] = np.fmin(
                mins[maybe_constant, b],
                np.fmin.reduce(paired_values, 1, initial=np.inf),
            )
            maxs[maybe_constant, b] = np.fmax(
                maxs[maybe_constant, b],
                np.fmax.reduce(paired_values, 1, initial=-np.inf),
            )

    mean = total / np.maximum(count, 1)
    a, b = (index.astype(np.int32) for index in np.triu_indices(width, 1))
    column_stats = (mean + centre[:, None], sum_squares - total * mean, mins, maxs)
    matrices = (
        count,
        sum_products - total * mean.T,
        *column_stats,
        *(matrix.T for matrix in column_stats),
    )
    yield pa.record_batch(
        [a, b, *(matrix[a, b] for matrix in matrices)], names=["a", "b", *_MOMENT_NAMES]
    )
