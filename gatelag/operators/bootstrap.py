"""Block bootstrap confidence intervals for group means, resampling whole blocks of rows such as days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelag.functions.draws import SEED, seeded_random_int
from gatelag.operators.lookup import broadcast_if_small, null_safe_join
from gatelag.operators.selection import drop_null_or_nan_rows
from gatelag.session import get_shuffle_partitions
from gatelag.workspace import materialize


def block_bootstrap(
    df: DataFrame,
    key: str,
    block_col: str,
    value_col: str,
    n_resamples: int = 500,
    min_blocks: int = 30,
    seed: int = SEED,
) -> DataFrame:
    """Return ``n_rows``, ``n_blocks``, ``mean_value``, ``std_error``, ``low_95`` and ``high_95`` per group.

    Rows within a block are not independent, so whole blocks are sampled with replacement.
    Only block totals are resampled, so the sampling cost does not grow with the row count. The standard
    error and confidence interval are null for groups with fewer than ``min_blocks`` blocks.
    """
    blocks = drop_null_or_nan_rows(df, [block_col, value_col]).groupBy(key, block_col)
    group_window = Window.partitionBy(key)
    blocks = blocks.agg(
        F.count("*").alias("n"), F.sum(value_col).alias("total")
    ).withColumns(
        {
            "block_no": F.row_number().over(group_window.orderBy(block_col)) - 1,
            "n_blocks": F.count("*").over(group_window),
        }
    )
    blocks = materialize(blocks)
    mean = (F.sum("total") / F.sum("n")).alias("mean_value")

    sampled_block_no = seeded_random_int(
        F.col("n_blocks"), key, "block_no", "resample", purpose="bootstrap", seed=seed
    )
    samples_df = (
        blocks.filter(F.col("n_blocks") >= min_blocks)
        .repartition(get_shuffle_partitions(df.sparkSession), key, "block_no")
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(n_resamples))))
        .select(key, "resample", sampled_block_no.cast("int").alias("block_no"))
    )
    resample_means_df = (
        null_safe_join(samples_df, broadcast_if_small(blocks), [key, "block_no"])
        .groupBy(key, "resample")
        .agg(mean)
    )
    intervals_df = resample_means_df.groupBy(key).agg(
        F.stddev_samp("mean_value").alias("std_error"),
        F.percentile("mean_value", 0.025).alias("low_95"),
        F.percentile("mean_value", 0.975).alias("high_95"),
    )
    observed_df = blocks.groupBy(key).agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_blocks"), mean
    )
    return null_safe_join(observed_df, intervals_df, [key], "left")
