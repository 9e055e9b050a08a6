"""Random sampling and train/test splitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.functions.draws import SEED, TRAIN_FRACTION, is_sampled, is_training
from gatelag.workspace import materialize


def sample_rows(
    df: DataFrame, fraction: float, key_cols: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``.

    With a unique key, the sample is deterministic on any cluster. Without a key this falls back to
    ``DataFrame.sample``, which is reproducible only with the same partitioning.
    """
    return (
        df.filter(is_sampled(fraction, *key_cols, seed=seed))
        if key_cols
        else df.sample(float(fraction), seed)
    )


def split_rows(
    df: DataFrame,
    key_col: str | None = None,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Randomly split rows into disjoint training and test sets, without stratification.

    With ``key_col``, which must be non-null, the assignment is deterministic per key. Without it the input is
    checkpointed first, so that both splits read the same partitions and no row is duplicated or lost.
    """
    if key_col is None:
        train_df, test_df = materialize(df).randomSplit(
            [train_fraction, 1 - train_fraction], seed
        )
        return train_df, test_df
    is_train_row = is_training(F.col(key_col), train_fraction, seed)
    return df.filter(is_train_row), df.filter(~is_train_row)
