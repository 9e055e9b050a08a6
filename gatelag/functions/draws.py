"""Deterministic sampling and train/test splitting based on a hash of the row key.

``DataFrame.sample`` and ``randomSplit`` select different rows when the partitioning changes. Hashing the key
selects the same rows on any cluster and across task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TRAIN_FRACTION = 0.8


def seeded_random_int(
    upper_bound: Column | int, *key_cols: Column | str, purpose: str, seed: int = SEED
) -> Column:
    """Hash the key to an integer in ``[0, upper_bound)``. Different ``purpose`` salts give independent values."""
    return F.pmod(F.xxhash64(F.lit(f"{purpose}:{seed}"), *key_cols), upper_bound)


def is_sampled(fraction: float, *key_cols: Column | str, seed: int = SEED) -> Column:
    """Return true with probability ``fraction``, independently of the train/test split."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the sampled fraction must lie from 0 to 1, not at {fraction}"
        )
    n_buckets = 2**53
    return seeded_random_int(n_buckets, *key_cols, purpose="sample", seed=seed) < round(
        fraction * n_buckets
    )


def is_training(
    key: Column, fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Return whether the first 32 bits of MD5(``<seed>:<key>``), divided by 2^32, are below ``fraction``.

    MD5 makes the split reproducible in other tools. Hex strings sort in numeric order, so the digest
    is compared as a string without being parsed.
    """
    threshold = math.ceil(fraction * 2**32)
    if not 0 < threshold < 2**32:
        raise ValueError(
            f"the training share must lie between 0 and 1, not at {fraction}"
        )
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))) < f"{threshold:08x}"
