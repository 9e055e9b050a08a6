"""Estimate the additive effects of several factors on one measure by backfitting.

Backfitting needs only each level's total and the co-occurrence count of each pair of levels. These are computed
in one scan, so iterations never reread the input. Each pair stores the current effects of both levels, so an
update is a single sum over each level's pairs, of which there is at most one per other level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelag.operators.reshape import slot_name
from gatelag.operators.selection import drop_null_or_nan_rows
from gatelag.workspace import materialize

ITERATIONS_PER_CHECKPOINT = 2

_LEVEL_KEYS = ["slot", "level"]
_OTHER_LEVEL_KEYS = ["other_slot", "other_level"]


def fit_additive_effects(
    df: DataFrame, factors: Sequence[str], value_col: str, n_iterations: int = 10
) -> DataFrame:
    """Return ``n_rows``, ``raw_effect`` and ``adjusted_effect`` per ``factor`` and ``factor_level``.

    The raw effect is the level's mean minus the overall mean. Adjusted effects start at 0. Each iteration updates
    the factors in order, setting each level's effect to its raw effect minus the mean effect of the other factors.
    """
    if len(factors) < 2 or n_iterations < 1:
        raise ValueError("adjusting takes at least two factors and one sweep")
    cells = drop_null_or_nan_rows(df, [*factors, value_col]).groupBy(*factors)
    cells = materialize(
        cells.agg(F.count("*").alias("n"), F.sum(value_col).alias("total"))
    )
    cell_levels = F.array(*[F.col(factor).cast("string") for factor in factors])
    exploded_df = cells.select(
        "n",
        "total",
        cell_levels.alias("levels"),
        F.posexplode(cell_levels).alias(*_LEVEL_KEYS),
    )

    mean = F.sum("total") / F.sum("n")
    levels_df = exploded_df.groupBy(*_LEVEL_KEYS).agg(
        F.sum("n").alias("n_rows"), mean.alias("mean")
    )
    raw_effect = (F.col("mean") - cells.agg(mean).scalar()).alias("raw_effect")
    levels_df = levels_df.select(
        *_LEVEL_KEYS,
        F.struct(*_LEVEL_KEYS, "n_rows", raw_effect, F.lit(0.0).alias("effect")).alias(
            "own"
        )
    )
    pairs_df = exploded_df.select(
        "*", F.posexplode("levels").alias(*_OTHER_LEVEL_KEYS)
    ).filter(F.col("slot") < F.col("other_slot"))
    pairs_df = pairs_df.groupBy(*_LEVEL_KEYS, *_OTHER_LEVEL_KEYS).agg(
        F.sum("n").alias("n")
    )
    pairs_df = (
        pairs_df.join(levels_df, _LEVEL_KEYS)
        .join(levels_df.toDF(*_OTHER_LEVEL_KEYS, "other"), _OTHER_LEVEL_KEYS)
        .select("n", "own", "other")
    )

    for iteration in range(n_iterations):
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            pairs_df = materialize(pairs_df)
        for slot in range(len(factors)):
            pairs_df = _refit_factor(pairs_df, slot)
    effects_df = pairs_df.select(F.inline(F.array("own", "other"))).distinct()
    return effects_df.select(
        slot_name(factors).alias("factor"),
        F.col("level").alias("factor_level"),
        "n_rows",
        "raw_effect",
        F.col("effect").alias("adjusted_effect"),
    )


def _refit_factor(pairs_df: DataFrame, slot: int) -> DataFrame:
    """Swap this factor's level into ``own`` in every pair that contains it, then update the level's effect."""
    own, other = F.col("own"), F.col("other")
    is_reversed = other["slot"] == slot
    oriented_df = pairs_df.withColumns(
        {
            "own": F.when(is_reversed, other).otherwise(own),
            "other": F.when(is_reversed, own).otherwise(other),
        }
    )
    mean_other_effect = (
        F.sum(F.col("n") * other["effect"]).over(
            Window.partitionBy("own.slot", "own.level")
        )
        / own["n_rows"]
    )
    effect = F.when(
        own["slot"] == slot, own["raw_effect"] - mean_other_effect
    ).otherwise(own["effect"])
    return oriented_df.withColumn("own", own.withField("effect", effect))
