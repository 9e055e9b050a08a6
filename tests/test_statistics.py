"""Check the statistical operators against brute-force reference implementations."""

import math
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gatelag.operators.bootstrap import block_bootstrap
from gatelag.operators.clipping import sigma_clip
from gatelag.operators.correlation import (
    correlate_with,
    correlate_by_group,
    spearman_correlation,
)
from gatelag.operators.correlation_matrix import pairwise_correlations
from gatelag.operators.cumulative import running_totals
from gatelag.operators.drift import population_stability_index
from gatelag.operators.effects import fit_additive_effects
from gatelag.operators.moments import merge_moments, partial_moments
from gatelag.operators.quantiles import exact_quantiles
from tests.building import session_settings, table
from tests.comparing import assert_same_rows, values


@pytest.fixture
def chance():
    return np.random.default_rng(3)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_cumulative_sum(spark, chance, descending):
    sort_values_by_key = {
        "hot": [-math.inf, *(0.5 + chance.random(2000) * 1e-9), math.inf],
        None: list(chance.normal(size=50)),
        "single": [0.0],
    }
    rows, expected = [], []
    for key, sort_values in sort_values_by_key.items():
        group = [
            (key, float(x), int(chance.integers(0, 9)))
            for x in sorted(set(sort_values), reverse=descending)
        ]
        amounts = [amount for *_, amount in group]
        rows += group
        expected += [
            (*row, cumsum, sum(amounts))
            for row, cumsum in zip(group, accumulate(amounts))
        ]
    df = table(spark, "k string, x double, n bigint", rows).repartition(5)
    totals_df = running_totals(df, ["k"], "x", ["n"], descending)
    assert_same_rows(totals_df.select("k", "x", "n", "n_so_far", "n_total"), expected)


def test_exact_quantiles_use_nearest_rank(spark, chance):
    groups = {
        size: sorted(chance.integers(-20, 20, size).tolist())
        for size in (1, 2, 10, 100, 101)
    }
    rows = [(size, value) for size, group in groups.items() for value in [*group, None]]
    quantiles = {"p7": Fraction(7, 100), "median": Fraction(1, 2), "top": Fraction(1)}
    expected = [
        (size, size, *[group[math.ceil(q * size) - 1] for q in quantiles.values()])
        for size, group in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(table(spark, "k int, x int", rows), ["k"], "x", quantiles),
        expected,
    )


def test_zero_filled_correlation_matches_spark_builtin(spark):
    df = table(
        spark, "x double, y double", [(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (None, 100.0)]
    )
    assert_same_rows(
        correlate_with(df, ["x"], "y"), [("x", df.stat.corr("x", "y"), 1.0, 3)]
    )


def test_constant_column_yields_null_correlation_without_error(spark):
    df = spark.range(0, 1001, 1, 7).select(
        F.lit(1).alias("k"), F.lit(0.1).alias("flat"), F.col("id").alias("y")
    )
    df = df.withColumn("x", F.col("y") / 2)
    assert_same_rows(
        correlate_with(df, ["flat", "x"], "y"),
        [("flat", None, None, 1001), ("x", 1.0, 1.0, 1001)],
    )
    assert_same_rows(
        spearman_correlation(df, ["flat", "x"], "y"),
        [("flat", 1001, None), ("x", 1001, 1.0)],
    )
    assert_same_rows(
        pairwise_correlations(df, ["flat", "y"]), [("flat", "y", 1001, None)]
    )
    by_group_df = correlate_by_group(df, "k", ["flat", "x"], "y").select(
        "feature", "correlation", "slope"
    )
    assert_same_rows(by_group_df, [("flat", None, None), ("x", 1.0, 2.0)])


def test_correlation_matrix_handles_large_offsets_missing_values_and_small_batches(
    spark, chance
):
    pdf = pd.DataFrame(
        chance.normal(size=(600, 4)).cumsum(axis=1), columns=list("abcd")
    ) + [0, 1e8, -5, 0]
    pdf = pdf.mask(chance.random(pdf.shape) < 0.2)
    pdf.loc[:400, "c"] = math.nan
    pdf.loc[pdf["c"].notna(), "d"] = 0.3
    df = table(
        spark, "a double, b double, c double, d double", pdf.itertuples(index=False)
    ).coalesce(3)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        actual = {
            (row.column_a, row.column_b): row
            for row in pairwise_correlations(df, list("abcd")).collect()
        }
    assert actual.pop(("c", "d")).correlation is None
    assert list(sorted(actual)) == list(combinations("abcd", 2))[:-1]
    for (a, b), row in actual.items():
        assert row.n_pairs == len(pdf[[a, b]].dropna())
        assert row.correlation == pytest.approx(pdf[a].corr(pdf[b]), abs=1e-7)


def test_spearman_correlation_is_invariant_to_increasing_transform(spark, chance):
    pdf = pd.DataFrame({"x": chance.integers(0, 12, 300) * 1.0})
    pdf["y"] = (pdf["x"] + chance.integers(0, 20, 300)).mask(chance.random(300) < 0.1)
    df = table(spark, "x double, y double", pdf.itertuples(index=False)).withColumn(
        "steep", F.exp("x")
    )
    ranks = pdf.dropna().rank()
    expected = [
        (name, len(ranks), float(ranks["x"].corr(ranks["y"])))
        for name in ("x", "steep")
    ]
    assert_same_rows(spearman_correlation(df, ["x", "steep"], "y"), expected)


def test_psi_is_zero_for_identical_data_and_detects_shift(spark):
    baseline_df = spark.range(1000).select(F.col("id").alias("x"))
    assert_same_rows(
        population_stability_index(baseline_df, baseline_df, ["x"]),
        [("x", 1000, 1000, 0.0)],
    )
    psi_all_in_top_bin = 0.9 * math.log(10) + 9 * (0.0001 - 0.1) * math.log(0.001)
    shifted_df = baseline_df.withColumn("x", F.col("x") + 5000)
    assert values(
        population_stability_index(baseline_df, shifted_df, ["x"]), "psi"
    ) == pytest.approx([psi_all_in_top_bin])


def reference_clip(numbers):
    inliers, n_passes = [Fraction(x) for x in numbers], 0
    while len(inliers) > 1:
        mean = sum(inliers) / len(inliers)
        variance = sum((x - mean) ** 2 for x in inliers) / (len(inliers) - 1)
        next_inliers = [x for x in inliers if (x - mean) ** 2 <= 9 * variance]
        if next_inliers == inliers:
            break
        inliers, n_passes = next_inliers, n_passes + 1
    return (
        len(numbers),
        len(inliers),
        n_passes,
        float(sum(inliers) / len(inliers)),
        float(min(inliers)),
        float(max(inliers)),
    )


def test_sigma_clip_matches_reference(spark, chance):
    groups = {
        "tailed": [*chance.normal(size=60).tolist(), 30.0, 900.0, -20000.0],
        "on the limit": [-1.0, 1.0, *[0.0] * 17],
        "constant": [0.1] * 7,
        "far from zero": [1e12 + x for x in [*range(30), 500]],
        None: [5.0],
    }
    df = table(
        spark,
        "k string, x double",
        [(key, x) for key, group in groups.items() for x in [*group, math.nan]],
    )
    expected = [(key, *reference_clip(group)) for key, group in groups.items()]
    assert_same_rows(sigma_clip(df, "k", "x"), expected)


def test_backfitting_matches_row_level_reference(spark, chance):
    pdf = pd.DataFrame(
        {"a": chance.integers(0, 4, 400), "c": chance.integers(0, 2, 400)}
    )
    pdf["b"] = pdf["a"] + chance.integers(0, 3, 400)
    pdf["y"] = 5.0 * pdf["b"] - pdf["c"] + chance.normal(size=400)
    centred = pdf["y"] - pdf["y"].mean()
    effects = pd.DataFrame(0.0, pdf.index, list("abc"))
    for factor in "abc" * 3:
        effects[factor] = (
            (centred - effects.drop(columns=factor).sum(axis=1))
            .groupby(pdf[factor])
            .transform("mean")
        )
    expected = [
        (
            factor,
            str(level),
            len(indices),
            float(centred[indices].mean()),
            float(effects[factor][indices[0]]),
        )
        for factor in "abc"
        for level, indices in pdf.groupby(factor).groups.items()
    ]
    rows = [*pdf.itertuples(index=False), (None, 0, 0, 1e6), (0, 0, 0, math.nan)]
    df = table(spark, "a bigint, c bigint, b bigint, y double", rows)
    assert_same_rows(fit_additive_effects(df, list("abc"), "y", 3), expected)


def test_merge_moments_is_numerically_stable(spark):
    df = spark.range(1000).select(
        (F.col("id") / 300).cast("int").alias("part"), (F.col("id") + 1e12).alias("x")
    )
    merged = merge_moments(partial_moments(df, ["part"], ["x"])).first()
    assert (merged.min_value, merged.max_value) == (1e12, 1e12 + 999)
    # One ULP at this magnitude is about 0.0001, which limits the precision of a stored mean.
    assert merged.mean_value == pytest.approx(1e12 + 499.5, abs=math.ulp(1e12))
    assert merged.stddev_value == pytest.approx(
        np.std(range(1000), ddof=1), abs=math.ulp(1e12)
    )


def test_bootstrap_resamples_blocks_not_rows(spark, chance):
    day_means = chance.normal(0, 10, 100)
    rows = [
        (None, day, float(mean))
        for day, mean in enumerate(day_means)
        for _ in range(25)
    ]
    rows += [("rare", day, 1.0) for day in range(29)] + [
        ("rare", None, 9.0),
        ("rare", 30, math.nan),
    ]
    df = table(spark, "k string, day int, x double", rows)
    result_df = block_bootstrap(df, "k", "day", "x")
    actual = {row.k: row for row in result_df.collect()}
    assert tuple(actual["rare"]) == ("rare", 29, 29, 1.0, None, None, None)
    assert actual[None].std_error == pytest.approx(day_means.std() / 10, rel=0.12)
    assert actual[None].high_95 - actual[None].low_95 == pytest.approx(
        3.92 * day_means.std() / 10, rel=0.15
    )
    assert_same_rows(block_bootstrap(df.repartition(5), "k", "day", "x"), result_df)
