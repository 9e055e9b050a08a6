"""Tests for the selection, ranking, profiling and histogram operators on small inline datasets."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gatelag.operators import selection
from gatelag.operators.audit import run_audit
from gatelag.operators.categories import build_category_index, profile_spellings
from gatelag.operators.duplicates import deduplicate_with_counts
from gatelag.operators.histogram import histogram
from gatelag.operators.intervals import sessionize_intervals
from gatelag.operators.lookup import null_safe_join
from gatelag.operators.reshape import unpivot_numeric
from gatelag.operators.sampling import sample_rows, split_rows
from gatelag.operators.summaries import delay_summary
from tests.building import table
from tests.comparing import assert_same_rows, values


def make_doubles_df(spark, *numbers):
    return table(
        spark,
        "x double",
        [(None if value is None else float(value),) for value in numbers],
    )


def test_filter_by_range_excludes_both_bounds(spark):
    df = make_doubles_df(spark, -60, -59, 299, 300, None, math.nan)
    assert values(selection.filter_by_range(df, "x", -60, 300), "x") == [-59, 299]


def test_min_support_threshold_is_exclusive(spark):
    counts_df = table(
        spark, "origin string, flight_count bigint", [("A", 100), ("B", 101)]
    )
    assert values(selection.filter_by_min_support(counts_df, 100), "origin") == ["B"]


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(selection.MissingColumnsError, match="y, z"):
        selection.require_columns(make_doubles_df(spark), ["y", "x", "z", "y"])


def test_delay_summary_excludes_missing_values_per_metric(spark):
    rows = [
        ("A", 30.0, 1.0),
        ("A", 0.0, math.nan),
        ("A", None, 0.0),
        ("A", math.nan, 0.0),
    ]
    flights = table(spark, "origin string, arr_delay double, arr_del15 double", rows)
    assert_same_rows(delay_summary(flights, "origin"), [("A", 4, 15.0, 1 / 3)])


def test_unpivot_keeps_missing_values_as_nulls(spark):
    wide_df = table(spark, "k string, a int, b double", [("x", 1, math.nan)])
    assert_same_rows(
        unpivot_numeric(wide_df, ["a", "b"], ["k"]), [("x", "a", 1.0), ("x", "b", None)]
    )


@pytest.mark.parametrize("key", ["id", None])
def test_splits_are_disjoint_and_cover_all_rows(spark, key):
    train_ids, test_ids = (
        set(values(df, "id"))
        for df in split_rows(spark.range(5000).repartition(7), key)
    )
    assert train_ids | test_ids == set(range(5000)) and not train_ids & test_ids
    assert len(train_ids) == pytest.approx(4000, abs=150)


def test_keyed_split_and_sample_are_independent_of_partitioning(spark):
    df = spark.range(5000)
    assert_same_rows(split_rows(df, "id")[1], split_rows(df.repartition(5), "id")[1])
    assert_same_rows(
        sample_rows(df, 0.05, ["id"]), sample_rows(df.repartition(5), 0.05, ["id"])
    )
    assert sample_rows(df, 0.05).count() == pytest.approx(250, abs=80)
    assert sample_rows(df, 1, ["id"]).count() == 5000


def test_profile_spellings_normalizes_only_outer_spaces_and_ascii_case(spark):
    df = table(
        spark,
        "code string",
        [(code,) for code in ["AB", "AB", " ab", "\tAB", "é", "É", "x", "X", None]],
    )
    canonical = {
        row.category: row.usual_spelling
        for row in profile_spellings(df, ["code"]).collect()
    }
    assert canonical == {
        "AB": "AB",
        " ab": "AB",
        "\tAB": "\tAB",
        "é": "é",
        "É": "É",
        "x": "X",
        "X": "X",
        None: None,
    }


def test_categories_are_indexed_by_frequency_then_name(spark):
    df = table(spark, "code string", [(code,) for code in ["b", "a", "c", "c", None]])
    expected = [
        ("code", 0, "c", 2),
        ("code", 1, "a", 1),
        ("code", 2, "b", 1),
        ("code", 3, None, 0),
    ]
    assert_same_rows(build_category_index(df, ["code"]), expected)


def test_deduplication_distinguishes_null_nan_and_empty_string(spark):
    rows = [
        *[(None, "x", math.nan)] * 2,
        ("", "x", math.nan),
        ("x", None, math.nan),
        (None, "x", None),
        ("ab", "c", 0.0),
        ("a", "bc", 0.0),
        ("a", "bc", -0.0),
    ]
    df = table(
        spark,
        "id int, a string, b string, c double",
        [(i, *row) for i, row in enumerate(rows)],
    )
    assert_same_rows(
        deduplicate_with_counts(df, "id"),
        [(0, 1, 2), *[(i, i, 1) for i in range(2, 6)], (6, 7, 2)],
    )


def test_audit_skips_rows_where_rule_evaluates_to_null(spark):
    df = table(spark, "id int, x int", [(3, -1), (2, -20), (1, None), (4, 5)])
    rules = {
        "positive": F.col("x") > 0,
        "small": F.abs("x") < 10,
        "known": F.col("x") < 99,
    }
    summary_df, violations_df = run_audit(df, "id", rules)
    assert_same_rows(
        summary_df, [("positive", 3, 2, 2), ("small", 3, 1, 2), ("known", 3, 0, None)]
    )
    assert_same_rows(violations_df, [(3, "positive"), (2, "positive"), (2, "small")])


def test_long_interval_extends_session_past_nested_intervals(spark):
    intervals = [
        (1, 0, 10),
        (1, 1, 2),
        (1, 12, 12),
        (1, 15, 15),
        (1, 15, 15),
        (2, 13, 13),
    ]
    df = table(spark, "k int, low int, high int", intervals)
    sessions = sessionize_intervals(
        df, ["k"], F.col("low"), F.col("high"), max_gap=2
    ).agg(F.min("low"), F.max("high"))
    assert_same_rows(sessions.drop("run_no"), [(1, 0, 12), (1, 15, 15), (2, 13, 13)])


def test_histogram_includes_max_in_last_bin_and_keeps_empty_bins(spark):
    histogram_df = histogram(
        make_doubles_df(spark, 0, 10, None, math.nan), "x", n_bins=5
    )
    assert_same_rows(
        histogram_df, [(i, 2.0 * i, 2.0 * i + 2, int(i in (0, 4))) for i in range(5)]
    )


def test_histogram_handles_constant_and_all_null_columns(spark):
    assert_same_rows(histogram(make_doubles_df(spark, 7, 7), "x"), [(0, 7.0, 7.0, 2)])
    assert_same_rows(histogram(make_doubles_df(spark, None), "x"), [])


def test_histogram_edges_are_exact(spark):
    low, high = -59.3, 299.1
    edges = [low + (high - low) * k / 100 for k in range(1, 100)]
    numbers = [
        low,
        high,
        *[
            math.nextafter(edge, toward)
            for edge in edges
            for toward in (low, edge, high)
        ],
    ]
    random.Random(1).shuffle(numbers)
    span = Fraction(high) - Fraction(low)
    expected = Counter(
        min(99, (Fraction(value) - Fraction(low)) * 100 // span) for value in numbers
    )
    assert_same_rows(
        histogram(make_doubles_df(spark, *numbers), "x").select("bin_no", "n_rows"),
        list(expected.items()),
    )


def test_null_safe_join_matches_null_keys(spark):
    left = table(spark, "k int, a int", [(None, 1), (1, 2)])
    right = table(spark, "k int, b int", [(None, 3)])
    assert_same_rows(
        null_safe_join(left, right, ["k"], "left"), [(None, 1, 3), (1, 2, None)]
    )
