"""Tests for approximate queries (sampling, sketches and clustering) against exact results."""

import math

import numpy as np
import pandas as pd
import pytest

from gatelag.columns import MEASURE_COLUMNS, SOURCE_COLUMNS, WEATHER_COLUMNS
from gatelag.plans import correlations, evaluation, fair_rankings, profiles
from tests.comparing import assert_same_rows, pairwise_auc


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def flights(data_dir):
    return pd.read_parquet(f"{data_dir}/flights.parquet")


def filter_to_arrival_range(df):
    return df[df["arr_delay"].between(-60, 300, inclusive="neither")]


def assert_plausible_sample_size(n_sampled, expected):
    assert abs(n_sampled - expected) <= 5 * math.sqrt(expected) + 5


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, flights
):
    rows = profiles.approx_measure_quantiles(spark, data_dir).collect()
    assert len(rows) == len(MEASURE_COLUMNS) * len(profiles.CHART_PERCENTILES)
    for row in rows:
        sorted_values = np.sort(flights[row.column_name].dropna())
        min_rank = np.searchsorted(sorted_values, row.estimate) + 1
        max_rank = np.searchsorted(sorted_values, row.estimate, "right")
        tolerance = 0.001 * len(sorted_values) + 1
        assert row.n_values == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.pct * len(sorted_values) / 100
            <= max_rank + tolerance
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, flights):
    rows = profiles.approx_distinct_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(SOURCE_COLUMNS)
    for row in rows:
        assert row.n_values == flights[row.column_name].count()
        assert row.distinct_estimate == pytest.approx(
            flights[row.column_name].nunique(), rel=0.05, abs=2
        )


def test_approx_monthly_auc_is_close_to_exact_auc(spark, data_dir):
    forecasts = pd.read_parquet(f"{data_dir}/class_forecasts.parquet").fillna(
        {"month": -99}
    )
    groups = forecasts[
        forecasts["label"].isin([0, 1]) & forecasts["score"].notna()
    ].groupby(["model_name", "month"])
    rows = evaluation.approx_roc_auc(spark, data_dir).fillna({"month": -99}).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups.get_group((row.model_name, row.month))
        assert (row.n_late, row.n_on_time) == (
            group["label"].sum(),
            (group["label"] == 0).sum(),
        )
        exact_auc = (
            pairwise_auc(group["label"], group["score"])
            if row.n_late and row.n_on_time
            else None
        )
        assert row.auc == pytest.approx(exact_auc, abs=0.003)


def test_carrier_bootstrap_matches_cluster_robust_standard_error(
    spark, data_dir, flights
):
    carrier_groups = (
        flights.dropna(subset=["fl_date", "arr_delay"])
        .fillna({"mkt_carrier": "none"})
        .groupby("mkt_carrier")
    )
    rows = (
        fair_rankings.carrier_delay_bootstrap(spark, data_dir)
        .fillna({"mkt_carrier": "none"})
        .collect()
    )
    assert len(rows) == len(carrier_groups)
    for row in rows:
        daily_totals = (
            carrier_groups.get_group(row.mkt_carrier)
            .groupby("fl_date")["arr_delay"]
            .agg(["sum", "count"])
        )
        mean = daily_totals["sum"].sum() / daily_totals["count"].sum()
        assert (row.n_flights, row.n_days, row.avg_arr_delay) == (
            daily_totals["count"].sum(),
            len(daily_totals),
            pytest.approx(mean),
        )
        if len(daily_totals) < 30:
            assert (row.std_error, row.low_95, row.high_95) == (None, None, None)
            continue
        assert row.low_95 < mean < row.high_95
        # The cluster-robust formula is only valid when no single day accounts for a large share of the flights.
        if daily_totals["count"].max() < 0.1 * row.n_flights:
            analytic_se = (
                np.linalg.norm(daily_totals["sum"] - mean * daily_totals["count"])
                / row.n_flights
            )
            assert row.std_error == pytest.approx(analytic_se, rel=0.3)
            assert (
                0.8 < (mean - row.low_95) / analytic_se < 3.5
                and 0.8 < (row.high_95 - mean) / analytic_se < 3.5
            )


def test_weather_regimes_are_compact_converged_and_deterministic(spark, small_dir):
    flights = pd.read_parquet(f"{small_dir}/flights.parquet").dropna(
        subset=["origin", "fl_date", *WEATHER_COLUMNS]
    )
    airport_days = flights.groupby(["origin", "fl_date"])
    points = (
        airport_days[list(WEATHER_COLUMNS)]
        .mean()
        .pipe(lambda means: (means - means.mean()) / means.std())
    )
    result = correlations.weather_regimes(spark, small_dir)
    actual = result.toPandas().set_index(["origin", "fl_date"]).sort_index()
    assert actual["flight_count"].equals(airport_days.size())
    np.testing.assert_allclose(
        actual["avg_arr_delay"], airport_days["arr_delay"].mean()
    )

    centroids = points.groupby(actual["regime"]).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == actual["regime"]).mean() > 0.97
    assert (
        squared_distances[np.arange(len(points)), actual["regime"]].sum()
        < 0.4 * (points**2).sum().sum()
    )
    assert_same_rows(correlations.weather_regimes(spark, small_dir), result)


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (profiles.approx_measure_quantiles, 168),
        (profiles.approx_distinct_profile, 56),
        (evaluation.approx_roc_auc, 0),
        (fair_rankings.carrier_delay_bootstrap, 0),
        (correlations.weather_regimes, 0),
    ],
)
def test_handles_empty_tables(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows
