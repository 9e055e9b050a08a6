"""Evaluate the model queries, with production settings, against simple baselines on held-out flights."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gatelag.columns import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from gatelag.functions.draws import is_training
from gatelag.models.rows import MODEL_SOURCE_COLUMNS
from gatelag.plans import predictions
from gatelag.plans.shared_sql import MODEL_ROWS_CTES
from gatelag.sources.tables import read_flights
from tests.comparing import assert_same_rows, pairwise_auc, run_sql


@pytest.fixture(scope="module")
def labelled(small_dir) -> pd.DataFrame:
    flights = run_sql(
        f"WITH {MODEL_ROWS_CTES} FROM labelled WHERE arr_delay IS NOT NULL", small_dir
    )
    return flights.to_pandas().set_index("flight_id")


@pytest.fixture(scope="module")
def rows(labelled):
    return labelled.dropna(subset=FEATURES)


@pytest.fixture(scope="module")
def train(rows):
    return rows[rows["split_name"] == "train"]


@pytest.fixture(scope="module")
def held_out(rows):
    return rows[rows["split_name"] == "test"]


def align_to_expected(result_df, expected: pd.DataFrame) -> pd.DataFrame:
    """Assert that the result has exactly one row per expected flight, and return it in the expected order."""
    actual = result_df.toPandas().set_index("flight_id")
    assert sorted(actual.index) == sorted(expected.index)
    return actual.loc[expected.index]


def dep_delay_baseline_auc(flights: pd.DataFrame) -> float:
    return pairwise_auc(flights["label"], flights["dep_delay"].fillna(0))


def feature_matrix(flights: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    features = flights[list(NUMERIC_FEATURES)].astype(float)
    for name in CATEGORICAL_FEATURES:
        ranking = sorted(
            train[name].value_counts().items(), key=lambda pair: (-pair[1], pair[0])
        )
        features[name] = (
            flights[name]
            .map({code: rank for rank, (code, _) in enumerate(ranking)})
            .fillna(len(ranking))
        )
    return features.to_numpy()


def design_matrix(flights: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    scaled = feature_matrix(flights, train) / feature_matrix(train, train).std(
        axis=0, ddof=1
    )
    return np.column_stack([scaled, np.ones(len(flights))])


def fit_logistic_newton(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    penalty = np.diag([0.01] * 21 + [0])
    weights = np.zeros(22)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labels) / len(labels) + penalty @ weights
        weights -= np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design / len(labels) + penalty, gradient
        )
    return weights


def test_forest_classifier_meets_baselines_and_exports_results(
    spark, small_dir, held_out, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "clf_predictions"))
    result_df = predictions.forest_classifier_export(spark, small_dir, str(tmp_path))
    actual = align_to_expected(result_df, held_out)
    auc = pairwise_auc(held_out["label"], actual["probability"])
    accuracy = (actual["prediction"] == held_out["label"]).mean()
    assert (
        auc > dep_delay_baseline_auc(held_out) - 0.03
        and accuracy > 1 - held_out["label"].mean()
    )
    assert (actual["prediction"] == (actual["probability"] > 0.5)).all() and actual[
        "origin"
    ].equals(held_out["origin"])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "clf_predictions")),
        result_df.drop("flight_id", "probability"),
    )
    metrics = spark.read.parquet(str(tmp_path / "clf_metrics")).first()
    assert (metrics.auc, metrics.accuracy) == pytest.approx((auc, accuracy))


def test_forest_regressor_beats_mean_baseline_and_exports_results(
    spark, small_dir, train, held_out, tmp_path
):
    result_df = predictions.forest_regressor_export(spark, small_dir, str(tmp_path))
    predicted = align_to_expected(result_df, held_out)["prediction"]
    mae = (predicted - held_out["arr_delay"]).abs().mean()
    assert mae < 0.65 * (train["arr_delay"].mean() - held_out["arr_delay"]).abs().mean()
    assert predicted.between(train["arr_delay"].min(), train["arr_delay"].max()).all()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "reg_predictions")),
        result_df.drop("flight_id"),
    )
    assert spark.read.parquet(
        str(tmp_path / "reg_metrics")
    ).first().mae == pytest.approx(mae)


def test_logistic_scores_match_converged_reference_model(
    spark, small_dir, train, held_out
):
    actual = align_to_expected(
        predictions.logistic_classifier_scores(spark, small_dir), held_out
    )
    logits = design_matrix(held_out, train) @ fit_logistic_newton(
        design_matrix(train, train), train["label"].to_numpy()
    )
    assert (actual["probability"] - 1 / (1 + np.exp(-logits))).abs().mean() < 0.002


def test_pre_departure_classifier_beats_random_baseline(
    spark, small_dir, train, held_out
):
    probs = align_to_expected(
        predictions.pre_departure_classifier(spark, small_dir), held_out
    )["probability"]
    assert (
        0.56
        < pairwise_auc(held_out["label"], probs)
        < dep_delay_baseline_auc(held_out) - 0.1
    )
    assert probs.mean() == pytest.approx(train["label"].mean(), abs=0.02)


def test_auc_meets_baseline_with_and_without_missing_features(
    spark, small_dir, labelled
):
    expected = labelled[labelled["split_name"] == "test"]
    actual = align_to_expected(
        predictions.incomplete_flight_classifier(spark, small_dir), expected
    )
    assert actual["is_complete"].equals(expected[list(FEATURES)].notna().all(axis=1))
    assert actual["probability"].between(0, 1).all()
    for mask in (actual["is_complete"], ~actual["is_complete"]):
        assert (
            pairwise_auc(actual["label"][mask], actual["probability"][mask])
            > dep_delay_baseline_auc(expected[mask]) - 0.03
        )


@pytest.mark.parametrize(
    "query",
    [
        predictions.forest_classifier_export,
        predictions.pre_departure_classifier,
        predictions.incomplete_flight_classifier,
    ],
)
def test_edge_case_rows_get_valid_probabilities(spark, awkward_dir, query):
    actual = query(spark, awkward_dir).toPandas()
    assert (
        len(actual) > 300
        and actual["flight_id"].is_unique
        and actual["probability"].between(0, 1).all()
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.forest_classifier_export,
        predictions.forest_regressor_export,
        predictions.logistic_classifier_scores,
        predictions.pre_departure_classifier,
    ],
)
def test_no_leakage_from_test_labels_or_non_feature_columns(
    spark, tiny_dir, tmp_path, query
):
    flights = read_flights(spark, tiny_dir)
    is_test = ~is_training(F.col("flight_id"))
    nulled = {
        name: F.lit(None).cast(dtype)
        for name, dtype in flights.drop("flight_id", *MODEL_SOURCE_COLUMNS).dtypes
    }
    flipped = {
        name: F.when(is_test, 1 - F.col(name)).otherwise(F.col(name))
        for name in ("arr_delay", "arr_del15")
    }
    flights.withColumns(nulled | flipped).write.parquet(
        str(tmp_path / "flights.parquet")
    )
    before, after = (
        query(spark, data_dir).drop("label", "arr_delay")
        for data_dir in (tiny_dir, str(tmp_path))
    )
    assert_same_rows(after, before)
