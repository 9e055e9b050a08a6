"""Tests for model serving: scoring live departures with a saved model."""

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gatelag.columns import FEATURES
from gatelag.jobs.forecasting import forecast_delays, saved_model_scoring
from gatelag.operators.selection import MissingColumnsError
from gatelag.sources.tables import read_table
from gatelag.streaming.accuracy import live_forecast_accuracy
from tests.building import stop

FEEDS = ("departures", "arrival_reports")


def join_ground_truth(result_df, data_dir: str) -> pd.DataFrame:
    """Join scored legs to their latest landing report, asserting one result row per leg with the correct is_scored."""
    legs = (
        pd.read_parquet(f"{data_dir}/departures.parquet")
        .drop_duplicates("leg_id")
        .assign(is_weekend=0)
    )
    joined = legs.merge(
        result_df.toPandas(), how="outer", on="leg_id", validate="one_to_one"
    )
    assert joined["is_scored"].equals(joined[list(FEATURES)].notna().all(axis=1))
    assert joined["is_scored"].equals(joined["prediction"].notna())
    reports = pd.read_parquet(f"{data_dir}/arrival_reports.parquet").query(
        "outcome == 'landed'"
    )
    landings = reports.sort_values("report_id").drop_duplicates("leg_id", keep="last")
    return joined[joined["is_scored"]].merge(
        landings.dropna(subset=["arr_delay", "arr_del15"]), on="leg_id"
    )


def test_saved_regressor_scores_new_departures(spark, small_dir, tmp_path):
    scored = join_ground_truth(
        saved_model_scoring(spark, small_dir, str(tmp_path)), small_dir
    )
    actual = scored["arr_delay"]
    assert (scored["prediction"] - actual).abs().mean() < 0.7 * (
        actual.mean() - actual
    ).abs().mean()

    missing_columns_df = read_table(spark, small_dir, "departures").drop(
        "distance", "dest"
    )
    with pytest.raises(MissingColumnsError, match="distance, dest"):
        forecast_delays(
            missing_columns_df, str(tmp_path / "model"), str(tmp_path / "other")
        )
    assert not (tmp_path / "other").exists()
