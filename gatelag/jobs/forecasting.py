"""Batch scoring: forecast the arrival delay of departed flights with a previously saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gatelag.models.estimators import forest_regressor
from gatelag.models.fitting import fit_pipeline
from gatelag.models.nodes import load_model
from gatelag.models.rows import FEATURE_SOURCE_COLUMNS, select_model_rows
from gatelag.models.scoring import score_legs
from gatelag.operators.selection import require_columns
from gatelag.sources.tables import read_flights, read_table, write_table
from gatelag.workspace import new_scratch_path


def save_delay_model(flights: DataFrame, model_dir: str) -> PipelineModel:
    """Fit the random forest regressor on all model rows, and save the pipeline with its category indexing."""
    model = fit_pipeline(select_model_rows(flights), forest_regressor())
    model.write().overwrite().save(model_dir)
    return model


def forecast_delays(
    departures: DataFrame, model_dir: str, output_path: str
) -> DataFrame:
    """Overwrite the table at ``output_path`` with one forecast per leg; the forecast is null if a feature is missing."""
    required_columns = ["leg_id", *FEATURE_SOURCE_COLUMNS]
    require_columns(departures, required_columns)
    # Replayed messages are exact duplicates, so distinct() leaves one row per leg.
    legs = departures.select(*required_columns).distinct()
    return write_table(
        score_legs(load_model(departures.sparkSession, model_dir), legs), output_path
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the model as ``model``, then use it to score the departures and write ``forecasts``."""
    output_dir = output_dir or new_scratch_path(spark, "forecasts")
    save_delay_model(read_flights(spark, data_dir), f"{output_dir}/model")
    return forecast_delays(
        read_table(spark, data_dir, "departures"),
        f"{output_dir}/model",
        f"{output_dir}/forecasts",
    )
