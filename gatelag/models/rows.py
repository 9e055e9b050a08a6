"""Prepare training and test datasets from flight records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.columns import FEATURES, FLIGHT_ID
from gatelag.functions.delays import delay_label
from gatelag.functions.draws import is_training
from gatelag.functions.missing import is_complete
from gatelag.functions.times import is_weekend
from gatelag.operators.sampling import split_rows
from gatelag.operators.selection import drop_null_or_nan_rows, require_columns

# Source columns needed to derive the features, and to derive both features and targets.
FEATURE_SOURCE_COLUMNS = tuple(
    "day_of_week" if name == "is_weekend" else name for name in FEATURES
)
MODEL_SOURCE_COLUMNS = (*FEATURE_SOURCE_COLUMNS, "arr_del15", "arr_delay")
# Rows missing any of these are dropped. Other columns, such as the delay causes or the weekday, may be missing.
REQUIRED_MODEL_COLUMNS = (
    *[name for name in FEATURES if name != "is_weekend"],
    "arr_delay",
)


def with_features(df: DataFrame) -> DataFrame:
    """Add ``is_weekend``, the only derived feature, to flights or departures."""
    require_columns(df, FEATURE_SOURCE_COLUMNS)
    return df.withColumn("is_weekend", is_weekend(F.col("day_of_week")))


def select_labelled_rows(flights_df: DataFrame, key: str = FLIGHT_ID) -> DataFrame:
    """Select the key, the 21 features and both targets (``label`` and ``arr_delay``) for every flight."""
    require_columns(flights_df, [key, *MODEL_SOURCE_COLUMNS])
    return with_features(flights_df).select(
        key, *FEATURES, delay_label(F.col("arr_del15")).alias("label"), "arr_delay"
    )


def select_model_rows(flights_df: DataFrame, key: str = FLIGHT_ID) -> DataFrame:
    """Return the labelled rows with all required values. Nothing is imputed; outliers and duplicates are kept."""
    return drop_null_or_nan_rows(
        select_labelled_rows(flights_df, key), REQUIRED_MODEL_COLUMNS
    )


def split_train_test(flights_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the model rows 80/20 by ID, so that every model and every run uses the same test set."""
    return split_rows(select_model_rows(flights_df), FLIGHT_ID)


def count_rows_by_stage(flights_df: DataFrame) -> DataFrame:
    """Count the rows remaining after each stage, from loading to the train/test split, in a single scan."""
    labelled_df = select_labelled_rows(flights_df)
    has_required_values = is_complete(labelled_df, REQUIRED_MODEL_COLUMNS)
    n_complete = F.count_if(has_required_values)
    n_train = F.count_if(has_required_values & is_training(F.col(FLIGHT_ID)))
    stage_counts = {
        "loaded": F.count("*"),
        "with_target": F.count("arr_delay"),
        "complete": n_complete,
        "train": n_train,
        "test": n_complete - n_train,
    }
    stage_structs = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            n_rows.alias("n_rows"),
        )
        for stage_no, (stage, n_rows) in enumerate(stage_counts.items(), start=1)
    ]
    return labelled_df.agg(F.array(*stage_structs).alias("stages")).select(
        F.inline("stages")
    )
