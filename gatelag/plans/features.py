"""Feature engineering steps for the model table, and drift checks against live departures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.columns import CATEGORICAL_FEATURES, FLIGHT_ID, CONTINUOUS_FEATURES
from gatelag.functions.delays import delay_bucket, delay_label
from gatelag.functions.draws import is_training
from gatelag.functions.missing import is_complete
from gatelag.functions.times import is_weekend, month_label
from gatelag.models.encoding import FLIGHT_FEATURES, index_categories, scale_columns
from gatelag.models.rows import (
    REQUIRED_MODEL_COLUMNS,
    count_rows_by_stage,
    select_model_rows,
    split_train_test,
    with_features,
)
from gatelag.operators.categories import build_category_index
from gatelag.operators.drift import population_stability_index
from gatelag.operators.duplicates import row_hash
from gatelag.operators.lookup import broadcast_if_small
from gatelag.operators.profile import value_shares
from gatelag.operators.reshape import slot_name, stack_expressions
from gatelag.operators.summaries import delay_summary
from gatelag.sources.tables import read_flights, read_table


def flight_delay_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each flight's delay category, late label, weekend flag and month name for downstream reports."""
    return read_flights(spark, data_dir).select(
        FLIGHT_ID,
        delay_bucket(F.col("arr_delay")).alias("delay_category"),
        delay_label(F.col("arr_del15")).alias("label"),
        is_weekend(F.col("day_of_week")).alias("is_weekend"),
        month_label(F.col("month")).alias("month_name"),
    )


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with no missing model inputs, with the 21 features and two targets used for training."""
    return select_model_rows(read_flights(spark, data_dir))


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights remaining at each stage, from loading to the train/test split."""
    return count_rows_by_stage(read_flights(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delays by the combination of missing columns that excludes flights from the model table."""
    flights = with_features(read_flights(spark, data_dir))
    missing_columns = F.concat_ws(
        ",",
        *[
            F.when(~is_complete(flights, [name]), name)
            for name in REQUIRED_MODEL_COLUMNS
        ]
    )
    return delay_summary(flights, missing_columns.alias("missing_columns"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of late and on-time flights in the model table."""
    return value_shares(model_table(spark, data_dir), "label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each model row to train or test with a deterministic 80/20 split based only on its ID."""
    return model_table(spark, data_dir).select(FLIGHT_ID, _split_name())


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows with an exact duplicate in the training set, since these inflate test metrics."""
    model_df = model_table(spark, data_dir)
    is_train = is_training(F.col(FLIGHT_ID))
    by_hash = model_df.groupBy(row_hash(model_df.drop(FLIGHT_ID)))
    by_hash = by_hash.agg(
        F.count_if(~is_train).alias("n"), F.bool_or(is_train).alias("is_learned")
    )
    n_test, n_leaked = (
        F.zeroifnull(F.sum(n))
        for n in (F.col("n"), F.when(F.col("is_learned"), F.col("n")))
    )
    leaked_share = F.try_divide(n_leaked, n_test)
    return by_hash.agg(
        n_test.alias("n_test"),
        n_leaked.alias("n_leaked"),
        leaked_share.alias("leaked_share"),
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index carriers, airports and airport classes by their frequency in the training set."""
    train, _ = split_train_test(read_flights(spark, data_dir))
    return build_category_index(train, CATEGORICAL_FEATURES).withColumnRenamed(
        "n_rows", "n_train"
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 21 random forest inputs as separate columns. ``encoding.fit_encoder`` assembles them into a vector."""
    flights = read_flights(spark, data_dir)
    train, _ = split_train_test(flights)
    indexed = index_categories(select_model_rows(flights), train, CATEGORICAL_FEATURES)
    return indexed.select(
        FLIGHT_ID,
        _split_name(),
        *[F.col(name).cast("double") for name in FLIGHT_FEATURES.slots]
    )


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the 21 features by their training standard deviation, as used by the logistic regression model."""
    vectors = feature_vectors(spark, data_dir)
    return scale_columns(
        vectors, vectors.filter(F.col("split_name") == "train"), FLIGHT_FEATURES.slots
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continuous feature's PSI between historical flights and live departures, deduplicated by leg."""
    legs = (
        read_table(spark, data_dir, "departures")
        .select("leg_id", *CONTINUOUS_FEATURES)
        .dropDuplicates(["leg_id"])
    )
    drift = population_stability_index(
        read_flights(spark, data_dir), legs, CONTINUOUS_FEATURES
    )
    return drift.withColumnsRenamed({"n_known": "n_flights", "n_new": "n_legs"})


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in live departures that are absent from the model table, and when each was first received."""
    known = stack_expressions(
        model_table(spark, data_dir), map(F.col, CATEGORICAL_FEATURES)
    ).distinct()
    live = stack_expressions(
        read_table(spark, data_dir, "departures"),
        map(F.col, CATEGORICAL_FEATURES),
        ["leg_id", "received_at"],
    )
    unseen = live.filter(F.col("value").isNotNull()).join(
        broadcast_if_small(known), ["slot", "value"], "anti"
    )
    return unseen.groupBy(
        slot_name(CATEGORICAL_FEATURES).alias("column_name"),
        F.col("value").alias("category"),
    ).agg(
        F.count_distinct("leg_id").alias("n_legs"),
        F.min("received_at").alias("first_received_at"),
    )


def _split_name() -> Column:
    return (
        F.when(is_training(F.col(FLIGHT_ID)), "train")
        .otherwise("test")
        .alias("split_name")
    )
