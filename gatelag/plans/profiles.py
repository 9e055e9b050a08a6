"""Data profiling for the flights table: schema, missing values, distributions and outliers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.columns import FLIGHT_ID, MEASURE_COLUMNS
from gatelag.operators import profile
from gatelag.operators.quantiles import approx_quantiles
from gatelag.operators.ranking import preview
from gatelag.sources.tables import read_flights, read_table

CHART_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def table_schema_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source column and its data type, along with the table's row and column counts."""
    return profile.schema_and_shape(read_flights(spark, data_dir).drop(FLIGHT_ID))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values in each source column."""
    return profile.count_missing(read_flights(spark, data_dir).drop(FLIGHT_ID))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the delay, duration, weather and turnaround measures."""
    return profile.describe_columns(read_flights(spark, data_dir), MEASURE_COLUMNS)


def any_table_profile(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("lineitem", "orders", "events"),
) -> DataFrame:
    """Profile tables of any schema: missing values for all columns and summary statistics for numeric ones."""
    profiles = [
        profile.profile_table(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    ]
    return reduce(DataFrame.unionByName, profiles)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of all measures, for choosing chart ranges and outlier thresholds."""
    return approx_quantiles(
        read_flights(spark, data_dir), MEASURE_COLUMNS, CHART_PERCENTILES
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to identify categorical columns and choose random forest bin counts."""
    return profile.estimate_distinct(read_flights(spark, data_dir).drop(FLIGHT_ID))


def worst_delayed_flights(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` flights by arrival delay, with their rank and all columns."""
    flights = read_flights(spark, data_dir)
    return preview(flights, "arr_delay", FLIGHT_ID, k).select(
        "rank_no", *flights.columns
    )
