"""Data quality checks for the flight table. These queries report issues without modifying the data."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.columns import CATEGORICAL_FEATURES, DELAY_CAUSE_COLUMNS, FLIGHT_ID
from gatelag.functions.delays import LATE_THRESHOLD_MINUTES
from gatelag.functions.missing import number
from gatelag.functions.times import weekday_name
from gatelag.operators.audit import run_audit
from gatelag.operators.categories import profile_spellings
from gatelag.operators.duplicates import deduplicate_with_counts
from gatelag.operators.lookup import broadcast_if_small
from gatelag.operators.quantiles import exact_quantiles
from gatelag.operators.selection import drop_null_or_nan_rows
from gatelag.sources.tables import read_flights, write_table
from gatelag.workspace import new_scratch_path

TOLERANCE = 0.001
IQR_MULTIPLIER = 3


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values of each categorical column, mapping each value to its most frequent spelling."""
    return profile_spellings(
        read_flights(spark, data_dir), [*CATEGORICAL_FEATURES, "day_of_week"]
    )


def consistency_rules() -> dict[str, Column]:
    """Return the consistency rules for the precomputed columns. A rule evaluates to null if any input is missing."""

    def is_close(left: Column, right: Column) -> Column:
        return F.abs(left - right) <= TOLERANCE

    def clip_at_zero(minutes: Column) -> Column:
        return F.when(minutes < 0, 0).otherwise(minutes)

    flight_date = F.col("fl_date")
    dep_delay = number("dep_delay")
    arr_delay = number("arr_delay")
    return {
        "month": F.col("month") == F.month(flight_date),
        "day_of_month": F.col("day_of_month") == F.day(flight_date),
        "day_of_week": F.col("day_of_week") == weekday_name(flight_date),
        "dep_delay_new": is_close(number("dep_delay_new"), clip_at_zero(dep_delay)),
        "arr_delay_new": is_close(number("arr_delay_new"), clip_at_zero(arr_delay)),
        "arr_del15": is_close(
            number("arr_del15"), (arr_delay >= LATE_THRESHOLD_MINUTES).cast("int")
        ),
        "elapsed": is_close(
            number("actual_elapsed_time") - number("crs_elapsed_time"),
            arr_delay - dep_delay,
        ),
        "causes": is_close(sum(map(number, DELAY_CAUSE_COLUMNS)), arr_delay),
        "turnaround": is_close(
            number("diff_in_turnarnd"),
            number("actual_turnarnd") - number("scheduled_turnarnd"),
        ),
        "duration": number("crs_elapsed_time") > 0,
        "temperature": number("min_temp_f") <= number("max_temp_f"),
        "route": F.col("origin") != F.col("dest"),
    }


def consistency_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the violations of each consistency rule, and write every violation to ``<output_dir>/findings``."""
    summary, violations = run_audit(
        read_flights(spark, data_dir), FLIGHT_ID, consistency_rules()
    )
    write_table(
        violations, f"{output_dir or new_scratch_path(spark, 'audit')}/findings"
    )
    return summary.withColumnRenamed("first_id", "first_flight_id")


def repeated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight records, which inflate the reports."""
    records = deduplicate_with_counts(
        read_flights(spark, data_dir), FLIGHT_ID, shown=["fl_date", "origin", "dest"]
    )
    duplicates = records.filter(F.col("n_copies") > 1)
    return duplicates.withColumnsRenamed(
        {"first_id": "first_flight_id", "last_id": "last_flight_id"}
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's flight count and mean delay before and after deduplication and spelling normalization."""
    flights = read_flights(spark, data_dir)
    records = deduplicate_with_counts(
        flights, FLIGHT_ID, shown=["mkt_carrier", "arr_delay"]
    )
    spellings = profile_spellings(flights, ["mkt_carrier"]).select(
        "category", "usual_spelling"
    )
    records = records.join(
        broadcast_if_small(spellings), F.col("mkt_carrier") == F.col("category"), "left"
    )

    delay = number("arr_delay")
    is_canonical = F.col("mkt_carrier").eqNullSafe(F.col("usual_spelling"))
    n_reported = F.when(is_canonical, F.col("n_copies"))
    reported_mean = F.try_divide(
        F.sum(n_reported * delay), F.sum(F.when(delay.isNotNull(), n_reported))
    )
    return records.groupBy(F.col("usual_spelling").alias("mkt_carrier")).agg(
        F.sum(n_reported).alias("reported_count"),
        reported_mean.alias("reported_avg_delay"),
        F.count("*").alias("cleaned_count"),
        F.avg(delay).alias("cleaned_avg_delay"),
    )


def origin_delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose arrival delay is more than 3 * IQR below Q1 or above Q3 for their origin."""
    delays = drop_null_or_nan_rows(
        read_flights(spark, data_dir), ["origin", "arr_delay"]
    )
    quartiles = exact_quantiles(
        delays, ["origin"], "arr_delay", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = quartiles.select(
        "origin",
        (F.col("q1") - margin).alias("low_fence"),
        (F.col("q3") + margin).alias("high_fence"),
    )
    return (
        delays.join(broadcast_if_small(fences), "origin")
        .filter(~F.col("arr_delay").between(F.col("low_fence"), F.col("high_fence")))
        .select(FLIGHT_ID, "origin", "arr_delay", "low_fence", "high_fence")
    )
