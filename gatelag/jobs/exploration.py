"""Exploratory analysis job: computes a flight file's profile, delay breakdowns, correlations and chart data.

The CSV is parsed once and staged as Parquet. A few column-pruned scans then produce every table: the five
breakdowns share one scan, all correlations share another, and the charts reuse the aggregates.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.columns import (
    FLIGHT_ID,
    MEASURE_COLUMNS,
    TURNAROUND_COLUMNS,
    TURNAROUND_SIGNAL_COLUMNS,
    WEATHER_COLUMNS,
)
from gatelag.concurrency import map_concurrently
from gatelag.functions.delays import delay_bucket
from gatelag.functions.formatting import format_metric
from gatelag.operators import profile
from gatelag.operators.correlation import correlate_with
from gatelag.operators.ranking import sort_by_measure
from gatelag.operators.reshape import unpivot_numeric
from gatelag.operators.selection import require_columns
from gatelag.operators.summaries import delay_subtotals
from gatelag.plans import charts, delays
from gatelag.plans.correlations import rank_by_correlation
from gatelag.sources.csv_files import (
    MALFORMED_LINE,
    malformed_rows,
    parsed_once,
    read_csv,
    read_flight_file,
)
from gatelag.sources.tables import write_table, write_tables
from gatelag.workspace import materialize

BREAKDOWN_KEYS = ("day_of_week", "month", "mkt_carrier", "origin")
REQUIRED_COLUMNS = (*BREAKDOWN_KEYS, *MEASURE_COLUMNS, "arr_del15", "longturnaround")

# Maps each report section to its item column and its measure columns.
REPORT_LAYOUT = {
    "shape": ("scope", ("n_rows", "n_cols")),
    "missing": ("column_name", ("n_missing",)),
    "describe": ("column_name", ("count", "mean", "stddev", "min", "max")),
    "category": ("category", ("flight_count",)),
    "weekday": ("day_of_week", delays.REPORT_MEASURES),
    "month": ("month", delays.REPORT_MEASURES),
    "carrier": ("mkt_carrier", delays.REPORT_MEASURES),
    "origin": ("origin", ("avg_arr_delay", "flight_count")),
    "cause": ("cause", ("mean",)),
    "turnaround": ("column_name", ("mean",)),
    "correlation": ("feature", ("corr",)),
}


def run_exploration(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    infer_types: bool = False,
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Profile a CSV flight file with a header and return a report with one ``figure`` per section, item and measure.

    Overwrites these tables under ``output_dir``: ``schema``, ``malformed_rows``, ``report``, one per section, and six
    under ``charts``. If required columns are missing, raises an error listing them before anything is written.
    """
    raw_flights = read_flight_file(
        spark, input_path, infer_types, csv_options, mark_malformed=True
    )
    require_columns(raw_flights, REQUIRED_COLUMNS)
    schema = profile.schema_report(raw_flights.drop(FLIGHT_ID, MALFORMED_LINE))
    with parsed_once(raw_flights) as flights:
        sections = _build_sections(flights.drop(FLIGHT_ID, MALFORMED_LINE))
        tables = {
            "schema": schema,
            "malformed_rows": malformed_rows(flights),
            **sections,
            **_build_chart_tables(flights, sections),
        }
        written_tables = write_tables(spark, tables, output_dir)
    return write_table(_build_report(written_tables), f"{output_dir}/report")


def describe_file(
    spark: SparkSession, input_path: str, csv_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the inferred schema and shape of any CSV file with a header row."""
    return profile.schema_and_shape(read_csv(spark, input_path, options=csv_options))


def _build_sections(flights: DataFrame) -> dict[str, DataFrame]:
    keys = ["category", *BREAKDOWN_KEYS]
    categorized = flights.withColumn("category", delay_bucket(F.col("arr_delay")))
    shared_aggregates = [
        profile.describe_columns(flights, MEASURE_COLUMNS),
        delay_subtotals(categorized, keys, [[key] for key in keys]),
        correlate_with(
            flights, [*WEATHER_COLUMNS, *TURNAROUND_SIGNAL_COLUMNS], "arr_delay"
        ),
    ]
    statistics, breakdowns, correlations = map_concurrently(
        flights.sparkSession, materialize, shared_aggregates
    )
    breakdown_by = {key: breakdowns.filter(F.col("grouped_by") == key) for key in keys}
    summary_stats = statistics.toDF(
        "column_name", "count", "mean", "stddev", "min", "max"
    )
    formatted_row_count = format_metric(F.col("n_rows"), 0, grouped=True).alias("shown")
    formatted_corr = format_metric(F.col("corr"), 4, signed=True).alias("shown")
    return {
        "shape": profile.table_shape(flights).select(
            F.lit("all").alias("scope"), "*", formatted_row_count
        ),
        "missing": profile.count_missing(flights),
        "describe": summary_stats,
        "category": sort_by_measure(
            breakdown_by["category"].select("category", "flight_count"),
            "flight_count",
            "category",
        ),
        "weekday": delays.build_weekday_series(breakdown_by["day_of_week"]),
        "month": delays.build_month_series(breakdown_by["month"]),
        "carrier": delays.rank_carriers(breakdown_by["mkt_carrier"]),
        "origin": delays.rank_origins(breakdown_by["origin"]),
        "cause": delays.rank_causes(statistics).withColumnRenamed(
            "avg_minutes", "mean"
        ),
        "turnaround": summary_stats.filter(
            F.col("column_name").isin(*TURNAROUND_COLUMNS)
        ).select("column_name", "count", "mean"),
        "correlation": correlations.withColumnRenamed(
            "corr_zero_filled", "corr"
        ).select("*", formatted_corr),
    }


def _build_chart_tables(
    flights: DataFrame, sections: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    weather_corr = (
        sections["correlation"]
        .filter(F.col("feature").isin(*WEATHER_COLUMNS) & F.col("corr").isNotNull())
        .drop("shown")
    )
    return {
        "charts/delay_histogram": charts.sampled_histogram(flights),
        "charts/weekdays": sections["weekday"].select(
            "rank_no", "day_of_week", "avg_arr_delay", "above_alert"
        ),
        "charts/months": sections["month"].select(
            "rank_no", "month_name", "avg_arr_delay"
        ),
        "charts/causes": sections["cause"].select(
            "rank_no", "cause", F.col("mean").alias("avg_minutes")
        ),
        "charts/weather_correlations": rank_by_correlation(
            weather_corr.withColumnRenamed("corr", "corr_zero_filled")
        ),
        "charts/departure_vs_arrival": charts.departure_vs_arrival(flights),
    }


def _build_report(sections: Mapping[str, DataFrame]) -> DataFrame:
    def unpivot_section(
        section: str, item_col: str, measures: tuple[str, ...]
    ) -> DataFrame:
        labelled = sections[section].withColumns(
            {"section": F.lit(section), "item": F.col(item_col).cast("string")}
        )
        return unpivot_numeric(
            labelled, measures, ["section", "item"], name="measure", value="figure"
        )

    section_dfs = [
        unpivot_section(section, *layout) for section, layout in REPORT_LAYOUT.items()
    ]
    return reduce(DataFrame.unionByName, section_dfs).hint("rebalance")
