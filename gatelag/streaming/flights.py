"""Streaming jobs for flight records: continuous ingestion and an incrementally updated delay report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions.missing import number
from gatelag.operators.summaries import delay_aggregates
from gatelag.sources import deliveries
from gatelag.sources.tables import read_table_or_empty
from gatelag.sources.versioned import VersionedTable
from gatelag.streaming.running import (
    AVAILABLE_NOW,
    StreamOptions,
    build_parquet_sink,
    read_feed,
    run_writers,
)
from gatelag.workspace import new_scratch_path

_SUMMARY_SCHEMA = (
    "mkt_carrier string, month int, flight_count bigint, avg_arr_delay double, pct_delayed_15min double, "
    "max_arr_delay double"
)


def load_lines(
    lines: DataFrame, store: str, options: StreamOptions = AVAILABLE_NOW
) -> DataFrame:
    """Append a stream's valid lines to ``<store>/flights`` and its rejected lines to ``<store>/quarantine``.

    The queries are stateless, so late data is never dropped. Returns the stored flights.
    """
    tables = deliveries.route_lines(lines)
    writers = {
        name: build_parquet_sink(df, f"{store}/{name}") for name, df in tables.items()
    }
    run_writers(lines.sparkSession, writers, store, options)
    return read_table_or_empty(
        lines.sparkSession, f"{store}/flights", tables["flights"].schema
    )


def summarize_carriers(
    flights: DataFrame, store: str, options: StreamOptions = AVAILABLE_NOW
) -> DataFrame:
    """Update and return the ``<store>/carrier_summary`` table.

    The state is one row per carrier and month, so it needs no watermark and no record is dropped as late.
    """
    table = VersionedTable(
        flights.sparkSession, f"{store}/carrier_summary", _SUMMARY_SCHEMA
    )
    max_delay = F.max(number("arr_delay")).alias("max_arr_delay")
    summary = flights.groupBy("mkt_carrier", "month").agg(
        *delay_aggregates(), max_delay
    )
    writer = summary.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    run_writers(flights.sparkSession, {"carrier_summary": writer}, store, options)
    return table.read()


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest CSV lines as they arrive, and aggregate the stored flights by date."""
    lines = read_feed(spark, data_dir, "flight_lines", options)
    flights = load_lines(lines, store or new_scratch_path(spark, "stream"), options)
    flight_count, *means = delay_aggregates()
    return flights.groupBy("fl_date").agg(
        flight_count, F.count_distinct("file_name").alias("n_files"), *means
    )


def stream_carrier_summary(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Update the delay report by carrier and month as flight records arrive."""
    flights = read_feed(spark, data_dir, "flights", options)
    return summarize_carriers(
        flights, store or new_scratch_path(spark, "stream"), options
    )
