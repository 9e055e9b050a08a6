"""Upsert new and restated flights from CSV deliveries into the flight history table.

Records have no primary key. They are matched on a non-unique merge key: date, operating carrier, route and
scheduled departure. The latest file that contains a key supplies all rows for that key. Rows with a null in any
merge key column never replace other rows and are never replaced.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.columns import FLIGHT_ID, SOURCE_COLUMNS, SOURCE_SCHEMA
from gatelag.operators.lookup import broadcast_if_small
from gatelag.operators.selection import require_columns, drop_null_rows
from gatelag.sources import deliveries
from gatelag.sources.tables import read_flights, read_table
from gatelag.sources.versioned import VersionedTable
from gatelag.workspace import new_scratch_path, staged

MERGE_KEY = ["fl_date", "op_carrier", "origin", "dest", "scheduled_dep"]
UNDATED_MONTH = 0


def get_history_table(spark: SparkSession, store: str) -> VersionedTable:
    """Return the history table: all 56 columns plus lineage, partitioned by ``fl_date`` month (integer ``yyyyMM``)."""
    month = F.coalesce(
        F.year("fl_date") * 100 + F.month("fl_date"), F.lit(UNDATED_MONTH)
    )
    schema = f"source_table string, source_id bigint, file_name string, line_no bigint, {SOURCE_SCHEMA}"
    return VersionedTable(spark, f"{store}/history", schema, month, rebalance=False)


def get_quarantine_table(spark: SparkSession, store: str) -> VersionedTable:
    """Return the deduplicated table of lines rejected during merges, with their rejection reasons."""
    schema = deliveries.QUARANTINE_SCHEMA
    return VersionedTable(
        spark,
        f"{store}/merge_quarantine",
        schema,
        resolve=lambda lines: lines.distinct(),
    )


def initialize_history(history: VersionedTable, flights: DataFrame) -> None:
    """Seed the history table from ``flights`` if it does not exist yet."""
    require_columns(flights, [FLIGHT_ID, *SOURCE_COLUMNS])
    if not history.exists():
        rows = flights.withColumnRenamed(FLIGHT_ID, "source_id").withColumn(
            "source_table", F.lit("flights")
        )
        history.replace(history.read().unionByName(rows, allowMissingColumns=True))


def merge_deliveries(history: VersionedTable, lines: DataFrame) -> None:
    """Upsert the valid lines of complete files, rewriting only the affected month partitions.

    Stored rows record their source file, so files can arrive out of order or be replayed. The update is
    committed atomically, so an interrupted merge leaves the table unchanged.
    """
    rows = deliveries.select_valid_rows(
        deliveries.validate_lines(lines)
    ).withColumnRenamed("line_id", "source_id")
    with staged(
        rows.withColumn("source_table", F.lit("flight_lines")), "delivered"
    ) as updates:
        months = history.partitions_of(updates)
        if months:
            history.replace(_upsert_rows(history.read(months), updates), months)


def merge_lines(store: str, lines: DataFrame) -> None:
    """Merge valid lines into the history table and append rejected lines to the quarantine table."""
    get_quarantine_table(lines.sparkSession, store).append(
        deliveries.select_rejected_lines(lines)
    )
    merge_deliveries(get_history_table(lines.sparkSession, store), lines)


def merge_folder(spark: SparkSession, store: str, csv_dir: str) -> None:
    """Run ``merge_lines`` on a folder of CSV files. Previously merged files are not opened."""
    merged_files = VersionedTable(spark, f"{store}/merged_files", "file_name string")
    pending_files = deliveries.iter_pending_files(
        deliveries.list_files(spark, csv_dir), merged_files.read()
    )
    for file_names in batched(pending_files, deliveries.FILES_PER_BATCH):
        lines = deliveries.read_named_files(spark, csv_dir, file_names)
        merge_lines(store, lines)
        merged_files.append(lines.select("file_name").distinct())


def delivery_merge(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge all deliveries into the history table and return each row's source, merge key and delays."""
    store = store or new_scratch_path(spark, "history")
    history = get_history_table(spark, store)
    initialize_history(history, read_flights(spark, data_dir))
    merge_lines(store, read_table(spark, data_dir, "flight_lines"))
    return history.read().select(
        "source_table", "source_id", *MERGE_KEY, "dep_delay", "arr_delay", "arr_del15"
    )


def _upsert_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Union existing rows with updates, dropping rows superseded by a later file or a replay of the same file."""
    incoming_files = broadcast_if_small(updates.select("file_name").distinct())
    candidates = existing.join(incoming_files, "file_name", "anti").unionByName(updates)
    by_key = drop_null_rows(candidates, [*MERGE_KEY, "file_name"]).groupBy(*MERGE_KEY)
    latest_files = broadcast_if_small(
        by_key.agg(F.max("file_name").alias("latest_file"))
    )
    is_current = F.col("latest_file").isNull() | (
        F.col("file_name") == F.col("latest_file")
    )
    return candidates.join(latest_files, MERGE_KEY, "left").filter(is_current)
