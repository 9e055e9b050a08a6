"""Update descriptive statistics incrementally, without rescanning the flight history.

The state table holds mergeable moments for each measure: one set for the history and one per delivered file.
It therefore also tracks which files have been processed.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.columns import MEASURE_COLUMNS
from gatelag.operators.lookup import broadcast_if_small
from gatelag.operators.moments import (
    MOMENTS_SCHEMA,
    merge_moments,
    partial_moments,
    table_moments,
)
from gatelag.sources import deliveries
from gatelag.sources.tables import read_flights, read_table
from gatelag.sources.versioned import VersionedTable
from gatelag.workspace import new_scratch_path


def get_moments_table(spark: SparkSession, store: str) -> VersionedTable:
    """Return the moments table. Rows for the flight history have a null ``file_name``."""
    return VersionedTable(
        spark, f"{store}/moments", f"file_name string, {MOMENTS_SCHEMA}"
    )


def initialize_statistics(moments: VersionedTable, flights: DataFrame) -> None:
    """Seed the moments table from the flight history if it does not exist yet."""
    if not moments.exists():
        moments.replace(
            table_moments(flights, MEASURE_COLUMNS).withColumn(
                "file_name", F.lit(None).cast("string")
            )
        )


def add_deliveries(moments: VersionedTable, lines: DataFrame) -> None:
    """Add moments for the valid lines of complete files. Previously processed files are skipped before parsing."""
    if not moments.exists():
        raise ValueError(
            "the statistics of the flight history have not been stored yet"
        )
    existing = moments.read()
    new_lines = lines.join(
        broadcast_if_small(existing.select("file_name").distinct()), "file_name", "anti"
    )
    # Invalid lines contribute no values, but keeping them marks a file with no valid lines as processed.
    moments.replace(
        existing.unionByName(
            partial_moments(
                deliveries.validate_lines(new_lines), ["file_name"], MEASURE_COLUMNS
            )
        )
    )


def add_folder(moments: VersionedTable, csv_dir: str) -> None:
    """Run ``add_deliveries`` on a folder of CSV files. Previously processed files are not opened."""
    existing = moments.read()
    pending_files = deliveries.iter_pending_files(
        deliveries.list_files(existing.sparkSession, csv_dir), existing
    )
    for file_names in batched(pending_files, deliveries.FILES_PER_BATCH):
        add_deliveries(
            moments,
            deliveries.read_named_files(existing.sparkSession, csv_dir, file_names),
        )


def get_current_statistics(moments: VersionedTable) -> DataFrame:
    """Return each measure's combined statistics, with separate value counts for the history and the deliveries."""
    is_history = F.col("file_name").isNull()
    return merge_moments(
        moments.read(),
        F.sum(F.when(is_history, F.col("n")).otherwise(0)).alias("n_before"),
        F.sum(F.when(is_history, 0).otherwise(F.col("n"))).alias("n_added"),
    )


def incremental_statistics(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return combined statistics for flights and deliveries. Later runs on the same store process only new files."""
    moments = get_moments_table(spark, store or new_scratch_path(spark, "statistics"))
    initialize_statistics(moments, read_flights(spark, data_dir))
    add_deliveries(moments, read_table(spark, data_dir, "flight_lines"))
    return get_current_statistics(moments)
