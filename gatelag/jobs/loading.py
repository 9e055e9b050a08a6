"""Append CSV deliveries to a flight table. An interrupted load resumes without losing or duplicating rows.

Each file maps to one partition of ``<store>/flights`` and is recorded in ``<store>/ledger`` only after its rows
are written. A file missing from the ledger is reloaded, which overwrites any partial output.
"""

import math
from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelag.columns import SOURCE_SCHEMA
from gatelag.operators.lookup import broadcast_if_small
from gatelag.sources import deliveries
from gatelag.sources.tables import read_table_or_empty, read_table
from gatelag.sources.versioned import VersionedTable
from gatelag.workspace import cached, new_scratch_path, scratch_folder

_LEDGER_SCHEMA = (
    "file_name string, n_lines bigint, n_loaded bigint, n_skipped bigint, n_rejected bigint, "
    "first_date date, last_date date"
)


class DeliveryLoader:
    """Loads deliveries into ``store`` in file name order. Files must not change once submitted."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        files_per_step: int = deliveries.FILES_PER_BATCH,
    ):
        self._spark = spark
        self._store = store
        self._files_per_step = files_per_step
        self._ledger = VersionedTable(spark, f"{store}/ledger", _LEDGER_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return one row per committed file, with its line counts by status and its date range."""
        return self._ledger.read()

    def flights(self) -> DataFrame:
        """Return the rows of committed files, with their source file name and line number."""
        schema = f"line_no bigint, {SOURCE_SCHEMA}, file_name string"
        committed = broadcast_if_small(self.ledger().select("file_name"))
        return read_table_or_empty(self._spark, f"{self._store}/flights", schema).join(
            committed, "file_name", "semi"
        )

    def load_lines(self, lines: DataFrame, max_files: int | None = None) -> int:
        """Load the pending files in ``lines``, up to ``max_files`` if given, and return the number loaded.

        The input is scanned twice regardless of the number of steps: to list its files and to partition it by step.
        """
        pending_files = (
            lines.select("file_name")
            .distinct()
            .join(self.ledger(), "file_name", "anti")
        )
        numbered = pending_files.withColumn(
            "file_no", F.row_number().over(Window.orderBy("file_name")) - 1
        )
        selected = (
            numbered
            if max_files is None
            else numbered.filter(F.col("file_no") < max_files)
        )
        step = F.floor(F.col("file_no") / self._files_per_step)
        file_steps = broadcast_if_small(
            selected.select("file_name", step.alias("step"))
        )
        n_files = file_steps.count()
        with scratch_folder(self._spark, "pending-lines") as staging_dir:
            lines.join(file_steps, "file_name").write.partitionBy("step").parquet(
                f"{staging_dir}/lines"
            )
            for step_no in range(math.ceil(n_files / self._files_per_step)):
                self._load_step(
                    self._spark.read.schema(lines.schema).parquet(
                        f"{staging_dir}/lines/step={step_no}"
                    )
                )
        return n_files

    def load_folder(self, csv_dir: str, max_files: int | None = None) -> int:
        """Like ``load_lines``, but for a folder of CSV files. Committed files are not opened."""
        pending_files = deliveries.iter_pending_files(
            deliveries.list_files(self._spark, csv_dir), self.ledger()
        )
        n_files = 0
        for file_names in batched(
            islice(pending_files, max_files), self._files_per_step
        ):
            self._load_step(
                deliveries.read_named_files(self._spark, csv_dir, file_names)
            )
            n_files += len(file_names)
        return n_files

    def _load_step(self, lines: DataFrame) -> None:
        with cached(deliveries.validate_lines(lines).drop("line_text")) as validated:
            self._write_rows(validated)
            self._record_files(validated)

    def _write_rows(self, validated: DataFrame) -> None:
        writer = (
            deliveries.select_valid_rows(validated)
            .drop("line_id")
            .write.partitionBy("file_name")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            f"{self._store}/flights"
        )

    def _record_files(self, validated: DataFrame) -> None:
        status = F.col("status")
        entries = validated.groupBy("file_name").agg(
            F.count("*").alias("n_lines"),
            F.count_if(status == deliveries.GOOD).alias("n_loaded"),
            F.count_if(status == deliveries.SKIPPED).alias("n_skipped"),
            F.count_if(status == deliveries.REJECTED).alias("n_rejected"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
        )
        self._ledger.append(entries)


def csv_resumable_load(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load a single delivery, resume with the rest in a second run, and return the ledger."""
    store = store or new_scratch_path(spark, "load")
    lines = read_table(spark, data_dir, "flight_lines")
    DeliveryLoader(spark, store).load_lines(lines, max_files=1)
    resumed_loader = DeliveryLoader(spark, store)
    resumed_loader.load_lines(lines)
    return resumed_loader.ledger()
