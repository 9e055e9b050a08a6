"""Parse raw CSV deliveries into typed flight records and quarantine the lines that cannot be loaded."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.columns import SOURCE_COLUMNS
from gatelag.sources import deliveries
from gatelag.sources.tables import read_table, write_table, write_tables
from gatelag.workspace import new_scratch_path


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the valid lines of all deliveries as typed flights. See ``ingest_lines`` for the tables written."""
    tables = ingest_lines(
        read_table(spark, data_dir, "flight_lines"),
        output_dir or new_scratch_path(spark, "ingest"),
    )
    return tables["flights"].select("line_id", *SOURCE_COLUMNS)


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected lines and their rejection reasons to ``<output_dir>/quarantine`` and return them."""
    rejected = deliveries.select_rejected_lines(
        read_table(spark, data_dir, "flight_lines")
    )
    return write_table(
        rejected, f"{output_dir or new_scratch_path(spark, 'ingest')}/quarantine"
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from its values, showing where malformed values make it differ from the schema."""
    return deliveries.infer_field_types(read_table(spark, data_dir, "flight_lines"))


def ingest_lines(lines: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite ``flights`` with the valid lines and ``quarantine`` with the rejected lines, under ``output_dir``."""
    return write_tables(lines.sparkSession, deliveries.route_lines(lines), output_dir)


def ingest_folder(
    spark: SparkSession, csv_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run ``ingest_lines`` on a folder of CSV files."""
    return ingest_lines(deliveries.read_lines(spark, csv_dir), output_dir)
