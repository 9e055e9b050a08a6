"""Parquet table I/O. Each table in a data directory is a file or directory named ``<table>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatelag.concurrency import map_concurrently
from gatelag.sources import files

ROW_POSITION = ("stored_file", "stored_row")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flight table, which has ``flight_id`` and the 56 source columns."""
    return read_table(spark, data_dir, "flights")


def with_row_position(df: DataFrame) -> DataFrame:
    """Add the ``ROW_POSITION`` columns to a DataFrame read directly from files, as a key unique even for duplicates."""
    return df.withColumns(
        dict(
            zip(
                ROW_POSITION,
                (F.col("_metadata.file_name"), F.col("_metadata.row_index")),
            )
        )
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from the data directory as a stream that also picks up files added later."""
    path = f"{data_dir}/{name}.parquet"
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so a single file is passed as a glob that matches only itself.
    return reader.parquet(
        path if files.is_directory(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it has not been written yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from query plans."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
        )
        .limit(0)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back, so downstream steps do not recompute it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently with ``write_table``, each to ``<output_dir>/<name>``."""
    written_tables = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )
    return dict(zip(tables, written_tables))
