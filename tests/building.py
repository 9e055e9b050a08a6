"""Helpers for building small test inputs."""

import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatelag.columns import SOURCE_COLUMNS

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"
CSV_HEADER = ",".join(SOURCE_COLUMNS).upper()


class SimulatedCrashError(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    """Raise ``SimulatedCrashError``. Patch this over a step to crash the job at that point."""
    raise SimulatedCrashError


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so that reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_csv_line(**fields: object) -> str:
    """Build a source CSV line with the given fields set and all others empty."""
    return ",".join(str(fields.get(name, "")) for name in SOURCE_COLUMNS)


def make_lines_df(
    spark: SparkSession, lines_by_file: Mapping[str, Iterable[str | None]]
) -> DataFrame:
    """Create a DataFrame with one row per line of the given files."""
    lines = [
        (name, line_no, text)
        for name, texts in lines_by_file.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return table(
        spark, LINE_SCHEMA, [(line_id, *line) for line_id, line in enumerate(lines)]
    )


def write_feed_file(feed_dir: Path, name: str, rows: pa.Table) -> None:
    """Atomically add a file to a table's directory, with an mtime that makes a stream read it after earlier files."""
    table_dir = feed_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:03d}.parquet"
    temp_path = table_dir / ".arriving"
    pq.write_table(rows, temp_path)
    os.utime(temp_path, (temp_path.stat().st_mtime + file_index,) * 2)
    temp_path.rename(path)


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle data files that a local session currently has on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override settings of the shared session."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
