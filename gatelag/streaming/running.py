"""Shared options and helpers for running checkpointed streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gatelag.sources.tables import read_table_stream

# Use RocksDB to keep state on executor disks instead of the JVM heap, and checkpoint only the changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and rate limit options for a streaming query.

    ``every`` is the trigger interval, such as ``"1 minute"``; if unset, the query processes all available
    data and stops. ``files_per_batch`` limits the number of files in each micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = StreamOptions()


def read_feed(
    spark: SparkSession, data_dir: str, name: str, options: StreamOptions
) -> DataFrame:
    """Read a table from the data directory as a streaming DataFrame."""
    return read_table_stream(spark, data_dir, name, options.files_per_batch)


def build_parquet_sink(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a Parquet sink. Its commit log gives exactly-once output when read through Spark."""
    return stream_df.writeStream.format("parquet").option("path", path)


def run_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], object],
    store_dir: str,
    name: str,
    options: StreamOptions,
) -> None:
    """Call ``batch_fn`` with each micro-batch and its id. The last batch may be replayed after a restart."""
    run_writers(
        stream_df.sparkSession,
        {name: stream_df.writeStream.foreachBatch(batch_fn)},
        store_dir,
        options,
    )


def run_writers(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    store_dir: str,
    options: StreamOptions,
) -> None:
    """Run streaming queries concurrently until all terminate. If one fails, stop the others."""
    trigger = (
        {"availableNow": True}
        if options.every is None
        else {"processingTime": options.every}
    )
    active_queries = []
    try:
        with _apply_default_settings(spark, STATE_STORE_SETTINGS):
            for name, writer in writers.items():
                active_queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{store_dir}/checkpoints/{name}"
                    )
                )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the user has not configured. A query copies the session config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
