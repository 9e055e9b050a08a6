"""Persist intermediate results to the cluster's shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gatelag.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BYTES_PER_TASK = 16 * 2**20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. A local session without one gets a temporary directory, deleted at exit."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gatelag-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/gatelag/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once as a reliable checkpoint so that several steps can reuse it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Materialize and coalesce a result that may be far smaller than its input and whose partitioning does not matter.

    Spark reads a checkpoint with one task per partition, even an empty one. This coalesces the partitions based on
    the size on disk, much as a table scan packs small files into tasks.
    """
    spark = df.sparkSession
    checkpointed_df = materialize(df)
    checkpoint_rdd = checkpointed_df._jdf.queryExecution().logical().rdd()
    n_cores = spark.sparkContext.defaultParallelism
    if checkpoint_rdd.getNumPartitions() <= n_cores:
        return checkpointed_df
    fs, hadoop_path = files.resolve_hadoop_path(
        spark, checkpoint_rdd.getCheckpointFile().get()
    )
    return checkpointed_df.coalesce(
        max(n_cores, fs.getContentSummary(hadoop_path).getLength() // BYTES_PER_TASK)
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a uniquely named scratch directory and delete it when the context exits."""
    scratch_dir = new_scratch_path(spark, purpose)
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def staged(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Stage a large ``df`` as Parquet in a ``scratch_folder`` for reuse within the context.

    The upstream shuffles of ``df`` will not be read again, so their files are cleaned up right after the write.
    """
    spark = df.sparkSession
    with scratch_folder(spark, purpose) as scratch_dir:
        with releasing_shuffles(spark):
            df.write.parquet(f"{scratch_dir}/rows")
        yield spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of DataFrames defined in this context as soon as an action on them completes.

    Otherwise the files remain until the driver runs garbage collection, so disk usage accumulates over a long pipeline.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
