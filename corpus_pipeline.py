"""Training data pipeline: quality filtering, exact and near deduplication, decontamination and source mixing.

Each stage takes the previous stage's output and the data directory that holds its auxiliary tables. All but the
last return a subset of their input rows with the schema unchanged. See the operators' docstrings for the handling of
nulls, ties, duplicate rows and empty tables; any additional columns pass through.
"""

from pyspark.sql import DataFrame, SparkSession

from gatelag.llm.decontamination import remove_contaminated
from gatelag.llm.exact_duplicates import remove_exact_duplicates
from gatelag.llm.mixing import materialize_mix
from gatelag.llm.near_duplicates import remove_near_duplicates
from gatelag.llm.quality import remove_low_quality
from gatelag.llm.queries import plan_standard_mix
from gatelag.sources.tables import read_table, write_table
from gatelag.workspace import new_scratch_path, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier co-trained on ``labels``, including null and empty texts."""
    return remove_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and texts that differ only in whitespace, keeping one row with the smallest id."""
    return remove_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return remove_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the standard mix, with its ``mix_epoch`` and ``mix_position``."""
    return materialize_mix(docs, plan_standard_mix(docs))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each to Parquet in shared scratch space; only the final mix is kept."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, mix_stage) = STAGES
    with scratch_folder(spark, "corpus-stages") as staging_dir:
        for name, stage in filter_stages:
            docs = write_table(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
        return write_table(
            mix_stage(spark, docs, sf_dir), new_scratch_path(spark, "corpus-mix")
        )
