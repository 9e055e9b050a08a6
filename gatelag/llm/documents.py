"""Document keys, and helpers for joining and filtering documents while avoiding shuffles of their text.

Operators work on narrow tables that identify a document by ``DOC_KEY``: its id and a hash of its text. The hash
distinguishes rows with a null or duplicate id, so a result for one of them does not affect the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.missing import all_of, column
from gatelag.operators.lookup import broadcast_if_small, null_safe_join
from gatelag.workspace import materialize_compacted

DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id long, text_hash long"
MAX_BROADCAST_BYTES = 32 * 2**20


def select_with_key(documents: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``DOC_KEY``, ``text`` and ``extra_cols``. Other columns are dropped to avoid name collisions."""
    text = F.col("text").cast("string")
    return documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        text,
        *extra_cols
    )


def join_by_doc_key(
    documents: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Null-safe join ``lookup`` to documents on ``DOC_KEY`` and the string columns ``also_by``.

    The text is not shuffled if ``lookup`` is small enough to broadcast. Its non-key columns replace document
    columns of the same name.
    """
    keys = [*DOC_KEY, *also_by]
    # Re-alias the columns to avoid an ambiguous self-join when the lookup is derived from these same documents.
    lookup = broadcast_if_small(lookup, MAX_BROADCAST_BYTES).toDF(*lookup.columns)
    text, *extra_keys = (documents[name].cast("string") for name in ("text", *also_by))
    left_keys = [documents["doc_id"].cast("long"), F.xxhash64(text), *extra_keys]
    join_condition = all_of(
        left_key.eqNullSafe(lookup[name]) for left_key, name in zip(left_keys, keys)
    )
    joined = documents.drop(*lookup.drop(*keys).columns).join(
        lookup, join_condition, how
    )
    return (
        joined.drop(*[lookup[name] for name in keys])
        if how in ("inner", "left")
        else joined
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is not in ``excluded``, preserving all columns."""
    return join_by_doc_key(documents, excluded.select(*DOC_KEY).distinct(), "left_anti")


def mark_canonical_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's smallest id ``keep_id``, its ``group_size``, and ``kept``, which is true for one row per group.

    Null ids sort last. Ties on the smallest id are broken by the smallest text hash.
    """
    df = materialize_compacted(df.withColumn("ballot", F.monotonically_increasing_id()))
    sort_key = F.struct(F.col("doc_id").isNull(), *DOC_KEY)
    groups = df.groupBy(*group_cols).agg(
        F.min("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
        F.min_by("ballot", sort_key).alias("winner"),
    )
    # Materialize so that both sides of the join start with a shuffle, which lets AQE split a skewed group.
    duplicate_groups = materialize_compacted(groups.filter(F.col("group_size") > 1))
    output_cols = {
        "keep_id": F.coalesce("keep_id", "doc_id"),
        "group_size": F.coalesce("group_size", F.lit(1)),
        "kept": F.coalesce(F.col("ballot") == F.col("winner"), F.lit(True)),
    }
    return (
        null_safe_join(df, duplicate_groups, group_cols, "left")
        .withColumns(output_cols)
        .drop("ballot", "winner")
    )


def keep_canonical_rows(documents: DataFrame, marked: DataFrame) -> DataFrame:
    """Return the documents kept by ``mark_canonical_rows``, preserving all columns. Duplicate rows are kept once."""
    key_flags = marked.groupBy(*DOC_KEY).agg(
        F.bool_and("kept").alias("all_kept"), F.bool_or("kept").alias("one_kept")
    )
    duplicate_keys = materialize_compacted(key_flags.filter(~F.col("all_kept")))
    fully_kept = join_by_doc_key(
        documents, duplicate_keys.select(*DOC_KEY), "left_anti"
    )
    partially_kept = join_by_doc_key(
        documents, duplicate_keys.filter("one_kept").select(*DOC_KEY), "left_semi"
    )
    return fully_kept.union(deduplicate_by(partially_kept, "doc_id", "text"))


def deduplicate_by(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate like ``dropDuplicates``, but choose the retained row deterministically."""
    row = F.struct(*map(column, df.columns))
    return (
        df.groupBy(*keys)
        .agg(F.min_by(row, F.to_json(row)).alias("row"))
        .select("row.*")
    )
