"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests import building

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_hash",
    "score",
    "kept",
    "digest",
    "size",
    "row",
    "row_no",
    "node",
    "start",
    "spans",
    "a.b",
)


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate random words. Different seeds produce no phrases in common."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return ["".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(n_words)]


def replace_words(tokens: list[str], positions, prefix: str = "x") -> list[str]:
    """Replace the tokens at the given positions with ``prefix`` followed by the position."""
    return [
        f"{prefix}{n}" if n in positions else token for n, token in enumerate(tokens)
    ]


def documents(
    spark: SparkSession, texts: dict | list[tuple], source=lambda doc_id: "web"
) -> DataFrame:
    """Create a documents DataFrame from a dict of texts by id, or from (id, text) pairs to allow duplicate ids."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        (doc_id, text, "en", source(doc_id), None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return building.table(spark, schema, rows).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def read_document_texts(spark: SparkSession, data_dir: str) -> dict:
    return dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
