"""Profile and index string columns. After the initial count, all work scales with the number of distinct values."""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelag.operators.reshape import pad_slots, slot_name, stack_expressions


def profile_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``row_share`` for every ``category`` of each column, including null.

    Values that differ only in leading or trailing spaces and ASCII case are variants of the same code.
    ``usual_spelling`` is the most frequent variant, with ties broken by code point order.
    """
    counts_df = (
        stack_expressions(df, map(F.col, columns))
        .groupBy("slot", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    total_rows = counts_df.agg(F.sum("n_rows")).scalar() / len(columns)
    normalized_value = F.translate(
        F.trim("value"), string.ascii_lowercase, string.ascii_uppercase
    )
    variant_window = Window.partitionBy("slot", normalized_value).orderBy(
        F.desc("n_rows"), "value"
    )
    return counts_df.select(
        slot_name(columns).alias("column_name"),
        F.col("value").alias("category"),
        "n_rows",
        (F.col("n_rows") / total_rows).alias("row_share"),
        F.first("value").over(variant_window).alias("usual_spelling"),
    )


def build_category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's values from 0 by descending ``n_rows``, with ties broken by code point order.

    Each column gets a final ``category_idx`` with a null ``category``, reserved for unseen and null values.
    """
    values_df = pad_slots(
        stack_expressions(df, map(F.col, columns)).dropna(), len(columns)
    )
    counts_df = values_df.groupBy("slot", "value").agg(F.count("value").alias("n_rows"))
    frequency_window = Window.partitionBy("slot").orderBy(F.desc("n_rows"), "value")
    return counts_df.select(
        slot_name(columns).alias("column_name"),
        (F.row_number().over(frequency_window) - 1).alias("category_idx"),
        F.col("value").alias("category"),
        "n_rows",
    )
