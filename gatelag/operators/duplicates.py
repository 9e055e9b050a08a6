"""Detect duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.missing import FLOATING_TYPES, column

_MICROSECOND_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def row_hash(df: DataFrame) -> Column:
    """Return the SHA-256 hash of each row serialized as JSON, which distinguishes null, NaN and empty strings.

    Grouping by the hash shuffles 32 bytes per row instead of every column.
    """
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    values = [
        column(name) + 0 if dtype in FLOATING_TYPES else column(name)
        for name, dtype in df.dtypes
    ]
    record = F.struct(
        *[value.alias(str(position)) for position, value in enumerate(values)]
    )
    return F.unhex(F.sha2(F.to_json(record, _MICROSECOND_JSON_OPTIONS), 256)).alias(
        "digest"
    )


def deduplicate_with_counts(
    df: DataFrame, id_col: str, shown: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on all columns but the ID, returning ``first_id``, ``last_id``, ``n_copies`` and ``shown`` columns.

    Duplicates are partially aggregated before the shuffle, so heavily repeated records do not cause skew.
    """
    deduplicated_df = df.groupBy(row_hash(df.drop(id_col)), *shown).agg(
        F.min(id_col).alias("first_id"),
        F.max(id_col).alias("last_id"),
        F.count("*").alias("n_copies"),
    )
    return deduplicated_df.select("first_id", "last_id", "n_copies", *shown)
