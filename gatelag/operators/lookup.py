"""Join helpers, including size-based broadcasting of derived lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.functions.missing import all_of, column
from gatelag.workspace import materialize_compacted

MAX_BROADCAST_BYTES = 64 * 2**20


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its estimated size is at most ``max_bytes``.

    Spark cannot tell at planning time that an aggregate is small, and would shuffle the large side first.
    Above the limit the join shuffles both sides, and adaptive query execution handles skewed keys.

    The hint propagates to DataFrames derived from the result, so avoid transformations that increase its size.
    Nested columns other than int, bigint and double arrays raise ``TypeError``.
    """
    lookup_df = materialize_compacted(lookup_df)
    row_bytes = F.lit(8 * (len(lookup_df.columns) + 1))
    for col_name, data_type in lookup_df.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(column(col_name)), F.lit(0))
        elif data_type in ("array<int>", "array<bigint>", "array<double>"):
            row_bytes += 8 * (
                F.greatest(F.size(column(col_name)), F.lit(0)).cast("long") + 2
            )
        elif data_type.startswith(("array", "map", "struct")):
            raise TypeError(f"cannot measure the nested column {col_name}")
    estimated_bytes = lookup_df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(lookup_df) if estimated_bytes <= max_bytes else lookup_df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    if not keys:
        raise ValueError("a join needs at least one key")
    right_keys = {key: f"right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )
