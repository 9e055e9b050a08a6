"""Column validation and row filters. All filters are simple predicates that support pushdown to the file scan."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.functions.missing import all_of, column, is_complete


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""

    def __init__(self, names: Sequence[str]):
        super().__init__(f"the input lacks these columns: {', '.join(names)}")
        self.names = tuple(names)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with a ``MissingColumnsError`` listing all required columns that ``df`` is missing."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in dict.fromkeys(names) if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(missing_cols)


def drop_null_rows(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns. NaN values are kept."""
    return df.filter(all_of(column(name).isNotNull() for name in names))


def drop_null_or_nan_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    return df.filter(is_complete(df, names))


def filter_by_ranges(
    df: DataFrame, bounds: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Keep rows where every column in ``bounds`` is within its exclusive range. Null and NaN are dropped."""
    return df.filter(
        all_of(
            (column(name) > lower) & (column(name) < upper)
            for name, (lower, upper) in bounds.items()
        )
    )


def filter_by_range(
    df: DataFrame, col_name: str, lower: float, upper: float
) -> DataFrame:
    """Apply ``filter_by_ranges`` to a single column."""
    return filter_by_ranges(df, {col_name: (lower, upper)})


def filter_by_min_support(
    summary_df: DataFrame, count_threshold: int, count_col: str = "flight_count"
) -> DataFrame:
    """Keep the groups whose row count, in ``count_col``, is strictly greater than ``count_threshold``."""
    return summary_df.filter(F.col(count_col) > count_threshold)
