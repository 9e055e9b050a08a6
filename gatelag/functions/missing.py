"""Missing-value helpers. Throughout the library, "missing" means null, or NaN in a floating-point column.

Helpers that are applied to dozens of columns build SQL strings, since every ``Column`` call is a JVM round trip.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLOATING_TYPES = ("float", "double")


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this literal name, without interpreting dots or backticks."""
    return F.expr(quote_identifier(name))


def number(name: str) -> Column:
    """Cast the column to double and replace NaN with null, so that aggregates and comparisons skip it."""
    return F.expr(f"nanvl(CAST({quote_identifier(name)} AS DOUBLE), NULL)")


def finite(value: Column) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    value = value.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def is_missing(value: Column, data_type: str) -> Column:
    """Return whether the value is null or, in a floating-point column, NaN. Empty strings are not missing."""
    return (
        F.isnull(value) | F.isnan(value)
        if data_type in FLOATING_TYPES
        else F.isnull(value)
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return whether the row has no missing values in the given columns of ``df``."""
    dtypes = dict(df.dtypes)
    not_null = [f"{quote_identifier(name)} IS NOT NULL" for name in columns]
    not_nan = [
        f"NOT isnan({quote_identifier(name)})"
        for name in columns
        if dtypes[name] in FLOATING_TYPES
    ]
    return F.expr(" AND ".join(["true", *not_null, *not_nan]))
