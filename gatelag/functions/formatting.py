"""Threshold flags and number formatting for reports and charts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def threshold_flag(
    value: Column, compare: Callable[[Column, float], Column], threshold: float
) -> Column:
    """Evaluate ``compare(value, threshold)``, e.g. with ``operator.gt``; false for null and NaN."""
    return value.isNotNull() & ~F.isnan(value) & compare(value, threshold)


def format_metric(
    value: Column, decimals: int, signed: bool = False, grouped: bool = False
) -> Column:
    """Format a number as a string, optionally with a plus sign or thousands separators; nulls are preserved."""
    flags = ("+" if signed else "") + ("," if grouped else "")
    return F.when(
        value.isNotNull(),
        F.format_string(f"%{flags}.{decimals}f", value.cast("double")),
    )
