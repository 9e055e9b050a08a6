"""Column expressions for delay categories, the late-arrival label and ground-time bins."""

from collections.abc import Callable, Iterable
from operator import gt, le, lt

from pyspark.sql import Column
from pyspark.sql import functions as F

type Band = tuple[str, Callable[[Column, float], Column], float]

LATE_THRESHOLD_MINUTES = 15
ALERT_THRESHOLD_MINUTES = 10

# (report label, comparison operator, threshold in minutes) for each arrival-delay category.
DELAY_CATEGORIES = (
    ("Early", lt, 0),
    ("On-time (0-15 min)", le, 15),
    ("Minor delay (15-60 min)", le, 60),
    ("Major delay (>60 min)", gt, 60),
)
# Bins for scheduled ground time, in the same format.
GROUND_TIME_BINS = (
    ("<45", lt, 45),
    ("<60", lt, 60),
    ("<90", lt, 90),
    ("<120", lt, 120),
    ("<=180", le, 180),
    (">180", gt, 180),
)


def assign_bin(value: Column, bins: Iterable[Band]) -> Column:
    """Return the label of the first bin that matches ``value``, or null for null and NaN."""
    case_expr = F.when(F.isnan(value), None)
    for label, compare, threshold in bins:
        case_expr = case_expr.when(compare(value, threshold), label)
    return case_expr


def delay_bucket(minutes: Column) -> Column:
    """Return the arrival-delay category. Exactly 15 minutes is on time here, although it is labelled late."""
    return assign_bin(minutes, DELAY_CATEGORIES)


def ground_band(minutes: Column) -> Column:
    """Return the bin label for a scheduled ground time."""
    return assign_bin(minutes, GROUND_TIME_BINS)


def delay_label(late_flag: Column, at_least: float = 1) -> Column:
    """Return 1.0 where ``late_flag >= at_least``, otherwise 0.0 (including for null and NaN)."""
    return (late_flag.isNotNull() & ~F.isnan(late_flag) & (late_flag >= at_least)).cast(
        "double"
    )
