"""Date and time expressions. None of them depends on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month labels used in reports, and day names as they appear in the flight file.
MONTH_LABELS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WORKING_DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")
WEEKEND_DAYS = ("Saturday", "Sunday")

_DATETIME_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} (?:(?:[01][0-9]|2[0-3]):[0-5][0-9]|24:00)\z"
)


def is_weekend(day_name: Column) -> Column:
    """Return 1.0 for exactly ``Saturday`` or ``Sunday``, otherwise 0.0 (including for null)."""
    return F.coalesce(day_name.isin(*WEEKEND_DAYS), F.lit(False)).cast("double")


def weekday_name(day: Column) -> Column:
    """Return the full English weekday name of a date."""
    return F.get(F.lit([*WORKING_DAYS, *WEEKEND_DAYS]), F.weekday(day))


def month_label(month: Column) -> Column:
    """Map months 1 to 12 to ``Jan`` to ``Dec``, and anything else to ``?``."""
    valid_month = F.when(month.between(1, 12), month).cast("int")
    return F.coalesce(
        F.try_element_at(F.lit(list(MONTH_LABELS)), valid_month), F.lit("?")
    )


def clock_hour(text: Column) -> Column:
    """Extract the hour from a ``MM/dd/yyyy HH:mm`` string, treating 24:00 as hour 0; null for any other format."""
    return F.when(
        text.rlike(_DATETIME_PATTERN), F.substring(text, 12, 2).try_cast("int") % 24
    )


def parse_epoch_minutes(text: Column) -> Column:
    """Parse ``MM/dd/yyyy HH:mm`` into minutes since the Unix epoch; null unless a valid date and time up to 23:59."""
    month, day, year, hour, minute = (
        F.substring(text, *pos_len)
        for pos_len in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2))
    )
    epoch_days = F.unix_date(F.concat_ws("-", year, month, day).try_cast("date")).cast(
        "bigint"
    )
    is_valid = text.rlike(_DATETIME_PATTERN) & (hour != "24") & (year != "0000")
    return F.when(
        is_valid, (epoch_days * 24 + hour.try_cast("int")) * 60 + minute.try_cast("int")
    )


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Floor ``timestamp`` to the start of its UTC-aligned tumbling window of the given duration."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, to_microseconds(duration))
    )


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window that contains ``timestamp``, counted from the Unix epoch."""
    return F.round(
        F.unix_micros(period_start(timestamp, duration)) / to_microseconds(duration)
    ).cast("bigint")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def is_at_most_after(later: Column, earlier: Column, max_gap: timedelta) -> Column:
    """Return whether ``later`` is no more than ``max_gap`` after ``earlier``; null if either is null."""
    return F.unix_micros(later) - F.unix_micros(earlier) <= to_microseconds(max_gap)
