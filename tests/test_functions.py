"""Edge-case tests for column expressions."""

import hashlib
import math
from datetime import UTC, date, datetime, timedelta
from operator import gt, lt

import pytest
from pyspark.sql import functions as F

from gatelag.functions.delays import delay_bucket, delay_label, ground_band
from gatelag.functions.draws import is_sampled, is_training
from gatelag.functions.formatting import format_metric, threshold_flag
from gatelag.functions.missing import finite, is_missing, number
from gatelag.functions.times import (
    clock_hour,
    is_weekend,
    month_label,
    period_index,
    period_start,
    weekday_name,
)
from tests.building import session_settings, table
from tests.comparing import values

X = "x"


@pytest.fixture
def apply(spark):
    def evaluate(function, dtype, inputs):
        return values(
            table(spark, f"x {dtype}", [(value,) for value in inputs]),
            function(F.col(X)),
        )

    return evaluate


def test_delay_bucket_upper_bounds_are_inclusive(apply):
    assert apply(
        delay_bucket, "double", [-0.5, 0.0, 15.0, 15.5, 60.0, 61.0, None, math.nan]
    ) == [
        "Early",
        *["On-time (0-15 min)"] * 2,
        *["Minor delay (15-60 min)"] * 2,
        "Major delay (>60 min)",
        None,
        None,
    ]


def test_ground_band_returns_first_matching_band(apply):
    bands = apply(
        ground_band, "double", [44.0, 45.0, 60.0, 119.5, 120.0, 180.0, 181.0, math.nan]
    )
    assert bands == ["<45", "<60", "<90", "<120", "<=180", "<=180", ">180", None]


def test_delay_label_is_zero_for_missing_flag(apply):
    assert apply(delay_label, "double", [0.0, 0.5, 1.0, 2.0, None, math.nan]) == [
        0,
        0,
        1,
        1,
        0,
        0,
    ]


def test_is_weekend_requires_exact_day_name(apply):
    names = ["Saturday", "Sunday", "sunday", "Sunday ", "Monday", None]
    assert apply(is_weekend, "string", names) == [1, 1, 0, 0, 0, 0]


def test_month_label_returns_question_mark_for_invalid_months(apply):
    assert apply(month_label, "int", [1, 12, 0, 13, -1, None]) == [
        "Jan",
        "Dec",
        "?",
        "?",
        "?",
        "?",
    ]


def test_weekday_name_returns_full_name(apply):
    assert apply(weekday_name, "date", [date(2025, 1, 4), date(2025, 1, 6), None]) == [
        "Saturday",
        "Monday",
        None,
    ]


def test_clock_hour_requires_full_format_match(apply):
    valid = ["01/02/2025 00:00", "99/99/0000 23:59", "01/02/2025 24:00"]
    malformed = [
        "01/02/2025 24:01",
        "01/02/2025 12:60",
        "01/02/2025 10:00\n",
        " 01/02/2025 10:00",
        "TBD",
        None,
    ]
    assert apply(clock_hour, "string", valid + malformed) == [0, 23, 0] + [None] * len(
        malformed
    )


def test_periods_align_to_utc_regardless_of_session_time_zone(spark, apply):
    timestamps = [
        datetime(2026, 1, 1, 10, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    hour = timedelta(hours=1)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        starts = apply(
            lambda ts: F.unix_seconds(period_start(ts, hour)), "timestamp", timestamps
        )
        indices = apply(lambda ts: period_index(ts, hour), "timestamp", timestamps)
    assert starts == [datetime(2026, 1, 1, 10, tzinfo=UTC).timestamp(), -3600]
    assert indices == [start // 3600 for start in starts]


def test_null_and_floating_point_nan_count_as_missing(apply):
    doubles = [1.0, math.nan, None, math.inf]
    assert apply(lambda x: is_missing(x, "double"), "double", doubles) == [
        False,
        True,
        True,
        False,
    ]
    assert apply(lambda x: is_missing(x, "string"), "string", ["NaN", "", None]) == [
        False,
        False,
        True,
    ]
    assert apply(lambda _: number(X), "double", doubles) == [1.0, None, None, math.inf]
    assert apply(finite, "double", doubles) == [1.0, None, None, None]


def test_threshold_flags_are_strict_and_never_null(apply):
    inputs = [-0.1, 0.0, 10.0, 10.1, None, math.nan]
    assert apply(lambda x: threshold_flag(x, gt, 10), "double", inputs) == [
        False,
        False,
        False,
        True,
        False,
        False,
    ]
    assert (
        apply(lambda x: threshold_flag(x, lt, 0), "double", inputs)
        == [True] + [False] * 5
    )


def test_format_metric_applies_sign_precision_and_grouping(apply):
    signed = apply(
        lambda x: format_metric(x, 4, signed=True), "double", [0.04191, -0.5, None]
    )
    assert signed == ["+0.0419", "-0.5000", None]
    assert apply(lambda x: format_metric(x, 2), "double", [1218.256]) == ["1218.26"]
    assert apply(
        lambda x: format_metric(x, 0, grouped=True), "bigint", [1_234_567]
    ) == ["1,234,567"]


@pytest.mark.parametrize("share", [0.8, 0.5, 0.01])
def test_train_test_split_is_reproducible_outside_spark(apply, share):
    keys = range(-500, 1500)
    expected = [
        int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) / 2**32 < share
        for key in keys
    ]
    assert apply(lambda key: is_training(key, share), "bigint", keys) == expected


def test_sampling_is_independent_of_train_test_split(spark):
    test_df = spark.range(200_000).filter(~is_training(F.col("id")))
    assert test_df.filter(is_sampled(0.01, "id")).count() == pytest.approx(400, abs=100)


def test_out_of_range_fractions_raise_value_error(spark):
    with pytest.raises(ValueError, match="share"):
        is_training(F.col(X), 1.0)
    with pytest.raises(ValueError, match="fraction"):
        is_sampled(1.5, X)
