"""Tests for streaming queries with out-of-order input, multiple micro-batches and restarts."""

import math
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gatelag.catalog import STREAMS
from gatelag.jobs.deliveries_sql import CSV_QUARANTINE_SQL
from gatelag.streaming import departures, flights
from gatelag.streaming.running import STATE_STORE_SETTINGS, StreamOptions
from tests.building import write_feed_file, stop
from tests.comparing import assert_matches_sql, assert_same_rows, values

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)
NOON = datetime(2026, 1, 7, 12, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)


def hours_after_noon(hours: float) -> datetime:
    return NOON + timedelta(hours=hours)


@pytest.fixture
def send(tiny_dir, tmp_path):
    """Return a function that writes test messages to a feed as a new file."""

    def write_messages(feed_name: str, *messages: dict) -> None:
        schema = pq.read_schema(f"{tiny_dir}/{feed_name}.parquet")
        write_feed_file(
            tmp_path / "feed", feed_name, pa.Table.from_pylist(list(messages), schema)
        )

    return write_messages


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that starts or restarts a stream using the test's feed and store directories."""
    return lambda stream, options=ONE_FILE_PER_BATCH: stream(
        spark, str(tmp_path / "feed"), str(tmp_path / "store"), options
    )


def make_leg(
    leg_id: int,
    departed_at: datetime | None,
    delay: int | None = 20,
    received_at: datetime | None = None,
) -> dict:
    received_at = received_at or departed_at or NOON
    return {
        "leg_id": leg_id,
        "origin": "A",
        "departed_at": departed_at,
        "received_at": received_at,
        "dep_delay": delay,
    }


def make_report(
    report_id: int,
    leg_id: int | None,
    reported_at: datetime | None,
    outcome: str | None = "landed",
    **fields,
) -> dict:
    return {
        "report_id": report_id,
        "leg_id": leg_id,
        "reported_at": reported_at,
        "outcome": outcome,
        **fields,
    }


def test_ingest_stream_quarantines_rejected_rows(spark, small_dir, tmp_path):
    flights.stream_csv_ingest(spark, small_dir, str(tmp_path))
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "quarantine")), CSV_QUARANTINE_SQL, small_dir
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_stale_messages_are_quarantined_once(spark, tmp_path, send, run):
    stale_leg = make_leg(3, NOON, received_at=hours_after_noon(2) + ONE_MICROSECOND)
    send(
        "departures",
        make_leg(1, NOON, 15, received_at=hours_after_noon(2)),
        make_leg(2, hours_after_noon(1) - ONE_MICROSECOND, None),
        stale_leg,
        make_leg(4, None),
    )
    send("departures", stale_leg, make_leg(5, hours_after_noon(-500), 14))
    assert_same_rows(
        run(departures.stream_hourly_departures),
        [("A", NOON, 2, 1, 15.0), ("A", hours_after_noon(-500), 1, 0, 14.0)],
    )
    assert sorted(
        values(spark.read.parquet(str(tmp_path / "store" / "set_aside")), "leg_id")
    ) == [3, 4]


def test_running_stream_ingests_new_files_until_stopped(spark, tmp_path, send, run):
    def wait_for_hourly_rows(min_rows: int) -> None:
        deadline = time.monotonic() + 120
        while (
            departures.read_hourly_summary(spark, str(tmp_path / "store")).count()
            < min_rows
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    send("departures", make_leg(1, NOON))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run, departures.stream_hourly_departures, StreamOptions(every="1 second")
        )
        try:
            wait_for_hourly_rows(1)
            send("departures", make_leg(2, hours_after_noon(1)))
            wait_for_hourly_rows(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2


def test_out_of_order_legs_are_aggregated_or_quarantined_exactly_once(
    spark, small_dir, tmp_path, run
):
    legs = pq.read_table(f"{small_dir}/departures.parquet").sort_by("received_at")
    chunk_size = len(legs) // 3
    for start in (2 * chunk_size, 0, chunk_size):
        write_feed_file(
            tmp_path / "feed", "departures", legs.slice(start, chunk_size + 100)
        )
        hourly_df = run(departures.stream_hourly_departures)
    quarantined_df = spark.read.parquet(str(tmp_path / "store" / "set_aside"))
    assert sum(values(hourly_df, "n_legs")) + quarantined_df.count() == len(
        legs["leg_id"].unique()
    )


def test_micro_batch_reads_only_affected_partitions(tmp_path, send, run):
    send("departures", make_leg(1, NOON), make_leg(2, hours_after_noon(48)))
    run(departures.stream_hourly_departures)
    earlier_partition_file, _ = sorted(
        tmp_path.glob("store/seen_legs/hourly/data/*/part=*/*.parquet")
    )
    # Deliberately corrupt the earlier partition so that any attempt to read it fails.
    earlier_partition_file.write_bytes(b"unreadable")
    send(
        "departures",
        make_leg(2, hours_after_noon(48)),
        make_leg(3, hours_after_noon(48.5)),
    )
    assert sorted(values(run(departures.stream_hourly_departures), "n_legs")) == [1, 2]


def test_late_arriving_record_merges_bursts_across_partitions(
    spark, tmp_path, send, run
):
    send(
        "departures",
        make_leg(1, hours_after_noon(11), 15),
        make_leg(2, hours_after_noon(13), 40),
        make_leg(3, hours_after_noon(14) + ONE_MICROSECOND),
        make_leg(4, hours_after_noon(10.5), 14),
    )
    assert run(departures.stream_delay_bursts).count() == 3
    assert len(departures.burst_table(spark, str(tmp_path / "store")).partitions()) == 2
    send("departures", make_leg(5, hours_after_noon(12), 25))
    expected = [
        ("A", hours_after_noon(11), hours_after_noon(13), 3, 80, 40),
        (
            "A",
            hours_after_noon(14) + ONE_MICROSECOND,
            hours_after_noon(14) + ONE_MICROSECOND,
            1,
            20,
            20,
        ),
    ]
    assert_same_rows(run(departures.stream_delay_bursts), expected)
