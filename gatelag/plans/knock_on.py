"""Delay propagation across aircraft rotations, airports and passenger connections."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelag.columns import CANCELLED, LANDED, TURNAROUND_COLUMNS
from gatelag.functions.delays import LATE_THRESHOLD_MINUTES
from gatelag.functions.missing import number
from gatelag.functions.times import parse_epoch_minutes, to_microseconds, period_index
from gatelag.operators.selection import drop_null_rows
from gatelag.operators.timelines import sum_active_intervals, with_previous_non_null
from gatelag.sources.tables import read_flights, read_table, write_table
from gatelag.workspace import materialize, new_scratch_path

# Minimum aircraft turnaround time and the layover range for a valid connection, in minutes.
MIN_GROUND_MINUTES = 45
MIN_LAYOVER, MAX_LAYOVER = 45, 180
TRAFFIC_SPAN = timedelta(hours=1)
RECENT_SPAN = timedelta(hours=3)

TRAFFIC_COLUMNS = (
    "dep_1hrpre_num",
    "dep_1hrpost_num",
    "arr_1hrpre_num",
    "arr_1hrpost_num",
)

_ONE_DAY = timedelta(days=1)
_ROTATION_ORDER = ("scheduled_dep_at", "movement_id")
_HUB_KEYS = ["airport", "mkt_carrier"]


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay each flown leg inherits from its inbound leg, and the root of its delay chain.

    A late inbound leg propagates its delay minus the turnaround slack, capped at the outbound leg's departure delay.
    A leg with no inherited delay starts a new chain. ``downstream_*`` columns aggregate the later legs in the chain.
    """
    legs = _with_inbound_leg(_read_distinct_legs(spark, data_dir))
    inbound_delay = F.col("inbound.arr_delay")
    slack = F.greatest(F.col("ground_minutes") - MIN_GROUND_MINUTES, F.lit(0))
    propagates = (inbound_delay >= LATE_THRESHOLD_MINUTES) & F.col(
        "dep_delay"
    ).isNotNull()
    inherited = F.greatest(
        F.when(propagates, F.least(inbound_delay - slack, F.col("dep_delay"))),
        F.lit(0.0),
    )
    inbound_id = F.col("inbound.movement_id").alias("inbound_id")
    legs = materialize(
        legs.select(
            "aircraft_id",
            *_ROTATION_ORDER,
            inbound_id,
            inherited.alias("inherited_minutes"),
        )
    )

    id_if_root = F.when(F.col("inherited_minutes") == 0, F.col("movement_id"))
    chains = _with_previous_in_rotation(legs, id_if_root, "earlier_root").withColumn(
        "root_id", F.coalesce(id_if_root, "earlier_root")
    )
    chain_window = Window.partitionBy("root_id").orderBy(*map(F.desc, _ROTATION_ORDER))
    downstream_window = chain_window.rowsBetween(Window.unboundedPreceding, -1)
    chain_length = F.count("*").over(
        chain_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return chains.select(
        "movement_id",
        "aircraft_id",
        "inbound_id",
        "inherited_minutes",
        "root_id",
        (chain_length - F.row_number().over(chain_window))
        .cast("int")
        .alias("chain_depth"),
        F.count("*").over(downstream_window).alias("downstream_legs"),
        F.zeroifnull(F.sum("inherited_minutes").over(downstream_window)).alias(
            "downstream_minutes"
        ),
    )


def leg_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich legs with turnaround times and origin traffic counts, and write ``enriched_legs``.

    Traffic is counted by scheduled time in the hour before and the hour after departure. It includes cancelled legs
    but excludes movements scheduled at exactly the departure time.
    """
    legs = _read_distinct_legs(spark, data_dir)

    def build_traffic_intervals(
        airport_col: str, time_col: str, pre_col: str, post_col: str
    ) -> DataFrame:
        """Emit two intervals per movement: ``pre_col`` for later departures and ``post_col`` for earlier ones."""
        event_time = F.unix_micros(time_col)
        span = to_microseconds(TRAFFIC_SPAN)
        intervals = (
            _interval_struct(event_time + 1, event_time + span + 1, pre_col),
            _interval_struct(event_time - span, event_time, post_col),
        )
        return legs.select(
            F.col(airport_col).alias("origin"), F.inline(F.array(*intervals))
        )

    movements = build_traffic_intervals(
        "origin", "scheduled_dep_at", *TRAFFIC_COLUMNS[:2]
    )
    movements = movements.union(
        build_traffic_intervals("dest", "scheduled_arr_at", *TRAFFIC_COLUMNS[2:])
    )
    timestamped_legs = legs.withColumn("moment", F.unix_micros("scheduled_dep_at"))
    traffic = sum_active_intervals(
        movements, timestamped_legs, "origin", TRAFFIC_COLUMNS
    )

    scheduled = F.col("ground_minutes")
    actual = scheduled + F.col("dep_delay") - F.col("inbound.arr_delay")
    turnarounds = _with_inbound_leg(legs).select(
        "movement_id", scheduled, actual, actual - scheduled
    )
    enriched = (
        timestamped_legs.join(traffic, ["origin", "moment"], "left")
        .join(
            turnarounds.toDF("movement_id", *TURNAROUND_COLUMNS), "movement_id", "left"
        )
        .select(
            *legs.columns,
            *[F.col(name).cast("int") for name in TRAFFIC_COLUMNS],
            *TURNAROUND_COLUMNS,
        )
    )
    stored = write_table(
        enriched, f"{output_dir or new_scratch_path(spark, 'legs')}/enriched_legs"
    )
    return stored.select("movement_id", *TRAFFIC_COLUMNS, *TURNAROUND_COLUMNS)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing three-hour delay features at each leg's origin and destination, as of its departure time.

    A leg is visible strictly after it was received. A landing report is valid from strictly after its report time
    until the leg's next report, so later messages never change a row. Each leg is excluded from its own features.
    """
    received_at = F.unix_micros("received_at")
    reported_at = F.unix_micros("reported_at")
    lookback = to_microseconds(RECENT_SPAN)
    departures = read_table(spark, data_dir, "departures").withColumn(
        "moment", F.unix_micros("departed_at")
    )
    legs = materialize(
        departures.select(
            "leg_id", "origin", "dest", "dep_delay", "received_at", "moment"
        ).distinct()
    )

    reports = drop_null_rows(
        read_table(spark, data_dir, "arrival_reports"), ["leg_id", "reported_at"]
    )
    reports = reports.select(
        "leg_id", "report_id", "reported_at", "outcome", "arr_delay"
    ).distinct()
    with_sort_keys = reports.withColumns(
        {"age": -reported_at, "tie": F.bitwise_not("report_id")}
    )
    day_bucket = -period_index(F.col("reported_at"), _ONE_DAY)
    reports = with_previous_non_null(
        with_sort_keys, "leg_id", ["age", "tie"], day_bucket, reported_at, "superseded"
    )
    landings = reports.filter(F.col("outcome") == LANDED).join(legs, "leg_id")

    origin_features = _trailing_mean_delay(
        legs, legs, "origin", "dep_delay", received_at, received_at + lookback
    )
    validity_bounds = F.greatest(reported_at, received_at), F.least(
        reported_at + lookback, F.col("superseded")
    )
    return origin_features.join(
        _trailing_mean_delay(legs, landings, "dest", "arr_delay", *validity_bounds),
        "leg_id",
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled connections per airport and carrier: made, missed, or broken by an uncompleted flight.

    A connection is an arrival and another flight's departure 45 to 180 minutes later. To avoid joining individual
    flights, both sides are pre-aggregated by scheduled minute and delay. Each arrival group is range-joined to the
    departure minutes in its layover window to count the flights that left with less delay than the connection needs.
    Each departure minute is one row of sorted delays and cumulative counts, so the count is a binary search on the
    joined row and only aggregates are shuffled.
    """
    flights = read_flights(spark, data_dir).select(
        "mkt_carrier",
        "origin",
        "dest",
        parse_epoch_minutes(F.col("scheduled_arr_est")).alias("arrival"),
        parse_epoch_minutes(F.col("scheduled_dep_est")).alias("departure"),
        number("arr_delay").alias("arr_delay"),
        F.when(number("dep_delay_new").isNotNull(), number("dep_delay")).alias(
            "dep_delay"
        ),
    )
    layover = F.col("departure") - F.col("arrival")
    is_connection = layover.between(MIN_LAYOVER, MAX_LAYOVER)
    required_delay = MIN_LAYOVER - layover + F.col("arr_delay")

    def count_by_minute_and_delay(
        airport_col: str, minute_col: str, delay_col: str, count_col: str
    ) -> DataFrame:
        valid_flights = drop_null_rows(
            flights.withColumnRenamed(airport_col, "airport"), [*_HUB_KEYS, minute_col]
        )
        return valid_flights.groupBy(*_HUB_KEYS, minute_col, delay_col).agg(
            F.count("*").alias(count_col)
        )

    def time_bucket(minute: Column) -> Column:
        return F.floor(minute / (MAX_LAYOVER - MIN_LAYOVER))

    inbound = count_by_minute_and_delay("dest", "arrival", "arr_delay", "n_in")
    outbound = materialize(
        _aggregate_departures_by_minute(
            count_by_minute_and_delay("origin", "departure", "dep_delay", "n_out")
        )
    )
    max_array_size = outbound.agg(F.max(F.size("delays"))).first()[0] or 0
    layover_buckets = F.sequence(
        time_bucket(F.col("arrival") + MIN_LAYOVER),
        time_bucket(F.col("arrival") + MAX_LAYOVER),
    )
    outbound = outbound.withColumn("slot", time_bucket(F.col("departure")))
    connections = (
        inbound.withColumn("slot", F.explode(layover_buckets))
        .join(outbound, [*_HUB_KEYS, "slot"])
        .filter(is_connection)
    )

    n_inbound_flown = F.when(F.col("arr_delay").isNotNull(), F.col("n_in"))
    connection_counts = _with_count_below(
        connections, "delays", required_delay, max_array_size
    ).select(
        *_HUB_KEYS,
        (F.col("n_in") * F.col("n_out")).alias("n_connections"),
        (n_inbound_flown * F.get("n_up_to", F.size("n_up_to") - 1)).alias("n_flown"),
        (n_inbound_flown * F.get("n_up_to", F.col("n_below") - 1)).alias("n_missed"),
    )
    # Subtract self-matches: a record with origin == dest that arrives before it departs joins to itself above.
    shortfall = required_delay - F.col("dep_delay")
    self_matches = drop_null_rows(flights, ["mkt_carrier"]).filter(
        (F.col("origin") == F.col("dest")) & is_connection
    )
    corrections = [
        -condition.cast("int")
        for condition in (F.lit(True), shortfall.isNotNull(), shortfall > 0)
    ]

    n_total, n_flown, n_missed = (
        F.zeroifnull(F.sum(name))
        for name in connection_counts.columns[len(_HUB_KEYS) :]
    )
    by_hub = connection_counts.union(
        self_matches.select("origin", "mkt_carrier", *corrections)
    ).groupBy(*_HUB_KEYS)
    return by_hub.agg(
        n_total.alias("n_connections"),
        (n_total - n_flown).alias("n_broken"),
        n_missed.alias("n_missed"),
        (n_flown - n_missed).alias("n_made"),
        F.try_divide(n_total - n_flown + n_missed, n_total).alias("lost_share"),
    ).filter(F.col("n_connections") > 0)


def _aggregate_departures_by_minute(cells: DataFrame) -> DataFrame:
    """Aggregate per hub and minute: flight count ``n_out``, sorted non-null ``delays``, cumulative ``n_up_to``."""
    group_keys = [*_HUB_KEYS, "departure"]
    has_flown = F.col("dep_delay").isNotNull()
    cumulative_count = F.sum(F.when(has_flown, F.col("n_out"))).over(
        Window.partitionBy(group_keys).orderBy("dep_delay")
    )
    return (
        cells.withColumn("n_up_to", cumulative_count)
        .groupBy(group_keys)
        .agg(
            F.sum("n_out").alias("n_out"),
            F.sort_array(F.collect_list("dep_delay")).alias("delays"),
            F.sort_array(F.collect_list("n_up_to")).alias("n_up_to"),
        )
    )


def _with_count_below(
    rows: DataFrame, array_col: str, threshold: Column, max_size: int
) -> DataFrame:
    """Add ``n_below``, the number of values in sorted ``array_col`` less than ``threshold``, using binary search."""
    rows = rows.withColumn("n_below", F.lit(0))
    n_below = F.col("n_below")
    for step in (2**bit for bit in reversed(range(max_size.bit_length()))):
        is_below = F.get(array_col, n_below + step - 1) < threshold
        rows = rows.withColumn("n_below", n_below + F.when(is_below, step).otherwise(0))
    return rows


def _read_distinct_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(read_table(spark, data_dir, "aircraft_legs").distinct())


def _with_previous_in_rotation(legs: DataFrame, value: Column, name: str) -> DataFrame:
    day_bucket = period_index(F.col("scheduled_dep_at"), _ONE_DAY)
    return with_previous_non_null(
        legs, "aircraft_id", _ROTATION_ORDER, day_bucket, value, name
    )


def _with_inbound_leg(legs: DataFrame) -> DataFrame:
    """Return flown legs with a known aircraft, adding the ``inbound`` leg and scheduled ``ground_minutes``.

    Both are null unless the aircraft's previous leg was scheduled to arrive at this origin by the scheduled departure.
    """
    flown = drop_null_rows(legs, ["aircraft_id", "scheduled_dep_at"]).filter(
        ~F.col("outcome").eqNullSafe(CANCELLED)
    )
    leg_struct = F.struct(
        "movement_id",
        "dest",
        "scheduled_arr_at",
        number("arr_delay").alias("arr_delay"),
    )
    ground_micros = F.unix_micros("scheduled_dep_at") - F.unix_micros(
        "previous.scheduled_arr_at"
    )
    is_valid_inbound = (F.col("previous.dest") == F.col("origin")) & (
        ground_micros >= 0
    )
    ground_minutes = ground_micros / to_microseconds(timedelta(minutes=1))
    inbound_columns = {
        "inbound": F.when(is_valid_inbound, F.col("previous")),
        "ground_minutes": F.when(is_valid_inbound, ground_minutes),
    }
    return (
        _with_previous_in_rotation(flown, leg_struct, "previous")
        .withColumns(inbound_columns)
        .drop("previous")
    )


def _interval_struct(start: Column, end: Column, count_col: str) -> Column:
    counts = [F.lit(int(name == count_col)).alias(name) for name in TRAFFIC_COLUMNS]
    return F.struct(start.alias("start"), end.alias("end"), *counts)


def _trailing_mean_delay(
    legs: DataFrame,
    events: DataFrame,
    airport_col: str,
    delay_col: str,
    valid_after: Column,
    valid_until: Column,
) -> DataFrame:
    """Count and average other legs' delays at each leg's airport, each valid over ``(valid_after, valid_until]``."""
    delay_minutes = number(delay_col).try_cast("decimal(28, 12)").alias("minutes")
    bounds = (valid_after + 1).alias("start"), (valid_until + 1).alias("end")
    intervals = events.select(
        "leg_id", airport_col, "moment", *bounds, F.lit(1).alias("n"), delay_minutes
    )
    intervals = materialize(drop_null_rows(intervals, [airport_col, "minutes"]))
    is_self_match = (F.col("start") <= F.col("moment")) & (
        F.col("moment") < F.col("end")
    )
    self_matches = intervals.filter(is_self_match).select(
        "leg_id", F.col("minutes").alias("own_minutes")
    )

    n_others = F.zeroifnull("n") - F.col("own_minutes").isNotNull().cast("int")
    mean_delay = F.try_divide(
        (F.col("minutes") - F.zeroifnull("own_minutes")).cast("double"), n_others
    )
    return (
        legs.join(
            sum_active_intervals(intervals, legs, airport_col, ["n", "minutes"]),
            [airport_col, "moment"],
            "left",
        )
        .join(self_matches, "leg_id", "left")
        .select(
            "leg_id",
            n_others.alias(f"n_{airport_col}_legs"),
            mean_delay.alias(f"{airport_col}_{delay_col}"),
        )
    )
