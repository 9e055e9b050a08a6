"""DuckDB reference queries for ``knock_on``, using plain window functions and pairwise self-joins."""

_ROTATION_CTES = """
legs AS (SELECT DISTINCT * REPLACE (if(isnan(arr_delay), NULL, arr_delay) AS arr_delay) FROM aircraft_legs),
flown AS (
    SELECT *, lag({'id': movement_id, 'dest': dest, 'due': scheduled_arr_at, 'delay': arr_delay})
        OVER (PARTITION BY aircraft_id ORDER BY scheduled_dep_at, movement_id) AS previous
    FROM legs WHERE aircraft_id IS NOT NULL AND scheduled_dep_at IS NOT NULL AND outcome IS DISTINCT FROM 'cancelled'
),
rotations AS (
    SELECT *, CASE WHEN previous.dest = origin AND previous.due <= scheduled_dep_at THEN previous END AS inbound,
        (epoch_us(scheduled_dep_at) - epoch_us(inbound['due'])) / 6e7 AS ground
    FROM flown
)"""

DELAY_PROPAGATION_SQL = f"""
WITH RECURSIVE {_ROTATION_CTES},
inheriting AS (
    SELECT movement_id, aircraft_id, inbound.id AS inbound_id,
        CASE WHEN inbound.delay >= 15 AND dep_delay IS NOT NULL
            THEN greatest(least(inbound.delay - greatest(ground - 45, 0), dep_delay), 0) ELSE 0 END AS inherited_minutes
    FROM rotations
),
chains AS (
    SELECT *, movement_id AS root_id, 0 AS chain_depth FROM inheriting WHERE inherited_minutes = 0
    UNION ALL
    SELECT leg.*, root_id, chain_depth + 1
    FROM inheriting leg JOIN chains ON leg.inbound_id = chains.movement_id AND leg.inherited_minutes > 0
)
SELECT leg.*, count(deeper.movement_id) AS downstream_legs,
    coalesce(sum(deeper.inherited_minutes), 0) AS downstream_minutes
FROM chains leg LEFT JOIN chains deeper ON deeper.root_id = leg.root_id AND deeper.chain_depth > leg.chain_depth
GROUP BY ALL
"""

_TRAFFIC_COUNT_EXPRS = ", ".join(
    f"""CASE WHEN leg.origin IS NOT NULL AND leg.scheduled_dep_at IS NOT NULL THEN (
        SELECT count(*) FROM legs other WHERE other.{airport_col} = leg.origin
            AND epoch_us(other.scheduled_{movement_type}_at) - epoch_us(leg.scheduled_dep_at) BETWEEN {bounds}
    )::INTEGER END AS {movement_type}_1hr{direction}_num"""
    for movement_type, airport_col in (("dep", "origin"), ("arr", "dest"))
    for direction, bounds in (
        ("pre", "-3600000000 AND -1"),
        ("post", "1 AND 3600000000"),
    )
)

LEG_ENRICHMENT_SQL = f"""
WITH {_ROTATION_CTES}
SELECT movement_id, {_TRAFFIC_COUNT_EXPRS}, ground AS scheduled_turnarnd,
    ground + leg.dep_delay - inbound.delay AS actual_turnarnd, actual_turnarnd - ground AS diff_in_turnarnd
FROM legs leg LEFT JOIN rotations USING (movement_id)
"""

POINT_IN_TIME_FEATURES_SQL = """
WITH legs AS (SELECT DISTINCT leg_id, origin, dest, dep_delay, departed_at, received_at FROM departures),
at_origin AS (
    SELECT leg.leg_id, count(other.dep_delay) AS n_origin_legs, avg(other.dep_delay) AS origin_dep_delay
    FROM legs leg LEFT JOIN legs other ON other.origin = leg.origin AND other.leg_id <> leg.leg_id
        AND epoch_us(leg.departed_at) - epoch_us(other.received_at) BETWEEN 1 AND 10800000000
    GROUP BY ALL
),
current_reports AS (
    SELECT leg.leg_id, outcome, arr_delay, epoch_us(leg.departed_at) - epoch_us(reported_at) AS age
    FROM legs leg
    JOIN legs other ON other.dest = leg.dest AND other.leg_id <> leg.leg_id AND other.received_at < leg.departed_at
    JOIN arrival_reports report ON report.leg_id = other.leg_id AND reported_at < leg.departed_at
    QUALIFY row_number() OVER (PARTITION BY leg.leg_id, other.leg_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT at_origin.*, count(arr_delay) AS n_dest_legs, avg(arr_delay) AS dest_arr_delay
FROM at_origin LEFT JOIN current_reports report
    ON report.leg_id = at_origin.leg_id AND outcome = 'landed' AND NOT isnan(arr_delay) AND age <= 10800000000
GROUP BY ALL
"""

_PARSED_MINUTE_EXPRS = ", ".join(
    f"""CASE WHEN regexp_full_match({name}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} ([01][0-9]|2[0-3]):[0-5][0-9]')
        AND {name}[7:10] <> '0000' THEN epoch(try_strptime({name}, '%m/%d/%Y %H:%M')) / 60 END AS {alias}"""
    for name, alias in (
        ("scheduled_arr_est", "arrival"),
        ("scheduled_dep_est", "departure"),
    )
)

MISSED_CONNECTIONS_SQL = f"""
WITH timed AS (SELECT *, {_PARSED_MINUTE_EXPRS} FROM flights),
connections AS (
    SELECT inbound.dest AS airport, mkt_carrier, outbound.departure - inbound.arrival AS layover,
        CASE WHEN NOT isnan(inbound.arr_delay) AND NOT isnan(outbound.dep_delay_new)
            THEN layover + outbound.dep_delay - inbound.arr_delay END AS real_layover
    FROM timed inbound JOIN timed outbound USING (mkt_carrier)
    WHERE inbound.dest = outbound.origin AND inbound.flight_id <> outbound.flight_id AND layover BETWEEN 45 AND 180
)
SELECT airport, mkt_carrier, count(*) AS n_connections, count(*) - count(real_layover) AS n_broken,
    count(*) FILTER (real_layover < 45) AS n_missed, count(*) FILTER (real_layover >= 45) AS n_made,
    (n_broken + n_missed) / n_connections AS lost_share
FROM connections GROUP BY airport, mkt_carrier
"""
