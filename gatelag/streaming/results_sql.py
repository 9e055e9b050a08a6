"""DuckDB batch queries equivalent to the streaming jobs' output once all input has been processed."""

from gatelag.jobs.deliveries_sql import VALID_LINES_QUERY
from gatelag.plans.shared_sql import CLEAN_CTE, DELAY_AGGREGATES, NAN_TO_NULL_EXPRS

_FRESH_DEPARTURES_CTE = "timely AS (SELECT DISTINCT ON (leg_id) * FROM departures WHERE received_at <= departed_at + INTERVAL 2 HOUR)"

STREAM_CSV_INGEST_SQL = f"""
SELECT fl_date, count(*) AS flight_count, count(DISTINCT file_name) AS n_files,
    avg(arr_delay) AS avg_arr_delay, avg(arr_del15) AS pct_delayed_15min
FROM (SELECT * REPLACE ({NAN_TO_NULL_EXPRS}) FROM ({VALID_LINES_QUERY})) GROUP BY fl_date
"""

STREAM_CARRIER_SUMMARY_SQL = f"""
WITH {CLEAN_CTE} SELECT mkt_carrier, month, {DELAY_AGGREGATES}, max(arr_delay) AS max_arr_delay FROM clean GROUP BY ALL
"""

STREAM_HOURLY_DEPARTURES_SQL = f"""
WITH {_FRESH_DEPARTURES_CTE}
SELECT origin, to_timestamp(floor(epoch(departed_at) / 3600) * 3600) AS hour_start, count(*) AS n_legs,
    count(*) FILTER (dep_delay >= 15) AS n_delayed, avg(dep_delay) AS avg_dep_delay
FROM timely GROUP BY ALL
"""

STREAM_DELAY_BURSTS_SQL = f"""
WITH {_FRESH_DEPARTURES_CTE},
gaps AS (
    SELECT *, departed_at > lag(departed_at) OVER (PARTITION BY origin ORDER BY departed_at) + INTERVAL 1 HOUR AS opens
    FROM timely WHERE origin IS NOT NULL AND dep_delay >= 15
)
SELECT origin, min(departed_at) AS first_departed_at, max(departed_at) AS last_departed_at, count(*) AS n_legs,
    sum(dep_delay)::BIGINT AS total_dep_delay, max(dep_delay) AS max_dep_delay
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY origin ORDER BY departed_at) AS burst_no FROM gaps)
GROUP BY origin, burst_no
"""

STREAM_ARRIVAL_MATCH_SQL = """
WITH legs AS (SELECT DISTINCT ON (leg_id) * FROM departures),
landings AS (
    SELECT DISTINCT ON (report_id) * REPLACE (CASE WHEN NOT isnan(arr_delay) THEN arr_delay END AS arr_delay)
    FROM arrival_reports WHERE outcome = 'landed'
)
SELECT legs.leg_id, report_id, origin, departed_at, dep_delay, arr_delay, dep_delay - arr_delay AS minutes_gained
FROM legs LEFT JOIN landings
    ON legs.leg_id = landings.leg_id AND reported_at BETWEEN departed_at AND departed_at + INTERVAL 12 HOUR
"""
