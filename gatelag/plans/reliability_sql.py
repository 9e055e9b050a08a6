"""DuckDB SQL equivalents of the ``reliability`` queries."""

from gatelag.plans.shared_sql import CLEAN_CTE

CANCELLATION_RATES_SQL = f"""
WITH {CLEAN_CTE}
SELECT mkt_carrier, month, count(*) AS flight_count,
    count(*) - count(coalesce(arr_delay, dep_delay_new)) AS n_cancelled,
    count(dep_delay_new) FILTER (arr_delay IS NULL) AS n_diverted,
    count(*) FILTER (arr_delay >= 15) AS n_late,
    1 - count(*) FILTER (arr_delay < 15) / count(*) AS disrupted_share
FROM clean GROUP BY mkt_carrier, month
"""

SCHEDULE_PADDING_SQL = """
SELECT origin, dest, n_flights,
    overruns[(n_flights + 1) // 2] AS p50_overrun, overruns[(4 * n_flights + 4) // 5] AS p80_overrun
FROM (
    SELECT origin, dest, count(*) AS n_flights, list(overrun ORDER BY overrun) AS overruns
    FROM (SELECT origin, dest, actual_elapsed_time - crs_elapsed_time AS overrun FROM flights)
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND NOT isnan(overrun) GROUP BY origin, dest
)
WHERE n_flights > 10
"""

FEED_LATENESS_SQL = """
SELECT origin, n_legs,
    lags[(n_legs + 1) // 2] AS p50_seconds, lags[(99 * n_legs + 99) // 100] AS p99_seconds, lags[-1] AS max_seconds
FROM (
    SELECT origin, count(*) AS n_legs, list_sort(list((epoch_us(received_at) - epoch_us(departed_at)) / 1e6)) AS lags
    FROM (SELECT DISTINCT ON (leg_id) * FROM departures) WHERE departed_at IS NOT NULL GROUP BY origin
)
"""
