"""DuckDB SQL reference queries for the ``drilldowns`` plans."""

from gatelag.columns import DELAY_CAUSE_COLUMNS
from gatelag.plans.drilldowns import CUBE_KEYS
from gatelag.plans.shared_sql import CLEAN_CTE, DELAY_AGGREGATES, expand_template, union

DELAY_CUBE_SQL = f"""
WITH {CLEAN_CTE}
SELECT concat_ws(',', {expand_template("CASE WHEN grouping({name}) = 0 THEN '{name}' END", CUBE_KEYS)}) AS grouped_by,
    {", ".join(CUBE_KEYS)}, {DELAY_AGGREGATES}
FROM clean GROUP BY CUBE ({", ".join(CUBE_KEYS)}) HAVING count(*) > 0
"""

WORST_ROUTES_PER_ORIGIN_SQL = """
WITH used AS (
    SELECT origin, dest, arr_delay, avg(arr_delay) OVER (PARTITION BY origin) AS origin_avg_delay
    FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND NOT isnan(arr_delay)
)
SELECT origin, dest, (row_number() OVER (PARTITION BY origin ORDER BY avg(arr_delay) DESC, dest))::INT AS rank_no,
    count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay, any_value(origin_avg_delay) AS origin_avg_delay
FROM used GROUP BY origin, dest HAVING count(*) > 10 QUALIFY rank_no <= 3
"""

ORIGIN_DAILY_TREND_SQL = f"""
WITH {CLEAN_CTE},
days AS (SELECT origin, fl_date, count(*) AS flight_count, avg(arr_delay) AS avg_arr_delay FROM clean GROUP BY ALL)
SELECT days.*, count(*) AS week_flight_count, avg(clean.arr_delay) AS week_avg_delay
FROM days JOIN clean ON clean.origin = days.origin AND clean.fl_date BETWEEN days.fl_date - 6 AND days.fl_date
GROUP BY ALL
"""

DISRUPTION_SPELLS_SQL = """
WITH bad_days AS (
    SELECT origin, fl_date, count(*) AS n, sum(arr_delay) AS total,
        fl_date - (row_number() OVER (PARTITION BY origin ORDER BY fl_date))::INT AS spell
    FROM flights WHERE origin IS NOT NULL AND fl_date IS NOT NULL AND NOT isnan(arr_delay)
    GROUP BY origin, fl_date HAVING avg(arr_delay) > 10
)
SELECT origin, min(fl_date) AS first_date, max(fl_date) AS last_date, count(*)::INT AS n_days,
    sum(n)::BIGINT AS n_flights, sum(total) / sum(n) AS avg_arr_delay,
    first(fl_date ORDER BY total / n DESC, fl_date) AS worst_date
FROM bad_days GROUP BY origin, spell HAVING count(*) >= 2
"""

DELAY_BY_DEPARTURE_HOUR_SQL = f"""
WITH {CLEAN_CTE}
SELECT CASE WHEN regexp_replace(scheduled_dep, '[0-9]', '0', 'g') = '00/00/0000 00:00'
        AND scheduled_dep[12:16] <= '24:00' AND scheduled_dep[15:16] < '60'
        THEN scheduled_dep[12:13]::INT % 24 END AS dep_hour,
    {DELAY_AGGREGATES}, avg(dep_1hrpre_num) AS avg_traffic
FROM clean GROUP BY dep_hour
"""

_CAUSE_MINUTES_TEMPLATE = """SELECT flight_id, mkt_carrier, '{name}' AS cause, {no} AS cause_no, coalesce({name}, 0) AS amount
    FROM clean"""

CAUSE_SHARE_BY_CARRIER_SQL = f"""
WITH {CLEAN_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY amount DESC, cause_no) AS place
    FROM ({union(_CAUSE_MINUTES_TEMPLATE, DELAY_CAUSE_COLUMNS)})
)
SELECT mkt_carrier, cause, sum(amount) AS total_minutes,
    sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY mkt_carrier), 0) AS minute_share,
    count(*) FILTER (place = 1 AND amount > 0) AS n_led
FROM placed GROUP BY mkt_carrier, cause
"""

TURNAROUND_BUFFER_EFFECT_SQL = f"""
WITH {CLEAN_CTE}
SELECT CASE WHEN scheduled_turnarnd < 45 THEN '<45' WHEN scheduled_turnarnd < 60 THEN '<60'
        WHEN scheduled_turnarnd < 90 THEN '<90' WHEN scheduled_turnarnd < 120 THEN '<120'
        WHEN scheduled_turnarnd <= 180 THEN '<=180' WHEN scheduled_turnarnd > 180 THEN '>180' END AS ground_band,
    late_airjet_when_turnaround_within_180 AS late_inbound, count(*) AS flight_count,
    avg(dep_delay_new) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay, avg(arr_del15) AS pct_delayed_15min
FROM clean GROUP BY ALL
"""
