"""DuckDB SQL reference queries for the ``delays`` plans."""

from gatelag.columns import DELAY_CAUSE_COLUMNS
from gatelag.plans.shared_sql import (
    CLEAN_CTE,
    DELAY_CATEGORY_EXPR,
    MONTH_NAME_EXPR,
    union,
)

_DELAY_AGGREGATES = "avg(arr_delay) AS avg_arr_delay, avg(arr_del15) AS pct_delayed_15min, count(*) AS flight_count"

DELAY_CATEGORIES_SQL = f"""
WITH {CLEAN_CTE}
SELECT *, (row_number() OVER (ORDER BY flight_count DESC, category NULLS LAST))::INT AS rank_no
FROM (SELECT {DELAY_CATEGORY_EXPR} AS category, count(*) AS flight_count FROM clean GROUP BY category)
"""

DELAY_BY_WEEKDAY_SQL = f"""
WITH {CLEAN_CTE}
SELECT day_of_week, {_DELAY_AGGREGATES}, coalesce(avg_arr_delay > 10, false) AS above_alert,
    (row_number() OVER (ORDER BY day_of_week NULLS FIRST))::INT AS rank_no
FROM clean GROUP BY day_of_week
"""

DELAY_BY_MONTH_SQL = f"""
WITH {CLEAN_CTE}
SELECT month, {MONTH_NAME_EXPR} AS month_name, {_DELAY_AGGREGATES}, (row_number() OVER (ORDER BY month NULLS FIRST))::INT AS rank_no
FROM clean GROUP BY month
"""

DELAY_BY_CARRIER_SQL = f"""
WITH {CLEAN_CTE}
SELECT *, (row_number() OVER (ORDER BY avg_arr_delay DESC NULLS LAST, mkt_carrier NULLS LAST))::INT AS rank_no
FROM (SELECT mkt_carrier, {_DELAY_AGGREGATES} FROM clean GROUP BY mkt_carrier)
"""

TOP_DELAYED_ORIGINS_SQL = f"""
WITH {CLEAN_CTE}
SELECT *, (row_number() OVER (ORDER BY avg_arr_delay DESC NULLS LAST, origin NULLS LAST))::INT AS rank_no
FROM (SELECT origin, avg(arr_delay) AS avg_arr_delay, count(*) AS flight_count FROM clean GROUP BY origin)
WHERE flight_count > 100 QUALIFY rank_no <= 20
"""

_CAUSE_MEAN_TEMPLATE = "SELECT '{name}' AS cause, count({name}) AS n_values, avg({name}) AS avg_minutes FROM clean"

DELAY_CAUSE_RANKING_SQL = f"""
WITH {CLEAN_CTE}
SELECT *, (row_number() OVER (ORDER BY avg_minutes NULLS LAST, cause))::INT AS rank_no
FROM ({union(_CAUSE_MEAN_TEMPLATE, DELAY_CAUSE_COLUMNS)})
"""

TURNAROUND_MEANS_SQL = f"""
WITH {CLEAN_CTE}
SELECT avg(scheduled_turnarnd) AS avg_scheduled_turnaround, avg(actual_turnarnd) AS avg_actual_turnaround,
    avg(diff_in_turnarnd) AS avg_turnaround_diff
FROM clean
"""
