"""DuckDB SQL equivalents of the ``quality`` queries."""

from gatelag.columns import CATEGORICAL_FEATURES, DELAY_CAUSE_COLUMNS, SOURCE_COLUMNS
from gatelag.plans.shared_sql import CLEAN_CTE, union

_CATEGORY_COUNTS_TEMPLATE = "SELECT '{name}' AS column_name, {name} AS category, count(*) AS n_rows FROM flights GROUP BY {name}"

CATEGORY_PROFILE_SQL = f"""
SELECT *, n_rows / (SELECT count(*) FROM flights) AS row_share,
    first_value(category) OVER (
        PARTITION BY column_name,
            translate(trim(category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        ORDER BY n_rows DESC, category
    ) AS usual_spelling
FROM ({union(_CATEGORY_COUNTS_TEMPLATE, [*CATEGORICAL_FEATURES, "day_of_week"])})
"""

_CONSISTENCY_RULES = {
    "month": "month = month(fl_date)",
    "day_of_month": "day_of_month = day(fl_date)",
    "day_of_week": "day_of_week = dayname(fl_date)",
    "dep_delay_new": "abs(dep_delay_new - (dep_delay > 0)::INT * dep_delay) <= 0.001",
    "arr_delay_new": "abs(arr_delay_new - (arr_delay > 0)::INT * arr_delay) <= 0.001",
    "arr_del15": "abs(arr_del15 - (arr_delay >= 15)::INT) <= 0.001",
    "elapsed": "abs((actual_elapsed_time - crs_elapsed_time) - (arr_delay - dep_delay)) <= 0.001",
    "causes": f"abs({' + '.join(DELAY_CAUSE_COLUMNS)} - arr_delay) <= 0.001",
    "turnaround": "abs(diff_in_turnarnd - (actual_turnarnd - scheduled_turnarnd)) <= 0.001",
    "duration": "crs_elapsed_time > 0",
    "temperature": "min_temp_f <= max_temp_f",
    "route": "origin <> dest",
}

CONSISTENCY_AUDIT_SQL = f"WITH {CLEAN_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS rule_name, count(holds) AS n_checked, count(*) FILTER (NOT holds) AS n_failed,
        min(flight_id) FILTER (NOT holds) AS first_flight_id
    FROM (SELECT flight_id, {rule} AS holds FROM clean)"""
    for name, rule in _CONSISTENCY_RULES.items()
)

REPEATED_FLIGHTS_SQL = f"""
SELECT min(flight_id) AS first_flight_id, max(flight_id) AS last_flight_id, count(*) AS n_copies, fl_date, origin, dest
FROM flights GROUP BY {", ".join(SOURCE_COLUMNS)} HAVING count(*) > 1
"""

CLEANING_IMPACT_SQL = f"""
WITH spellings AS (SELECT category, usual_spelling FROM ({CATEGORY_PROFILE_SQL}) WHERE column_name = 'mkt_carrier'),
reported AS (
    SELECT mkt_carrier, count(*) AS reported_count, avg(arr_delay) FILTER (NOT isnan(arr_delay)) AS reported_avg_delay
    FROM flights GROUP BY mkt_carrier
),
cleaned AS (
    SELECT usual_spelling, count(*) AS cleaned_count, avg(arr_delay) FILTER (NOT isnan(arr_delay)) AS cleaned_avg_delay
    FROM (SELECT DISTINCT * EXCLUDE (flight_id) FROM flights)
    JOIN spellings ON category IS NOT DISTINCT FROM mkt_carrier GROUP BY usual_spelling
)
SELECT * EXCLUDE (usual_spelling) FROM reported JOIN cleaned ON usual_spelling IS NOT DISTINCT FROM mkt_carrier
"""

ORIGIN_DELAY_OUTLIERS_SQL = """
WITH used AS (SELECT flight_id, origin, arr_delay FROM flights WHERE origin IS NOT NULL AND NOT isnan(arr_delay)),
sorted AS (SELECT origin, list(arr_delay ORDER BY arr_delay) AS delays, count(*) AS n FROM used GROUP BY origin),
quartiles AS (SELECT origin, delays[(n + 3) // 4] AS q1, delays[(3 * n + 3) // 4] AS q3 FROM sorted)
SELECT flight_id, origin, arr_delay, q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
FROM used JOIN quartiles USING (origin) WHERE arr_delay < low_fence OR arr_delay > high_fence
"""
