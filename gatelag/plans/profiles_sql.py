"""DuckDB SQL equivalents of the ``profiles`` queries."""

from gatelag.columns import MEASURE_COLUMNS, SOURCE_COLUMNS
from gatelag.plans.shared_sql import CLEAN_CTE, union

_SUMMARY_AGGREGATES = "avg(x) AS mean_value, stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value"

TABLE_SCHEMA_SHAPE_SQL = """
SELECT (row_number() OVER (ORDER BY ordinal_position))::INT AS column_no, column_name,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
    (SELECT count(*) FROM flights) AS n_rows, (count(*) OVER ())::INT AS n_cols
FROM information_schema.columns WHERE table_name = 'flights' AND column_name <> 'flight_id'
"""

_MISSING_COUNTS_TEMPLATE = """SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
    count(*) FILTER (typeof({name}) = 'DOUBLE' AND isnan(try_cast({name} AS DOUBLE))) AS n_nan FROM flights"""

MISSING_PROFILE_SQL = f"""
SELECT column_name, n_null, n_nan, n_null + n_nan AS n_missing, (n_null + n_nan) / nullif(n_rows, 0) AS missing_share
FROM ({union(_MISSING_COUNTS_TEMPLATE, SOURCE_COLUMNS)})
"""

_DESCRIBE_TEMPLATE = f"""SELECT '{{name}}' AS column_name, count(x) AS n_values, {_SUMMARY_AGGREGATES}
    FROM (SELECT {{name}}::DOUBLE AS x FROM clean)"""

DESCRIBE_NUMERIC_SQL = f"WITH {CLEAN_CTE} {union(_DESCRIBE_TEMPLATE, MEASURE_COLUMNS)}"

_UNPIVOT_TEMPLATE = """SELECT '{name}' AS table_name, column_name, cell, true AS is_cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {name}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"""

ANY_TABLE_PROFILE_SQL = f"""
WITH cells AS (
    SELECT table_name, column_name, cell, is_cell,
        CASE WHEN data_type IN ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') THEN cell::DOUBLE END AS amount,
        CASE WHEN isfinite(amount) THEN amount END AS x
    FROM information_schema.columns
    LEFT JOIN ({union(_UNPIVOT_TEMPLATE, ["lineitem", "orders", "events"])}) USING (table_name, column_name)
    WHERE table_name IN ('lineitem', 'orders', 'events')
)
SELECT table_name, column_name, count(is_cell) AS n_rows,
    count(is_cell) FILTER (cell IS NULL OR isnan(amount)) AS n_missing, {_SUMMARY_AGGREGATES}
FROM cells GROUP BY ALL
"""

WORST_DELAYED_FLIGHTS_SQL = """
SELECT (row_number() OVER (ORDER BY arr_delay DESC, flight_id))::INT AS rank_no, *
FROM flights WHERE NOT isnan(arr_delay) QUALIFY rank_no <= 20
"""
