"""DuckDB SQL reference queries for the ``charts`` plans that do not use sampling."""

DELAY_HISTOGRAM_SQL = """
WITH used AS (
    SELECT arr_delay, min(arr_delay) OVER () AS low, max(arr_delay) OVER () AS high
    FROM flights WHERE arr_delay > -60 AND arr_delay < 300 AND NOT isnan(arr_delay)
),
bins AS (
    SELECT unnest(range(CASE WHEN low < high THEN 100 ELSE 1 END))::INT AS bin_no, low, high
    FROM (SELECT DISTINCT low, high FROM used)
),
counts AS (
    SELECT CASE WHEN low < high THEN least(floor((arr_delay - low) * 100 / (high - low)), 99) ELSE 0 END AS bin_no,
        count(*) AS n
    FROM used GROUP BY bin_no
)
SELECT bins.bin_no, low + (high - low) * bins.bin_no / 100 AS low_edge,
    low + (high - low) * (bins.bin_no + 1) / 100 AS high_edge, coalesce(n, 0) AS flight_count
FROM bins LEFT JOIN counts USING (bin_no)
"""

DEPARTURE_VS_ARRIVAL_DENSITY_SQL = """
SELECT *, flight_count / sum(flight_count) OVER (PARTITION BY dep_from) AS dep_share
FROM (
    SELECT (floor(dep_delay / 5) * 5)::INT AS dep_from, (floor(arr_delay / 5) * 5)::INT AS arr_from,
        count(*) AS flight_count, count(*) FILTER (arr_delay < dep_delay) AS n_gained
    FROM flights
    WHERE dep_delay > -30 AND dep_delay < 300 AND arr_delay > -60 AND arr_delay < 300 AND NOT isnan(arr_delay)
    GROUP BY ALL
)
"""
