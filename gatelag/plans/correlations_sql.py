"""DuckDB SQL reference queries for the ``correlations`` plans that can be expressed in SQL."""

from collections.abc import Sequence

from gatelag.columns import MEASURE_COLUMNS, TURNAROUND_SIGNAL_COLUMNS, WEATHER_COLUMNS
from gatelag.plans.shared_sql import CLEAN_CTE, correlation, expand_template, union


def _build_unpivot_ctes(features: Sequence[str]) -> str:
    """Build CTEs for the feature names, one row per flight and feature, and the non-null (x, y) pairs."""
    select_template = "SELECT flight_id, origin, '{name}' AS feature, {name}::DOUBLE AS x, arr_delay AS y FROM clean"
    return f"""{CLEAN_CTE},
    names(feature, position) AS (VALUES {expand_template("('{name}', {no})", features)}),
    cells AS ({union(select_template, features)}),
    pairs AS (SELECT * FROM cells WHERE x IS NOT NULL AND y IS NOT NULL)"""


_ZERO_FILLED_AND_PAIRWISE_SELECT = f"""
SELECT feature, corr_zero_filled, corr_pairwise, coalesce(n_pairs, 0) AS n_pairs
FROM names
LEFT JOIN (
    SELECT feature, {correlation("coalesce(x, 0)", "coalesce(y, 0)")} AS corr_zero_filled FROM cells GROUP BY feature
) USING (feature)
LEFT JOIN (
    SELECT feature, {correlation("x", "y")} AS corr_pairwise, count(*) AS n_pairs FROM pairs GROUP BY feature
) USING (feature)
"""

TURNAROUND_CORRELATIONS_SQL = f"WITH {_build_unpivot_ctes(TURNAROUND_SIGNAL_COLUMNS)} {_ZERO_FILLED_AND_PAIRWISE_SELECT}"

WEATHER_CORRELATIONS_SQL = f"""
WITH {_build_unpivot_ctes(WEATHER_COLUMNS)}
SELECT *, coalesce(corr_zero_filled < 0, false) AS is_negative,
    CASE WHEN corr_zero_filled IS NOT NULL
        THEN (row_number() OVER (ORDER BY corr_zero_filled NULLS LAST, feature))::INT END AS rank_no
FROM ({_ZERO_FILLED_AND_PAIRWISE_SELECT})
"""

WEATHER_CORRELATIONS_BY_ORIGIN_SQL = f"""
WITH {_build_unpivot_ctes(WEATHER_COLUMNS)}
SELECT origin, feature, count(x) AS n_pairs,
    {correlation("x", "y")} AS correlation, {correlation("y", "x", "regr_slope")} AS slope
FROM (SELECT origin, feature FROM cells WHERE origin IS NOT NULL GROUP BY origin, feature HAVING count(*) > 100)
LEFT JOIN pairs USING (origin, feature) GROUP BY origin, feature
"""

CORRELATION_MATRIX_SQL = f"""
WITH {_build_unpivot_ctes(MEASURE_COLUMNS)},
figures AS (
    SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS n_pairs, {correlation("a.x", "b.x")} AS correlation
    FROM cells a JOIN cells b USING (flight_id) WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY a.feature, b.feature
)
SELECT column_a, column_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM (SELECT a.feature AS column_a, b.feature AS column_b FROM names a JOIN names b ON a.position < b.position)
LEFT JOIN figures USING (column_a, column_b)
"""

_MEAN_RANK_TEMPLATE = """rank() OVER (PARTITION BY feature ORDER BY {name})
    + (count(*) OVER (PARTITION BY feature, {name}) - 1) / 2 AS {name}_rank"""

RANK_CORRELATIONS_SQL = f"""
WITH {_build_unpivot_ctes([*WEATHER_COLUMNS, "dep_delay", "diff_in_turnarnd"])}
SELECT feature, count(x_rank) AS n_pairs, {correlation("x_rank", "y_rank")} AS correlation
FROM names LEFT JOIN (SELECT feature, {expand_template(_MEAN_RANK_TEMPLATE, ["x", "y"])} FROM pairs) USING (feature) GROUP BY feature
"""
