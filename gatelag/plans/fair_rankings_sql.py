"""DuckDB reference queries for the ``fair_rankings`` results that can be expressed in SQL."""

from gatelag.plans.fair_rankings import DELAY_FACTORS
from gatelag.plans.shared_sql import expand_template, union

DELAY_PERCENTILES_BY_CARRIER_SQL = f"""
SELECT mkt_carrier, n_flights,
    {expand_template("delays[({name} * n_flights + 99) // 100] AS p{name}", ["50", "75", "90", "95", "99"])}
FROM (
    SELECT mkt_carrier, count(*) AS n_flights, list(arr_delay ORDER BY arr_delay) AS delays
    FROM flights WHERE NOT isnan(arr_delay) GROUP BY mkt_carrier
)
"""

CLIPPED_ORIGIN_DELAY_SQL = """
WITH RECURSIVE passes AS (
    SELECT origin, count(*) AS n_flights, list(arr_delay) AS kept, 0 AS n_rounds
    FROM flights WHERE origin IS NOT NULL AND NOT isnan(arr_delay) GROUP BY origin
    UNION ALL
    SELECT origin, n_flights, survivors, n_rounds + 1
    FROM (
        SELECT *, [x FOR x IN kept IF abs(x - centre) <= reach] AS survivors
        FROM (SELECT *, list_avg(kept) AS centre, 3 * list_stddev_samp(kept) AS reach FROM passes)
        WHERE list_min(kept) < list_max(kept)
    )
    WHERE len(survivors) < len(kept)
)
SELECT origin, n_flights, len(kept) AS n_kept, n_rounds,
    list_avg(kept) AS kept_mean, list_min(kept) AS kept_min, list_max(kept) AS kept_max
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY origin)
"""

_RESIDUAL_EXPR = "centred - " + expand_template("{name}_effect", DELAY_FACTORS, " - ")
_BACKFITTING_CTES = ",\n".join(
    f"""step_{step + 1} AS MATERIALIZED (
    SELECT * REPLACE (avg({_RESIDUAL_EXPR} + {factor}_effect) OVER (PARTITION BY {factor}) AS {factor}_effect) FROM step_{step})"""
    for step, factor in enumerate(DELAY_FACTORS * 10)
)
_LEVEL_EFFECTS_TEMPLATE = """SELECT '{name}' AS factor, {name}::VARCHAR AS factor_level, count(*) AS n_flights,
    avg(centred) AS raw_effect, any_value({name}_effect) AS adjusted_effect FROM step_40 GROUP BY {name}"""

ADJUSTED_DELAY_EFFECTS_SQL = f"""
WITH step_0 AS (
    SELECT {", ".join(DELAY_FACTORS)}, arr_delay - avg(arr_delay) OVER () AS centred,
        {expand_template("0::DOUBLE AS {name}_effect", DELAY_FACTORS)}
    FROM flights WHERE NOT isnan(arr_delay) AND {expand_template("{name} IS NOT NULL", DELAY_FACTORS, " AND ")}
),
{_BACKFITTING_CTES}
{union(_LEVEL_EFFECTS_TEMPLATE, DELAY_FACTORS)}
"""
