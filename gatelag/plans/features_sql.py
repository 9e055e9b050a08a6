"""DuckDB reference queries for ``features``."""

from gatelag.columns import (
    CATEGORICAL_FEATURES,
    FEATURES,
    CONTINUOUS_FEATURES,
    NUMERIC_FEATURES,
)
from gatelag.plans.shared_sql import (
    CLEAN_CTE,
    DELAY_CATEGORY_EXPR,
    DELAY_AGGREGATES,
    MODEL_ROWS_CTES,
    MONTH_NAME_EXPR,
    expand_template,
    union,
)

FLIGHT_DELAY_FLAGS_SQL = f"""
WITH {MODEL_ROWS_CTES}
SELECT flight_id, {DELAY_CATEGORY_EXPR} AS delay_category, label, is_weekend, {MONTH_NAME_EXPR} AS month_name FROM labelled
"""

MODEL_TABLE_SQL = f"WITH {MODEL_ROWS_CTES} SELECT flight_id, {', '.join(FEATURES)}, label, arr_delay FROM model_rows"

ROW_FUNNEL_SQL = f"""
WITH {MODEL_ROWS_CTES}
SELECT 1 AS stage_no, 'loaded' AS stage, count(*) AS n_rows FROM flights
UNION ALL SELECT 2, 'with_target', count(arr_delay) FROM flights
UNION ALL SELECT 3, 'complete', count(*) FROM model_rows
UNION ALL SELECT 4, 'train', count(*) FROM model_rows WHERE split_name = 'train'
UNION ALL SELECT 5, 'test', count(*) FROM model_rows WHERE split_name = 'test'
"""

_MISSING_COLUMN_EXPRS = expand_template(
    "CASE WHEN {name} IS NULL THEN '{name}' END", [*FEATURES, "arr_delay"]
)

MISSING_PATTERNS_SQL = f"""
WITH {MODEL_ROWS_CTES}
SELECT concat_ws(',', {_MISSING_COLUMN_EXPRS}) AS missing_columns, {DELAY_AGGREGATES} FROM labelled GROUP BY missing_columns
"""

CLASS_BALANCE_SQL = f"""
WITH {MODEL_ROWS_CTES}
SELECT label, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share FROM model_rows GROUP BY label
"""

TRAIN_TEST_SPLIT_SQL = (
    f"WITH {MODEL_ROWS_CTES} SELECT flight_id, split_name FROM model_rows"
)

SPLIT_LEAKAGE_SQL = f"""
WITH {MODEL_ROWS_CTES},
leaked AS (
    FROM (FROM model_rows WHERE split_name = 'test')
    SEMI JOIN (FROM model_rows WHERE split_name = 'train') USING ({", ".join(FEATURES)}, label, arr_delay)
)
SELECT *, n_leaked / nullif(n_test, 0) AS leaked_share
FROM (SELECT count(*) AS n_test, (SELECT count(*) FROM leaked) AS n_leaked FROM model_rows WHERE split_name = 'test')
"""

_TRAINING_COUNTS_TEMPLATE = """SELECT '{name}' AS column_name, {name} AS category, count(*) AS n_train
    FROM model_rows WHERE split_name = 'train' GROUP BY {name} UNION ALL SELECT '{name}', NULL, 0"""

_CATEGORY_INDEX_CTES = f"""{MODEL_ROWS_CTES},
numbering AS (
    SELECT column_name,
        (row_number() OVER (PARTITION BY column_name ORDER BY n_train DESC, category) - 1)::INT AS category_idx,
        category, n_train
    FROM ({union(_TRAINING_COUNTS_TEMPLATE, CATEGORICAL_FEATURES)})
)"""

CATEGORY_INDEX_SQL = f"WITH {_CATEGORY_INDEX_CTES} SELECT * FROM numbering"

_INDEX_LOOKUP_TEMPLATE = """(SELECT min(category_idx) FROM numbering
    WHERE column_name = '{name}' AND (category = {name} OR category IS NULL))::DOUBLE AS {name}_idx"""

FEATURE_VECTORS_SQL = f"""
WITH {_CATEGORY_INDEX_CTES}
SELECT flight_id, split_name, {expand_template("{name}::DOUBLE AS {name}", NUMERIC_FEATURES)}, {expand_template(_INDEX_LOOKUP_TEMPLATE, CATEGORICAL_FEATURES)}
FROM model_rows
"""

_SCALED_FEATURE_TEMPLATE = """coalesce({name} / (SELECT stddev_samp({name}) FROM vectors
    WHERE split_name = 'train' HAVING min({name}) < max({name})), 0) AS {name}"""

SCALED_FEATURE_VECTORS_SQL = f"""
WITH vectors AS MATERIALIZED ({FEATURE_VECTORS_SQL})
SELECT flight_id, split_name, {expand_template(_SCALED_FEATURE_TEMPLATE, [*NUMERIC_FEATURES, *[f"{name}_idx" for name in CATEGORICAL_FEATURES]])}
FROM vectors
"""

_DRIFT_VALUES_TEMPLATE = """SELECT '{name}' AS feature, {name}::DOUBLE AS x, false AS is_leg FROM clean
    UNION ALL SELECT '{name}', {name}::DOUBLE, true FROM legs WHERE NOT isnan({name})"""

FEATURE_DRIFT_SQL = f"""
WITH {CLEAN_CTE},
legs AS (SELECT DISTINCT ON (leg_id) * FROM departures),
cells AS (SELECT * FROM ({union(_DRIFT_VALUES_TEMPLATE, CONTINUOUS_FEATURES)}) WHERE x IS NOT NULL),
deciles AS (
    SELECT feature, [known[(k * len(known) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(x ORDER BY x) AS known FROM cells WHERE NOT is_leg GROUP BY feature)
),
bins AS (
    SELECT feature, count(*) FILTER (NOT is_leg) AS n_flights, count(*) FILTER (is_leg) AS n_legs
    FROM (SELECT *, len([cut FOR cut IN cuts IF cut < x]) AS bin_no FROM cells LEFT JOIN deciles USING (feature))
    GROUP BY feature, bin_no
),
shares AS (
    SELECT *, greatest(n_flights / sum(n_flights) OVER (PARTITION BY feature), 0.0001) AS p,
        greatest(n_legs / sum(n_legs) OVER (PARTITION BY feature), 0.0001) AS q
    FROM bins
)
SELECT feature, coalesce(sum(n_flights), 0)::BIGINT AS n_flights, coalesce(sum(n_legs), 0)::BIGINT AS n_legs,
    CASE WHEN sum(shares.n_flights) > 0 AND sum(shares.n_legs) > 0 THEN sum((q - p) * ln(q / p)) END AS psi
FROM (VALUES {expand_template("('{name}')", CONTINUOUS_FEATURES)}) names(feature) LEFT JOIN shares USING (feature) GROUP BY feature
"""

_UNSEEN_CATEGORIES_TEMPLATE = """SELECT '{name}' AS column_name, {name} AS category, count(DISTINCT leg_id) AS n_legs,
        min(received_at) AS first_received_at
    FROM departures ANTI JOIN model_rows USING ({name}) WHERE {name} IS NOT NULL GROUP BY {name}"""

UNSEEN_CATEGORIES_SQL = (
    f"WITH {MODEL_ROWS_CTES} {union(_UNSEEN_CATEGORIES_TEMPLATE, CATEGORICAL_FEATURES)}"
)
