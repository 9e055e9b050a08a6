"""DuckDB reference queries for the exact results of ``evaluation``."""

from gatelag.plans.shared_sql import DELAY_CATEGORY_EXPR, train_split_predicate, union

_VALID_SCORES_CTE = "rankable AS (SELECT * FROM class_forecasts WHERE label IN (0, 1) AND NOT isnan(label + score))"
_VALID_PREDICTIONS_CTE = """called AS (
    SELECT * FROM class_forecasts WHERE label IN (0, 1) AND prediction IN (0, 1) AND NOT isnan(label + prediction)
)"""
_ERRORS_CTE = "errors AS (SELECT *, prediction - arr_delay AS miss FROM delay_forecasts WHERE NOT isnan(miss))"

# Compute ROC AUC with the Mann-Whitney rank-sum formula.
ROC_AUC_SQL = f"""
WITH {_VALID_SCORES_CTE},
ranked AS (
    SELECT model_name, label, rank() OVER (PARTITION BY model_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mean_rank
    FROM rankable
)
SELECT model_name, count(*) FILTER (label = 1) AS n_late, count(*) FILTER (label = 0) AS n_on_time,
    (sum(mean_rank) FILTER (label = 1) - n_late * (n_late + 1) / 2) / nullif(n_late * n_on_time, 0) AS auc
FROM (SELECT DISTINCT model_name FROM class_forecasts) LEFT JOIN ranked USING (model_name) GROUP BY model_name
"""

CLASSIFIER_ACCURACY_F1_SQL = f"""
WITH {_VALID_PREDICTIONS_CTE}
SELECT *, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
    ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1) + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1))
        / nullif(tp + fp + fn + tn, 0) AS weighted_f1
FROM (
    SELECT model_name,
        count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn
    FROM (SELECT DISTINCT model_name FROM class_forecasts) LEFT JOIN called USING (model_name) GROUP BY model_name
)
"""

REGRESSION_ERRORS_SQL = f"""
WITH {_ERRORS_CTE}
SELECT model_name, count(miss) AS n_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    CASE WHEN min(arr_delay) < max(arr_delay) THEN 1 - avg(miss * miss) / var_pop(arr_delay) END AS r2
FROM (SELECT DISTINCT model_name FROM delay_forecasts) LEFT JOIN errors USING (model_name) GROUP BY model_name
"""

_METRIC_TEMPLATE = "SELECT model_name, '{name}' AS metric, {name} AS figure FROM "

MODEL_COMPARISON_SQL = f"""
WITH areas AS ({ROC_AUC_SQL}), calls AS ({CLASSIFIER_ACCURACY_F1_SQL}), fits AS ({REGRESSION_ERRORS_SQL}),
figures AS (
    {union(_METRIC_TEMPLATE + "areas", ["auc"])}
    UNION ALL {union(_METRIC_TEMPLATE + "calls", ["accuracy", "weighted_f1"])}
    UNION ALL {union(_METRIC_TEMPLATE + "fits", ["rmse", "mae", "r2"])}
)
SELECT *,
    CASE WHEN figure IS NOT NULL THEN 1 + (
        SELECT count(*) FROM figures other WHERE other.metric = own.metric
        AND CASE WHEN own.metric IN ('rmse', 'mae') THEN other.figure < own.figure ELSE other.figure > own.figure END
    )::INT END AS rank_no,
    printf(CASE WHEN metric IN ('rmse', 'mae') THEN '%.2f' ELSE '%.4f' END, figure) AS shown
FROM figures own
"""

ROC_CURVE_SQL = f"""
WITH {_VALID_SCORES_CTE},
points AS (
    SELECT DISTINCT model_name, score AS threshold,
        count(*) FILTER (label = 1) OVER above AS tp, count(*) FILTER (label = 0) OVER above AS fp,
        count(*) FILTER (label = 1) OVER whole AS n_late, count(*) FILTER (label = 0) OVER whole AS n_on_time
    FROM rankable WINDOW whole AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT model_name, threshold, tp, fp,
    tp / nullif(n_late, 0) AS true_rate, fp / nullif(n_on_time, 0) AS false_rate, tp / (tp + fp) AS hit_share
FROM points
"""

BEST_ALERT_THRESHOLD_SQL = f"""
WITH {_VALID_SCORES_CTE},
points AS (
    SELECT DISTINCT model_name, mkt_carrier, score AS threshold,
        count(*) FILTER (label = 1) OVER above AS tp, count(*) FILTER (label = 0) OVER above AS fp,
        count(*) FILTER (label = 1) OVER (PARTITION BY model_name, mkt_carrier) - tp AS fn
    FROM rankable WINDOW above AS (PARTITION BY model_name, mkt_carrier ORDER BY score DESC)
)
SELECT *, 2 * tp / (2 * tp + fp + fn) AS late_f1 FROM points WHERE tp + fn > 0
QUALIFY row_number() OVER (PARTITION BY model_name, mkt_carrier ORDER BY late_f1 DESC, threshold DESC) = 1
"""

CALIBRATION_TABLE_SQL = f"""
WITH {_VALID_SCORES_CTE}
SELECT model_name, least(floor(score * 10), 9)::INT AS bin_no, count(*) AS n_rows,
    avg(score) AS mean_score, avg(label) AS late_share, avg((score - label) ** 2) AS brier
FROM rankable WHERE score BETWEEN 0 AND 1 GROUP BY ALL
"""

_SEGMENT_ERRORS_TEMPLATE = """SELECT model_name, '{name}' AS column_name, {name}::VARCHAR AS segment, count(*) AS n_rows,
        count(*) FILTER (prediction < arr_delay) AS n_too_low, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
        list(abs(miss) ORDER BY abs(miss))[(9 * count(*) + 9) // 10] AS p90_error
    FROM errors GROUP BY model_name, {name}"""

ERROR_BY_SEGMENT_SQL = f"WITH {_ERRORS_CTE} {union(_SEGMENT_ERRORS_TEMPLATE, ['mkt_carrier', 'origin', 'month'])}"

FORECAST_INTERVALS_SQL = f"""
WITH {_ERRORS_CTE},
offsets AS (
    SELECT model_name, {DELAY_CATEGORY_EXPR.replace("arr_delay", "prediction")} AS forecast_category,
        list(-miss ORDER BY -miss) FILTER ({train_split_predicate("case_id")}) AS known,
        coalesce(list(-miss) FILTER (NOT {train_split_predicate("case_id")}), []) AS held_out
    FROM errors GROUP BY ALL
)
SELECT * EXCLUDE (held_out), len(held_out) AS n_held_out,
    list_avg([(each BETWEEN low_offset AND high_offset)::INT FOR each IN held_out]) AS covered_share
FROM (
    SELECT model_name, forecast_category, len(known) AS n_calibration, held_out,
        known[(len(known) + 9) // 10] AS low_offset, known[(9 * len(known) + 9) // 10] AS high_offset
    FROM offsets WHERE len(known) > 0
)
"""

PAIRED_MODEL_COMPARISON_SQL = f"""
WITH {_VALID_PREDICTIONS_CTE},
verdicts AS (SELECT case_id, model_name, bool_and(label = prediction) AS hit FROM called GROUP BY ALL)
SELECT *, (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS chi_square
FROM (
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_cases,
        count(*) FILTER (a.hit AND b.hit) AS both_right, count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
        count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right, count(*) FILTER (NOT (a.hit OR b.hit)) AS both_wrong
    FROM verdicts a JOIN verdicts b ON a.case_id = b.case_id AND a.model_name < b.model_name GROUP BY ALL
)
"""
