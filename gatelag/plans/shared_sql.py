"""Shared SQL fragments and helpers for building the DuckDB queries."""

from collections.abc import Iterable

from gatelag.columns import FEATURES, SOURCE_TYPES

DELAY_AGGREGATES = "count(*) AS flight_count, avg(arr_delay) AS avg_arr_delay, avg(arr_del15) AS pct_delayed_15min"

DELAY_CATEGORY_EXPR = """CASE WHEN arr_delay < 0 THEN 'Early' WHEN arr_delay <= 15 THEN 'On-time (0-15 min)'
    WHEN arr_delay <= 60 THEN 'Minor delay (15-60 min)' WHEN arr_delay > 60 THEN 'Major delay (>60 min)' END"""

MONTH_NAME_EXPR = "CASE WHEN month BETWEEN 1 AND 12 THEN strftime(make_date(2000, month, 1), '%b') ELSE '?' END"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each ``{name}`` and its zero-based index ``{no}``, and join the results."""
    return separator.join(
        template.format(name=name, no=index) for index, name in enumerate(names)
    )


def union(template: str, names: Iterable[str]) -> str:
    """Render one SELECT per name and combine them with UNION ALL."""
    return expand_template(template, names, "\nUNION ALL ")


def correlation(x: str, y: str, function: str = "corr") -> str:
    """Build a bivariate aggregate over two non-null expressions. It evaluates to null if either is constant."""
    return f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN {function}({x}, {y}) END"


def train_split_predicate(key: str) -> str:
    """Build a predicate that is true when the key hashes into the training split."""
    return f"(('0x' || md5('42:' || {key})[1:8])::BIGINT / 4294967296 < 0.8)"


_DOUBLE_COLUMNS = [
    name for name, data_type in SOURCE_TYPES.items() if data_type == "double"
]
NAN_TO_NULL_EXPRS = expand_template(
    "CASE WHEN NOT isnan({name}) THEN {name} END AS {name}", _DOUBLE_COLUMNS
)

# CTEs: `clean` replaces NaN with null, `labelled` adds derived columns, and `model_rows` drops incomplete rows.
CLEAN_CTE = f"clean AS (SELECT * REPLACE ({NAN_TO_NULL_EXPRS}) FROM flights)"

MODEL_ROWS_CTES = f"""{CLEAN_CTE},
labelled AS (
    SELECT *,
        coalesce(day_of_week IN ('Saturday', 'Sunday'), false)::DOUBLE AS is_weekend,
        coalesce(arr_del15 >= 1, false)::DOUBLE AS label,
        CASE WHEN {train_split_predicate("flight_id")} THEN 'train' ELSE 'test' END AS split_name
    FROM clean
),
model_rows AS (SELECT * FROM labelled WHERE {expand_template("{name} IS NOT NULL", [*FEATURES, "arr_delay"], " AND ")})"""
