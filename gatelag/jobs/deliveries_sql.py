"""DuckDB SQL reference queries for the ``ingest``, ``loading``, ``history`` and ``statistics`` jobs."""

from gatelag.columns import MEASURE_COLUMNS, SOURCE_COLUMNS, SOURCE_TYPES
from gatelag.plans.shared_sql import NAN_TO_NULL_EXPRS, union

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_DECLARED_TYPES_SQL = ", ".join(
    f"({pos}, '{name}', '{dtype}')"
    for pos, (name, dtype) in enumerate(SOURCE_TYPES.items(), 1)
)
_TYPED_COLUMNS_SQL = ", ".join(
    f"try_cast(nullif(fields[{pos}], '') AS {dtype}) AS {name}"
    for pos, (name, dtype) in enumerate(SOURCE_TYPES.items(), 1)
)

_LINES_CTE = f"""
contents AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '^' || chr(65279), ''), chr(13) || '$', '') AS body
    FROM flight_lines
),
records AS (
    SELECT *, CASE WHEN regexp_full_match(body, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{55}}') THEN [
        CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
        FOR raw IN regexp_extract_all(body || ',', '({_FIELD_PATTERN}),', 1)
    ] END AS fields
    FROM contents WHERE body <> '' AND split_part(body, ',', 1) NOT IN ('MONTH', '"MONTH"')
),
declared(column_no, column_name, declared_type) AS (VALUES {_DECLARED_TYPES_SQL}),
cells AS (
    SELECT *, CASE WHEN field = '' THEN 'empty'
        WHEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) IS NOT NULL THEN 'int'
        WHEN field = 'NaN' OR regexp_full_match(field, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')
            AND isfinite(try_cast(field AS DOUBLE)) THEN 'double'
        WHEN regexp_full_match(field, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND try_cast(field AS DATE) >= DATE '0001-01-01' THEN 'date'
        ELSE 'text' END AS kind
    FROM (SELECT line_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS column_no FROM records)
),
faults AS (
    SELECT line_id, arg_min(column_name, column_no) AS bad_column, arg_min(field, column_no) AS bad_field
    FROM cells JOIN declared USING (column_no)
    WHERE declared_type NOT IN ('string', kind) AND kind <> 'empty' AND (declared_type, kind) <> ('double', 'int')
    GROUP BY line_id
),
good AS (SELECT line_id, file_name, {_TYPED_COLUMNS_SQL} FROM records ANTI JOIN faults USING (line_id) WHERE fields IS NOT NULL)"""

VALID_LINES_QUERY = f"WITH {_LINES_CTE} SELECT * FROM good"

CSV_INGEST_SQL = (
    f"WITH {_LINES_CTE} SELECT line_id, {', '.join(SOURCE_COLUMNS)} FROM good"
)

CSV_QUARANTINE_SQL = f"""
WITH {_LINES_CTE}
SELECT line_id, file_name, line_no, CASE WHEN fields IS NULL THEN 'bad_shape' ELSE 'bad_value' END AS reason,
    bad_column, bad_field, line_text
FROM records LEFT JOIN faults USING (line_id) WHERE fields IS NULL OR bad_column IS NOT NULL
"""

CSV_SCHEMA_INFERENCE_SQL = f"""
WITH {_LINES_CTE}
SELECT column_no, column_name, declared_type,
    CASE list_sort(list(DISTINCT kind) FILTER (kind <> 'empty'))
        WHEN ['int'] THEN 'int' WHEN ['double'] THEN 'double' WHEN ['double', 'int'] THEN 'double'
        WHEN ['date'] THEN 'date' ELSE 'string' END AS inferred_type,
    count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind = 'int') AS n_int,
    count(*) FILTER (kind = 'double') AS n_double, count(*) FILTER (kind = 'date') AS n_date,
    count(*) FILTER (kind = 'text') AS n_text
FROM declared LEFT JOIN cells USING (column_no) GROUP BY column_no, column_name, declared_type
"""

CSV_RESUMABLE_LOAD_SQL = f"""
WITH {_LINES_CTE}
SELECT lines.file_name, count(*) AS n_lines, count(good.line_id) AS n_loaded,
    count(*) - count(records.line_id) AS n_skipped, count(records.line_id) - count(good.line_id) AS n_rejected,
    min(fl_date) AS first_date, max(fl_date) AS last_date
FROM flight_lines lines
LEFT JOIN records ON records.line_id = lines.line_id
LEFT JOIN good ON good.line_id = lines.line_id
GROUP BY lines.file_name
"""

_MERGE_KEY_SQL = "fl_date, op_carrier, origin, dest, scheduled_dep"

DELIVERY_MERGE_SQL = f"""
WITH {_LINES_CTE}
SELECT source_table, source_id, {_MERGE_KEY_SQL}, dep_delay, arr_delay, arr_del15
FROM (
    SELECT 'flights' AS source_table, flight_id AS source_id, * FROM flights
    UNION ALL BY NAME SELECT 'flight_lines' AS source_table, line_id AS source_id, * FROM good
)
QUALIFY (fl_date || op_carrier || origin || dest || scheduled_dep) IS NULL
    OR file_name IS NOT DISTINCT FROM max(file_name) OVER (PARTITION BY {_MERGE_KEY_SQL})
"""

_STATISTICS_TEMPLATE = """SELECT '{name}' AS column_name,
        count({name}) FILTER (line_id IS NULL) AS n_before, count({name}) FILTER (line_id IS NOT NULL) AS n_added,
        avg({name}) AS mean_value, stddev_samp({name}) AS stddev_value,
        min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
    FROM together"""

INCREMENTAL_STATISTICS_SQL = f"""
WITH {_LINES_CTE},
together AS MATERIALIZED (SELECT * REPLACE ({NAN_TO_NULL_EXPRS}) FROM (FROM flights UNION ALL BY NAME FROM good))
{union(_STATISTICS_TEMPLATE, MEASURE_COLUMNS)}
"""
