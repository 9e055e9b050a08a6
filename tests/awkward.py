"""Edge-case variants of the test tables. All corrupted values and lines are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (non-nullable columns, whether the first of them is a unique key).
TABLE_CONSTRAINTS = {
    "flights": (["flight_id"], True),
    "flight_lines": (["line_id", "file_name", "line_no"], True),
    "departures": (["leg_id", "received_at"], False),
    "arrival_reports": (["report_id"], False),
    "class_forecasts": (["case_id", "model_name"], False),
    "delay_forecasts": (["case_id", "model_name"], False),
    "aircraft_legs": (["movement_id"], False),
    "lineitem": (["l_orderkey"], False),
    "orders": (["o_orderkey"], True),
    "events": (["event_id"], False),
}
# In these feeds, rows that share an id are exact duplicates.
REPLAYED_TABLES = ("departures", "arrival_reports", "aircraft_legs")

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NaN",
    "null",
    'a,"b"',
    "é ",
    "two\nlines",
    "back\\slash",
    "Ａ",
    "\U0001f6eb",
]
EDGE_CASE_VALUES = {
    pa.string(): EDGE_CASE_STRINGS,
    pa.float64(): [math.nan, math.nan, -0.0, 0.5, -7.25, 15.0, 60.0, 300.0],
    pa.int32(): [0, -1, 13, 15, 300],
}
EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        '""',
        '"7"',
        "007",
        "-0",
        "+1",
        " 1",
        "1 ",
        "1.",
        ".5",
        "1e3",
        "1E-3",
        "1e999",
        "1d",
        "0x1F",
        "٣",
    ),
    *(
        "NaN",
        '"NaN"',
        "nan",
        "Infinity",
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
    ),
    *(
        "2024-02-29",
        "2025-02-29",
        "2025-1-05",
        "0000-01-01",
        '"a""b"',
        'a"b',
        '"a"b',
        '"a,b"',
        "a,b",
        "a\rb",
        "MONTH",
    ),
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Write each table with nulls, edge-case values, duplicates and skew (one row makes up a third of the table)."""
    rng = random.Random(7)
    for name, (non_null_columns, is_unique) in TABLE_CONSTRAINTS.items():
        table, key = pq.read_table(f"{source_dir}/{name}.parquet"), non_null_columns[0]
        rows = table.to_pylist()
        if name in REPLAYED_TABLES:
            rows = list({row[key]: row for row in rows}.values())
        if name == "flight_lines":
            rows += [_with_edge_case_field(row, rng) for row in rows * 4]
        skew_row = dict(
            max(rows, key=lambda row: sum(value is not None for value in row.values()))
        )
        for field in table.schema:
            if field.name not in non_null_columns:
                for row in rng.sample(rows, len(rows) // 50):
                    row[field.name] = rng.choice(
                        [None, *EDGE_CASE_VALUES.get(field.type, [])]
                    )
        if name in REPLAYED_TABLES:
            rows = [skew_row if row[key] == skew_row[key] else row for row in rows]
        rows.append(
            {column: rows[0][column] for column in non_null_columns} | {key: -1}
        )
        rows += rng.sample(rows, len(rows) // 20)
        rows += [skew_row] * (len(rows) // 2)
        rng.shuffle(rows)
        if is_unique:
            rows = [row | {key: index - 5} for index, row in enumerate(rows)]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Write an empty table with the schema of each source table."""
    for name in TABLE_CONSTRAINTS:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _with_edge_case_field(row: dict, rng: random.Random) -> dict:
    fields = (row["line_text"] or "").split(",")
    fields[rng.randrange(min(len(fields), 12))] = rng.choice(EDGE_CASE_CSV_FIELDS)
    return row | {"line_text": ",".join(fields)}
