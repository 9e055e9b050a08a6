"""Tests for strict CSV parsing against a character-by-character reference parser. All malformed lines are synthetic."""

import csv
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from gatelag.columns import SOURCE_COLUMNS, SOURCE_TYPES
from gatelag.jobs.ingest import ingest_folder
from gatelag.sources import deliveries
from tests.awkward import EDGE_CASE_CSV_FIELDS
from tests.building import CSV_HEADER, make_csv_line, make_lines_df, session_settings
from tests.comparing import assert_same_rows, values

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
CHARACTERS = [
    '"',
    '"',
    ",",
    " ",
    "\t",
    "\\",
    "\r",
    "\n",
    "\0",
    "#",
    "'",
    "a",
    "7",
    "é",
    "\U0001f6eb",
    BOM,
    chr(0xFFFF),
]


def reference_split(content: str) -> list[str] | None:
    """Split a line into fields on unquoted commas, or return None if its quoting is malformed."""
    raw_fields, in_quotes = [""], False
    for character in content:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    fields = [
        raw_field[1:-1].replace('""', '"') if '"' in raw_field else raw_field
        for raw_field in raw_fields
    ]
    is_well_formed = all(
        '"' not in raw_field or raw_field == quote_field(field)
        for raw_field, field in zip(raw_fields, fields)
    )
    return fields if is_well_formed else None


def quote_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def reference_convert(field: str, data_type: str):
    """Parse a field as the given data type, raising ValueError if it is invalid."""
    if field == "" or data_type == "string":
        return field or None
    if data_type == "date":
        is_valid = date.fromisoformat(field).isoformat() == field
        value = date.fromisoformat(field)
    elif data_type == "int":
        is_valid = field.removeprefix("-").isdigit() and -(2**31) <= int(field) < 2**31
        value = int(field)
    else:
        parts = field.lower().removeprefix("-").split("e")[0].split(".")
        value = float(field)
        is_valid = field == "NaN" or (
            all(map(str.isdigit, parts))
            and field[-1].isdigit()
            and math.isfinite(value)
        )
    if not (is_valid and field.isascii()):
        raise ValueError(field)
    return value


def random_line(rng: random.Random) -> str:
    defaults = {"int": "12", "double": "-3.5", "date": "2025-12-01", "string": "AB"}
    fields = [
        rng.choice(
            [
                defaults[data_type],
                defaults[data_type],
                quote_field(defaults[data_type]),
                "",
            ]
        )
        for data_type in SOURCE_TYPES.values()
    ]
    for position in rng.sample([3, 4, 22, 49, 55], 2):
        text = "".join(rng.choices(CHARACTERS, k=rng.randrange(5)))
        fields[position] = quote_field(text) if rng.random() < 0.6 else text
    if rng.random() < 0.4:
        fields[rng.choice([0, 1, 2, 2, 8, 10, 54])] = rng.choice(EDGE_CASE_CSV_FIELDS)
    return (
        rng.choice(["", "", "", BOM, BOM * 2])
        + ",".join(fields)
        + rng.choice(["", "", "\r", "\r\r"])
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_routing_of_random_lines_matches_reference_parser(spark, ansi):
    rng = random.Random(ansi)
    lines = [random_line(rng) for _ in range(5000)]
    valid, rejected = [], []
    for line_id, line in enumerate(lines):
        content = line.removeprefix(BOM).removesuffix("\r")
        fields = reference_split(content)
        if content.split(",")[0] == "MONTH":
            continue
        if fields is None or len(fields) != 56:
            rejected.append((line_id, "bad_shape", None, None, line))
            continue
        parsed_values = []
        try:
            parsed_values.extend(
                reference_convert(field, data_type)
                for field, data_type in zip(fields, SOURCE_TYPES.values())
            )
            valid.append((line_id, *parsed_values))
        except ValueError:
            rejected.append(
                (
                    line_id,
                    "bad_value",
                    SOURCE_COLUMNS[len(parsed_values)],
                    fields[len(parsed_values)],
                    line,
                )
            )
    assert min(len(valid), len(rejected)) > 1000

    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        routed = deliveries.route_lines(make_lines_df(spark, {"f.csv": lines}))
        assert_same_rows(routed["quarantine"].drop("file_name", "line_no"), rejected)
        assert_same_rows(routed["flights"].drop("file_name", "line_no"), valid)


def test_skips_headers_and_empty_lines(spark):
    skipped = [
        None,
        "",
        "\r",
        BOM,
        CSV_HEADER,
        BOM + CSV_HEADER + "\r",
        '"MONTH","DAY',
        "MONTH",
    ]
    rejected = [" ", "MONTHS,1", CSV_HEADER.lower(), '"MONTH,1']
    validated_df = deliveries.validate_lines(
        make_lines_df(spark, {"f.csv": [*skipped, *rejected, make_csv_line()]})
    )
    assert values(validated_df, "status") == ["skipped"] * len(skipped) + [
        "rejected"
    ] * len(rejected) + ["good"]


def test_accepts_valid_calendar_dates_and_quarantines_the_rest(spark):
    date_strings = [
        f"{year}-{month:02d}-{day:02d}"
        for year in (2024, 2025)
        for month in range(14)
        for day in range(33)
    ]
    routed = deliveries.route_lines(
        make_lines_df(
            spark, {"f.csv": [make_csv_line(fl_date=text) for text in date_strings]}
        )
    )
    valid_dates = [day.isoformat() for day in values(routed["flights"], "fl_date")]
    assert len(set(valid_dates)) == 366 + 365
    assert (
        sorted(valid_dates + values(routed["quarantine"], "bad_field")) == date_strings
    )


def test_long_fields_are_not_truncated(spark):
    text = 'x,"' * 300_000 + chr(0xFFFF)
    lines = [
        make_csv_line(origin=quote_field(text)),
        make_csv_line(origin=quote_field(text)[:-1]),
        make_csv_line(distance="9" * 500_000),
    ]
    routed = deliveries.route_lines(make_lines_df(spark, {"f.csv": lines}))
    assert values(routed["flights"], "origin") == [text]
    errors_df = routed["quarantine"].select("reason", F.length("bad_field"))
    assert_same_rows(errors_df, [("bad_shape", None), ("bad_value", 500_000)])


def test_files_written_by_stdlib_csv_load_unchanged(spark, tmp_path):
    record = dict.fromkeys(SOURCE_COLUMNS, "") | {
        "month": 12,
        "origin": ' a "b", é ',
        "arr_delay": -7.5,
    }
    (tmp_path / "csv").mkdir()
    with open(
        tmp_path / "csv" / "one.csv", "w", encoding="utf-8-sig", newline=""
    ) as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(
            [CSV_HEADER.split(","), record.values(), ["cut", "off"]]
        )
    outputs = ingest_folder(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    loaded_df = spark.read.parquet(str(tmp_path / "out" / "flights"))
    expected = [(2, 12, ' a "b", é ', None, -7.5)]
    assert_same_rows(
        loaded_df.select("line_no", "month", "origin", "dest", "arr_delay"), expected
    )
    assert_same_rows(
        outputs["quarantine"].drop("line_id"),
        [("one.csv", 3, "bad_shape", None, None, '"cut","off"\r')],
    )


def test_line_numbers_are_independent_of_input_splits(spark, tmp_path):
    line_counts = {"a b+%20.csv": 3000, "b.csv": 1, "c.csv": 700}
    lines = [
        (name, line_no, f"{name}\r{line_no}")
        for name, n_lines in line_counts.items()
        for line_no in range(1, n_lines + 1)
    ]
    for name in line_counts:
        (tmp_path / name).write_bytes(
            "\n".join(text for file, _, text in lines if file == name).encode()
        )
    first_ids = {
        name: min(deliveries.read_lines(spark, str(tmp_path / name)).collect()).line_id
        for name in line_counts
    }
    expected = [
        (first_ids[name] + line_no - 1, name, line_no, text)
        for name, line_no, text in lines
    ]
    assert len({line[0] for line in expected}) == len(lines)
    for split_bytes in ("4000", "128m"):
        split_conf = {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        }
        with session_settings(spark, split_conf):
            assert_same_rows(deliveries.read_lines(spark, str(tmp_path)), expected)
