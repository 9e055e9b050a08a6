"""Helpers for comparing Spark results with DuckDB results and hand-written expected values."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles use a tolerance; null is not NaN."""
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual, expected = (
        _to_tuples(rows.toArrow()) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def values(df: DataFrame, expression) -> list:
    """Collect one column or expression into a list, preserving row order."""
    return [row[0] for row in df.select(expression).collect()]


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive (late) row with every negative (on-time) row."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and not hasattr(value, "timestamp")
    ]
    timestamps = [value.timestamp() for value in row if hasattr(value, "timestamp")]
    return (
        exact_values,
        timestamps,
        [
            f"{value + 0.0:.5g}" if isinstance(value, float) else str(value is None)
            for value in row
        ],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
