"""Tests for finding keys shared by multiple owners in packed records."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gatelag.llm.arrays import argsort_rows
from gatelag.llm.sieve import to_records, find_duplicate_ranges, shared_records
from tests.building import session_settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import table


def test_shared_records_include_count_and_first_record_across_blocks(spark):
    rng = random.Random(4)
    record_dtype = np.dtype([("key", "<i8"), ("owner", "<i8"), ("place", "<i8")])
    rows = [
        (rng.choice([-7, rng.randrange(600)]), rng.randrange(-50, 50), position)
        for position in range(1500)
    ]
    rows += [(999, 3, position) for position in range(40)]
    occurrences_by_key = defaultdict(list)
    for key, *occurrence in rows:
        occurrences_by_key[key].append(occurrence)
    expected = [
        (
            key,
            owner,
            position,
            *min(occurrences_by_key[key]),
            len(occurrences_by_key[key]),
        )
        for key, owner, position in rows
        if any(other_owner != owner for other_owner, _ in occurrences_by_key[key])
    ]

    def extract_records(block):
        return to_records(
            record_dtype,
            **{name: block[name].to_numpy() for name in record_dtype.names}
        )

    documents = table(spark, rows, "key long, owner long, place long").selectExpr(
        "*", "'' AS text"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        with shared_records(
            documents, extract_records, record_dtype, len(rows)
        ) as shared_df:
            assert_same_rows(shared_df, expected)


def test_duplicate_ranges_cover_keys_shared_with_a_smaller_owner_across_blocks(spark):
    rng = random.Random(5)
    record_dtype = np.dtype([("key", "<i8"), ("owner", "<i8"), ("place", "<i4")])
    rows = [
        (rng.choice([-7, rng.randrange(600)]), owner, n)
        for owner in range(-20, 20)
        for n in range(30)
    ]
    rows += rows[::3] + [
        (rng.randrange(600), rng.randrange(-30, 30), -1) for _ in range(200)
    ]
    rng.shuffle(rows)
    min_owner_by_key = {key: owner for key, owner, _ in sorted(rows, reverse=True)}
    duplicates = {
        (owner, position)
        for key, owner, position in rows
        if position >= 0 and owner > min_owner_by_key[key]
    }
    starts = sorted(
        (owner, position)
        for owner, position in duplicates
        if (owner, position - 1) not in duplicates
    )
    ends = sorted(
        (owner, position + 1)
        for owner, position in duplicates
        if (owner, position + 1) not in duplicates
    )

    def extract_records(block):
        return to_records(
            record_dtype,
            **{name: block[name].to_numpy() for name in record_dtype.names}
        )

    documents = table(spark, rows, "key long, owner long, place int").selectExpr(
        "*", "'' AS text"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        actual = find_duplicate_ranges(
            documents, extract_records, record_dtype, len(rows)
        )
        assert_same_rows(
            actual, [(*start, end) for start, (_, end) in zip(starts, ends)]
        )
        assert find_duplicate_ranges(
            documents.filter("owner = 0"), extract_records, record_dtype, len(rows)
        ).isEmpty()


@given(
    st.lists(
        st.tuples(
            st.integers(-1, 1),
            st.sampled_from([-(2**63), 0, 2**63 - 1]),
            st.integers(-3, 3),
        )
    )
)
def test_argsort_rows_sorts_lexicographically(rows):
    columns = [
        np.array([row[n] for row in rows], dtype)
        for n, dtype in enumerate((np.int64, np.int64, np.int32))
    ]
    assert [rows[n] for n in argsort_rows(*columns)] == sorted(rows)
