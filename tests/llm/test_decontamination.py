"""Tests for suffix arrays and benchmark decontamination."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gatelag.llm.decontamination import (
    SearchSettings,
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from gatelag.llm.suffix_array import SuffixArray
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, random_words, table, with_conflicting_columns

ITEM_SCHEMA = "item_id long, text string"
RUNS_STRATEGY = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 25)), max_size=5)
TOKENS_STRATEGY = RUNS_STRATEGY.map(
    lambda runs: [token for token, length in runs for _ in range(length)]
)


def collect_contamination(result_df) -> dict:
    rows = result_df.collect()
    assert all(
        row.n_hit == sum(end - start for start, end in row.spans) for row in rows
    )
    return {
        row.doc_id: (
            row.n_words,
            {n for span in row.spans for n in range(*span)},
            row.item_ids,
        )
        for row in rows
    }


@given(TOKENS_STRATEGY, TOKENS_STRATEGY)
def test_suffix_array_finds_longest_matches_and_occurrences(corpus, queries):
    corpus = [*corpus, 0]
    index = SuffixArray(np.array(corpus), np.array(queries, dtype=np.int64))
    assert index.suffixes.tolist() == sorted(
        range(len(corpus)), key=lambda start: corpus[start:]
    )

    def find_occurrences(phrase):
        return [
            start
            for start in range(len(corpus))
            if corpus[start : start + len(phrase)] == phrase
        ]

    starts = np.arange(len(queries))
    lengths, positions = index.longest_matches(starts, len(queries) - starts)
    for start, length, position, first, count in zip(
        starts, lengths, positions, *index.occurrences(starts, lengths)
    ):
        assert sorted(index.suffixes[first : first + count]) == find_occurrences(
            queries[start : start + length]
        )
        assert position in find_occurrences(queries[start : start + length])
        assert start + length == len(queries) or not find_occurrences(
            queries[start : start + length + 1]
        )


@pytest.mark.parametrize(
    "layout",
    [SearchSettings(4), SearchSettings(4, shard_bytes=300, benchmark_block_bytes=150)],
)
def test_contamination_matches_brute_force_for_any_shard_and_block_size(spark, layout):
    rng = random.Random(5)

    def random_text(n_words):
        return "".join(
            rng.choice("aBbÉé7") + rng.choice([" ", ",\n", "_"]) for _ in range(n_words)
        )

    texts = {n: random_text(rng.randrange(40)) for n in range(60)} | {
        60: None,
        61: "",
        62: "?!",
        None: random_text(50),
    }
    items = [(n, random_text(n)) for n in range(2, 11)] + [
        (20, None),
        (21, "..."),
        (9, random_text(6)),
        (None, random_text(5)),
    ]
    benchmark_df = with_conflicting_columns(
        table(spark, [*items, items[3], (30, items[4][1])], ITEM_SCHEMA)
    )
    corpus_df = with_conflicting_columns(
        documents(spark, [*texts.items(), (3, texts[3])])
    )
    result_df = find_contamination(corpus_df, benchmark_df, layout)
    assert_same_rows(result_df.select("doc_id"), [(doc_id,) for doc_id in [*texts, 3]])
    assert collect_contamination(result_df) == brute_force.contamination(
        texts, [*items, (30, items[4][1])], width=4
    )


def test_match_requires_ten_words_within_one_document(spark):
    item = random_words(1, 30)
    filler = random_words(2, 200_000)
    texts = {1: filler + item[5:15], 2: item[:9], 3: item[9:18], 4: ["echo"] * 100_000}
    benchmark_df = table(
        spark, [(7, " ".join(item)), (8, "echo " * 20_000)], ITEM_SCHEMA
    )
    corpus_df = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )
    hits_df = find_contamination(corpus_df, benchmark_df).select("doc_id", "n_hit")
    assert_same_rows(hits_df, [(1, 10), (2, 0), (3, 0), (4, 100_000)])
    assert_same_rows(
        longest_matches(corpus_df, benchmark_df),
        [(7, 10, 5, 1, 200_000), (8, 20_000, 0, 4, 0)],
    )


def test_duplicate_rows_and_ids_are_checked_independently(spark):
    contaminated = [(1, "x a b c d")] * 3 + [(None, "c d")]
    clean = [(1, "a x b"), (2, None), (2, None), (None, "d c")]
    corpus_df = documents(spark, contaminated + clean)
    benchmark_df = table(spark, [(7, "a b c"), (8, "c d")], ITEM_SCHEMA)
    one_item_per_block = SearchSettings(benchmark_block_bytes=1)
    result_df = find_contamination(
        corpus_df, benchmark_df, one_item_per_block
    ).selectExpr("doc_id", "n_hit", "size(item_ids) n_items")
    assert_same_rows(
        result_df,
        [(1, 4, 2)] * 3 + [(None, 2, 1)] + [(doc_id, 0, 0) for doc_id, _ in clean],
    )
    assert_same_rows(
        remove_contaminated(corpus_df, benchmark_df, one_item_per_block).select(
            "doc_id", "text"
        ),
        clean,
    )


def test_longest_match_breaks_ties_by_smallest_id(spark):
    corpus_df = documents(
        spark,
        [(None, "b c"), (9, "b c"), (4, "x b c b c"), (6, "b c"), (1, "c"), (2, None)],
    )
    assert_same_rows(
        longest_matches(corpus_df, table(spark, [(1, "a b c"), (2, "z")], ITEM_SCHEMA)),
        [(1, 2, 1, 4, 1)],
    )


def test_handles_empty_tables(spark):
    empty_benchmark_result_df = find_contamination(
        documents(spark, {1: "a b"}), table(spark, [], ITEM_SCHEMA)
    )
    assert collect_contamination(empty_benchmark_result_df) == {1: (2, set(), [])}
    assert find_contamination(
        documents(spark, {}), table(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()
    assert longest_matches(
        documents(spark, {1: "a b"}), table(spark, [], ITEM_SCHEMA)
    ).isEmpty()


def test_merges_nested_overlapping_and_adjacent_spans_across_benchmark_blocks(spark):
    benchmark_df = table(
        spark,
        [(1, "a b c d"), (2, "b"), (3, "d e"), (4, "f"), (5, "h")],
        "item_id long, text string",
    )
    corpus_df = documents(spark, {1: "a b c d e f g h"})
    [row] = find_contamination(
        corpus_df, benchmark_df, SearchSettings(benchmark_block_bytes=1)
    ).collect()
    assert (row.spans, row.n_hit) == ([(0, 6), (7, 8)], 7)


def test_handles_long_document_with_many_disjoint_spans(spark):
    benchmark_df = table(spark, [(1, "leak")], "item_id long, text string")
    result_df = find_contamination(
        documents(spark, {1: "leak clean " * 300_000}), benchmark_df
    )
    assert result_df.selectExpr("n_words", "n_hit", "size(spans)").collect() == [
        (600_000, 300_000, 300_000)
    ]
