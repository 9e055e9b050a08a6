"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelag.llm import metric_join
from gatelag.llm.arrays import lengths_to_offsets, mix64
from gatelag.llm.islands import select_largest_parts
from gatelag.llm.metric_join import JoinPartitioning
from gatelag.llm.near_duplicates import find_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_words,
    random_words,
    with_conflicting_columns,
)


def assert_matches_brute_force(
    spark, word_lists, width, threshold, partitioning=JoinPartitioning()
):
    shuffled = random.Random(0).sample(word_lists, len(word_lists))
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(shuffled)}
    rows = find_near_duplicates(
        documents(spark, texts), width, float(threshold), partitioning
    ).collect()
    actual = {row.doc_id: (row.n_shingles, row.keep_id, row.n_links) for row in rows}
    assert actual == brute_force.near_duplicates(texts, width, threshold)


@settings(max_examples=500)
@given(
    st.integers(1, 600),
    st.sampled_from(["0.3", "0.5", "0.8", "0.9", "0.97"]),
    st.floats(0, 1),
    st.integers(0, 999),
)
def test_sets_at_threshold_share_more_parts_than_their_spare_count(
    n_common, threshold, split_ratio, seed
):
    threshold = Fraction(threshold)
    n_different = int(n_common / threshold) - n_common
    n_first_only = round(split_ratio * n_different)
    shingles = mix64(np.arange(n_common + n_different) + 10_000 * seed)
    first = shingles[: n_first_only + n_common]
    second = shingles[n_first_only:]
    parts = select_largest_parts(
        np.concatenate([first, second]),
        lengths_to_offsets([len(first), len(second)]),
        threshold,
    )
    shared_counts = Counter(
        spare
        for (_, spare), n in Counter(zip(parts["part"], parts["spare"])).items()
        if n == 2
    )
    assert n_different == 0 or any(
        n_shared > spare for spare, n_shared in shared_counts.items()
    )


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_clusters_near_threshold_with_shared_boilerplate_match_brute_force(
    spark, width, threshold
):
    rng = random.Random(width)
    boilerplate = random_words(999, 40)
    word_lists = []
    for cluster_id, n_words in enumerate([1, 2, 4, 11, 12, 25, 60, 64, 130, 260, 520]):
        original = random_words(cluster_id, n_words) + boilerplate * (cluster_id % 2)
        for copy in range(12):
            changed_positions = rng.sample(
                range(n_words), rng.randint(0, 1 + n_words // 60)
            )
            word_lists.append(
                replace_words(original, changed_positions, f"copy{copy}")[
                    rng.randint(0, n_words // 11) :
                ]
            )
    assert_matches_brute_force(spark, word_lists, width, threshold)


def test_partitioning_and_tiling_preserve_matches_in_long_chain_and_dense_cluster(
    spark, monkeypatch
):
    levels, choose_pivots = [], metric_join._pivots
    monkeypatch.setattr(
        metric_join,
        "_pivots",
        lambda *args: levels.append(args[1]) or choose_pivots(*args),
    )
    chain_words = random_words(1, 2500)
    center_words = random_words(2, 150)
    chain = [chain_words[start : start + 100] for start in range(0, 2400, 4)]
    dense_cluster = [
        replace_words(center_words, range(n, n + n % 7), f"copy{n}") for n in range(120)
    ]
    assert_matches_brute_force(
        spark,
        chain + dense_cluster,
        3,
        "0.9",
        JoinPartitioning(pivots_per_region=40, sets_per_side=16),
    )
    assert len(levels) > 1


def test_handles_edge_case_rows(spark):
    words = random_words(1, 12)
    long_words = random_words(2, 200_000)
    cases = [
        ((1, " ".join(words)), (10, 1, 2, True)),
        ((2, "\n".join(words[:11])), (9, 1, 2, False)),
        ((None, " ".join(words)), (10, 1, 2, False)),
        ((3, " ".join(words[:10])), (8, 3, 0, True)),
        ((4, None), (0, 4, 0, True)),
        ((5, " \t"), (0, 5, 0, True)),
        ((6, "Two  words"), (1, 6, 1, True)),
        ((6, "Two  words"), (1, 6, 1, False)),
        ((6, "two"), (1, 6, 0, True)),
        ((7, " ".join(long_words)), (199_998, 7, 1, True)),
        ((8, " ".join(long_words[5000:])), (194_998, 7, 1, False)),
        ((9, " ".join(long_words[:170_000])), (169_998, 9, 0, True)),
    ]
    actual = find_near_duplicates(
        with_conflicting_columns(documents(spark, [row for row, _ in cases])), 3, 0.9
    )
    expected = [(doc_id, *outcome) for (doc_id, _), outcome in cases]
    assert_same_rows(
        actual.select("doc_id", "n_shingles", "keep_id", "n_links", "kept"), expected
    )
