"""Tests for source mixing with weighted fair queueing."""

from collections import Counter
from itertools import accumulate

import pytest

from gatelag.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    compute_document_sizes,
    materialize_mix,
    plan_mix,
    count_sampled_words,
)
from tests.building import session_settings
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, table, with_conflicting_columns

WEIGHT_SCHEMA = "source string, weight double"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = [None, "a", "B", "\U0001f600", "Ａ"]
    sizes = compute_document_sizes(
        documents(spark, dict.fromkeys(range(5), "x"), source=sources.__getitem__)
    )
    expected = [("B", 5.0), ("a", 2.0), ("Ａ", 1.0), ("\U0001f600", 5.0), (None, 2.0)]
    assert_same_rows(assign_cyclic_weights(sizes, [5, 2, 1]), expected)


def test_stream_is_deterministic_and_every_prefix_matches_target_proportions(spark):
    weights = {"tiny": 9.0, "small": 3.0, None: 2.0, "hot": 4.0}
    sources = ["tiny"] * 20 + ["small"] * 130 + [None] * 250 + ["hot"] * 600
    corpus = documents(
        spark, {n: "w " * (1 + n % 9) for n in range(1000)}, source=sources.__getitem__
    )
    sizes = Counter()
    for n, source in enumerate(sources):
        sizes[source] += 1 + n % 9
    targets = brute_force.compute_mix_targets(sizes, weights)
    budget = 1.5 * sizes.total()

    def collect_stream(df):
        mix = plan_mix(
            compute_document_sizes(df),
            table(spark, list(weights.items()), WEIGHT_SCHEMA),
        )
        return mix.stream.orderBy("position").drop("row_no", "finish_time").collect()

    sampled_words = Counter()
    stream_rows = collect_stream(corpus)
    assert [row.position for row in stream_rows] == list(
        accumulate([0, *(row.size for row in stream_rows[:-1])])
    )
    for row in stream_rows:
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.epoch == sampled_words[row.source] // sizes[row.source]
        )
        assert abs(sampled_words[row.source] - row.target * row.position / budget) < 25
        sampled_words[row.source] += row.size
    assert budget - 9 < sampled_words.total() <= budget
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_stream(corpus.repartition(7)) == stream_rows


def test_handles_edge_case_rows(spark):
    texts = [
        (1, "a b"),
        (1, "a b"),
        (None, "c"),
        (2, None),
        (3, " "),
        (4, "w " * 300_000),
        (5, "unweighted"),
        (6, "x"),
    ]
    corpus = with_conflicting_columns(
        documents(spark, texts, source={5: "absent", 6: "zero"}.get)
    )
    corpus = corpus.selectExpr("*", "'old' AS mix_epoch", "'own' AS mix_source")
    weights = table(
        spark,
        [(None, 1.0), (None, None), ("zero", 0.0), ("unused", 3.0)],
        WEIGHT_SCHEMA,
    )
    mix = plan_mix(compute_document_sizes(corpus), weights, MixSettings(budget_share=5))
    expected = [(1, 4), (1, 4), (None, 2), (2, 0), (3, 0), (4, 600_000), (5, 0), (6, 0)]
    assert_same_rows(count_sampled_words(mix).select("doc_id", "taken"), expected)
    mixed_df = materialize_mix(corpus, mix).select(
        "doc_id", "mix_epoch", "size", "mix_source"
    )
    assert_same_rows(
        mixed_df,
        [
            (doc_id, epoch, "own", "own")
            for doc_id in (1, 1, None, 4)
            for epoch in (0, 1)
        ],
    )
