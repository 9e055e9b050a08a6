"""Tests for the co-trained quality classifier."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatelag.llm.logistic import Logistic, sigmoid
from gatelag.llm.quality import CoTrainingSettings, score_quality
from gatelag.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, random_words, table, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int"
ONE_EXCHANGE = CoTrainingSettings(exchanges=1)


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    model = Logistic.fit(
        features, rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5), penalty=0.01
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_held_out_scores_are_accurate_and_calibrated(spark, small_dir):
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scored = (
        score_quality(docs, labels.where(~is_held_out))
        .join(labels.where(is_held_out), "doc_id")
        .toPandas()
    )
    assert (scored["kept"] == scored["quality"]).mean() > 0.95
    assert scored.query("quality == 1")["kept"].mean() > 0.98
    assert ((scored["score"] - scored["quality"]) ** 2).mean() < 0.04


def test_co_training_lets_content_view_detect_unlabelled_spam(spark):
    # Synthetic uppercase spam. The unlabelled spam uses unseen words, so only the layout view can detect it at first.
    def generate_text(seed, vocabulary):
        return " ".join(np.random.default_rng(seed).choice(vocabulary, 80))

    good_words = random_words(1, 30)
    known_spam_words = random_words(2, 10)
    new_spam_words = random_words(3, 10)
    texts = {n: generate_text(n, good_words) for n in range(200)}
    texts |= {n: generate_text(n, known_spam_words).upper() for n in range(200, 240)}
    texts |= {
        n: generate_text(n, good_words + new_spam_words).upper()
        for n in range(300, 400)
    }
    labels = table(spark, [(n, int(n < 200)) for n in range(160, 240)], LABEL_SCHEMA)

    def mean_content_score(exchanges):
        scores = score_quality(
            documents(spark, texts), labels, CoTrainingSettings(exchanges=exchanges)
        )
        return (
            scores.where(F.col("doc_id") >= 300).agg(F.avg("content_score")).first()[0]
        )

    assert mean_content_score(exchanges=0) > 0.5 > mean_content_score(exchanges=1)


def test_edge_case_rows_are_scored_independently_of_partitioning(spark):
    texts = [(n, " ".join(random_words(n, 40))) for n in range(30)] + [
        (n, f"BUY{n}!! " * 40) for n in range(30, 60)
    ]
    texts += [
        (60, None),
        (61, " \n"),
        (None, texts[0][1]),
        texts[40],
        (62, " ".join(random_words(62, 100_000))),
    ]
    docs = with_conflicting_columns(documents(spark, texts, source=lambda doc_id: None))
    edge_case_labels = [(None, 1), (1, None), (2, 0), (2, 1), (60, 1), (999, 0)]
    labels = table(
        spark,
        [(n, int(n < 30)) for n in range(10, 50)] + edge_case_labels,
        LABEL_SCHEMA,
    )
    scores = score_quality(docs, labels, ONE_EXCHANGE)
    assert_same_rows(
        scores.select("doc_id", "kept"), [(n, n not in range(30, 62)) for n, _ in texts]
    )
    assert_same_rows(scores, score_quality(docs.repartition(5), labels, ONE_EXCHANGE))


@pytest.mark.parametrize("labels", [[], [(1, 1)]], ids=["no label", "one class"])
def test_keeps_all_documents_without_negative_labels(spark, labels):
    scores = score_quality(
        documents(spark, {1: "a b", 2: "c"}),
        table(spark, labels, LABEL_SCHEMA),
        ONE_EXCHANGE,
    )
    assert [row.kept for row in scores.collect()] == [True, True]
