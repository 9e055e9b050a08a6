"""Tests for language identification with hyperdimensional profiles."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gatelag.llm.language import (
    sum_ngram_vectors,
    identify_languages,
    fit_language_profiles,
    letter_vectors,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, table, with_conflicting_columns

EXAMPLES = [
    ("en", "the weather there is rather nice and the others think so"),
    ("ru", "погода сегодня очень хорошая и тёплая"),
    ("zh", "今天天气很好"),
    ("b", "qqq"),
    ("a", "qqq"),
    (None, "zzz"),
    ("no text", None),
    ("no letter", "12 !"),
]


def test_ngram_vector_sum_matches_reference_implementation():
    texts = ["Über den, den DEN Wolken 42", None, "x", "7"]

    def compute_expected_vector(text):
        letters = re.sub(r"[\W\d_]+", " ", f" {text or ''} ".lower())
        total = np.zeros(100)
        for trigram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
            first, second, third = letter_vectors(
                np.array([ord(letter) for letter in trigram]), 100
            )
            total += count.bit_length() * np.roll(first, 2) * np.roll(second, 1) * third
        return total

    np.testing.assert_array_equal(
        sum_ngram_vectors(pa.array(texts), np.arange(4), 4, 100),
        [compute_expected_vector(text) for text in texts],
    )


def test_handles_edge_case_rows(spark):
    profiles = fit_language_profiles(table(spark, EXAMPLES, "lang string, text string"))
    assert profiles.languages == ("a", "b", "en", "ru", "zh")
    long_text = "the " + "1 " * 500_000 + EXAMPLES[1][1]
    texts = [
        (1, "Other WEATHER"),
        (1, "Other WEATHER"),
        (None, "天气很好"),
        (2, long_text),
        (3, "qqq"),
    ]
    texts += [(4, None), (5, ""), (6, "1 + 2")]
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, texts)), profiles
    )
    expected_languages = ["en", "en", "zh", "ru", "a", "und", "und", "und"]
    assert_same_rows(
        result_df.drop("score"),
        [(doc_id, lang) for (doc_id, _), lang in zip(texts, expected_languages)],
    )
    scores = dict(result_df.select("doc_id", "score").collect())
    assert (scores[3], scores[4], scores[6]) == (pytest.approx(1), 0, 0)


def test_handles_empty_tables(spark):
    empty_profiles = fit_language_profiles(documents(spark, {}))
    assert_same_rows(
        identify_languages(documents(spark, {1: "text"}), empty_profiles),
        [(1, "und", 0.0)],
    )
    assert identify_languages(documents(spark, {}), empty_profiles).isEmpty()
