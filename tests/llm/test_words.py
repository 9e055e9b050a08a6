"""Tests for tokenization, word hashing and the helpers shared by several operators."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatelag.llm.components import connected_components
from gatelag.llm.running_sums import add_running_sums
from gatelag.llm.words import (
    NON_ALPHANUMERIC_CHARS,
    Words,
    shingle_sequences,
    shingle_sets,
    iter_text_blocks,
)
from tests.building import session_settings
from tests.llm import brute_force
from tests.llm.corpora import table

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé0_. \t\n\x0b\x00 \U0001f600", max_size=40),
    min_size=1,
    max_size=6,
)


@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex_character_class(texts):
    words = Words.of(pa.array(texts, pa.string()), NON_ALPHANUMERIC_CHARS)
    expected = [
        brute_force.tokenize(text, f"[^{NON_ALPHANUMERIC_CHARS}]+") for text in texts
    ]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.spellings().to_pylist() == [
        word.encode() for tokens in expected for word in tokens
    ]


@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    expected = [brute_force.ngrams(brute_force.tokenize(text), width) for text in texts]
    hashes, _ = shingle_sequences(pa.array(texts, pa.string()), width)
    shingles = [shingle for ngrams in expected for shingle in ngrams]
    assert (
        len(set(zip(shingles, hashes.tolist(), strict=True)))
        == len(set(shingles))
        == len(set(hashes.tolist()))
    )
    assert np.diff(shingle_sets(pa.array(texts, pa.string()), width)[1]).tolist() == [
        len(set(ngrams)) for ngrams in expected
    ]


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(Words.of(pa.array([" ".join(variants)])).hashes().tolist())) == 100


def test_text_blocks_do_not_split_rows():
    batch = pa.record_batch({"text": ["a" * 30, None, "b" * 4, "c" * 4, "d" * 4, ""]})
    blocks = list(iter_text_blocks([batch, batch.slice(0, 0)], n_bytes=10))
    assert [len(block) for block in blocks] == [1, 4, 1]


def test_connected_components_on_long_path_and_large_star(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(5000, leaf) for leaf in range(1000, 2000)],
        (7000, 7000),
    ]
    roots = dict(connected_components(table(spark, edges, "a long, b long")).collect())
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(1001, 2000), 5000], 1000
    )


def test_running_sums_carry_across_range_partitions(spark):
    df = spark.range(300).select(
        "id", F.when(F.col("id") % 10 > 0, "hot").alias("group")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sums = dict(
            add_running_sums(df, ["group"], ["id"], ["id"])
            .select("id", "id_before")
            .collect()
        )
    assert sums == {
        n: sum(m for m in range(n) if (m % 10 > 0) == (n % 10 > 0)) for n in range(300)
    }
