"""Tests for exact deduplication: binary fuse filters, snapshots and byte-level verification."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gatelag.llm import exact_duplicates
from gatelag.llm.exact_duplicates import (
    digest_texts,
    find_exact_duplicates,
    match_batch,
    prefilter_digests,
    write_snapshot,
)
from gatelag.llm.fuse_filter import FuseFilter
from tests.comparing import assert_same_rows, values
from tests.llm.brute_force import sha256
from tests.llm.corpora import documents, with_conflicting_columns


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 10, 100, 5_000, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    fuse_filter = FuseFilter.build(np.tile(np.arange(n_keys), 2))
    assert fuse_filter.may_contain(np.arange(n_keys)).all()
    assert fuse_filter.may_contain(-1 - np.arange(100_000)).mean() == pytest.approx(
        1 / 256, rel=0.3
    )
    assert len(fuse_filter.cells) < 1.35 * n_keys + 100


def test_prefilter_has_no_false_negatives_when_filters_are_replicated_across_tasks(
    spark, tmp_path, monkeypatch
):
    entries_df = digest_texts(
        spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    )
    snapshot = write_snapshot(entries_df.filter(F.col("doc_id") < 300), str(tmp_path))
    monkeypatch.setattr(exact_duplicates, "DIGESTS_PER_TASK", 250)
    candidates = values(prefilter_digests(entries_df, snapshot), "digest")
    assert (
        set(candidates) >= set(values(snapshot.entries, "digest"))
        and len(candidates) < 350
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_snapshot(entries_df, str(tmp_path))


def test_byte_comparison_resolves_digest_collisions(spark, tmp_path):
    def make_colliding_entries(texts):
        return digest_texts(documents(spark, texts)).withColumn(
            "digest", F.lit(7).cast("long")
        )

    snapshots = [
        write_snapshot(make_colliding_entries({n: text}), str(tmp_path / text))
        for n, text in ((8, "x"), (9, "y"))
    ]
    matches_df = match_batch(
        make_colliding_entries({1: "x", 2: "y", 3: "z", 4: "z", 5: "w"}), snapshots
    )
    expected = [(1, True, 8), (2, True, 9), (3, False, 3), (4, False, 3), (5, False, 5)]
    assert_same_rows(matches_df.select("doc_id", "seen_before", "first_id"), expected)


@pytest.mark.parametrize("n_batches", [1, 3])
def test_handles_edge_case_rows(spark, n_batches):
    long_text = "word " * 300_000
    groups = {
        "a b": [(-5, "a \t\r\nb"), (3, "a\x0bb"), (90, "a  b"), (None, "a b")],
        " a b": [(4, "\na b")],
        "A b": [(4, "A b")],
        "": [(6, None), (70, "")],
        "twice": [(8, "twice"), (8, "twice")],
        "no id": [(None, "no id"), (None, "no  id")],
        long_text + "x": [(9, long_text + "x"), (80, long_text + " x")],
        long_text + "y": [(10, long_text + "y")],
    }
    expected = [
        (doc_id, rows[0][0], len(rows), index == 0, sha256(text))
        for text, rows in groups.items()
        for index, (doc_id, _) in enumerate(rows)
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, [row for rows in groups.values() for row in rows])
    )
    result_df = find_exact_duplicates(corpus_df, n_batches)
    assert_same_rows(
        result_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256"),
        expected,
    )
