"""Tests for the corpus queries on stored tables, against reference implementations or held-out ground truth."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from gatelag.llm import queries, queries_sql
from gatelag.sources.tables import read_table
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import read_document_texts


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return read_document_texts(spark, small_dir)


def test_quality_scores_match_labels(spark, small_dir, texts):
    kept_by_doc_id = dict(
        queries.quality_scores(spark, small_dir).select("doc_id", "kept").collect()
    )
    labels = read_table(spark, small_dir, "labels").collect()
    assert kept_by_doc_id.keys() == texts.keys()
    assert sum(
        kept_by_doc_id[label.doc_id] == label.quality for label in labels
    ) > 0.95 * len(labels)


def test_language_predictions_are_accurate_on_held_out_documents(spark, small_dir):
    ground_truth = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = queries.language_predictions(spark, small_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(ground_truth) and 0.25 < len(held_out) / len(rows) < 0.42
    assert sum(
        row.lang_pred == ground_truth[row.doc_id] for row in held_out
    ) > 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)


def test_personal_data_spans(spark, small_dir, texts):
    rows = queries.personal_data_spans(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(row.n_email for row in rows)
    for row in rows:
        spans = brute_force.find_pii(texts[row.doc_id])
        serialized_spans, counts = ",".join(
            "%s:%d:%d" % span for span in spans
        ), Counter(pii_type for pii_type, _, _ in spans)
        assert row.base_sha256 == brute_force.sha256(
            serialized_spans
        ) and row.spans.startswith(serialized_spans)
        assert all(
            row[f"n_{pii_type}"] == counts[pii_type]
            for pii_type in ("email", "ip", "card", "phone")
        )


def test_transcript_digests(spark, small_dir):
    turns = read_table(spark, small_dir, "conversations")
    assert_matches_sql(
        queries.transcript_digests(turns), queries_sql.TRANSCRIPT_DIGESTS_SQL, small_dir
    )


def test_benchmark_contamination(spark, small_dir, texts):
    benchmark_items = (
        read_table(spark, small_dir, "benchmark").select("item_id", "text").collect()
    )
    expected = {
        doc_id: (
            n_words,
            len(hits),
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids)))),
            bool(hits),
        )
        for doc_id, (n_words, hits, item_ids) in brute_force.contamination(
            texts, benchmark_items
        ).items()
    }
    assert {
        row[0]: row[1:]
        for row in queries.benchmark_contamination(spark, small_dir).collect()
    } == expected
    assert any(values[-1] for values in expected.values())


def test_exact_duplicate_groups(spark, small_dir):
    groups = queries.exact_duplicate_groups(spark, small_dir)
    assert_matches_sql(groups, queries_sql.EXACT_DUPLICATE_GROUPS_SQL, small_dir)


def test_near_duplicate_components(spark, small_dir, texts):
    actual = {
        row[0]: row[1:]
        for row in queries.near_duplicate_components(spark, small_dir).collect()
    }
    assert actual == brute_force.near_duplicates(texts, 3, "0.9")


def test_source_mix(spark, small_dir, texts):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, small_dir).collect():
        assert row.size == len(
            brute_force.tokenize(texts[row.doc_id])
        ) and row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = brute_force.compute_mix_targets(
        sizes, dict(zip(sorted(sizes), cycle(queries.SOURCE_WEIGHTS)))
    )
    for source, rows in rows_by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            row.size for row in rows
        )
