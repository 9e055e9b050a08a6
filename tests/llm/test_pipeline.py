"""Per-stage and end-to-end tests for the corpus pipeline."""

import re

import pytest

import corpus_pipeline
from gatelag.sources.tables import read_table, write_table
from tests.comparing import assert_same_rows, values
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    replace_words,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.test_executor_loss import simulate_executor_storage_loss


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("side-tables")
    labels = [(n, int(n < 30)) for n in range(10, 50)]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    benchmark_items = [(1, " ".join(random_words(500, 20)))]
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


def test_each_stage_drops_expected_rows_and_survives_executor_loss(
    spark, side_tables, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: (original_checkpoint(df), simulate_executor_storage_loss(spark))[0],
    )

    clean_rows = [(n, " ".join(random_words(n, 100))) for n in range(30)]
    clean_rows += [
        (None, " ".join(random_words(70, 100))),
        (5, " ".join(random_words(71, 100))),
        (72, " ".join(random_words(72, 100_000))),
    ]
    # The spam is synthetic test data.
    dropped_by_stage = {
        "quality": [
            *[(n, f"BUY{n}!! " * 40) for n in range(30, 60)],
            (60, None),
            (61, ""),
        ],
        "exact_dedup": [
            (80, clean_rows[1][1].replace(" ", "  ", 1)),
            clean_rows[2],
            (None, clean_rows[3][1]),
        ],
        "near_dedup": [
            (81, " ".join(replace_words(random_words(4, 100), [50]))),
            (82, " ".join(replace_words(random_words(4, 100), [20, 50]))),
        ],
        "decontamination": [
            (6, " ".join(random_words(83, 100) + random_words(500, 10)))
        ],
    }
    remaining = [
        *clean_rows,
        *(row for rows in dropped_by_stage.values() for row in rows),
    ]
    docs = input_docs = with_conflicting_columns(
        documents(spark, remaining, source={1: "books", 2: "news"}.get)
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(stage(spark, docs, side_tables), str(tmp_path / name))
        for row in dropped_by_stage[name]:
            remaining.remove(row)
        assert docs.dtypes == input_docs.dtypes
        assert_same_rows(docs.select("doc_id", "text"), remaining)

    mix = corpus_pipeline.STAGES[-1][1](spark, docs, side_tables).collect()
    assert mix and all(
        (row.doc_id, row.text) in clean_rows and row[name] == "own"
        for row in mix
        for name in CONFLICTING_COLUMN_NAMES
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, side_tables, tmp_path, name):
    empty_df = write_table(documents(spark, {}), str(tmp_path / "nothing"))
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, side_tables).isEmpty()


def test_pipeline_output_is_deduplicated_and_decontaminated(spark, tiny_dir):
    mix = corpus_pipeline.run(spark, tiny_dir)
    texts = dict(mix.select("doc_id", "text").collect())
    benchmark_items = read_table(spark, tiny_dir, "benchmark").collect()
    assert 100 < len(texts) < mix.count() == len(set(values(mix, "mix_position")))
    assert len({re.sub(r"\s+", " ", text) for text in texts.values()}) == len(texts)
    assert not any(
        n_links
        for _, _, n_links in brute_force.near_duplicates(texts, 5, "0.8").values()
    )
    assert not any(
        hits
        for _, hits, _ in brute_force.contamination(texts, benchmark_items).values()
    )
