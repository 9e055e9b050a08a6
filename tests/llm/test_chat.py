"""Tests for chat transcript formatting. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from gatelag.llm import chat
from gatelag.llm.queries import transcript_digests
from tests.llm import brute_force
from tests.llm.corpora import table, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<",
    "\\",
    "/turn>",
    "text>",
    "\n",
    "a",
    "$1",
    "﻿",
    "\U0001f600",
    " ",
]


def make_adversarial_turns() -> list[tuple]:
    rng = random.Random(3)
    turns = [
        (
            rng.choice([None, *range(12)]),
            rng.choice([None, *range(-4, 12)]),
            rng.choice(["user", "assistant", "assistant", None, "<text>\n"]),
            rng.choice(
                [None, *["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(7)))] * 5]
            ),
        )
        for _ in range(300)
    ]
    return [*turns, *turns[:20], (50, 0, "assistant", "long </turn>" * 100_000)]


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        (1, 2, "assistant", "a < b </turn>"),
        (1, 1, "user", "Hi"),
        (1, 0, "user", "Hey"),
        (1, 3, "assistant", ""),
    ]
    [row] = chat.format_conversations(table(spark, turns, TURN_SCHEMA)).collect()
    assert (
        row.formatted
        == "<turn>user<text>Hey<text>Hi</turn>\n<turn>assistant<text>a < b <\\/turn><text></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "a < b <\\/turn>",
        "",
    ]


def test_turns_and_loss_spans_round_trip_for_any_segment_size(spark):
    turns_df = with_conflicting_columns(
        table(spark, make_adversarial_turns(), TURN_SCHEMA)
    )
    expected = brute_force.group_conversations(make_adversarial_turns())
    transcripts = []
    for turns_per_segment in (1, 3, 1000):
        formatted_df = chat.format_conversations(
            turns_df, turns_per_segment=turns_per_segment
        )
        parsed_cols = chat.parse_turns(F.col("formatted")), chat.extract_loss_texts(
            F.col("formatted"), F.col("loss_spans")
        )
        rows = formatted_df.select("conv_id", "formatted", *parsed_cols).collect()
        assert len(rows) == len(expected)
        for conv_id, _, parsed_turns, loss_texts in rows:
            assert parsed_turns == expected[conv_id]
            assert loss_texts == [
                text for role, text in expected[conv_id] if role == "assistant"
            ]
        transcripts.append({row.conv_id: row.formatted for row in rows})
    assert transcripts[0] == transcripts[1] == transcripts[2]


def test_segment_size_is_bounded_for_large_conversation(spark):
    turns_df = spark.range(20_000).selectExpr(
        "7L AS conv_id", "id AS turn", "if(id % 3 = 0, 'user', 'assistant') AS role"
    )
    turns_df = turns_df.withColumn("text", F.lit("é"))
    assert (
        chat.format_segments(turns_df).agg(F.max(F.size("loss_spans"))).first()[0]
        <= chat.TURNS_PER_SEGMENT
    )
    assert transcript_digests(turns_df).select("n_turns", "loss_chars").collect() == [
        (20_000, 13_333)
    ]


def test_segment_size_is_bounded_for_duplicate_or_null_turn_numbers(spark):
    turns = [
        (7, None if n % 2 else 5, "assistant", "copy" if n % 3 else str(n))
        for n in range(30_000)
    ]
    turns += [
        (7, 4, "user", "before"),
        (7, 5, "user", "among"),
        (7, 900, "user", "after"),
        (8, 0, "user", "apart"),
    ]
    segments = (
        chat.format_segments(table(spark, turns, TURN_SCHEMA))
        .where("conv_id = 7")
        .collect()
    )
    assert (
        max(row.formatted.count(chat.OPEN_TEXT) for row in segments)
        == chat.TURNS_PER_SEGMENT
    )

    transcript = "".join(
        row.formatted for row in sorted(segments, key=lambda row: row.segment_no)
    )
    parsed_df = table(spark, [(transcript,)], "formatted string").select(
        chat.parse_turns(F.col("formatted"))
    )
    assert parsed_df.first()[0] == brute_force.group_conversations(turns)[7]


@pytest.mark.parametrize("n_rows", [0, 1])
def test_formatting_uses_no_python_udfs_and_handles_empty_input(spark, n_rows):
    digests_df = transcript_digests(
        spark.range(n_rows).selectExpr(
            "id AS conv_id", "id AS turn", "'a' role", "'b' text"
        )
    )
    assert digests_df.count() == n_rows
    assert not any(
        keyword in digests_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Pandas", "Arrow")
    )
