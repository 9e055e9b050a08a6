"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled for every epoch. A document's virtual finish time is the source's
cumulative word count, including that document, divided by the source's target. Sorting all queues by finish time
interleaves them so that every segment of the stream has the target proportions. The stream is then truncated at the
total budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.llm.documents import (
    DOC_KEY,
    join_by_doc_key,
    select_with_key,
    deduplicate_by,
)
from gatelag.llm.running_sums import add_running_sums
from gatelag.llm.words import WHITESPACE_CHARS
from gatelag.operators.lookup import broadcast_if_small, null_safe_join
from gatelag.workspace import materialize_compacted


@dataclass(frozen=True)
class MixSettings:
    """The budget as a multiple of the corpus word count, the maximum occurrences per document, and the shuffle seed."""

    budget_share: float = 1.5
    max_epochs: int = 2
    seed: int = 42


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``rows`` has one row per input row, with the columns of ``compute_document_sizes`` plus ``source_size`` and the
    source's ``target``. ``stream`` has one row per occurrence in the mix, with the same columns plus the zero-based
    ``epoch`` and the word offset ``position``.
    """

    rows: DataFrame
    stream: DataFrame


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize each row's key, ``source``, word count ``size`` (0 for null text) and unique ``row_no`` in one scan."""
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(f"[^{WHITESPACE_CHARS}]+")), F.lit(0)
    ).cast("long")
    sizes = select_with_key(documents, F.col("source").cast("string")).select(
        *DOC_KEY, "source", word_count.alias("size")
    )
    return materialize_compacted(
        sizes.withColumn("row_no", F.monotonically_increasing_id())
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = sizes.select("source").distinct().withColumn("sources", F.lit(1))
    ranked = add_running_sums(sources, [], [F.asc_nulls_last("source")], ["sources"])
    weights = F.array(*[F.lit(float(weight)) for weight in pattern])
    return ranked.select(
        "source",
        F.get(weights, (F.col("sources_before") % len(pattern)).cast("int")).alias(
            "weight"
        ),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``, a share of ``budget`` proportional to its weight.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources
    by weight (water-filling). Sources are sorted by the order in which they reach capacity. Each gives a candidate
    rate of words per unit weight, assuming all earlier sources are capped, and the maximum candidate is the solution.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter((F.col("weight") > 0) & ~F.isnan("weight"))
    max_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = null_safe_join(totals, max_weights, ["source"], "left").fillna(
        {"weight": 0.0}
    )
    sources = materialize_compacted(
        sources.withColumn("capacity", F.col("source_size") * max_epochs)
    )

    weighted_sources = sources.filter(F.col("weight") > 0)
    total_weight = weighted_sources.agg(F.sum("weight")).first()[0] or 0.0
    cumulative = add_running_sums(
        weighted_sources,
        [],
        [F.col("capacity") / F.col("weight"), "source"],
        ["capacity", "weight"],
    )
    candidate_rate = F.try_divide(
        budget - F.col("capacity_before"), total_weight - F.col("weight_before")
    )
    words_per_weight = cumulative.agg(F.max(candidate_rate)).first()[0] or 0.0
    target = F.least(
        F.col("capacity").cast("double"), F.col("weight") * words_per_weight
    )
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Schedule the rows from ``compute_document_sizes`` according to the ``weight`` of their ``source``.

    Documents are never truncated, so a source falls short of its target by less than one document and the stream
    never exceeds the budget. A null source is treated like any other. Sources without a positive weight and texts
    without words are not sampled; a source listed more than once uses its maximum weight. Duplicate rows and rows
    with null IDs count as separate documents. Shuffling and tie-breaking use hashes of the ID and text, so results
    are deterministic regardless of partitioning. Empty input returns an empty mix.
    """
    budget = settings.budget_share * (sizes.agg(F.sum("size")).first()[0] or 0)
    targets = broadcast_if_small(
        compute_source_targets(sizes, weights, budget, settings.max_epochs)
    )
    rows = null_safe_join(sizes, targets, ["source"])

    epochs = F.explode(F.sequence(F.lit(0), F.lit(settings.max_epochs - 1)))
    candidates = rows.filter((F.col("size") > 0) & (F.col("target") > 0)).withColumn(
        "epoch", epochs
    )
    shuffled = candidates.withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "epoch", "source", *DOC_KEY)
    )
    queues = add_running_sums(
        shuffled, ["source"], ["epoch", "draw", *DOC_KEY, "row_no"], ["size"]
    )

    finish_time = (F.col("size_before") + F.col("size")) / F.col("target")
    scheduled = queues.withColumn("finish_time", finish_time).drop("size_before")
    interleaved = add_running_sums(
        scheduled, [], ["finish_time", "source"], ["size"]
    ).withColumnRenamed("size_before", "position")
    return MixPlan(
        rows,
        interleaved.filter(F.col("position") + F.col("size") <= budget).drop("draw"),
    )


def count_sampled_words(mix: MixPlan) -> DataFrame:
    """Return ``mix.rows`` with ``taken``, the number of words sampled from each row across all epochs."""
    sampled_words = mix.stream.groupBy("row_no").agg(F.sum("size").alias("taken"))
    return mix.rows.join(sampled_words, "row_no", "left").fillna({"taken": 0})


def materialize_mix(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the mixed dataset: one row, with all document columns, per occurrence in the mix.

    Adds or replaces ``mix_epoch`` and the word offset ``mix_position``; sort by the latter for the training order.
    Rows with the same ID, text and source are interchangeable, so one representative is used for all of them.
    """
    occurrences = mix.stream.selectExpr(
        *DOC_KEY, "source", "epoch AS mix_epoch", "position AS mix_position"
    )
    duplicate_keys = materialize_compacted(
        mix.rows.groupBy(*DOC_KEY).count().filter(F.col("count") > 1).select(*DOC_KEY)
    )
    deduplicated = deduplicate_by(
        join_by_doc_key(documents, duplicate_keys, "left_semi"),
        "doc_id",
        "text",
        "source",
    )
    return join_by_doc_key(
        join_by_doc_key(documents, duplicate_keys, "left_anti").union(deduplicated),
        occurrences,
        also_by=["source"],
    )
