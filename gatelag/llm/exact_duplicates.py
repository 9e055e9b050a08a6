"""Exact deduplication of incoming batches against immutable snapshots.

A snapshot stores its normalised texts by digest, along with static binary fuse filters of those digests. The filters
prefilter the digests of a new batch; only the positives are joined to the snapshot's texts on digest and compared
byte for byte. Duplicates within the batch are grouped separately, also by byte equality.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to one space. Null counts as empty.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    MAX_BROADCAST_BYTES,
    mark_canonical_rows,
    select_with_key,
    keep_canonical_rows,
)
from gatelag.llm.fuse_filter import FuseFilter
from gatelag.llm.words import WHITESPACE_CHARS
from gatelag.operators.lookup import broadcast_if_small
from gatelag.session import get_shuffle_partitions
from gatelag.workspace import materialize_compacted, scratch_folder

DIGESTS_PER_TASK = 1_000_000

_ENTRY_SCHEMA = f"{DOC_KEY_SCHEMA}, text string, text_sha256 string, digest long"
_FILTER_SCHEMA = (
    "shard long, n_shards long, seed long, segment_length long, cells binary"
)
# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = (
    rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]++|(?<! ))"
)


@dataclass(frozen=True)
class Snapshot:
    """The persisted ``entries`` of one batch and the ``filters`` of their digests, one per non-empty shard."""

    entries: DataFrame
    filters: DataFrame


def digest_texts(documents: DataFrame) -> DataFrame:
    """Return each row's key, normalised ``text``, ``text_sha256`` and ``digest`` (the first 60 bits of the SHA-256)."""
    normalised = F.regexp_replace(
        F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )
    hashed = (
        select_with_key(documents)
        .withColumn("text", normalised)
        .withColumn("text_sha256", F.sha2("text", 256))
    )
    return hashed.withColumn(
        "digest", F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    )


def write_snapshot(entries: DataFrame, path: str) -> Snapshot:
    """Write the output of ``digest_texts`` and its filters to ``path``, which must not already exist."""
    spark = entries.sparkSession
    entries.write.mode("errorifexists").parquet(f"{path}/entries")
    stored_entries = spark.read.schema(_ENTRY_SCHEMA).parquet(f"{path}/entries")
    n_shards = _get_num_tasks(spark, stored_entries.count())

    def build_filter(digests: pa.Table) -> pa.Table:
        shard_filter = FuseFilter.build(digests["digest"].to_numpy())
        metadata = {
            "n_shards": [n_shards],
            "seed": [shard_filter.seed],
            "segment_length": [shard_filter.segment_length],
        }
        return pa.table(
            {
                "shard": digests["shard"][:1],
                **metadata,
                "cells": [shard_filter.cells.tobytes()],
            }
        )

    sharded = (
        stored_entries.select("digest")
        .distinct()
        .withColumn("shard", F.pmod("digest", F.lit(n_shards)))
    )
    sharded.groupBy("shard").applyInArrow(build_filter, _FILTER_SCHEMA).write.parquet(
        f"{path}/filters"
    )
    return read_snapshot(spark, path)


def read_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Read a snapshot written by ``write_snapshot``."""
    entries = spark.read.schema(_ENTRY_SCHEMA).parquet(f"{path}/entries")
    return Snapshot(
        entries, spark.read.schema(_FILTER_SCHEMA).parquet(f"{path}/filters")
    )


def prefilter_digests(digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Filter distinct ``digests`` to those the snapshot may contain: no false negatives, 1 in 256 false positives.

    Digests are shuffled to their shard's filter. If a shard has too many for one task, its filter is replicated
    across several sub-partitions (``lane``), so neither side is broadcast and neither has a size limit.
    """
    metadata = snapshot.filters.select("n_shards").first()
    n_shards = metadata.n_shards if metadata else 1
    n_replicas = -(-_get_num_tasks(digests.sparkSession, digests.count()) // n_shards)

    def probe_filter(digest_table: pa.Table, filter_table: pa.Table) -> pa.Table:
        if not filter_table.num_rows:
            return digest_table.select(["digest"]).slice(0, 0)
        [row] = filter_table.to_pylist()
        shard_filter = FuseFilter(
            row["seed"],
            row["segment_length"],
            np.frombuffer(row["cells"], dtype=np.uint8),
        )
        return digest_table.select(["digest"]).filter(
            shard_filter.may_contain(digest_table["digest"].to_numpy())
        )

    keyed_digests = digests.select(
        "digest", F.pmod("digest", F.lit(n_shards * n_replicas)).alias("lane")
    )
    subpartition_ids = F.sequence(
        "shard", F.lit(n_shards * n_replicas - 1), F.lit(n_shards)
    )
    replicated_filters = snapshot.filters.withColumn(
        "lane", F.explode(subpartition_ids)
    )
    return (
        keyed_digests.groupBy("lane")
        .cogroup(replicated_filters.groupBy("lane"))
        .applyInArrow(probe_filter, "digest long")
    )


def match_batch(batch: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Match ``batch``, a materialized output of ``digest_texts``, against the snapshots and itself.

    Returns each row's key, ``text_sha256``, ``seen_before`` (whether a snapshot contains the same text) and
    ``first_id`` (the smallest id with that text in the snapshots, or else in the batch). Only texts whose digest
    passes a filter or is duplicated within the batch are compared.
    """
    digest_counts = materialize_compacted(
        batch.groupBy("digest").agg(F.count("*").alias("n_rows"))
    )
    positives = [
        materialize_compacted(prefilter_digests(digest_counts, snapshot))
        for snapshot in snapshots
    ]
    duplicate_digests = digest_counts.filter(F.col("n_rows") > 1).select("digest")
    candidate_digests = broadcast_if_small(
        reduce(DataFrame.union, positives, duplicate_digests), MAX_BROADCAST_BYTES
    )

    candidates = materialize_compacted(
        batch.join(candidate_digests, "digest", "left_semi")
    )
    snapshot_candidates = [
        snapshot.entries.join(
            broadcast_if_small(digests, MAX_BROADCAST_BYTES), "digest", "left_semi"
        )
        for snapshot, digests in zip(snapshots, positives)
    ]
    existing = _get_min_doc_ids(
        reduce(DataFrame.unionByName, snapshot_candidates, batch.limit(0)), "known_id"
    )
    groups = _get_min_doc_ids(candidates, "new_id").join(
        existing.withColumn("seen", F.lit(True)), ["digest", "text"], "left"
    )
    seen_before = F.col("seen").isNotNull()
    first_id = F.when(seen_before, F.col("known_id")).otherwise(F.col("new_id"))

    def select_output(
        df: DataFrame, seen_col: Column, first_id_col: Column
    ) -> DataFrame:
        return df.select(
            *DOC_KEY,
            "text_sha256",
            seen_col.alias("seen_before"),
            first_id_col.alias("first_id"),
        )

    # Materialize so that both sides of the join start with a shuffle, which lets AQE split a skewed key.
    matched = select_output(
        candidates.join(materialize_compacted(groups), ["digest", "text"]),
        seen_before,
        first_id,
    )
    return matched.union(
        select_output(
            batch.join(candidate_digests, "digest", "left_anti"),
            F.lit(False),
            F.col("doc_id"),
        )
    )


def find_exact_duplicates(documents: DataFrame, n_batches: int = 2) -> DataFrame:
    """Find duplicates in a full table by ingesting it as ``n_batches`` id ranges, each a snapshot for later ones.

    Returns each row's ``doc_id``, ``text_hash``, ``text_sha256``, ``keep_id`` (the smallest id with that text),
    ``group_size`` and ``kept``. The number of batches does not affect the result. Null and empty texts form one group,
    and texts of any length are compared in full. Exactly one row per group is kept, even if rows are identical; a null
    id is kept only if the group has no non-null id. An empty table produces no rows.
    """
    entries = digest_texts(documents)
    quantiles = [i / n_batches for i in range(1, n_batches)]
    split_points = (
        entries.agg(F.percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    with scratch_folder(documents.sparkSession, "snapshots") as snapshot_dir:
        snapshots, matches = [], []
        for batch_id, batch_filter in enumerate(
            _build_id_range_filters(sorted(set(split_points or [])))
        ):
            snapshot = write_snapshot(
                entries.filter(batch_filter), f"{snapshot_dir}/{batch_id}"
            )
            matches.append(match_batch(snapshot.entries, snapshots))
            snapshots.append(snapshot)
        matched = reduce(DataFrame.union, matches).drop("seen_before")
        return mark_canonical_rows(matched, ["text_sha256", "first_id"]).drop(
            "first_id"
        )


def remove_exact_duplicates(documents: DataFrame, n_batches: int = 2) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, preserving all columns and the original text."""
    return keep_canonical_rows(documents, find_exact_duplicates(documents, n_batches))


def _get_min_doc_ids(entries: DataFrame, name: str) -> DataFrame:
    return entries.groupBy("digest", "text").agg(F.min("doc_id").alias(name))


def _build_id_range_filters(split_points: Sequence[int]) -> list[Column]:
    """Build predicates that range-partition all rows at the given ids, in ascending order with nulls last."""
    doc_id = F.col("doc_id")
    lower_bounds = [
        F.lit(True),
        *[(doc_id > point) | doc_id.isNull() for point in split_points],
    ]
    upper_bounds = [*[doc_id <= point for point in split_points], F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def _get_num_tasks(spark: SparkSession, n_digests: int) -> int:
    return max(get_shuffle_partitions(spark), -(-n_digests // DIGESTS_PER_TASK))
