"""Blocking for the metric similarity join: group shingle sets so that no similar pair spans two groups.

Unrelated documents are all at a Jaccard distance of almost 1 from each other and from any pivot, so pivots cannot
separate them and every one would be a boundary case. This step separates them instead, with no false negatives.

Every set is hash-partitioned into the same parts. Similar sets differ in at most ``h`` shingles, hence in at most
``h`` parts, hence agree on more than ``spare`` of the ``h + 1 + spare`` largest parts of either. Each set can thus
skip the ``spare`` most frequent of those parts, which hold the boilerplate, and still match every similar set.
Sets connected through the remaining parts form a candidate group (``island``).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelag.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)
from gatelag.llm.components import connected_components
from gatelag.llm.sieve import to_records, shared_records
from gatelag.llm.words import shingle_sets

PART_DTYPE = np.dtype([("part", "<i8"), ("set_hash", "<i8"), ("spare", "<i4")])


def find_candidate_groups(
    documents: DataFrame, width: int, threshold: Fraction, n_shingles: int
) -> DataFrame:
    """Map each ``set_hash`` (the sum of a set's shingles) to its ``island``. Omitted sets have no similar set."""

    def extract_parts(batch: pa.RecordBatch) -> np.ndarray:
        return select_largest_parts(*shingle_sets(batch["text"], width), threshold)

    n_expected = 2 * n_shingles * (1 - threshold) / threshold
    with shared_records(documents, extract_parts, PART_DTYPE, n_expected) as parts:
        # A set's parts with the same frequency and source set are interchangeable, so rank them as one row.
        part_groups = parts.groupBy(
            "set_hash", "spare", "n_records", F.col("source_set_hash").alias("hub")
        ).count()
        frequency_window = Window.partitionBy("set_hash", "spare").orderBy(
            F.desc("n_records"), "hub"
        )
        ranked = part_groups.withColumn("rank", F.sum("count").over(frequency_window))
        non_root_nodes = connected_components(
            ranked.filter(F.col("rank") > F.col("spare")).select("set_hash", "hub")
        )
    return non_root_nodes.union(
        non_root_nodes.select("root").distinct().select("root", "root")
    ).toDF("set_hash", "island")


def select_largest_parts(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return ``PART_DTYPE`` records for the largest parts of each distinct set.

    The number of parts depends on the size class, a power of two. A pair is matched in the class of its larger set, so
    a set is also partitioned for each higher class that could contain a match. A set so small that only an identical
    set could meet the threshold produces no records.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def max_differences(total_size: np.ndarray) -> np.ndarray:
        return total_size * (denominator - numerator) // (denominator + numerator)

    set_hashes, distinct_indices = np.unique(
        list_sums(shingles, offsets), return_index=True
    )
    sizes = np.diff(offsets)[distinct_indices]
    max_match_sizes = sizes * denominator // numerator
    min_classes, max_classes = (
        np.frexp(size - 1)[1].astype(np.int64) for size in (sizes, max_match_sizes)
    )
    n_partitionings = np.where(
        max_match_sizes > sizes, max_classes - min_classes + 1, 0
    )

    set_ids = lengths_to_parent_indices(n_partitionings)
    class_size = 1 << concat_ranges(min_classes, n_partitionings)
    n_spare = max_differences(2 * class_size) // 3 + 1
    n_parts = (max_differences(2 * class_size) + 1 + n_spare) * 5 // 4
    n_selected = (
        max_differences(
            sizes[set_ids] + np.minimum(max_match_sizes[set_ids], class_size)
        )
        + 1
        + n_spare
    )

    part_offsets = lengths_to_offsets(n_parts)
    values = shingles[concat_ranges(offsets[distinct_indices[set_ids]], sizes[set_ids])]
    partitioning_ids = lengths_to_parent_indices(sizes[set_ids])
    part_ids = part_offsets[partitioning_ids] + (
        (values >> np.uint64(33)).view(np.int64) * n_parts[partitioning_ids] >> 31
    )
    part_positions = concat_ranges(0, n_parts)
    part_hashes = mix64(part_positions + np.repeat(class_size << 32, n_parts))
    np.add.at(part_hashes, part_ids, values)

    size_desc_key = 255 - np.minimum(
        np.bincount(part_ids, minlength=len(part_positions)), 255
    )
    selected_keys = np.sort(
        lengths_to_parent_indices(n_parts) << 40 | size_desc_key << 32 | part_positions
    )[concat_ranges(part_offsets[:-1], n_selected)]
    selected_partitionings = selected_keys >> 40
    selected_positions = selected_keys & 0xFFFFFFFF
    selected_hashes = part_hashes[
        part_offsets[selected_partitionings] + selected_positions
    ].view(np.int64)
    return to_records(
        PART_DTYPE,
        part=selected_hashes,
        set_hash=set_hashes[set_ids[selected_partitionings]],
        spare=n_spare[selected_partitionings],
    )
