"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

Documents with identical shingle sets are collapsed into one weighted set. ``islands`` partitions the sets into
candidate groups, ``metric_join`` links similar sets within each group, and the connected components of those links
are the near-duplicate groups.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.llm.arrays import to_binary_array, list_sums, mix64
from gatelag.llm.components import connected_components
from gatelag.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_by_doc_key,
    mark_canonical_rows,
    select_with_key,
    keep_canonical_rows,
)
from gatelag.llm.islands import find_candidate_groups
from gatelag.llm.metric_join import JoinPartitioning, similarity_join_by_region
from gatelag.llm.words import (
    set_default_arrow_batch_size,
    shingle_sets,
    iter_text_blocks,
)
from gatelag.workspace import materialize_compacted

_SET_DIGEST_COLUMNS = ["set_hash", "set_check"]


def find_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    layout: JoinPartitioning = JoinPartitioning(),
) -> DataFrame:
    """Link all documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Shingles cover the full text and are compared
    by 64-bit hash; a text with fewer than ``width`` words has one shingle.

    Returns each row's ``doc_id``, ``text_hash``, ``n_shingles`` and ``n_links`` (the number of other rows it matches),
    the smallest ID ``keep_id`` and the ``group_size`` of its connected component, and a ``kept`` flag.

    Texts that are null or have no words match nothing and are kept. The threshold is inclusive. Duplicate rows match
    each other. Exactly one row per group is kept, and it has a null ID only if the group has no non-null ID.
    Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)

    set_default_arrow_batch_size(documents.sparkSession)
    digests = _compute_set_digests(select_with_key(documents), width)
    rows = materialize_compacted(
        digests.withColumn("row_no", F.monotonically_increasing_id())
    )
    representative_key = [F.min_by(name, "row_no").alias(name) for name in DOC_KEY]
    by_set = rows.filter(F.col("n_shingles") > 0).groupBy(_SET_DIGEST_COLUMNS)
    sets = materialize_compacted(
        by_set.agg(
            F.min("row_no").alias("node"),
            F.count("*").alias("weight"),
            *representative_key,
        )
    )

    n_shingles = rows.agg(F.sum("n_shingles")).first()[0] or 0
    candidate_groups = find_candidate_groups(
        select_with_key(documents).select("text"), width, exact_threshold, n_shingles
    )
    candidates = sets.join(candidate_groups, "set_hash").select(
        *DOC_KEY, F.col("island").alias("region"), "node", "weight"
    )
    links = similarity_join_by_region(
        _with_shingles(documents, candidates, width), exact_threshold, layout
    )

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(links.select("node", "root"))
    set_components = sets.join(link_counts, "node", "left").join(roots, "node", "left")
    set_components = set_components.select(
        *_SET_DIGEST_COLUMNS,
        F.coalesce("root", "node").alias("component"),
        (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
    )
    row_components = rows.join(
        materialize_compacted(set_components.filter(F.col("n_links") > 0)),
        _SET_DIGEST_COLUMNS,
        "left",
    ).select(
        *DOC_KEY,
        "n_shingles",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "row_no").alias("component"),
    )
    return mark_canonical_rows(row_components, ["component"]).drop("component")


def remove_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``find_near_duplicates``."""
    return keep_canonical_rows(
        documents, find_near_duplicates(documents, width, threshold)
    )


def _compute_set_digests(documents: DataFrame, width: int) -> DataFrame:
    """Return each row's key, the size of its shingle set and a 128-bit digest of that set."""

    def digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, offsets = shingle_sets(block["text"], width)
            digests = {
                "set_hash": list_sums(shingles, offsets),
                "set_check": list_sums(mix64(shingles), offsets),
            }
            yield pa.record_batch(
                {name: block[name] for name in DOC_KEY}
                | {"n_shingles": np.diff(offsets)}
                | digests
            )

    return documents.mapInArrow(
        digest_batches,
        f"{DOC_KEY_SCHEMA}, n_shingles long, set_hash long, set_check long",
    )


def _with_shingles(
    documents: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Add shingles to the candidate sets. Recomputing them for this small subset is cheaper than storing them all."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield block.drop_columns("text").append_column(
                "shingles", to_binary_array(*shingle_sets(block["text"], width))
            )

    texts = join_by_doc_key(documents, candidates).select(
        "region", "node", "weight", F.col("text").cast("string")
    )
    return texts.distinct().mapInArrow(
        shingle_batches, "region long, node long, weight long, shingles binary"
    )
