"""Benchmark decontamination with suffix arrays over the training corpus.

Each task splits its documents into shards, builds a suffix array over a shard's words, and binary-searches it for
every suffix of every benchmark item. This yields each suffix's longest exact match and the positions where its
first window occurs. The corpus is never shuffled; the benchmark is broadcast in size-bounded blocks.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is an n-gram of
``window_words`` consecutive words of an item; a shorter item is a single window, unless it has no words.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.llm.arrays import (
    to_list_array,
    interval_mask,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from gatelag.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_with_key,
    exclude_documents,
)
from gatelag.llm.running_sums import add_running_sums
from gatelag.llm.suffix_array import SuffixArray
from gatelag.llm.words import (
    NON_ALPHANUMERIC_CHARS,
    Words,
    set_default_arrow_batch_size,
    iter_text_blocks,
)
from gatelag.operators.lookup import null_safe_join
from gatelag.workspace import materialize_compacted

_END_OF_DOCUMENT, _UNKNOWN_WORD, _FIRST_WORD = range(3)


@dataclass(frozen=True)
class SearchSettings:
    """Window length that counts as contamination, plus shard and block sizes. The two sizes do not affect results."""

    window_words: int = 10
    shard_bytes: int = 3 * 2**20
    benchmark_block_bytes: int = 4 * 2**20


class _Shard:
    """A batch of documents, indexed with a suffix array and searched for every suffix of a benchmark block."""

    def __init__(self, documents: pa.RecordBatch, item_ids: pa.Array, items: Words):
        self.documents = documents
        self.item_ids = item_ids
        self.items = items
        words = Words.of(documents["text"], NON_ALPHANUMERIC_CHARS)
        self.n_words = words.counts
        self.document_starts = words.offsets + np.arange(len(words.offsets))

        vocabulary = words.spellings().dictionary_encode()
        corpus = np.full(self.document_starts[-1], _END_OF_DOCUMENT)
        corpus[concat_ranges(self.document_starts[:-1], self.n_words)] = (
            vocabulary.indices.to_numpy() + _FIRST_WORD
        )
        item_word_ids = pc.index_in(items.spellings(), vocabulary.dictionary)
        self.index = SuffixArray(
            corpus,
            pc.add(item_word_ids, _FIRST_WORD).fill_null(_UNKNOWN_WORD).to_numpy(),
        )

        self.item_of = lengths_to_parent_indices(items.counts)
        self.suffixes = np.arange(len(self.item_of))
        self.suffix_words = items.offsets[self.item_of + 1] - self.suffixes
        self.match_words, self.match_positions = self.index.longest_matches(
            self.suffixes, self.suffix_words
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_starts, positions, side="right") - 1

    def document_hits(self, window_words: int) -> pa.RecordBatch:
        """Return each document's word count, the items with a window in it, and the spans those windows cover."""
        widths = np.minimum(self.items.counts, window_words)[self.item_of]
        matched = np.flatnonzero(self.match_words >= widths)
        # Identical windows, within or across items, share a suffix array range, so expand each range only once.
        suffix_ranges = np.column_stack(
            [*self.index.occurrences(matched, widths[matched]), widths[matched]]
        )
        distinct_ranges, match_window_ids = np.unique(
            suffix_ranges, axis=0, return_inverse=True
        )
        range_starts, n_occurrences, distinct_widths = distinct_ranges.T
        positions = self.index.suffixes[concat_ranges(range_starts, n_occurrences)]
        window_ids = lengths_to_parent_indices(n_occurrences)

        is_hit = interval_mask(
            positions, positions + distinct_widths[window_ids], self.document_starts[-1]
        )
        starts, lengths = (
            values[is_hit[find_runs(is_hit)[0]]] for values in find_runs(is_hit)
        )
        doc_indices = self.document_at(starts)
        starts = starts - self.document_starts[doc_indices]
        spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])

        window_docs = _distinct_rows(
            window=window_ids, document=self.document_at(positions)
        )
        window_items = _distinct_rows(
            window=match_window_ids.ravel(), item=self.item_of[matched]
        )
        pairs = window_docs.join(
            window_items, "window", join_type="inner", use_threads=False
        )
        pairs = _distinct_rows(document=pairs["document"], item=pairs["item"]).sort_by(
            "document"
        )
        item_ids = self.item_ids.take(pairs["item"].to_numpy())
        hit_columns = {
            "n_words": self.n_words,
            "spans": to_list_array(spans, doc_indices, len(self.documents)),
            "item_ids": to_list_array(
                item_ids, pairs["document"].to_numpy(), len(self.documents)
            ),
        }
        return pa.record_batch(
            {name: self.documents[name] for name in DOC_KEY} | hit_columns
        )

    def item_matches(self) -> pa.RecordBatch:
        """Return the longest match of each item that shares a word with the shard.

        Ties go to the earliest position in the item, then the smallest document id.
        """
        by_length = np.lexsort((-self.match_words, self.item_of))
        best = by_length[find_runs(self.item_of)[0]]
        best = best[self.match_words[best] > 0]
        document_order = pc.sort_indices(self.documents["doc_id"]).to_numpy()
        ranked_positions = concat_ranges(
            self.document_starts[document_order], self.n_words[document_order] + 1
        )
        suffix_priorities = np.argsort(ranked_positions)[self.index.suffixes]
        occurrences = zip(*self.index.occurrences(best, self.match_words[best]))
        positions = ranked_positions[
            [suffix_priorities[start : start + n].min() for start, n in occurrences]
        ]
        doc_indices = self.document_at(positions)
        return pa.record_batch(
            {
                "item_id": self.item_ids.take(self.item_of[best]),
                "match_words": self.match_words[best],
                "item_start": best - self.items.offsets[self.item_of[best]],
                "doc_id": self.documents["doc_id"].take(doc_indices),
                "doc_start": positions - self.document_starts[doc_indices],
            }
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find where windows of the ``benchmark`` (``item_id``, ``text``) occur in each row's full text.

    Columns: ``doc_id``, ``text_hash``, ``n_words``, the merged word ``spans`` (start, exclusive end) covered by any
    occurrence, their total word count ``n_hit``, and the sorted, distinct ``item_ids`` of the matching windows.

    A null or empty text, in a document or an item, has no words. Items that share an id count as one; an item
    with a null id can match but is not listed. Duplicate rows each get the same result, and a null ``doc_id`` is
    treated like any other id. An empty benchmark produces no hits; an empty corpus produces no rows.
    """
    hits_by_block = _find_hits_by_block(documents, benchmark, settings)
    bounds = [
        F.sort_array(F.flatten(F.collect_set("spans"))[field]).alias(field)
        for field in ("start", "end")
    ]
    item_ids = F.array_sort(
        F.array_distinct(F.array_compact(F.flatten(F.collect_set("item_ids"))))
    )
    hits = (
        _union_hits(hits_by_block)
        .groupBy(*DOC_KEY)
        .agg(*bounds, item_ids.alias("item_ids"))
    )
    merged = hits.select(
        *DOC_KEY, _merge_spans(F.col("start"), F.col("end")).alias("spans"), "item_ids"
    )
    # Materialize so that both sides of the join start with a shuffle, which lets AQE split a skewed key.
    joined = null_safe_join(
        hits_by_block[0].select(*DOC_KEY, "n_words"),
        materialize_compacted(merged),
        DOC_KEY,
        "left",
    )
    filled = joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return filled.withColumn("n_hit", n_hit)


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Drop rows with a ``find_contamination`` hit, preserving all columns, null texts and clean duplicates."""
    return exclude_documents(
        documents, _union_hits(_find_hits_by_block(documents, benchmark, settings))
    )


def longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the longest exact match, even if shorter than a window, per ``item_id`` sharing a word with the corpus.

    Columns: ``match_words``, and the word positions ``item_start`` and ``doc_start`` in document ``doc_id``. Ties go
    to the earliest position in the item, then the smallest id (nulls last), then the earliest position in the document.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, match_words long, item_start long, doc_id long, doc_start long"
    shard_matches = reduce(
        DataFrame.union,
        _search_shards(documents, benchmark, settings, _Shard.item_matches, schema),
    )
    match = F.struct("match_words", "item_start", "doc_id", "doc_start")
    sort_key = F.struct(
        -F.col("match_words"),
        "item_start",
        F.col("doc_id").isNull(),
        "doc_id",
        "doc_start",
    )
    return (
        shard_matches.groupBy("item_id")
        .agg(F.min_by(match, sort_key).alias("match"))
        .select("item_id", "match.*")
    )


def _find_hits_by_block(
    documents: DataFrame, benchmark: DataFrame, settings: SearchSettings
) -> list[DataFrame]:
    """Return the ``document_hits`` of every row, as one DataFrame per benchmark block."""
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"{DOC_KEY_SCHEMA}, n_words long, spans array<struct<start: long, end: long>>, item_ids array<{id_type}>"
    return _search_shards(
        documents,
        benchmark,
        settings,
        lambda shard: shard.document_hits(settings.window_words),
        schema,
    )


def _union_hits(hits_by_block: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, hits_by_block).filter(F.size("spans") > 0)


def _search_shards(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings,
    shard_fn: Callable[[_Shard], pa.RecordBatch],
    schema: str,
) -> list[DataFrame]:
    """Apply ``shard_fn`` to every shard, with one materialized scan of the corpus per benchmark block."""

    def scan_corpus(block: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids, texts = (
                block.value[name].combine_chunks() for name in ("item_id", "text")
            )
            items = Words.of(texts, NON_ALPHANUMERIC_CHARS)
            for shard in iter_text_blocks(batches, settings.shard_bytes):
                yield shard_fn(_Shard(shard, item_ids, items))

        results = materialize_compacted(
            select_with_key(documents).mapInArrow(search_partition, schema)
        )
        block.unpersist()
        return results

    set_default_arrow_batch_size(documents.sparkSession)
    sc = documents.sparkSession.sparkContext
    blocks = _iter_benchmark_blocks(benchmark, settings.benchmark_block_bytes)
    return [scan_corpus(sc.broadcast(block)) for block in blocks]


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items one block at a time. A block exceeds ``block_bytes`` by less than one item."""
    items = benchmark.select(
        "item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).distinct()
    with_sizes = add_running_sums(
        items.withColumn("n_bytes", F.octet_length("text") + 16),
        [],
        ["item_id", "text"],
        ["n_bytes"],
    )
    with_blocks = materialize_compacted(
        with_sizes.withColumn("block", F.floor(F.col("n_bytes_before") / block_bytes))
    )
    block_ids = sorted(
        row.block for row in with_blocks.select("block").distinct().collect()
    )
    for block_id in block_ids or [0]:
        yield with_blocks.filter(F.col("block") == block_id).select(
            "item_id", "text"
        ).toArrow()


def _distinct_rows(**columns: np.ndarray | pa.ChunkedArray) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans in linear time, given independently sorted starts and ends.

    A gap follows the i-th end if and only if the next start is greater, since all earlier spans have ended by then.
    """
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
