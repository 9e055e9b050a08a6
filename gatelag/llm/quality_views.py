"""Content and metadata feature views for the quality classifier, both computed over the full text.

The content view captures vocabulary. The metadata view is independent of vocabulary: it holds the document's
metadata (source, language, declared length) and text layout statistics.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.llm.arrays import (
    to_binary_array,
    is_run_start,
    lengths_to_parent_indices,
    mix64,
)
from gatelag.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_with_key
from gatelag.llm.words import Words, set_default_arrow_batch_size, iter_text_blocks

CONTENT, METADATA = "content", "metadata"
VIEWS = (CONTENT, METADATA)

_WORD_SLOTS = 256
_AFFIX_SLOTS = 256
_CATALOGUE_SLOTS = 32
_CATEGORICAL_COLUMNS = ("source", "lang")
# Byte classes whose ratios are used as layout features. Lowercase a-z and non-ASCII characters are the remainder.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"|/\\<>[]{}",
    b"#$%&*+=@^_`~",
)


def extract_feature_views(documents: DataFrame) -> DataFrame:
    """Return each document's key, ``has_words``, and one binary-encoded float16 vector per view in ``VIEWS``."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = Words.of(block["text"])
            columns = {name: block[name] for name in DOC_KEY} | {
                "has_words": words.counts > 0
            }
            for view, vectors in (
                (CONTENT, _extract_content_features(words)),
                (METADATA, _extract_metadata_features(block, words)),
            ):
                columns[view] = to_binary_array(
                    vectors.astype(np.float16),
                    np.arange(len(block) + 1) * vectors.shape[1],
                )
            yield pa.record_batch(columns)

    set_default_arrow_batch_size(documents.sparkSession)
    hashed_categories = [
        F.pmod(F.xxhash64(name), F.lit(_CATALOGUE_SLOTS)).alias(name)
        for name in _CATEGORICAL_COLUMNS
    ]
    declared_length = F.greatest(F.col("n_chars").cast("long"), F.lit(0)).alias(
        "n_chars"
    )
    schema = f"{DOC_KEY_SCHEMA}, has_words boolean, {CONTENT} binary, {METADATA} binary"
    return select_with_key(documents, *hashed_categories, declared_length).mapInArrow(
        featurize_batches, schema
    )


def view_to_matrix(view: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a view column from ``extract_feature_views`` into a float32 matrix. Requires at least one row."""
    return (
        np.frombuffer(b"".join(view.to_pylist()), dtype=np.float16)
        .reshape(len(view), -1)
        .astype(np.float32)
    )


def _extract_content_features(words: Words) -> np.ndarray:
    """Return square-root frequencies of hashed words, their first and last bytes, and consecutive repeated words."""
    hashes = words.hashes()
    doc_indices = lengths_to_parent_indices(words.counts)
    content = np.frombuffer(words.content, dtype=np.uint8)

    def count_per_slot(slots: np.ndarray, n_slots: int) -> np.ndarray:
        flat_indices = doc_indices * n_slots + slots.astype(np.int64)
        return np.bincount(flat_indices, minlength=len(words.counts) * n_slots).reshape(
            -1, n_slots
        )

    slots_per_affix = _AFFIX_SLOTS // 2
    counts = [
        count_per_slot(mix64(hashes) % np.uint64(_WORD_SLOTS), _WORD_SLOTS),
        count_per_slot(
            np.minimum(content[words.starts], slots_per_affix - 1), slots_per_affix
        ),
        count_per_slot(
            np.minimum(content[words.ends - 1], slots_per_affix - 1), slots_per_affix
        ),
        count_per_slot(is_run_start(hashes, doc_indices), 2),
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(words.counts, 1)[:, None])


def _extract_metadata_features(block: pa.RecordBatch, words: Words) -> np.ndarray:
    """Return one-hot source and language, log lengths, square-root byte class ratios, and the compression ratio."""
    texts = block["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    sizes = np.maximum([len(text) for text in texts], 1)
    class_membership = np.array(
        [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
        dtype=np.float64,
    )
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
            for text in texts
        ]
    )
    compressed_sizes = np.array([len(zlib.compress(text, 1)) for text in texts])
    log_lengths = np.log1p([block["n_chars"].to_numpy(), words.counts]).T / 10
    one_hot_features = [
        np.eye(_CATALOGUE_SLOTS)[block[name].to_numpy()] / 10
        for name in _CATEGORICAL_COLUMNS
    ]
    sqrt_class_ratios = np.sqrt(histograms @ class_membership / sizes[:, None])
    return np.column_stack(
        [
            *one_hot_features,
            log_lengths,
            sqrt_class_ratios,
            np.minimum(compressed_sizes / sizes, 1),
        ]
    )
