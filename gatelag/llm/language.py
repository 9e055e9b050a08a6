"""Language identification with hyperdimensional n-gram profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. An n-gram is encoded by rotating each letter vector by its
position and multiplying the results element-wise (binding). A text vector is the sum of its n-gram vectors, and a
language prototype is the sum of its text vectors (bundling). Each text is assigned the language whose prototype has
the highest cosine similarity to it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    lengths_to_parent_indices,
    find_runs,
    mix64,
)
from gatelag.llm.words import iter_text_blocks
from gatelag.workspace import materialize_compacted

UNDETERMINED = "und"
NGRAM_SIZE = 3
MAX_MODEL_BYTES = 128 * 2**20

_CODE_POINT_BITS = 21
_SEPARATOR_CODE_POINT = ord(" ")
_NGRAMS_PER_MATMUL = 1024
_TEXTS_PER_MATMUL = 2048


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels and one unit-length prototype vector per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_profiles(
    examples: DataFrame, dimensions: int = 2048
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by summing the n-gram vectors of each example's full ``text``.

    Rows with a null language or no letters are ignored; duplicate rows count once per occurrence. The sums are
    integers, so they do not depend on partitioning. Raises ``ValueError`` if the prototypes would exceed
    ``MAX_MODEL_BYTES`` (more than 16,384 labels by default, about twice the number of languages in the world).
    """

    def sum_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            labels = block["lang"].dictionary_encode()
            sums = sum_ngram_vectors(
                block["text"],
                labels.indices.to_numpy(),
                len(labels.dictionary),
                dimensions,
            )
            lang_idx, dim_idx = np.nonzero(sums)
            total = sums[lang_idx, dim_idx].astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": labels.dictionary.take(lang_idx),
                    "dimension": dim_idx,
                    "total": total,
                }
            )

    labelled = examples.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    partial_sums = labelled.mapInArrow(
        sum_by_language, "lang string, dimension long, total long"
    )
    totals = materialize_compacted(
        partial_sums.groupBy("lang", "dimension").agg(F.sum("total").alias("total"))
    )
    n_languages = totals.select("lang").distinct().count()
    if 4 * n_languages * dimensions > MAX_MODEL_BYTES:
        raise ValueError(
            f"lang has {n_languages} different values; it does not look like a column of languages"
        )

    totals_table = totals.toArrow()
    languages, row_indices = np.unique(
        totals_table["lang"].to_numpy(), return_inverse=True
    )
    prototypes = np.zeros((n_languages, dimensions), dtype=np.float32)
    prototypes[row_indices, totals_table["dimension"].to_numpy()] = totals_table[
        "total"
    ].to_numpy()
    return LanguageProfiles(tuple(languages), _normalize_rows(prototypes))


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and cosine similarity ``score``, clipped at 0.

    The prediction uses only the text, without truncation. Texts that are null or have no letters get ``und`` and a
    score of 0, as do all texts if ``profiles`` is empty. Ties resolve to the first language in sorted order. IDs may
    be null or duplicated, and empty input returns no rows.
    """
    broadcast_prototypes = documents.sparkSession.sparkContext.broadcast(
        profiles.prototypes
    )
    labels = pa.array([UNDETERMINED, *profiles.languages])

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prototypes = broadcast_prototypes.value
        for block in _iter_blocks(batches):
            vectors = sum_ngram_vectors(
                block["text"], np.arange(len(block)), len(block), prototypes.shape[1]
            )
            und_scores = np.where(vectors.any(axis=1), -np.inf, 0.0)
            cosines = np.column_stack(
                [und_scores, _normalize_rows(vectors.astype(np.float64)) @ prototypes.T]
            ).round(9)
            predictions = labels.take(cosines.argmax(axis=1))
            scores = cosines.max(axis=1).clip(0, 1)
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "lang_pred": predictions, "score": scores}
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a pseudorandom vector per letter, hashed from its code point so that no alphabet has to be stored."""
    seeds = code_points[:, None] + (np.arange(-(-dimensions // 64)) << _CODE_POINT_BITS)
    bits = np.unpackbits(mix64(seeds).view(np.uint8), axis=1)[:, :dimensions]
    return 2 * bits.view(np.int8) - 1


def sum_ngram_vectors(
    texts: pa.Array, group_ids: np.ndarray, n_groups: int, dimensions: int
) -> np.ndarray:
    """Return the sum of the n-gram vectors for each group of texts.

    An n-gram that occurs ``c`` times in a text has weight ``1 + floor(log2(c))``, so that one repeated word cannot
    dominate. Each distinct n-gram in the block is encoded once, and the sums are computed by matrix multiplication.
    """
    alphabet, ngrams, text_ids, counts = _count_ngrams(texts)
    alphabet_vectors = letter_vectors(alphabet, dimensions)
    rotated = [
        np.roll(alphabet_vectors, NGRAM_SIZE - 1 - position, axis=1)
        for position in range(NGRAM_SIZE)
    ]
    run_starts, doc_freqs = find_runs(ngrams)
    letter_ids_by_position = np.unravel_index(
        ngrams[run_starts], (max(len(alphabet), 1),) * NGRAM_SIZE
    )
    ngram_ids = lengths_to_parent_indices(doc_freqs)
    offsets = lengths_to_offsets(doc_freqs)
    weights = np.frexp(counts)[1].astype(np.float32)

    sums = np.zeros((n_groups, dimensions), dtype=np.float32)
    for start in range(0, len(run_starts), _NGRAMS_PER_MATMUL):
        chunk_size = min(_NGRAMS_PER_MATMUL, len(run_starts) - start)
        ngram_vectors = np.ones((chunk_size, dimensions), dtype=np.int8)
        for vectors, letter_ids in zip(rotated, letter_ids_by_position):
            ngram_vectors *= vectors[letter_ids[start : start + chunk_size]]
        chunk = slice(offsets[start], offsets[start + chunk_size])
        group_weights = np.zeros(n_groups * chunk_size, dtype=np.float32)
        np.add.at(
            group_weights,
            group_ids[text_ids[chunk]] * chunk_size + ngram_ids[chunk] - start,
            weights[chunk],
        )
        sums += group_weights.reshape(n_groups, chunk_size) @ ngram_vectors.astype(
            np.float32
        )
    return sums


def _count_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's alphabet and parallel arrays of n-gram, text index and count, sorted by n-gram.

    Each n-gram is encoded as an integer in base ``len(alphabet)``. Letters are lowercased, each text is padded with
    a separator at both ends, and every run of non-letters collapses to a single separator.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace').lower()} " for text in encoded]
    code_points = np.frombuffer(
        "".join(padded).encode("utf-32-le"), dtype=np.uint32
    ).astype(np.intp)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        point if chr(point).isalpha() else _SEPARATOR_CODE_POINT
        for point in distinct_points.tolist()
    ]
    alphabet, alphabet_indices = np.unique(normalized, return_inverse=True)
    symbol_lookup = np.zeros(distinct_points[-1] + 1, dtype=np.int64)
    symbol_lookup[distinct_points] = alphabet_indices

    symbols = symbol_lookup[code_points]
    text_ids = lengths_to_parent_indices([len(text) for text in padded])
    keep_mask = (symbols > 0) | is_run_start(symbols, text_ids)
    symbols = symbols[keep_mask]
    text_ids = text_ids[keep_mask]
    n_windows = max(len(symbols) - NGRAM_SIZE + 1, 0)
    ngrams = np.zeros(n_windows, dtype=np.int64)
    for position in range(NGRAM_SIZE):
        ngrams *= len(alphabet)
        ngrams += symbols[position : position + n_windows]
    in_same_text = text_ids[:n_windows] == text_ids[NGRAM_SIZE - 1 :]
    pair_keys = np.sort((ngrams * len(texts) + text_ids[:n_windows])[in_same_text])
    run_starts, counts = find_runs(pair_keys)
    return alphabet, *np.divmod(pair_keys[run_starts], len(texts)), counts


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield blocks limited by row count as well as bytes, since even a short text needs a full-size vector."""
    for block in iter_text_blocks(batches):
        for start in range(0, len(block), _TEXTS_PER_MATMUL):
            yield block.slice(start, _TEXTS_PER_MATMUL)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize integer-valued rows, leaving all-zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
