"""Vectorized word tokenization and shingling that operate directly on UTF-8 bytes."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from gatelag.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    lengths_to_offsets,
    is_run_start,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    mix64,
)

BLOCK_BYTES = 2**20

# Regex character classes for word separators: ASCII whitespace, and all non-alphanumeric ASCII.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
NON_ALPHANUMERIC_CHARS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few blocks, unless the session already configures a size.

    Each task holds several copies of its batch off-heap, and Spark's default allows batches of up to 64 MB.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(6 * BLOCK_BYTES))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about ``n_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // n_bytes)):
            yield batch.slice(start, length)


@dataclass(frozen=True)
class Words:
    """A block of texts tokenized into words, with ASCII letters lowercased.

    ``content`` concatenates the texts, each followed by a space, with every separator byte replaced by a space.
    Text ``i`` starts at byte ``text_starts[i]`` and contains words ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    content: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = WHITESPACE_CHARS) -> "Words":
        """Tokenize texts on ``separators``, an ASCII regex character class. A null text has no words."""
        translation_table = re.sub(
            f"[{separators}]".encode(), b" ", bytes(range(256)).lower()
        )
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        # Pad both ends with spaces so that every word has two boundaries and can be read eight bytes at a time.
        content = b" ".join([b"", *encoded.to_pylist(), b" " * 8]).translate(
            translation_table
        )
        in_word = np.frombuffer(content, dtype=np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1) + 1
        return cls(
            content, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as an Arrow binary array."""
        byte_offsets = lengths_to_offsets(self.ends - self.starts)
        word_bytes = self.content.translate(None, b" ")
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(
            len(self.content) - 7, dtype="<u8", buffer=self.content, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        np.add.at(hashes, word_indices, mix64(chunks ^ mix64(chunk_offsets)))
        return hashes


def shingle_sequences(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all ``width``-word shingles in text order, and each text's offset into them.

    A text shorter than ``width`` words yields one shingle of all its words; a text with no words yields none.
    """
    words = Words.of(texts)
    n_words = words.counts
    # Zero-pad each text so that its shingles do not cross into the next one.
    padded_offsets = lengths_to_offsets(n_words + width)
    padded_hashes = np.zeros(padded_offsets[-1] + width, dtype=np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    window_hashes = np.zeros(padded_offsets[-1], dtype=np.uint64)
    for position in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded_hashes[position : position + len(window_hashes)]
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return mix64(
        window_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    ), lengths_to_offsets(n_shingles)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``shingle_sequences``, but with each text's shingles sorted and deduplicated."""
    shingles, offsets = shingle_sequences(texts, width)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = is_run_start(
        shingles, lengths_to_parent_indices(np.diff(offsets))
    )
    return shingles[is_first_occurrence], lengths_to_offsets(
        list_sums(is_first_occurrence, offsets)
    )
