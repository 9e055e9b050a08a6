"""Binary fuse filters (Graf and Lemire, 2022): static set membership in about 9 bits per key."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from gatelag.llm.arrays import mix64

_ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    """A byte array in which each key's three cells, one in each of three adjacent segments, XOR to the key's
    fingerprint. It has no false negatives and a false positive rate of 1 in 256.
    """

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from 64-bit keys. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        # Segment length and space overhead follow the paper's formulas for arity 3.
        size = max(len(keys), 2)
        segment_length = 2 ** min(int(math.log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        n_cells = max(math.ceil(capacity / segment_length), _ARITY) * segment_length
        attempts = (
            cls(seed, segment_length, np.zeros(n_cells, dtype=np.uint8))
            for seed in count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is False for each key that is definitely not in the set."""
        fingerprints, cell_indices = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's fingerprint and three cell indices."""
        hashes = mix64(mix64(keys) + np.uint64(self.seed))
        n_start_segments = np.uint64(
            len(self.cells) // self.segment_length - _ARITY + 1
        )
        steps = np.arange(_ARITY, dtype=np.uint64)
        segments = ((hashes >> np.uint64(8)) % n_start_segments)[:, None] + steps
        offsets = (mix64(hashes)[:, None] >> (np.uint64(20) * steps)) & np.uint64(
            self.segment_length - 1
        )
        return hashes.astype(np.uint8), (
            segments * np.uint64(self.segment_length) + offsets
        ).astype(np.int64)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells, then assign those cells in reverse order. Return False if peeling stalls."""
        fingerprints, cell_indices = self._locate(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), dtype=np.int64)
        np.add.at(
            key_index_sums,
            cell_indices.ravel(),
            np.repeat(np.arange(len(keys)), _ARITY),
        )

        peel_rounds = []
        singleton_cells = np.flatnonzero(key_counts == 1)
        while len(singleton_cells):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_cells], return_index=True
            )
            peel_rounds.append((peeled, singleton_cells[first_indices]))
            updated_cells = cell_indices[peeled].ravel()
            np.subtract.at(key_counts, updated_cells, 1)
            np.subtract.at(key_index_sums, updated_cells, np.repeat(peeled, _ARITY))
            singleton_cells = updated_cells[key_counts[updated_cells] == 1]
        if key_counts.any():
            return False

        for peeled, assigned_cells in reversed(peel_rounds):
            self.cells[assigned_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.cells[cell_indices[peeled]], axis=1
            )
        return True
