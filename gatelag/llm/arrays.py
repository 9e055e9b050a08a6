"""NumPy helpers for hashing and for ragged arrays (many short lists stored in one flat buffer)."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    offsets[1:] = lengths
    return offsets.cumsum(out=offsets)


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always true."""
    mask = np.zeros(len(columns[0]), dtype=bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    (bounds,) = np.concatenate((is_run_start(*columns), [True])).nonzero()
    return bounds[:-1], bounds[1:] - bounds[:-1]


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value, in ascending order."""
    order = _stable_argsort(values) if values.itemsize <= 4 else values.argsort()
    ranks = np.empty_like(order)
    ranks[order] = lengths_to_offsets(is_run_start(values[order]))[1:] - 1
    return ranks


def argsort_rows(primary_key: np.ndarray, *tiebreakers: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows by integer columns. Unlike ``lexsort``, later columns sort only tied rows."""
    order = primary_key.argsort()
    is_group_start = is_run_start(primary_key[order])
    for column in tiebreakers:
        group_ids = is_group_start.cumsum()
        needs_sort = (
            np.bincount(
                group_ids[is_run_start(column[order]) & ~is_group_start],
                minlength=len(order) + 1,
            )
            > 0
        )
        tied = np.flatnonzero(needs_sort[group_ids])
        keys = group_ids[tied] * len(tied) + dense_ranks(column[order[tied]])
        key_order = keys.argsort()
        order[tied], is_group_start[tied] = order[tied[key_order]], is_run_start(
            keys[key_order]
        )
    return order


def find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = _stable_argsort(values)
    previous = np.full(len(values), -1)
    (duplicates,) = (~is_run_start(values[order])).nonzero()
    previous[order[duplicates]] = order[duplicates - 1]
    return previous


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list modulo 2**64, as signed integers. An empty list sums to 0."""
    prefix_sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, dtype=np.uint64, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets]).view(np.int64)


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into a binary value, which Spark transfers faster than an array."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data_buffer = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    ).cast(pa.binary())


def to_hash_lists(
    binaries: pa.Array | pa.ChunkedArray, dtype: type = np.uint64
) -> list[np.ndarray]:
    """Unpack binary values into zero-copy arrays of hashes. Inverse of ``to_binary_array``."""
    return [np.frombuffer(binary.as_buffer(), dtype=dtype) for binary in binaries]


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.Array:
    """Build an Arrow list array from values sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Stable integer ``argsort``. Values up to 32 bits are packed with their index for a much faster plain sort."""
    if values.itemsize > 4:
        return values.argsort(kind="stable")
    packed = values.astype(np.int64) << 31 | np.arange(len(values))
    packed.sort()
    return packed & (2**31 - 1)
