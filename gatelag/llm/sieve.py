"""Find the few hash keys shared by multiple documents among billions that occur in only one.

Most keys are discarded after one shuffle, so fixed-width records are shuffled as packed binary blobs, at less than
half the size of individual rows. Only records with shared keys are expanded into rows.

To avoid skew, when a key already has multiple owners within a block, only its smallest record goes to the key's
bucket, weighted by the record count. The rest are salted across buckets (the ``strays`` in column names) and get the
key's smallest record from a join that Spark can split. Even a hot key found in most documents therefore adds just one
record per block to its bucket. When it only matters whether a smaller owner has the key, and not which one, salted
records need no join and records stay packed until they are merged into ranges.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gatelag.llm.arrays import is_run_start, argsort_rows, find_runs, mix64
from gatelag.llm.words import iter_text_blocks
from gatelag.session import get_shuffle_partitions
from gatelag.workspace import staged

RECORDS_PER_BUCKET = 1_000_000

_UNMATCHED = 0


@contextmanager
def shared_records(
    documents: DataFrame,
    records_of: Callable[[pa.RecordBatch], np.ndarray],
    layout: np.dtype,
    n_expected: float,
) -> Iterator[DataFrame]:
    """Yield the records whose key has at least two distinct owners, staged for the duration of the context.

    ``records_of`` converts a block of documents to a structured array of dtype ``layout``, whose first field is the
    64-bit key and whose second is the owner. ``n_expected`` estimates the record count and only sets the bucket count.

    Each row has the record's fields, the fields of its key's smallest record as ``source_<field>``, and the key's
    ``n_records``. Deduplication is best-effort: identical records may appear twice and be counted more than once.
    """
    key, owner = layout.names[:2]
    n_buckets = get_num_buckets(documents, n_expected)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            records = records_of(block)
            weights = np.ones(len(records), dtype=np.int32)
            shared_indices = _find_shared_positions(records, weights)
            run_starts, n_records = find_runs(records[key][shared_indices])
            weights[shared_indices] = _UNMATCHED
            weights[shared_indices[run_starts]] = n_records
            partition_keys = records[key] + np.where(
                weights == _UNMATCHED, records[owner], 0
            )
            yield _partition_into_buckets(
                partition_keys, n_buckets, records=records, weights=weights
            )

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        return _filter_bucket_records(
            _unpack_byte_shuffled(bucket["records"], layout),
            _unpack_byte_shuffled(bucket["weights"], np.dtype(np.int32)),
        )

    schema = from_arrow_schema(
        _filter_bucket_records(np.empty(0, layout), np.empty(0, np.int32)).schema
    )
    packed = documents.mapInArrow(
        pack_batches, "bucket int, records binary, weights binary"
    )
    filtered = group_by_bucket(packed, n_buckets).applyInArrow(filter_bucket, schema)
    with staged(filtered, "shared-records") as staged_df:
        is_salted = F.col("n_records") == _UNMATCHED
        fields = layout.names
        salted_df = (
            staged_df.where(is_salted)
            .select(*fields)
            .join(staged_df.where("leads_strays").drop(*fields[1:]), key)
        )
        yield staged_df.where(~is_salted).unionByName(salted_df).drop("leads_strays")


def find_duplicate_ranges(
    documents: DataFrame,
    records_of: Callable[[pa.RecordBatch], np.ndarray],
    layout: np.dtype,
    n_expected: float,
) -> DataFrame:
    """Return each owner's ``[start, end)`` ranges of positions whose key also occurs with a smaller owner.

    Takes the same arguments as ``shared_records``, with the position as the third field. Records with a negative
    position take part in key matching but are excluded from the ranges.
    """
    key, owner, position = layout.names
    n_buckets = get_num_buckets(documents, n_expected)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            records = records_of(block)
            is_salted = _has_smaller_owner(records)
            is_needed = ~is_salted | (records[position] >= 0)
            records = records.compress(is_needed)
            is_salted = is_salted[is_needed]
            yield _partition_into_buckets(
                np.where(is_salted, records[owner], records[key]),
                n_buckets,
                records=records,
                strays=is_salted,
            )

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        records = _unpack_byte_shuffled(bucket["records"], layout)
        is_salted = _unpack_byte_shuffled(bucket["strays"], np.dtype(bool))
        duplicate_indices = np.flatnonzero(
            (is_salted | _has_smaller_owner(records)) & (records[position] >= 0)
        )
        owners = records[owner][duplicate_indices]
        positions = records[position][duplicate_indices]
        return pa.Table.from_batches(
            [
                _partition_into_buckets(
                    owners, n_buckets, owners=owners, positions=positions
                )
            ]
        )

    def merge_into_ranges(bucket: pa.Table) -> pa.Table:
        columns = _unpack_byte_shuffled(
            bucket["owners"], layout[owner]
        ), _unpack_byte_shuffled(bucket["positions"], layout[position])
        owners, positions = np.array(columns, np.int64).take(
            argsort_rows(*columns), axis=1
        )
        is_range_start = is_run_start(owners) | (positions > np.roll(positions, 1) + 1)
        return pa.table(
            {
                owner: owners[is_range_start],
                "start": positions[is_range_start],
                "end": positions[np.roll(is_range_start, -1)] + 1,
            }
        )

    packed = documents.mapInArrow(
        pack_batches, "bucket int, records binary, strays binary"
    )
    filtered = group_by_bucket(packed, n_buckets).applyInArrow(
        filter_bucket, "bucket int, owners binary, positions binary"
    )
    return group_by_bucket(filtered, n_buckets).applyInArrow(
        merge_into_ranges, f"{owner} long, start long, end long"
    )


def to_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[dtype.names[0]]), dtype=dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def get_num_buckets(documents: DataFrame, n_records: float) -> int:
    """Return a bucket count large enough for each bucket to fit in a task's memory."""
    return max(
        get_shuffle_partitions(documents.sparkSession),
        int(n_records // RECORDS_PER_BUCKET) + 1,
    )


def group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group rows by ``bucket``, with one partition per bucket."""
    return df.repartitionById(n_buckets, "bucket").groupBy("bucket")


def _partition_into_buckets(
    partition_keys: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition values by ``partition_keys`` into one row per ``bucket``, packing each column as a blob."""
    buckets = (mix64(partition_keys) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    offsets = np.append(find_runs(buckets[order])[0], len(order))
    packed_columns = {
        name: _pack_byte_shuffled(values.take(order), offsets)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int32), **packed_columns}
    )


def _pack_byte_shuffled(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice between consecutive offsets as a byte-shuffled blob: all first bytes, then all second, etc.

    The high bytes of ids and positions then form long runs, which compress well in Spark's shuffle.
    """
    byte_matrix = values.view(np.uint8).reshape(-1, values.itemsize)
    return pa.array(
        [
            byte_matrix[start:end].T.copy().tobytes()
            for start, end in pairwise(offsets.tolist())
        ],
        pa.binary(),
    )


def _unpack_byte_shuffled(blobs: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode blobs written by ``_pack_byte_shuffled`` into a single array."""
    byte_matrices = (
        np.frombuffer(blob, np.uint8).reshape(dtype.itemsize, -1).T.copy()
        for blob in blobs.to_pylist()
    )
    return np.frombuffer(b"".join(byte_matrices), dtype)


def _find_shared_positions(records: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the indices of records whose key has multiple owners or any weight above 1, sorted by record."""
    keys, owners = (
        np.ascontiguousarray(records[name]) for name in records.dtype.names[:2]
    )
    key_order = np.argsort(keys)
    run_starts, run_lengths = find_runs(keys[key_order])
    indicates_shared_key = (
        owners[key_order] != np.repeat(owners[key_order[run_starts]], run_lengths)
    ) | (weights[key_order] > 1)
    shared_indices = key_order[
        np.repeat(np.logical_or.reduceat(indicates_shared_key, run_starts), run_lengths)
    ]
    return shared_indices[
        argsort_rows(*_get_field_arrays(records.take(shared_indices)))
    ]


def _has_smaller_owner(records: np.ndarray) -> np.ndarray:
    """Return a mask of the records whose key also occurs in ``records`` with a smaller owner."""
    keys, owners = map(np.ascontiguousarray, _get_field_arrays(records)[:2])
    key_order = np.argsort(keys)
    has_smaller = np.zeros(len(keys), dtype=bool)
    (run_starts, run_lengths), owners = find_runs(keys[key_order]), owners[key_order]
    has_smaller[
        key_order[
            owners > np.repeat(np.minimum.reduceat(owners, run_starts), run_lengths)
        ]
    ] = True
    return has_smaller


def _get_field_arrays(records: np.ndarray) -> list[np.ndarray]:
    return [records[name] for name in records.dtype.names]


def _deduplicate_records(records: np.ndarray) -> np.ndarray:
    sorted_records = records.take(argsort_rows(*_get_field_arrays(records)))
    return sorted_records.compress(is_run_start(*_get_field_arrays(sorted_records)))


def _filter_bucket_records(records: np.ndarray, weights: np.ndarray) -> pa.Table:
    """Return a bucket's shared records with per-key aggregates, then its salted records with those zero-filled."""
    key, *value_fields = names = records.dtype.names
    is_salted = weights == _UNMATCHED
    salted_records, records, weights = (
        _deduplicate_records(records.compress(is_salted)),
        records.compress(~is_salted),
        weights[~is_salted],
    )
    shared_indices = _find_shared_positions(records, weights)
    distinct_starts, _ = find_runs(*_get_field_arrays(records.take(shared_indices)))
    records, weights = records.take(
        shared_indices[distinct_starts]
    ), np.maximum.reduceat(weights[shared_indices], distinct_starts)

    run_starts, run_lengths = find_runs(records[key])
    n_records = np.add.reduceat(weights, run_starts, dtype=np.int64)
    aggregates = {
        f"source_{name}": np.repeat(records[name][run_starts], run_lengths)
        for name in value_fields
    }
    aggregates["n_records"] = np.repeat(n_records, run_lengths)
    aggregates["leads_strays"] = np.repeat(
        n_records > run_lengths, run_lengths
    ) & is_run_start(records[key])
    fields = {
        name: np.concatenate([records[name], salted_records[name]]) for name in names
    }
    return pa.table(
        fields
        | {
            name: np.pad(values, (0, len(salted_records)))
            for name, values in aggregates.items()
        }
    )
