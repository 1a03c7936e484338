"""Pack many small records into a few binary rows to reduce shuffle overhead.

Spark serializes, sorts and converts each row individually, which costs far more than processing a
record with a few numeric fields. Each task therefore packs its records for a `bucket` into a
single row, and Spark groups the packed rows by bucket.
"""

import numpy as np
import pyarrow as pa

PACKED_RECORDS_SCHEMA = "bucket long, records binary"


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack `records` into one row per bucket, where `buckets` holds each record's bucket ID."""
    order = buckets.argsort()
    buckets = buckets[order].astype(np.int64)
    starts = run_starts([buckets])
    packed = pack_runs(records.take(order), starts)
    return pa.record_batch({"bucket": buckets[starts], "records": packed})


def pack_runs(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `records` at the indices in `starts` and pack each run into one binary value."""
    offsets = pa.array(np.append(starts, len(records)) * records.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], _to_arrow_buffer(records)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize all values of a binary column into a single array of records."""
    return np.frombuffer(bytearray().join(packed.to_numpy(zero_copy_only=False)), dtype)


def build_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from per-field values. Any field but the first may be a scalar."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def to_arrow_values(records: np.ndarray) -> pa.Array:
    """Convert each record to a single Arrow value for exact comparison."""
    arrow_type = pa.int64() if records.itemsize == 8 else pa.binary(records.itemsize)
    return pa.Array.from_buffers(
        arrow_type, len(records), [None, _to_arrow_buffer(records)]
    )


def group_equal_records(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each record's group ID, and a representative index and count per distinct record."""
    if records.itemsize == 8:
        group_ids = np.unique(records.view(np.int64), return_inverse=True)[1]
    else:
        group_ids = to_arrow_values(records).dictionary_encode().indices.to_numpy()
    counts = np.bincount(group_ids)
    representatives = np.empty(len(counts), np.int64)
    representatives[group_ids] = np.arange(len(group_ids))
    return group_ids, representatives, counts


def run_starts(columns: list[np.ndarray]) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def assign_buckets(records: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each record to a bucket by content hash. Records must be at least eight bytes."""
    data = np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize)
    return (hash_rows(data) % np.uint64(n_buckets)).view(np.int64)


def hash_rows(data: np.ndarray) -> np.ndarray:
    """Hash each row (at least eight bytes) to 64 bits, mixing in each word with SplitMix64."""
    n_rows, length = data.shape
    hashes = np.full(n_rows, length, np.uint64)
    for start in [*range(0, length - 8, 8), length - 8]:
        hashes ^= data[:, start : start + 8].view("<u8")[:, 0]
        for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
            hashes ^= hashes >> shift
            hashes *= multiplier
        hashes ^= hashes >> 31
    return hashes


def _to_arrow_buffer(records: np.ndarray) -> pa.Buffer:
    return pa.py_buffer(np.ascontiguousarray(records).view(np.uint8))
