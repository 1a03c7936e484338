"""Utilities for rebatching Arrow record batches within a task."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    min_rows: int = 1,
    max_bytes: float = math.inf,
) -> Iterator[pa.Table]:
    """Rebatch input sorted by the integer columns `keys`, splitting at group boundaries.

    Small groups are combined until a table has `min_rows`. A group is split only when the buffer
    exceeds `max_bytes`.
    """
    pending, n_pending, last_key = [], 0, None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        previous_keys = np.vstack(
            [key_values[:1] if last_key is None else last_key, key_values[:-1]]
        )
        group_starts = np.flatnonzero((key_values != previous_keys).any(axis=1))
        offset, last_key = 0, key_values[-1:]
        while (
            index := group_starts.searchsorted(offset + max(min_rows - n_pending, 0))
        ) < len(group_starts):
            yield pa.Table.from_batches(
                [*pending, batch.slice(offset, group_starts[index] - offset)]
            )
            pending, n_pending, offset = [], 0, group_starts[index]
        pending.append(batch.slice(offset))
        n_pending += len(batch) - offset
        if sum(chunk.nbytes for chunk in pending) > max_bytes:
            yield pa.Table.from_batches(pending)
            pending, n_pending = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of up to roughly `target_bytes`."""
    for batch in filter(len, batches):
        n_rows = math.ceil(len(batch) / math.ceil(batch.nbytes / target_bytes))
        yield from (
            batch.slice(start, n_rows) for start in range(0, len(batch), n_rows)
        )


def rows_to_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to a record batch with the given schema."""
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch(list(map(pa.array, columns, schema.types)), schema=schema)
