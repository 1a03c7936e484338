"""Pack tokenized documents into training sequences with minimal padding.

Each task tokenizes its documents and packs them in bounded-size pools, so most tokens are never
shuffled. Only underfilled sequences are shuffled into new pools, where they are repacked together
with those from other tasks.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedpulse.llm.batches import rows_to_batch, split_batches
from feedpulse.llm.bin_packing import best_fit_decreasing, improve_packing
from feedpulse.llm.documents import text_or_empty
from feedpulse.llm.tokenizing import TOKEN, TextEncoder
from feedpulse.llm.workspace import materialize

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PLACEMENT_SCHEMA = pa.schema(
    {"sequence_id": pa.int64(), "offset": pa.int64(), "room": pa.int64()}
)
_PLACED_CHUNK_SCHEMA = pa.unify_schemas([_CHUNK_SCHEMA, _PLACEMENT_SCHEMA])

# Sequences with at most this fraction of padding are not repacked.
_PADDING_TOLERANCE = 1 / 1024

# Each chunk counts as at least this many tokens toward the pool size.
_MIN_CHUNK_TOKENS = 32

_ENCODE_BATCH_BYTES = 10 << 20


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    eos_token_id: int,
    capacity: int = 4096,
    pool_sequences: int = 1024,
) -> DataFrame:
    """Pack documents, each followed by `eos_token_id`, into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full chunks and a remainder. Returns one
    row per chunk: `doc_id`, `piece` (the chunk index), its `start` in the document, `length`, `ids`
    as bytes, `sequence_id` and its `offset` in that sequence.

    A null or empty text produces only the EOS token. IDs may be null, and duplicate rows are packed
    separately. Each pool holds enough tokens for about `pool_sequences` sequences. Chunks of equal
    length are placed in input order. Other columns are ignored, and empty input returns no rows.
    """
    pool_tokens = pool_sequences * capacity
    output_schema = from_arrow_schema(_PLACED_CHUNK_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in _iter_pools(
            _tokenize_and_chunk(batches, encoder, eos_token_id, capacity), pool_tokens
        ):
            sizes = pool["length"].to_pylist()
            bins = improve_packing(
                best_fit_decreasing(sizes, capacity), sizes, capacity
            )
            sequence_ids = range(next_id, next_id + len(bins))
            yield from _with_placements(pool, bins, sequence_ids, capacity).to_batches()
            next_id = sequence_ids.stop

    def repack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sizes = pool["length"].to_pylist()
        sequence_ids, starts = np.unique(pool["sequence_id"], return_index=True)
        original_bins = [
            items.tolist() for items in np.split(np.arange(len(pool)), starts[1:])
        ]
        bins = improve_packing(
            min(best_fit_decreasing(sizes, capacity), original_bins, key=len),
            sizes,
            capacity,
        )
        return _with_placements(pool, bins, sequence_ids, capacity)

    text = make_valid_utf8(text_or_empty()).alias("text")
    texts_df = documents.select(col("doc_id").cast("long"), text)
    packed_df = materialize(
        texts_df.mapInArrow(pack_partition, output_schema), "packed-pieces"
    )

    is_underfilled = col("room") > int(capacity * _PADDING_TOLERANCE)
    underfilled_df = packed_df.where(is_underfilled)
    n_pools = max(
        math.ceil(underfilled_df.where("offset = 0").count() / pool_sequences), 1
    )
    pooled_df = underfilled_df.withColumn(
        "pool", pmod(xxhash64("sequence_id"), lit(n_pools))
    )
    repacked_df = materialize(
        pooled_df.groupBy("pool").applyInArrow(repack_pool, output_schema),
        "repacked-pieces",
    )
    return packed_df.where(~is_underfilled).union(repacked_df).drop("room")


def assemble_sequences(chunks_df: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids`, and its chunks' `doc_ids` and `lengths` in order."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    eos_token_id: int,
    capacity: int,
) -> Iterator[tuple]:
    eos_token = np.array(eos_token_id, TOKEN).tobytes()
    chunk_bytes = capacity * TOKEN.itemsize
    for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
        for doc_id, encoded in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            token_ids = encoded.as_py() + eos_token
            for chunk_index, byte_offset in enumerate(
                range(0, len(token_ids), chunk_bytes)
            ):
                chunk = token_ids[byte_offset : byte_offset + chunk_bytes]
                yield doc_id, chunk_index, chunk_index * capacity, len(
                    chunk
                ) // TOKEN.itemsize, chunk
        # Otherwise Arrow retains the memory used for encoding, even while the worker runs other jobs.
        pa.default_memory_pool().release_unused()


def _iter_pools(chunks: Iterable[tuple], pool_tokens: int) -> Iterator[pa.Table]:
    pool, n_tokens = [], 0
    for chunk in chunks:
        pool.append(chunk)
        n_tokens += max(len(chunk[-1]) // TOKEN.itemsize, _MIN_CHUNK_TOKENS)
        if n_tokens >= pool_tokens:
            yield pa.table(rows_to_batch(pool, _CHUNK_SCHEMA))
            pool, n_tokens = [], 0
    if pool:
        yield pa.table(rows_to_batch(pool, _CHUNK_SCHEMA))


def _with_placements(
    pool: pa.Table, bins: list[list[int]], sequence_ids: Sequence[int], capacity: int
) -> pa.Table:
    sizes, placements = pool["length"].to_pylist(), []
    for sequence_id, items in zip(sequence_ids, bins):
        *offsets, n_tokens = accumulate((sizes[item] for item in items), initial=0)
        placements += [(sequence_id, offset, capacity - n_tokens) for offset in offsets]
    chunks = pool.select(_CHUNK_SCHEMA.names).take(
        [item for items in bins for item in items]
    )
    return pa.table(
        chunks.columns + rows_to_batch(placements, _PLACEMENT_SCHEMA).columns,
        schema=_PLACED_CHUNK_SCHEMA,
    )
