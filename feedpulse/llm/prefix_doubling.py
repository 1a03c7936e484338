"""Rank the sampled suffixes of a corpus using distributed prefix doubling.

Each suffix is first ranked by its seed. Each round then pairs its rank with the rank 1, 2, 4...
seeds ahead. Spark shuffles the pairs into bounded-size buckets, and each bucket is sorted to assign
a new rank to every distinct pair. A suffix is pruned once it is unique, and is finished once its
rank covers its entire core.

Documents store their suffixes as packed arrays and are grouped into bounded-size blocks. Each block
pre-aggregates its pairs, emitting each distinct pair once with a count and the position of a
representative suffix. This limits skew: however often a passage is duplicated, it contributes at
most one record per block to the sort.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from feedpulse.llm import parcels
from feedpulse.llm.batches import split_batches, rebatch_by_group
from feedpulse.llm.parcels import PACKED_RECORDS_SCHEMA
from feedpulse.llm.suffix_sampling import concatenate_texts, find_anchors, seed_length
from feedpulse.llm.workspace import Workspace

# `index` is the suffix's anchor index in its document; `copies` counts the suffixes with its rank.
SUFFIX = np.dtype(
    [("index", "<i4"), ("core_seeds", "<u2"), ("copies", "<u4"), ("rank", "<i8")]
)

_DOCUMENTS = """
    key struct<doc_id: long, digest: long>, block long, first long, suffixes binary,
    n_suffixes long, is_finished boolean"""
_PAIR = np.dtype([("head", "<i8"), ("offset", "<u2"), ("tail", "<i8")])
_SEED = np.dtype([("head", "<i8")])
_RANK = np.dtype([("position", "<u4"), ("copies", "<u4"), ("rank", "<i8")])

_BLOCK_SUFFIXES = 1 << 19
_BUCKET_SUFFIXES = 1 << 18
_BYTES_PER_SEEDING = 1 << 19

# Rank bit layout, high to low: bucket ID, group index within the bucket, round number.
_COUNT_BITS, _ROUND_BITS = 28, 5


def find_shared_cores(texts_df: DataFrame, window: int, work: Workspace) -> DataFrame:
    """Return, for each (`key`, `text`) row, the `suffixes` whose core also occurs elsewhere.

    Rows with no such suffixes are omitted. Suffixes are packed as `SUFFIX` records and counted in
    `n_suffixes`. Two suffixes have the same rank only if their cores are equal.
    """
    eligible_df = texts_df.select("key", "text").filter(octet_length("text") >= window)
    documents = work.store(
        eligible_df.mapInArrow(
            partial(_initialize_suffix_ranks, window=window), _DOCUMENTS
        )
    )
    finished_dfs = []
    n_suffixes = count_suffixes(documents)
    for round_number in count():
        n_buckets = n_suffixes // _BUCKET_SUFFIXES + 1
        emit_pairs = partial(_distinct_pairs, number=round_number, n_buckets=n_buckets)
        pairs_df = documents.drop("key").mapInArrow(emit_pairs, PACKED_RECORDS_SCHEMA)
        ranks_df = pairs_df.groupBy("bucket").applyInArrow(
            _make_pair_ranker(round_number), PACKED_RECORDS_SCHEMA
        )
        cogrouped = documents.groupBy("block").cogroup(ranks_df.groupBy("bucket"))
        documents = work.store(
            cogrouped.applyInArrow(_make_rank_updater(round_number), _DOCUMENTS)
        )
        finished_dfs.append(
            documents.filter("is_finished").select("key", "suffixes", "n_suffixes")
        )
        documents = documents.filter("NOT is_finished")
        if not (n_suffixes := count_suffixes(documents)):
            return reduce(DataFrame.union, finished_dfs)


def count_suffixes(documents: DataFrame) -> int:
    """Return the total number of suffixes in `documents`."""
    return documents.agg(F.sum("n_suffixes")).collect()[0][0] or 0


def _initialize_suffix_ranks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Rank suffixes by seed hash, and assign each document a block and an offset within it."""
    first_block_id = TaskContext.get().partitionId() << 32
    n_seen = 0
    for batch in split_batches(batches, _BYTES_PER_SEEDING):
        text, bounds = concatenate_texts(batch["text"])
        anchors = find_anchors(text, window, bounds)
        doc_offsets = anchors.positions.searchsorted(bounds)
        suffix_counts = np.diff(doc_offsets)
        anchor_indices = np.arange(doc_offsets[-1]) - doc_offsets[:-1].repeat(
            suffix_counts
        )
        hashes = _hash_seeds(text, anchors.positions, seed_length(window))
        suffixes = parcels.build_records(
            SUFFIX, anchor_indices, anchors.core_seeds, 0, hashes
        )
        blocks, block_offsets = np.divmod(n_seen + doc_offsets[:-1], _BLOCK_SUFFIXES)
        rows = pa.table(
            {
                "key": batch["key"],
                "block": first_block_id + blocks,
                "first": block_offsets,
            }
        )
        doc_indices = np.arange(len(batch)).repeat(suffix_counts)
        yield from _with_suffixes(rows, suffixes, doc_indices, depth=0).to_batches()
        n_seen += len(suffixes)


def _hash_seeds(text: bytes, positions: np.ndarray, length: int) -> np.ndarray:
    seeds = sliding_window_view(np.frombuffer(text, np.uint8), length)
    chunks = np.array_split(
        positions, len(positions) * length // _BYTES_PER_SEEDING + 1
    )
    return np.concatenate([parcels.hash_rows(seeds[chunk]) for chunk in chunks]).view(
        np.int64
    )


class _DoublingRound:
    """Unpacked suffixes of `documents` from one block, and the rank pairs for round `number`.

    `members` holds the suffix index of each entry in `pairs`.
    """

    def __init__(self, documents: pa.Table, number: int):
        self.documents = documents.sort_by("first")
        self.suffixes = parcels.unpack(self.documents["suffixes"], SUFFIX)
        self.owners = np.arange(len(documents)).repeat(
            self.documents["n_suffixes"].to_numpy()
        )
        self.positions = (
            self.documents["first"].to_numpy()[self.owners] + self.suffixes["index"]
        )

        # Number of seeds covered by each rank at the start of this round.
        self.depth = (1 << number) // 2
        self.members, self.pairs = self._paired() if number else self._unpaired()

    def _unpaired(self) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(self.suffixes)), parcels.build_records(
            _SEED, self.suffixes["rank"]
        )

    def _paired(self) -> tuple[np.ndarray, np.ndarray]:
        """Pair each unfinished suffix's rank with the rank up to `depth` seeds ahead.

        The final offset is clamped so the pair ends at the end of the core. A suffix whose tail
        has been pruned is unique, so it is skipped.
        """
        head_indices = np.flatnonzero(self.suffixes["core_seeds"] > self.depth)
        offsets = np.minimum(
            self.suffixes["core_seeds"][head_indices] - self.depth, self.depth
        )
        tail_positions = self.positions[head_indices] + offsets
        tail_indices = self.positions.searchsorted(tail_positions, "right") - 1
        has_tail = self.positions[tail_indices] == tail_positions
        ranks = self.suffixes["rank"]
        pairs = (
            ranks[head_indices[has_tail]],
            offsets[has_tail],
            ranks[tail_indices[has_tail]],
        )
        return head_indices[has_tail], parcels.build_records(_PAIR, *pairs)


def _rank_request_dtype(number: int) -> np.dtype:
    """Return the request dtype: a pair, its per-block count, the block and one suffix position."""
    pair_dtype = _PAIR if number else _SEED
    return np.dtype(
        [("pair", pair_dtype), ("copies", "<u4"), ("block", "<i8"), ("position", "<u4")]
    )


def _distinct_pairs(
    batches: Iterator[pa.RecordBatch], number: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for documents in rebatch_by_group(batches, ["block"]):
        state = _DoublingRound(documents, number)
        _, representatives, counts = parcels.group_equal_records(state.pairs)
        pairs = state.pairs.take(representatives)
        positions = state.positions[state.members[representatives]]
        block_id = documents["block"][0].as_py()
        requests = parcels.build_records(
            _rank_request_dtype(number), pairs, counts, block_id, positions
        )
        yield parcels.pack(requests, parcels.assign_buckets(pairs, n_buckets))


def _make_pair_ranker(number: int):
    """Return a function that sorts a bucket's pairs and emits the ranks of duplicates by block."""

    def rank_pairs(bucket: pa.Table) -> pa.Table:
        requests = parcels.unpack(bucket["records"], _rank_request_dtype(number))
        sort_keys = [
            requests["pair"][name].copy() for name in requests["pair"].dtype.names
        ]
        order = np.lexsort(sort_keys[::-1]) if number else sort_keys[0].argsort()
        starts = parcels.run_starts([column[order] for column in sort_keys])
        group_ids = np.arange(len(starts)).repeat(np.diff(starts, append=len(order)))
        counts = np.add.reduceat(requests["copies"][order], starts, dtype=np.int64)
        is_duplicate = counts[group_ids] > 1
        duplicates = requests.take(order[is_duplicate])
        group_ids = group_ids[is_duplicate]
        ranks = (
            bucket["bucket"][0].as_py() << _COUNT_BITS | group_ids
        ) << _ROUND_BITS | number
        counts = counts[group_ids].clip(max=np.iinfo(SUFFIX["copies"]).max)
        responses = parcels.build_records(_RANK, duplicates["position"], counts, ranks)
        return pa.table(parcels.pack(responses, duplicates["block"]))

    return rank_pairs


def _make_rank_updater(number: int):
    """Return a function that updates a block's suffix ranks and prunes unique suffixes."""

    def update_ranks(documents: pa.Table, responses: pa.Table) -> pa.Table:
        state = _DoublingRound(documents, number)
        ranks = parcels.unpack(responses["records"], _RANK)
        ranks = ranks.take(ranks["position"].argsort())
        representatives = state.positions[state.members].searchsorted(ranks["position"])
        pairs = parcels.to_arrow_values(state.pairs)
        rank_indices = (
            pc.index_in(pairs, pairs.take(representatives)).fill_null(-1).to_numpy()
        )
        duplicate_indices = state.members[rank_indices >= 0]
        rank_indices = rank_indices[rank_indices >= 0]
        for name in "rank", "copies":
            state.suffixes[name][duplicate_indices] = ranks[name][rank_indices]

        keep_mask = state.suffixes["core_seeds"] <= state.depth
        keep_mask[duplicate_indices] = True
        rows = state.documents.select(["key", "block", "first"])
        return _with_suffixes(
            rows,
            state.suffixes.compress(keep_mask),
            state.owners[keep_mask],
            1 << number,
        )

    return update_ranks


def _with_suffixes(
    rows: pa.Table, suffixes: np.ndarray, doc_indices: np.ndarray, depth: int
) -> pa.Table:
    """Select the `rows` in `doc_indices` (which must be sorted) and append their `suffixes`."""
    starts = parcels.run_starts([doc_indices])
    is_finished = np.maximum.reduceat(suffixes["core_seeds"], starts) <= depth
    return (
        rows.take(doc_indices[starts])
        .append_column("suffixes", parcels.pack_runs(suffixes, starts))
        .append_column("n_suffixes", pa.array(np.diff(starts, append=len(doc_indices))))
        .append_column("is_finished", pa.array(is_finished))
    )
