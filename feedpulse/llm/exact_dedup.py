"""Exact deduplication using a tree merge of sorted digest runs.

Each task converts its documents into a sorted run with one entry per distinct text, ordered by
digest. Runs are distributed across lanes (logical partitions) and merged in binomial rounds. In
each round, groups of `fan_in` lanes exchange slices so that each lane receives the group's entries
for one digest range. Each range therefore has its own merge tree, and no task holds more than one
lane's data.

At every level, entries with the same digest are merged into the one with the smallest id, provided
their `witness` fields also match: the text length and a second, independent hash. Any number of
duplicates collapses to a single entry from the first level onward.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from feedpulse.llm.batches import rows_to_batch
from feedpulse.llm.documents import document_key, select_documents, text_or_empty
from feedpulse.llm.skew import salted_join
from feedpulse.llm.workspace import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# Fields are big-endian and unsigned so that sorting by raw bytes is the same as sorting by field.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "u1", 32),
        ("witness", ">u8", 2),
        ("lacks_id", "?"),
        ("biased_id", ">u8"),
        ("row", ">u8"),
        ("copies", ">u8"),
    ]
)
_SIGN_BIT = np.uint64(1 << 63)

_RUNS_SCHEMA = "lane long, run binary"
_RUNS_ARROW_SCHEMA = pa.schema({"lane": pa.int64(), "run": pa.binary()})
_GROUPS_SCHEMA = "digest binary, length long, checksum long, keep_id long, keep_row long, copies long"


def find_exact_duplicates(documents: DataFrame, fan_in: int = 16) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Texts are compared after collapsing each run of ASCII whitespace to one space, and null is
    treated as empty. Exactly one row per duplicate group is `kept`: the one with the smallest id
    (nulls last), even if that row is repeated. `fan_in` must be a power of two. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    return _label_duplicates(documents, fan_in).drop("key")


def drop_exact_duplicates(documents: DataFrame, fan_in: int = 16) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as `kept`."""
    return select_documents(
        documents, _label_duplicates(documents, fan_in).filter("kept"), document_key()
    )


def merge_digests(digests: DataFrame, fan_in: int) -> DataFrame:
    """Return the groups of two or more rows with the same `digest`, `length` and `checksum`.

    `digests` must also have a `doc_id` and a unique `row`. Uses one lane per shuffle partition.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two, from 2")
    n_partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lane_bits = max((n_partitions - 1).bit_length(), 1)
    bits_per_round = fan_in.bit_length() - 1
    partitioners = [
        partial(
            _partition_run,
            lane_bits=lane_bits,
            mask=(1 << high_bit) - (1 << max(high_bit - bits_per_round, 0)),
        )
        for high_bit in range(lane_bits, 0, -bits_per_round)
    ]

    def build_initial_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield partitioners[0](
                batch["lane"][0].as_py(), _merge_entries(_entries(batch))
            )

    def make_merge_fn(finalize):
        def merge_runs(runs: pa.Table) -> pa.Table:
            entries = np.frombuffer(b"".join(runs["run"].to_pylist()), _ENTRY_DTYPE)
            return pa.table(finalize(runs["lane"][0].as_py(), _merge_entries(entries)))

        return merge_runs

    lane = pmod(xxhash64("row"), lit(1 << lane_bits)).alias("lane")
    rows = digests.select("digest", "length", "checksum", "doc_id", "row", lane)
    runs = rows.mapInArrow(build_initial_runs, _RUNS_SCHEMA)
    for partitioner in partitioners[1:]:
        runs = runs.groupBy("lane").applyInArrow(
            make_merge_fn(partitioner), _RUNS_SCHEMA
        )
    return runs.groupBy("lane").applyInArrow(
        make_merge_fn(lambda _, run: _to_group_columns(run)), _GROUPS_SCHEMA
    )


def _label_duplicates(documents: DataFrame, fan_in: int) -> DataFrame:
    normalized_text = regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " ").alias(
        "text"
    )
    digests = documents.select(document_key().alias("key"), normalized_text).select(
        "key",
        "key.doc_id",
        monotonically_increasing_id().alias("row"),
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").cast("long").alias("length"),
        xxhash64("text").alias("checksum"),
    )
    digests = materialize(digests, "digests")
    groups = materialize(merge_digests(digests, fan_in), "duplicate-groups")
    return salted_join(
        digests, groups, ["digest", "length", "checksum"], "left"
    ).selectExpr(
        "key",
        "doc_id",
        "nvl2(copies, keep_id, doc_id) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "coalesce(keep_row, row) = row AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def _entries(batch: pa.RecordBatch) -> np.ndarray:
    def to_uint64(name: str) -> np.ndarray:
        return batch[name].fill_null(0).to_numpy().view(np.uint64)

    entries = np.ones(len(batch), _ENTRY_DTYPE)
    entries["digest"] = np.frombuffer(
        b"".join(batch["digest"].to_pylist()), "u1"
    ).reshape(-1, 32)
    entries["witness"] = np.column_stack([to_uint64("length"), to_uint64("checksum")])
    entries["lacks_id"] = batch["doc_id"].is_null()
    entries["biased_id"] = to_uint64("doc_id") ^ _SIGN_BIT
    entries["row"] = to_uint64("row")
    return entries


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Deduplicate entries into one sorted run. NumPy's stable sort merges the presorted runs."""
    entries = entries[entries.view(f"S{_ENTRY_DTYPE.itemsize}").argsort(kind="stable")]

    def matches_previous(field: str) -> np.ndarray:
        return (entries[field][1:] == entries[field][:-1]).all(axis=1)

    group_starts = np.flatnonzero(
        np.r_[True, ~(matches_previous("digest") & matches_previous("witness"))]
    )
    run = entries[group_starts]
    run["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return run


def _partition_run(
    lane: int, run: np.ndarray, lane_bits: int, mask: int
) -> pa.RecordBatch:
    """Partition `run` across the lanes that differ from `lane` only in the bits of `mask`."""
    prefixes = run["digest"][:, :4].copy().view(">u4").ravel().astype(np.int64) >> (
        32 - lane_bits
    )
    target_lanes, starts = np.unique(
        (lane & ~mask) | (prefixes & mask), return_index=True
    )
    slices = (part.tobytes() for part in np.split(run, starts[1:]))
    return rows_to_batch(list(zip(target_lanes, slices)), _RUNS_ARROW_SCHEMA)


def _to_group_columns(run: np.ndarray) -> dict:
    run = run[run["copies"] > 1]
    return {
        "digest": pa.array(map(bytes, run["digest"]), pa.binary()),
        "length": run["witness"][:, 0].astype(np.int64),
        "checksum": run["witness"][:, 1].astype(np.int64),
        "keep_id": pa.array(
            (run["biased_id"] ^ _SIGN_BIT).astype(np.int64), mask=run["lacks_id"]
        ),
        "keep_row": run["row"].astype(np.int64),
        "copies": run["copies"].astype(np.int64),
    }
