"""Detect near-duplicate documents using SimHash fingerprints and vantage-point trees.

The top levels of each tree are fitted to a sample and route all distinct fingerprints to shards
that overlap at their boundaries. Each shard builds the rest of the tree and runs an exact search
on its leaves. The sample only affects shard balance; every edge is found regardless of the sample.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, xxhash64

from feedpulse.llm.batches import rebatch_by_group
from feedpulse.llm.components import LINKS, connected_components, reduce_to_stars
from feedpulse.llm.documents import document_key, select_documents, text_bytes
from feedpulse.llm.skew import salted_join
from feedpulse.llm.vantage_trees import VantageTree, find_close_pairs, forest_metrics
from feedpulse.llm.workspace import Workspace, materialize, workspace

_HASH_SEED = 42
_BLOCK_BYTES = 1 << 16
_SPACE = re.compile(rb"\s")

_MAX_SAMPLE = 1 << 18
_SAMPLE_PER_SHARD = 64


def simhash_components(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 1 << 15,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `fingerprint` and `component_id` per document.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, and
    `component_id` is the smallest ID in the connected component. Null and blank texts have
    fingerprint zero, which is matched like any other. Rows with a null ID have no edges and no
    component. Rows that share an ID are treated as one document with several fingerprints. Long
    texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    components_df = _assign_components(
        documents, shingle_words, max_distance, shard_size
    )
    return components_df.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 1 << 15,
) -> DataFrame:
    """Keep the document with the smallest ID in each component, plus documents with a null ID.

    Rows with the same ID and text are deduplicated.
    """
    components_df = _assign_components(
        documents, shingle_words, max_distance, shard_size
    )
    retained_keys_df = (
        components_df.filter("key.doc_id <=> component_id").select("key").distinct()
    )
    return select_documents(documents, retained_keys_df, document_key())


def simhash_fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of the full `text` as a long column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters
    are lowercased, and a text with fewer than `shingle_words` words is treated as one shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return simhash(text_bytes())


def find_hamming_edges(
    nodes_df: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges connecting each `node` to those with a `fingerprint` within `max_distance` bits.

    `nodes_df` should already be materialized.
    """
    tree_metrics = forest_metrics(max_distance)
    sample = _sample_fingerprints(nodes_df, shard_size)
    trees = [
        VantageTree.fit(sample, metrics, _SAMPLE_PER_SHARD) for metrics in tree_metrics
    ]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for tree_index, tree in enumerate(trees):
                leaf_ids, row_indices = zip(*tree.route(_fingerprints_to_numpy(batch)))
                shard_ids = (
                    np.repeat(leaf_ids, list(map(len, row_indices))) * len(trees)
                    + tree_index
                )
                yield batch.take(np.concatenate(row_indices)).append_column(
                    "shard", pa.array(shard_ids)
                )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_group(batches, ["shard"]):
            nodes, tree_index = shard["node"].to_numpy(), shard["shard"][
                0
            ].as_py() % len(tree_metrics)
            pair_batches = find_close_pairs(
                _fingerprints_to_numpy(shard), tree_metrics[tree_index], max_distance
            )
            yield from reduce_to_stars(nodes[pairs] for pairs in pair_batches)

    routed_df = nodes_df.select("node", "fingerprint").mapInArrow(
        route_to_shards, "node long, fingerprint long, shard long"
    )
    sharded_df = routed_df.repartition("shard").sortWithinPartitions(
        "shard", "fingerprint"
    )
    return sharded_df.mapInArrow(search_shards, LINKS)


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "A shingle needs a word, and the distance must be from 0 to 63 bits"
        )
    columns = [
        document_key().alias("key"),
        simhash_fingerprint(shingle_words).alias("fingerprint"),
    ]
    with workspace(documents.sparkSession) as work:
        fingerprints_df = work.store(documents.select(columns))
        components_df = _fingerprint_components(
            fingerprints_df, max_distance, shard_size, work
        )
        labelled_df = salted_join(
            fingerprints_df, components_df, ["fingerprint"], "left"
        ).selectExpr(
            "key", "fingerprint", "nvl2(key.doc_id, component_id, NULL) AS component_id"
        )
        return materialize(labelled_df, "simhash-components")


def _fingerprint_components(
    fingerprints_df: DataFrame, max_distance: int, shard_size: int, work: Workspace
) -> DataFrame:
    """Return the component of each distinct fingerprint. Duplicates are searched only once."""
    grouped = fingerprints_df.filter("key.doc_id IS NOT NULL").groupBy("fingerprint")
    nodes_df = work.store(
        grouped.agg(F.min("key.doc_id").alias("node"), count("*").alias("copies"))
    )
    components_df = connected_components(
        find_hamming_edges(nodes_df, max_distance, shard_size), work
    )
    labelled_df = nodes_df.join(components_df, "node", "left")
    return work.store(
        labelled_df.withColumn("component_id", coalesce("component_id", "node"))
    )


def _sample_fingerprints(nodes_df: DataFrame, shard_size: int) -> np.ndarray:
    """Sample about `_SAMPLE_PER_SHARD` fingerprints per shard, up to roughly `_MAX_SAMPLE` total."""
    fraction = min(
        _SAMPLE_PER_SHARD / shard_size, _MAX_SAMPLE / max(nodes_df.count(), 1)
    )
    sample_df = nodes_df.select("fingerprint").filter(
        xxhash64("fingerprint") / 2.0**64 + 0.5 < fraction
    )
    return np.sort(_fingerprints_to_numpy(sample_df.toArrow()))


def _fingerprints_to_numpy(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _simhash(text: bytes, width: int) -> bytes:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingle_blocks(text, width):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _shingle_blocks(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of `text` in blocks of fewer than 2**16, regardless of text length."""
    words, start, n_words = [], 0, 0
    while start < len(text):
        space_match = _SPACE.search(text, start + _BLOCK_BYTES)
        end = space_match.start() if space_match else len(text)
        new_words = text[start:end].lower().split()
        words = words[max(len(words) - width + 1, 0) :] + new_words
        yield map(b" ".join, zip(*(words[shift:] for shift in range(width))))
        start, n_words = end, n_words + len(new_words)
    if 0 < n_words < width:
        yield iter([b" ".join(words)])
