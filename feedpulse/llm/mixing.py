"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded random order and treated as a circular
sequence. The mix consists of equal-sized blocks, allocated to sources by highest quotient, one
shard at a time. Every shard therefore gets a whole number of blocks per source, and every prefix
of the shards has the target proportions. Each source fills its quotas with consecutive blocks from
a seeded start offset, so no data is repeated until all of it has been sampled once.
"""

import heapq
import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    expr,
    lit,
    regexp_count,
    try_divide,
    xxhash64,
)

from feedpulse.llm.documents import (
    WORD_PATTERN,
    document_key,
    select_documents,
    text_or_empty,
)
from feedpulse.llm.skew import with_exclusive_cumsum
from feedpulse.llm.workspace import materialize, workspace
from feedpulse.operators.relational import collect_if_small, create_local_df

# A mapping from source to weight, or a function that takes the sources (sorted by code point,
# nulls last) and returns their weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Limits the size of the broadcast plan, which has one quota per source and shard.
MAX_QUOTAS = 1_000_000

_MAX_BLOCK_WORDS = 2048
_MIN_BLOCKS_PER_SOURCE = 256

_PLAN_SCHEMA = """
    planned_source string, source_size long, target double, first_word long,
    quotas array<struct<shard: int, begin: long, end: long>>
"""

# In epoch n (`lap`), a document starts at word offset n * source_size + position - first_word of
# its source's sample. A span is the intersection of the document's range with a shard's quota.
_SPANS_SQL = """
    filter(
        flatten(transform(
            transform(sequence(0, {laps}), lap -> lap * source_size + position - first_word),
            begin -> transform(quotas, quota -> named_struct(
                'shard', quota.shard,
                'start', greatest(quota.begin - begin, 0),
                'length', least(quota.end, begin + size) - greatest(quota.begin, begin))))),
        span -> span.length > 0)
"""


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    shards: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Plan a sample of `fraction` times the corpus word count, weighted by `source`.

    Returns one row per document: `doc_id`, `source`, `size` in words, `source_size`, the source's
    `target`, the number of words `taken`, their `spans` (shard, start word, length) and the join
    `key` used by `apply_mix`.

    Each target is capped at `max_epochs` times its source's size, and the excess is redistributed
    to the other sources. Null is treated as a regular source, and sources without a weight are not
    sampled. Null and blank texts count as zero words. IDs may be null, and duplicate rows are
    counted separately. Quotient ties go to the first source, so results are deterministic. Long
    texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    key = document_key("source")
    word_counts_df = documents.select(
        key.alias("key"),
        col("source").cast("string"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        xxhash64(lit(seed), key).alias("draw"),
    )
    with workspace(spark) as work:
        word_counts_df = work.store(word_counts_df)
        source_sizes = _collect_source_sizes(word_counts_df, MAX_QUOTAS // shards)
        plan_df = _allocate_shard_quotas(
            spark, source_sizes, weights, fraction, max_epochs, shards, seed
        )
        positions_df = with_exclusive_cumsum(
            word_counts_df,
            "position",
            col("size"),
            ["draw", "key"],
            work,
            within=["source"],
        )
        joined_df = positions_df.join(
            broadcast(plan_df), expr("source <=> planned_source")
        )
        mix_df = joined_df.withColumn(
            "spans", expr(_SPANS_SQL.format(laps=max_epochs))
        ).selectExpr(
            "key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "aggregate(spans, 0L, (total, span) -> total + span.length) AS taken",
            "spans",
            "key",
        )
        return materialize(mix_df, "mix")


def apply_mix(documents: DataFrame, mix_df: DataFrame) -> DataFrame:
    """Return each document, unchanged, as many times as `mix_df` samples it.

    At most two documents per source are partially sampled. These are rounded to whole copies.
    """
    n_copies = F.round(try_divide("taken", "size")).cast("int")
    sampled_keys_df = mix_df.select(explode(array_repeat("key", n_copies)).alias("key"))
    return select_documents(documents, sampled_keys_df, document_key("source"))


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate `total` in proportion to `weights`, redistributing any excess over `caps`."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def sainte_lague(
    votes: np.ndarray, limits: np.ndarray, initial_seats: np.ndarray, total_seats: int
) -> np.ndarray:
    """Extend `initial_seats` to `total_seats` by highest quotient, votes / (2 * seats + 1).

    No party exceeds its limit. Seats with quotients above a threshold found by bisection are
    allocated in bulk, so the cost does not depend on the number of seats.
    """

    def allocate_at_threshold(threshold: float) -> np.ndarray:
        return np.clip(
            np.floor((votes / threshold + 1) / 2), initial_seats, limits
        ).astype(np.int64)

    low, high = 0.0, votes.max(initial=0) + 1
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (
            (low, mid)
            if allocate_at_threshold(mid).sum() < total_seats
            else (mid, high)
        )
    seats = allocate_at_threshold(high)

    def make_heap_entry(party: int) -> tuple[float, int]:
        return -votes[party] / (2 * seats[party] + 1), party

    heap = sorted(map(make_heap_entry, np.flatnonzero((votes > 0) & (seats < limits))))
    for _ in range(total_seats - seats.sum()):
        if not heap:
            break
        _, party = heapq.heappop(heap)
        seats[party] += 1
        if seats[party] < limits[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return seats


def _collect_source_sizes(
    word_counts_df: DataFrame, max_sources: int
) -> dict[str | None, int]:
    totals = collect_if_small(word_counts_df.groupBy("source").sum("size"), max_sources)
    if totals is None:
        raise ValueError(f"There are more than {max_sources} sources; group them first")
    pairs = zip(*totals.to_pydict().values())
    return dict(sorted(pairs, key=lambda pair: (pair[0] is None, pair[0])))


def _allocate_shard_quotas(
    spark: SparkSession,
    source_sizes: dict[str | None, int],
    weights: Weights,
    fraction: float,
    max_epochs: int,
    shards: int,
    seed: int,
) -> DataFrame:
    """Compute each source's sampling start offset and the word range assigned to each shard."""
    sources = list(source_sizes)
    source_weights = (
        weights(sources)
        if callable(weights)
        else [weights.get(name, 0) for name in sources]
    )
    if len(source_weights) != len(sources) or not all(
        0 <= weight < math.inf for weight in source_weights
    ):
        raise ValueError("Each source needs one finite weight that is not negative")
    caps = max_epochs * np.array(list(source_sizes.values()), np.int64)
    targets = allocate_capped_targets(
        np.array(source_weights, float), caps, fraction * sum(source_sizes.values())
    )

    min_target = targets[targets > 0].min(
        initial=_MAX_BLOCK_WORDS * _MIN_BLOCKS_PER_SOURCE
    )
    block_size = max(int(min_target) // _MIN_BLOCKS_PER_SOURCE, 1)
    n_blocks = round(targets.sum() / block_size)
    cum_blocks = [np.zeros(len(sources), np.int64)]
    for shard in range(1, shards + 1):
        cum_blocks.append(
            sainte_lague(
                targets, caps // block_size, cum_blocks[-1], n_blocks * shard // shards
            )
        )

    rng, rows = np.random.default_rng(seed), []
    for source, target, bounds in zip(
        sources, targets, (np.transpose(cum_blocks) * block_size).tolist()
    ):
        start_offset = block_size * int(
            rng.integers(max(source_sizes[source] // block_size, 1))
        )
        quotas = list(zip(range(shards), bounds, bounds[1:]))
        rows.append((source, source_sizes[source], float(target), start_offset, quotas))
    return create_local_df(spark, rows, _PLAN_SCHEMA)
