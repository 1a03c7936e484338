"""Suffix array construction by distributed prefix doubling, using only DataFrame operations.

A suffix's rank gives the sort order of its first h symbols. Pairing it with the rank h symbols
ahead gives the order of its first 2h symbols, so sorting the pairs doubles the depth
(Manber and Myers, 1993). Equal pairs are aggregated before sorting, so a repeated passage is a
single row in the sort, however often it occurs.

A symbol that occurs only once cannot be part of a repeat, so sequences are split into runs of
repeated symbols. A run is excluded from later rounds once the depth covers its full length. Each
suffix keeps the list of its ranks, and those lists sort in the same order as the suffixes.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    element_at,
    expr,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
)

from feedpulse.llm.skew import salted_join, with_exclusive_cumsum
from feedpulse.llm.workspace import Workspace

# Rank for positions past the end of a suffix. Sorts before all other ranks.
_END_SENTINEL = -1

# Common prefix lengths are computed from the ranks of every Nth round.
_ROUNDS_PER_PROBE = 5


class SuffixArray(NamedTuple):
    """The `suffixes` with their `ranks`, and the suffix array `entries`, keyed by `index`.

    Each entry represents `copies` equal suffixes. It holds their `ranks` and `length`, the `first`
    occurrence, and `lcp`, the length of the longest common prefix with the previous entry.
    """

    suffixes: DataFrame
    entries: DataFrame


def build_suffix_array(symbols: DataFrame, ws: Workspace) -> SuffixArray:
    """Sort the suffixes of materialized `symbols` (`sequence`, contiguous `position`, `symbol`).

    Other columns are passed through. `first` is the minimum struct of all columns except `symbol`.
    """
    passthrough_cols = symbols.drop("symbol").columns
    rank_lookup = _rank_keys(symbols, ["symbol"], ws, min_copies=2)
    repeated = salted_join(symbols, rank_lookup, ["symbol"]).selectExpr(
        *passthrough_cols, "array(rank) AS ranks"
    )
    ranked = _with_lengths(repeated)
    columns, rounds, finished = ranked.columns, [], []
    while True:
        offset = 1 << len(rounds)
        rank = element_at("ranks", -1)
        tail_rank = when(
            col("length") > offset, lead(rank, offset).over(_sequence_window())
        )
        pairs = ws.store(
            ranked.withColumns(
                {"head": rank, "tail": tail_rank.otherwise(_END_SENTINEL)}
            )
        )
        rounds.append(pairs)
        is_active = col("stretch") > offset
        finished.append(pairs.filter(~is_active))
        rank_lookup = _rank_keys(pairs.filter(is_active), ["head", "tail"], ws)
        # If doubling the depth splits no rank group, the ranks have converged.
        if rank_lookup.groupBy("head").count().filter("count > 1").isEmpty():
            finished.append(
                pairs.filter(is_active).withColumn("ranks", _append_rank("head"))
            )
            break
        ranked_pairs = salted_join(
            pairs.filter(is_active), rank_lookup, ["head", "tail"]
        )
        ranked = ranked_pairs.withColumn("ranks", _append_rank("rank")).select(columns)

    suffixes = reduce(DataFrame.union, finished).select(
        *passthrough_cols, "length", "ranks"
    )
    entries = suffixes.groupBy("ranks", "length").agg(
        count("*").alias("copies"), F.min(struct(*passthrough_cols)).alias("first")
    )
    indexed = with_exclusive_cumsum(entries, "index", lit(1), ["ranks"], ws)
    return SuffixArray(suffixes, _with_lcp(indexed, rounds, ws))


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("position")


def _append_rank(rank_col: str) -> Column:
    return array_append("ranks", col(rank_col))


def _rank_keys(
    df: DataFrame, keys: Sequence[str], ws: Workspace, min_copies: int = 1
) -> DataFrame:
    """Assign an order-preserving `rank` to distinct `keys` with at least `min_copies` rows."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("copies"))
    sorted_keys = key_counts.filter(col("copies") >= min_copies).orderBy(*keys)
    return ws.store(sorted_keys.withColumn("rank", monotonically_increasing_id()))


def _with_lengths(suffixes: DataFrame) -> DataFrame:
    """Add each suffix's `length` up to the next gap, and the length of its run as `stretch`."""
    n_skipped = col("position") - row_number().over(_sequence_window())
    run_window = Window.partitionBy("sequence", "n_skipped")
    lengths = {
        "length": F.max("position").over(run_window) + 1 - col("position"),
        "stretch": count("*").over(run_window),
    }
    return (
        suffixes.withColumn("n_skipped", n_skipped)
        .withColumns(lengths)
        .drop("n_skipped")
    )


def _with_lcp(entries: DataFrame, rounds: list[DataFrame], ws: Workspace) -> DataFrame:
    """Add `lcp`. Adjacent entries whose ranks match for n rounds have 2**(n - 1) <= lcp < 2**n."""
    previous = entries.selectExpr(
        "index + 1 AS index", "struct(first, ranks, length) AS previous"
    )
    n_matching_ranks = "size(filter(ranks, (rank, n) -> rank = get(previous.ranks, n)))"
    limit = expr(f"shiftleft(1L, {n_matching_ranks})")
    bounds = {
        "lcp": least("length", "previous.length", shiftright(limit, 1)).cast("int"),
        "at_most": least("length", "previous.length", limit - 1).cast("int"),
    }
    bounded = ws.store(entries.join(previous, "index", "left").withColumns(bounds))
    unresolved = bounded.filter("lcp < at_most")
    for round_index in reversed(range(0, len(rounds) - 2, _ROUNDS_PER_PROBE)):
        unresolved = _narrow_lcp_bounds(
            unresolved, rounds[round_index], 1 << round_index
        )
    resolved = bounded.filter("lcp = at_most").unionByName(ws.store(unresolved))
    return resolved.drop("previous", "at_most")


def _narrow_lcp_bounds(
    adjacent_pairs: DataFrame, ranked: DataFrame, depth: int
) -> DataFrame:
    """Narrow [`lcp`, `at_most`] to at most `depth` values by comparing ranks of that depth."""
    probes = adjacent_pairs.withColumn(
        "probe", expr(f"explode(sequence(lcp, at_most, {depth}))")
    )
    for rank_col, suffix_col in ("own", "first"), ("other", "previous.first"):
        join_key = expr(
            f"struct({suffix_col}.sequence AS sequence, {suffix_col}.position + probe AS position)"
        )
        ranks = ranked.selectExpr(
            "struct(sequence, position) AS at", f"head AS {rank_col}"
        )
        probes = probes.withColumn("at", join_key).join(ranks, "at", "left")
    terminal_probes = probes.filter(f"probe + {depth} > at_most OR own != other")
    narrowed = terminal_probes.groupBy(adjacent_pairs.drop("lcp").columns).agg(
        F.min("probe").alias("lcp")
    )
    return narrowed.withColumn("at_most", least("at_most", col("lcp") + depth - 1))
