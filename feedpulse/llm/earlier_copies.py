"""Find the longest prefix each suffix shares with an earlier one, using only DataFrame operations.

A suffix array entry lies in nested LCP intervals: the longer the prefix, the fewer suffixes share
it and the later it first occurs. The entries on either side can therefore be summarized by a short
list of matches (`steps`), increasing in both length (`run`) and first occurrence (`origin`).

Matches are propagated through the array with one scan in each direction. The scans use a hierarchy
of blocks so that no task has to hold a large interval.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    get,
    least,
    sort_array,
    struct,
    transform,
)

from feedpulse.llm.workspace import Workspace

_BLOCK = 32

# Sort order for propagating matches from each side of a node.
_SIDES = {"left": asc, "right": desc}


def with_earlier_match(entries: DataFrame, work: Workspace) -> DataFrame:
    """Add the best `earlier` match within each entry's `interval` to the materialized `entries`.

    `run` is the length of the longest prefix that the entry's `first` suffix shares with an earlier
    suffix, and `origin` is the earliest suffix with that prefix. `earlier` is null if none matches.
    """
    leaves = entries.withColumns(
        {
            "left": array(_match_struct(col("length"), col("first"))),
            "right": array(_match_struct(col("lcp"), col("first"))),
        }
    )
    matches = concat(_clip_matches(col("from_left"), col("lcp")), "from_right")
    earlier_matches = F.filter(matches, lambda match: match["origin"] < col("first"))
    ranked_matches = transform(
        earlier_matches, lambda match: struct(-match["run"], match.alias("step"))
    )
    best_match = array_min(ranked_matches)["step"]
    return _with_neighbor_matches(leaves, work).select(
        *entries.columns, best_match.alias("earlier")
    )


def _with_neighbor_matches(nodes: DataFrame, work: Workspace) -> DataFrame:
    """Add `from_left` and `from_right`, the matches propagated to each node within its interval.

    A node represents consecutive entries. It holds their minimum `lcp` and the matches it
    contributes as a `left` or `right` neighbor.
    """
    nodes = nodes.withColumn("block", expr(f"index DIV {_BLOCK}"))
    keys = ["interval", "block"]
    node_structs = {
        side: struct("index", "lcp", col(side).alias("steps")) for side in _SIDES
    }
    boundary_intervals = work.store(_find_boundary_intervals(nodes))
    if boundary_intervals.isEmpty():
        nodes = nodes.withColumns({f"from_{side}": _empty_matches() for side in _SIDES})
    else:
        node_lists = (
            sort_array(collect_list(node_structs[s]), s == "left").alias(s)
            for s in _SIDES
        )
        boundary_nodes = nodes.join(boundary_intervals, keys, "semi")
        blocks = boundary_nodes.groupBy(keys).agg(
            F.min("lcp").alias("lcp"), *node_lists
        )
        summaries = {
            s: _propagate_matches(col(s)[0]["steps"], F.slice(s, 2, _BLOCK))
            for s in _SIDES
        }
        blocks = work.store(
            blocks.withColumns(summaries).withColumnRenamed("block", "index")
        )
        block_matches = _with_neighbor_matches(blocks, work)
        block_matches = block_matches.selectExpr(
            "interval", "index AS block", "from_left", "from_right"
        )
        coalesced_columns = {
            f"from_{side}": coalesce(f"from_{side}", _empty_matches())
            for side in _SIDES
        }
        nodes = nodes.join(block_matches, keys, "left").withColumns(coalesced_columns)

    for side, sort_order in _SIDES.items():
        window = Window.partitionBy(keys).orderBy(sort_order("index"))
        preceding_nodes = collect_list(node_structs[side]).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        incoming_matches = _propagate_matches(col(f"from_{side}"), col("between"))
        nodes = nodes.withColumn("between", preceding_nodes).withColumn(
            f"from_{side}", incoming_matches
        )
    return nodes.drop("block", "between")


def _find_boundary_intervals(nodes: DataFrame) -> DataFrame:
    """Return each `interval` that crosses a block boundary, with the `block` on either side."""
    block_starts = nodes.filter(f"index % {_BLOCK} = 0").select("interval", "block")
    block_ends = nodes.filter(f"(index + 1) % {_BLOCK} = 0").selectExpr(
        "interval", "block + 1 AS block"
    )
    crossings = block_starts.join(block_ends, ["interval", "block"])
    return crossings.selectExpr("interval", "explode(array(block - 1, block)) AS block")


def _propagate_matches(steps: Column, nodes: Column) -> Column:
    """Propagate the matches in `steps` through `nodes`, merging in each node's own matches."""

    def merge_node(steps: Column, node: Column) -> Column:
        earlier_matches = F.filter(
            steps, lambda match: match["origin"] < node["steps"][0]["origin"]
        )
        merged_matches = concat(
            _clip_matches(earlier_matches, node["lcp"]), node["steps"]
        )
        # Bind the array to a lambda argument so it is evaluated once rather than per element.
        return transform(array(merged_matches), _filter_increasing_matches)[0]

    return aggregate(nodes, steps, merge_node)


def _filter_increasing_matches(steps: Column) -> Column:
    return F.filter(
        steps, lambda match, i: (i == 0) | (get(steps, i - 1)["run"] < match["run"])
    )


def _clip_matches(steps: Column, lcp: Column) -> Column:
    return transform(
        steps, lambda match: _match_struct(least(match["run"], lcp), match["origin"])
    )


def _empty_matches() -> Column:
    return F.slice("left", 1, 0)


def _match_struct(run: Column, origin: Column) -> Column:
    return struct(run.alias("run"), origin.alias("origin"))
