"""Near-duplicate embedding detection using p-stable LSH and exact cosine verification.

Identical vectors are deduplicated into one *point*, which is hashed into several LSH tables. Most
bucket collisions are false positives, so candidates are prefiltered with compact sketches, and a
vector is shuffled only to buckets where it may have a match. Hot buckets are compared in tiles of
bounded size. Each tile emits a count and one edge per point instead of all matching pairs, and a
pair is counted only in the first table where it collides.

By the triangle inequality, points within half the threshold angle of a hot bucket's pivot all match
each other. Link counts for such a *clique* follow from its size, so its internal tiles are skipped.

Hot buckets are detected from a sample of the points. Sampling only affects how a bucket's work is
partitioned: every point is hashed and every bucket is searched.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    min_by,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from feedpulse.llm.batches import split_batches, rebatch_by_group
from feedpulse.llm.components import connected_components, label_components
from feedpulse.llm.sign_sketches import (
    compute_sign_sketches,
    sketch_distances,
    max_sketch_distance,
)
from feedpulse.llm.skew import salted_join
from feedpulse.llm.stable_hashing import StableHashes
from feedpulse.llm.workspace import Workspace, materialize, workspace

# Spark orders NaN above infinity, so one comparison excludes both.
_IS_USABLE = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""

# Prevents rounding errors from including a point that lies just outside a clique.
_ANGLE_MARGIN = 1e-6

_SKETCH = "sketch_low", "sketch_high"

# Expected sample count for a bucket that fills one tile; enough to detect multi-tile buckets.
_PROBES_PER_TILE = 16

_ROWS_PER_PRODUCT = 192
_ROWS_PER_SCREENING = 1 << 14
_BYTES_PER_HASHING = 256 << 10


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    tile_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Reads `vec_id`, `embedding` and `label`, and returns `vec_id`, `n_links`, `component_id` and
    `kept` for each input row.

    Vectors are linked only if they have the same label and dimension and their double-precision
    cosine similarity is at least `min_cosine`. A pair exactly at the threshold is found with
    probability `recall`, and closer pairs with higher probability. The smallest id in a component
    is used as its `component_id` and marked as kept.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite
    element, have no links. Rows with a null id have no links or component and are kept. Duplicate
    rows link to each other, and rows with the same id belong to the same component. Other columns
    are ignored, and empty input returns no rows.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    digest = unhex(sha2(to_json(struct("label", "embedding")), 256))
    columns = [
        col("vec_id").cast("long"),
        when(expr(_IS_USABLE), digest).alias("digest"),
    ]
    vectors = embeddings.select(*columns, "label", "embedding")
    with workspace(embeddings.sparkSession) as ws:
        vectors = ws.store(vectors)
        points = ws.store(_distinct_valid_vectors(vectors))
        max_space_size = points.groupBy("space").count().agg(F.max("count")).first()[0]
        hashes = StableHashes.for_cosine(min_cosine, recall, max_space_size or 0, seed)
        hot_buckets = ws.store(_find_hot_buckets(points, hashes, tile_size))
        cliques = _find_cliques(
            points, _assign_lsh_buckets(points, hashes), hot_buckets, min_cosine, ws
        )
        points = _with_clique(points, ws.store(cliques))
        # Rehashing is cheaper than materializing the bucket entries and joining them to cliques.
        layouts = ws.store(
            _plan_bucket_blocks(points, hashes, hot_buckets, tile_size, ws)
        )
        tiles = _assign_tiles(_assign_lsh_buckets(points, hashes, "clique"), layouts)
        tiles = ws.store(_promising(tiles, min_cosine))
        tiles = tiles.join(points.drop("digest", "clique"), "point")
        tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node", "point")
        find_pairs = partial(_find_similar_pairs, hashes=hashes, min_cosine=min_cosine)
        matches = ws.store(
            tiles.mapInArrow(find_pairs, "point long, n long, node long, peer long")
        )
        return materialize(
            _label_duplicates(vectors, points, matches, ws), "embedding-components"
        )


def _distinct_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate the valid vectors. Only vectors in the same `space` are comparable."""
    valid_vectors = vectors.filter("digest IS NOT NULL")
    points = valid_vectors.groupBy(
        "digest", xxhash64("label", size("embedding")).alias("space")
    ).agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    return points.withColumn("point", monotonically_increasing_id())


def _assign_lsh_buckets(
    points: DataFrame, hashes: StableHashes, *extra_cols: str
) -> DataFrame:
    """Return one row per `point` and LSH `table`, with the point's `bucket` and sketch."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BYTES_PER_HASHING):
            unit_vectors = _to_unit_vectors(batch["embedding"])
            buckets = hashes.buckets(unit_vectors) ^ batch["space"].to_numpy()[:, None]
            rows, tables = np.indices(buckets.shape).reshape(2, -1)
            columns = {name: batch[name].take(rows) for name in ("point", *extra_cols)}
            sketches = dict(
                zip(_SKETCH, compute_sign_sketches(unit_vectors, hashes.seed)[:, rows])
            )
            yield pa.record_batch(
                columns | {"table": tables, "bucket": buckets.ravel()} | sketches
            )

    schema = ", ".join(
        f"{name} long" for name in ("point", *extra_cols, "table", "bucket", *_SKETCH)
    )
    return points.select("point", *extra_cols, "space", "embedding").mapInArrow(
        hash_batches, schema
    )


def _find_hot_buckets(
    points: DataFrame, hashes: StableHashes, tile_size: int
) -> DataFrame:
    """Return buckets with estimated size (`copies`) above `tile_size`, with a pivot as `clique`."""
    sample_step = max(tile_size // _PROBES_PER_TILE, 1)
    sample = _assign_lsh_buckets(
        points.filter(xxhash64("digest") % sample_step == 0), hashes
    )
    buckets = sample.groupBy("bucket").agg(
        (count("*") * sample_step).alias("copies"),
        min_by("point", xxhash64("point")).alias("clique"),
    )
    return buckets.filter(col("copies") > tile_size)


def _find_cliques(
    points: DataFrame,
    entries: DataFrame,
    hot_buckets: DataFrame,
    min_cosine: float,
    ws: Workspace,
) -> DataFrame:
    """Return each `point` close to the pivot of its largest hot bucket, along with that pivot."""
    candidates = salted_join(entries.select("point", "bucket"), hot_buckets, ["bucket"])
    assigned = candidates.groupBy("point").agg(
        expr("max(struct(copies, clique)).clique AS clique")
    )
    pivots = hot_buckets.groupBy("clique").agg(F.max("copies").alias("copies"))
    pivots = pivots.join(
        points.selectExpr("point AS clique", "embedding AS pivot"), "clique"
    )
    assigned_vectors = assigned.join(points.select("point", "embedding"), "point")
    pivot_pairs = salted_join(assigned_vectors, ws.store(pivots), ["clique"])
    half_angle = max(math.acos(min_cosine) / 2 - _ANGLE_MARGIN, 0)
    is_close = _cosine("embedding", "pivot") > math.cos(half_angle)
    return pivot_pairs.filter(is_close).select("point", "clique")


def _with_clique(frame: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add each `point`'s `clique`. Points outside all cliques get a unique negative clique id."""
    joined = frame.join(cliques, "point", "left")
    return joined.withColumn("clique", expr("coalesce(clique, -1 - point)"))


def _plan_bucket_blocks(
    points: DataFrame,
    hashes: StableHashes,
    hot_buckets: DataFrame,
    tile_size: int,
    ws: Workspace,
) -> DataFrame:
    """Compute the block layout of each bucket that is hot or contains clique members.

    The largest clique gets `n_apart` dedicated blocks, and the other points share `n_mixed` blocks.
    """
    clique_buckets = _assign_lsh_buckets(
        points.filter("clique >= 0"), hashes
    ).selectExpr("bucket", "1L AS copies")
    target_buckets = clique_buckets.union(
        hot_buckets.select("bucket", "copies")
    ).groupBy("bucket")
    target_buckets = ws.store(target_buckets.agg(F.sum("copies").alias("copies")))
    entries = _assign_lsh_buckets(points, hashes, "clique").select(
        "point", "bucket", "clique"
    )
    members = salted_join(entries, target_buckets, ["bucket"])
    sizes = members.groupBy("bucket", "clique").count().groupBy("bucket")
    sizes = sizes.agg(
        F.sum("count").alias("copies"), expr("max(struct(count, clique)) AS top")
    )
    return sizes.selectExpr(
        "bucket",
        "copies",
        f"if(copies > {tile_size}, top.clique, NULL) AS apart",
        f"ceil((copies - top.count) / {tile_size}) AS n_mixed",
        f"if(copies > {tile_size}, ceil(top.count / {tile_size}), 0) AS n_apart",
    )


def _assign_tiles(entries: DataFrame, layouts: DataFrame) -> DataFrame:
    """Replicate each entry to every `tile` (a pair of blocks in its bucket) that it belongs to.

    A bucket without a layout is one block. A clique's blocks are not paired with each other.
    """
    with_layout = salted_join(entries, layouts, ["bucket"], "left").fillna(
        {"n_mixed": 1, "n_apart": 0}
    )
    replicated = with_layout.filter("n_mixed > 0").selectExpr(
        "*",
        """if(clique = apart, n_mixed + pmod(xxhash64(point), n_apart),
            pmod(xxhash64(point), n_mixed)) AS block""",
        "explode(sequence(0, n_mixed - 1 + if(clique = apart, 0, n_apart))) AS partner",
    )
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    return replicated.withColumn("tile", tile).select(
        "point", "table", *_Seats._fields, *_SKETCH
    )


class _Seats(NamedTuple):
    """Per-row `tile` assignments: the row's `block` and the `partner` block to compare it with."""

    tile: np.ndarray
    block: np.ndarray
    partner: np.ndarray
    clique: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Seats":
        return cls(*(rows[name].to_numpy() for name in cls._fields))

    def facing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Filter row pairs to those in partner blocks of the same tile and in different cliques."""
        is_candidate = (self.tile[left] == self.tile[right]) & (
            self.partner[left] == self.block[right]
        )
        return np.stack([left, right])[
            :, is_candidate & (self.clique[left] != self.clique[right])
        ]


def _promising(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Prefilter `tiles` to rows that have a candidate within the maximum sketch distance."""
    max_distance = max_sketch_distance(min_cosine)

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, ["tile"], _ROWS_PER_SCREENING):
            assignments = _Seats.of(rows)
            sketches = np.stack([rows[name] for name in _SKETCH])
            left = np.arange(len(rows))
            has_candidate = np.zeros(len(rows), bool)
            n_following = (
                assignments.tile.searchsorted(assignments.tile, "right") - 1 - left
            )
            for offset in range(1, n_following.max() + 1):
                left = left[n_following[left] >= offset]
                distances = sketch_distances(
                    sketches.take(left, 1), sketches.take(left + offset, 1)
                )
                close_rows = left[distances <= max_distance]
                has_candidate[assignments.facing(close_rows, close_rows + offset)] = (
                    True
                )
            yield from rows.drop_columns(list(_SKETCH)).filter(
                has_candidate
            ).to_batches()

    partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(filter_by_sketch, tiles.drop(*_SKETCH).schema)


def _label_duplicates(
    vectors: DataFrame, points: DataFrame, matches: DataFrame, ws: Workspace
) -> DataFrame:
    members = points.selectExpr("point", "digest", "node", "clique", "copies AS own")
    clique_stats = members.filter("clique >= 0").groupBy("clique")
    clique_stats = ws.store(
        clique_stats.agg(F.sum("own").alias("copies"), F.min("node").alias("peer"))
    )
    match_counts = matches.groupBy("point").agg(F.sum("n").alias("n"))
    point_stats = salted_join(members, clique_stats, ["clique"], "left").join(
        match_counts, "point", "left"
    )
    n_links = "coalesce(copies, own) - 1 + coalesce(n, 0) AS n_links"
    point_stats = ws.store(
        point_stats.selectExpr("digest", "node", "peer", n_links, "own AS copies")
    )

    valid_vectors = vectors.select("vec_id", "digest").filter("digest IS NOT NULL")
    valid_rows = ws.store(
        salted_join(valid_vectors, point_stats, ["digest"]).select(
            "vec_id", "node", "n_links"
        )
    )
    edges = matches.select("node", "peer").union(
        point_stats.select("node", "peer").dropna()
    )
    components = connected_components(
        edges.union(valid_rows.select("vec_id", "node")), ws
    )
    invalid_rows = vectors.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links"
    )
    labelled = (
        valid_rows.drop("node")
        .union(invalid_rows)
        .join(components, expr("vec_id = node"), "left")
    )
    labelled = labelled.selectExpr(
        "vec_id", "n_links", "nvl(component_id, vec_id) AS component_id"
    )
    return labelled.withColumn("kept", expr("vec_id <=> component_id"))


def _cosine(left: str, right: str) -> Column:
    @arrow_udf("double")
    def cosine(vectors: pa.Array, other_vectors: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(pa.concat_arrays([vectors, other_vectors]))
        return pa.array(
            (unit_vectors[: len(vectors)] * unit_vectors[len(vectors) :]).sum(axis=1)
        )

    return cosine(left, right)


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize valid `vectors` into matrix rows, zero-padding the shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    starts = lengths.cumsum() - lengths
    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    unit_vectors = np.zeros((len(vectors), lengths.max(initial=0)))
    unit_vectors[np.arange(unit_vectors.shape[1]) < lengths[:, None]] = values
    return unit_vectors


def _find_similar_pairs(
    batches: Iterator[pa.RecordBatch], hashes: StableHashes, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """For each point with new links in a tile, yield the link count `n` and a connected `peer`."""
    for tiles in rebatch_by_group(batches, ["tile"], _ROWS_PER_PRODUCT):
        unit_vectors = _to_unit_vectors(tiles["embedding"].combine_chunks())
        columns = "space", "table", "copies", "node", "point"
        space, table, copies, node, point = (tiles[name].to_numpy() for name in columns)
        is_close = (unit_vectors @ unit_vectors.T >= min_cosine) & (
            space[:, None] == space
        )
        left, right = _Seats.of(tiles).facing(*np.nonzero(np.triu(is_close, 1)))
        if not len(left):
            continue
        buckets = np.zeros((len(unit_vectors), hashes.tables), np.int64)
        matched_rows = np.union1d(left, right)
        buckets[matched_rows] = hashes.buckets(unit_vectors[matched_rows])
        is_first_collision = (buckets[left] == buckets[right]).argmax(axis=1) == table[
            left
        ]
        pairs = np.column_stack([left, right])[is_first_collision]

        n_links = np.zeros(len(unit_vectors), np.int64)
        np.add.at(n_links, pairs, copies[pairs[:, ::-1]])
        peers = node[label_components(len(unit_vectors), pairs)]
        matches = pa.record_batch(
            {"point": point, "n": n_links, "node": node, "peer": peers}
        )
        yield matches.filter(n_links > 0)
