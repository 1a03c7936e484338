"""Embed posts as the mean of their word vectors."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    try_divide,
    zeroifnull,
)

from feedpulse.functions import matrices
from feedpulse.functions.expressions import expand_struct
from feedpulse.operators.copies import count_by_text, total_copies
from feedpulse.operators.points import Points
from feedpulse.operators.relational import join_word_lists
from feedpulse.operators.tokens import with_tokens
from feedpulse.scratch import stored

MAX_BROADCAST_BYTES = 256 << 20

# Memory overhead per word in a Python dictionary, excluding the word's characters.
_WORD_OVERHEAD_BYTES = 120


class WordVectors:
    """Embeds tokenized posts using a lookup `table` with one `vector` per `word`.

    A post's vector is the mean over its in-vocabulary tokens, including duplicates, or all zeros
    if it has none. A table of up to `max_broadcast_bytes` is broadcast on first use to avoid a
    shuffle. A larger table is joined to the tokens.
    """

    def __init__(
        self, table: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self.table = table.select("word", col("vector").cast("array<float>"))
        width = zeroifnull(array_size("vector"))
        row_bytes = octet_length("word") + _WORD_OVERHEAD_BYTES + 4 * width
        min_width, max_width, n_bytes = self.table.agg(
            F.min(width), F.max(width), F.sum(row_bytes)
        ).first()
        if not max_width:
            raise ValueError("There are no word vectors")
        if min_width != max_width:
            raise ValueError(
                f"Word vectors must have one width, not {min_width} to {max_width}"
            )
        self.width: int = max_width
        self.is_broadcast: bool = n_bytes <= max_broadcast_bytes

    @cached_property
    def _vocabulary(self) -> Broadcast:
        entries = self.table.toArrow().sort_by("word")
        word_to_index = {
            word: index for index, word in enumerate(entries["word"].to_pylist())
        }
        matrix = pc.list_flatten(entries["vector"]).to_numpy().reshape(-1, self.width)
        return self.table.sparkSession.sparkContext.broadcast((word_to_index, matrix))

    def points(self, posts: DataFrame) -> Points:
        """Convert tokenized `posts` to `Points`."""
        if not self.is_broadcast:
            return Points.from_vectors(self._joined_means(posts), self.width)
        vocabulary = self._vocabulary

        def compute_mean_vectors(token_lists: pa.Array) -> np.ndarray:
            word_to_index, matrix = vocabulary.value
            return matrices.segment_means(
                matrix, *_lookup_token_indices(token_lists, word_to_index)
            )

        return Points(posts, self.width, "tokens", compute_mean_vectors)

    @contextmanager
    def stored_points(
        self, posts: DataFrame, partition_by: str | None = None
    ) -> Iterator[Points]:
        """Yield materialized `points`, so multiple passes share a single vocabulary lookup."""
        points = self._numbered(posts) if self.is_broadcast else self.points(posts)
        with stored(points.frame.drop("tokens"), partition_by) as stored_df:
            yield points.over(stored_df)

    def count_matches(self, posts: DataFrame) -> DataFrame:
        """Add `n_matched`, the number of in-vocabulary tokens in each post."""
        if not self.is_broadcast:
            words_df = self.table.select("word")
            joined_df = join_word_lists(posts, col("tokens"), words_df, _match_count())
            return joined_df.fillna({"n_matched": 0})
        vocabulary = self._vocabulary

        def count_batch_matches(token_lists: pa.Array) -> pa.Array:
            _, counts = _lookup_token_indices(token_lists, vocabulary.value[0])
            return pa.array(counts, pa.int32())

        return posts.withColumn(
            "n_matched", arrow_udf(count_batch_matches, "int")("tokens")
        )

    def embed(self, posts: DataFrame) -> DataFrame:
        """Add `n_matched` and the mean `vector`."""
        if not self.is_broadcast:
            return self._joined_means(posts, _match_count()).fillna({"n_matched": 0})
        vocabulary = self._vocabulary

        @arrow_udf("n_matched int, vector array<double>")
        def embed_batch(token_lists: pa.Array) -> pa.Array:
            word_to_index, matrix = vocabulary.value
            indices, counts = _lookup_token_indices(token_lists, word_to_index)
            means = matrices.to_list_array(
                matrices.segment_means(matrix, indices, counts)
            )
            return pa.StructArray.from_arrays(
                [np.int32(counts), means], ["n_matched", "vector"]
            )

        return expand_struct(posts, embed_batch("tokens"))

    def _numbered(self, posts: DataFrame) -> Points:
        vocabulary = self._vocabulary

        def encode_tokens(token_lists: pa.Array) -> pa.Array:
            indices, counts = _lookup_token_indices(token_lists, vocabulary.value[0])
            offsets = np.append(0, counts.cumsum())
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), indices.astype(np.int32)
            )

        def compute_mean_vectors(index_lists: pa.Array) -> np.ndarray:
            counts = pc.list_value_length(index_lists).to_numpy()
            return matrices.segment_means(
                vocabulary.value[1], index_lists.flatten().to_numpy(), counts
            )

        encoded_df = posts.withColumn(
            "word_rows", arrow_udf(encode_tokens, "array<int>")("tokens")
        )
        return Points(encoded_df, self.width, "word_rows", compute_mean_vectors)

    def _joined_means(self, posts: DataFrame, *extra_aggs: Column) -> DataFrame:
        mean = array(*[avg(col("vector")[index]) for index in range(self.width)])
        joined_df = join_word_lists(
            posts, col("tokens"), self.table, *extra_aggs, mean.alias("vector")
        )
        zeros = array_repeat(lit(0.0), self.width)
        return joined_df.withColumn("vector", coalesce("vector", zeros))


def compute_coverage_by_language(tweets: DataFrame, vectors: WordVectors) -> DataFrame:
    """Compute tokenizer and vocabulary coverage per language, using 'und' for a null language."""
    texts_df = count_by_text(tweets, coalesce("lang", lit("und")).alias("lang"))
    match_counts_df = vectors.count_matches(with_tokens(texts_df, keep_empty=True))
    has_tokens = col("tokens").isNotNull()
    n_tokens = F.sum(zeroifnull(array_size("tokens")) * col("copies"))
    n_matched = F.sum(col("n_matched") * col("copies"))
    return match_counts_df.groupBy("lang").agg(
        total_copies().alias("n_rows"),
        total_copies(~has_tokens).alias("n_without_tokens"),
        total_copies(has_tokens & (col("n_matched") == 0)).alias("n_unmatched"),
        n_tokens.alias("n_tokens"),
        n_matched.alias("n_matched"),
        try_divide(n_matched, n_tokens).alias("coverage"),
    )


def _match_count() -> Column:
    return count("*").cast("int").alias("n_matched")


def _lookup_token_indices(
    token_lists: pa.Array, word_to_index: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix row indices of in-vocabulary tokens, in order, and their count per list."""
    tokens = pc.dictionary_encode(token_lists.flatten())
    vocab_indices = [
        word_to_index.get(word, -1)
        for word in tokens.dictionary.to_numpy(zero_copy_only=False)
    ]
    indices = np.array(vocab_indices, dtype=np.int64)[tokens.indices.to_numpy()]
    lengths = pc.list_value_length(token_lists).fill_null(0).to_numpy()
    parent_indices = np.repeat(np.arange(len(token_lists)), lengths)
    in_vocab = indices >= 0
    return indices[in_vocab], np.bincount(
        parent_indices[in_vocab], minlength=len(token_lists)
    )
