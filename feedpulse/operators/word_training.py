"""Word embedding training and valence prediction from the feed."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_list,
    count,
    explode,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    when,
)

from feedpulse.functions import matrices
from feedpulse.operators.clustering import DEFAULT_SEED
from feedpulse.operators.embedding import WordVectors
from feedpulse.operators.points import Points
from feedpulse.scratch import materialize

_OCCURRENCE_SENTINEL = -1

# Oversampling helps subspace iteration converge to the top singular vectors.
_OVERSAMPLING_DIMS = 20
_SUBSPACE_ITERATIONS = 3

# Lexicon words whose length is a multiple of this are held out for evaluation.
_HOLD_OUT_LENGTH = 5


def train_vectors(
    token_lists: DataFrame,
    width: int = 100,
    min_count: int = 5,
    window: int = 5,
    seed: int = DEFAULT_SEED,
    n_contexts: int = 2048,
) -> DataFrame:
    """Train embeddings for the words that occur at least `min_count` times.

    `token_lists` has the schema of `tokens.token_lists`. The result has `word`, `n_occurrences`
    and a unit-length `vector`.

    Each word is represented by the PMI-like ratio of observed to expected co-occurrences with each
    context within `window` tokens, then reduced to `width` dimensions by truncated SVD. Levy and
    Goldberg (2014) showed that skip-gram training factorizes a similar matrix. Unlike MLlib's
    Word2Vec, which copies the whole vocabulary to every task, this keeps it distributed, and the
    result does not depend on the partitioning.

    Context words are hashed into `n_contexts` buckets, so a larger vocabulary has collisions.
    More buckets distinguish rare words better, at a proportional memory cost.
    """
    cooccurrences = _count_cooccurrences(token_lists, window, n_contexts)
    words = materialize(
        cooccurrences.filter(col("n_occurrences") >= min_count), "word-contexts"
    )
    count_points = _build_cooccurrence_points(
        words, n_contexts, lambda counts, *_: counts
    )
    context_totals = count_points.total(lambda matrix, _: matrix.sum(axis=0))
    context_probs = context_totals / max(context_totals.sum(), 1)

    def compute_association(
        counts: np.ndarray, rows: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        values = np.log1p(
            counts / (np.bincount(rows, counts)[rows] * context_probs[contexts])
        )
        return values / np.sqrt(np.bincount(rows, values**2))[rows]

    points = _build_cooccurrence_points(words, n_contexts, compute_association)
    singular_vectors = _compute_top_singular_vectors(points, width, seed)

    def project(matrix: np.ndarray) -> list[pa.Array]:
        vectors = matrix @ singular_vectors
        normalized = vectors / np.sqrt(matrices.sq_norms(vectors))[:, None]
        return [matrices.to_list_array(normalized.astype(np.float32))]

    return points.derive(project, "vector array<float>").drop("contexts")


def predict_valences(vectors: WordVectors, lexicon: DataFrame) -> DataFrame:
    """Return each word's `known_valence`, if any, and the valence predicted from its vector.

    The model is a least-squares linear regression on the lexicon words with `word_role` 'train'.
    The 'test' words are held out and the 'new' words are not in the lexicon.
    """
    labels = lexicon.select("word", col("valence").alias("known_valence"))
    role = (
        when(col("known_valence").isNull(), "new")
        .when(length("word") % _HOLD_OUT_LENGTH == 0, "test")
        .otherwise("train")
    )
    words = vectors.table.join(labels, "word", "left").withColumn("word_role", role)
    points = Points.from_vectors(words, vectors.width)

    def compute_gram_matrix(
        matrix: np.ndarray, _: np.ndarray, valences: np.ndarray
    ) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(matrix)), matrix, valences])
        return augmented.T @ augmented

    train_points = points.over(words.filter(col("word_role") == "train"))
    gram_matrix = train_points.total(compute_gram_matrix, "known_valence")
    coefficients = np.linalg.lstsq(
        gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=None
    )[0]

    def predict(matrix: np.ndarray) -> list[np.ndarray]:
        return [coefficients[0] + matrix @ coefficients[1:]]

    predictions = points.derive(predict, "predicted_valence double")
    return predictions.select("word", "word_role", "known_valence", "predicted_valence")


def compute_holdout_mse(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of 'test' words and their mean squared prediction error."""
    error = col("predicted_valence") - col("known_valence")
    return predictions.filter(col("word_role") == "test").agg(
        count("*").alias("n_words"), avg(error * error).alias("mean_sq_error")
    )


def _count_cooccurrences(
    token_lists: DataFrame, window: int, n_contexts: int
) -> DataFrame:
    """Count each word's occurrences and hashed `contexts`. The window includes the word itself."""
    hashed = transform("tokens", lambda token: pmod(F.hash(token), n_contexts))
    occurrences = token_lists.withColumn("hashed", hashed).select(
        "copies", "hashed", posexplode("tokens").alias("place", "word")
    )
    window_start = greatest(col("place") - window, lit(0))
    contexts = F.slice(
        "hashed", window_start + 1, col("place") + window + 1 - window_start
    )
    # Append a sentinel per occurrence so that the same shuffle also computes the word counts.
    entries = occurrences.select(
        "word",
        "copies",
        explode(array_append(contexts, _OCCURRENCE_SENTINEL)).alias("context"),
    )
    counts = entries.groupBy("word", "context").agg(F.sum("copies").alias("count"))
    is_context = col("context") != _OCCURRENCE_SENTINEL
    return counts.groupBy("word").agg(
        F.sum(when(~is_context, col("count"))).alias("n_occurrences"),
        collect_list(when(is_context, struct("context", "count"))).alias("contexts"),
    )


def _build_cooccurrence_points(
    words: DataFrame, n_contexts: int, weight_fn: Callable[..., np.ndarray]
) -> Points:
    """Convert sparse `contexts` to dense vectors of `weight_fn(counts, rows, contexts)` values."""

    def to_matrix(sparse_rows: pa.Array) -> np.ndarray:
        contexts, counts = (
            field.to_numpy() for field in sparse_rows.flatten().flatten()
        )
        rows = np.repeat(
            np.arange(len(sparse_rows)), pc.list_value_length(sparse_rows).to_numpy()
        )
        matrix = np.zeros((len(sparse_rows), n_contexts))
        matrix[rows, contexts] = weight_fn(counts, rows, contexts)
        return matrix

    return Points(words, n_contexts, "contexts", to_matrix)


def _compute_top_singular_vectors(points: Points, n: int, seed: int) -> np.ndarray:
    """Approximate the top `n` right singular vectors by randomized subspace iteration."""
    basis = np.random.RandomState(seed).standard_normal(
        (points.width, n + _OVERSAMPLING_DIMS)
    )
    for _ in range(_SUBSPACE_ITERATIONS):
        gram_product = points.total(
            lambda matrix, _, basis=basis: matrix.T @ (matrix @ basis)
        )
        basis = np.linalg.svd(gram_product, full_matrices=False).U
    return basis[:, :n]
