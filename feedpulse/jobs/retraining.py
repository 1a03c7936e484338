"""Retrain the word vectors and the topic model together.

Retraining changes the embedding space, which invalidates the old centroids. Each topic's posts are
used to initialize its centroid in the new space and to decide which new cluster inherits its ID.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from feedpulse import schemas
from feedpulse.functions import matrices
from feedpulse.functions.sentiment import share_means
from feedpulse.operators import cluster_fitting, topic_reports
from feedpulse.operators.clustering import ClusterModel, assign
from feedpulse.operators.copies import total_copies
from feedpulse.operators.embedding import WordVectors
from feedpulse.operators.points import Points
from feedpulse.operators.sentiment import Lexicon
from feedpulse.operators.tokens import token_lists
from feedpulse.operators.topic_reports import TopicTagger
from feedpulse.operators.word_training import train_vectors
from feedpulse.scratch import materialize
from feedpulse.sources.tables import OutputTable


def retrain_topics(
    tweets: DataFrame,
    old_tagger: TopicTagger,
    lexicon: Lexicon,
    folder: str,
    n_words: int = 10,
) -> DataFrame:
    """Overwrite `folder/word_vectors` and `folder/model`, and report on each non-empty topic.

    The report contains `n_tweets`, the fraction whose cluster ID is unchanged (`kept_share`), the
    mean token sentiment, and the `top_words` by tweet count. If there are too few tweets to train
    any vector, the old vectors are reused and `vectors_retrained` is false.
    """
    spark = tweets.sparkSession
    # During topic matching, identify old clusters by their index in the model.
    indexed_model = ClusterModel.from_centers(old_tagger.model.centers)
    labelled_df = assign(old_tagger.vectors.points(token_lists(tweets)), indexed_model)
    posts = materialize(
        labelled_df.selectExpr("tokens", "copies", "cluster_id AS old_index"), "posts"
    )

    vector_table = OutputTable(spark, f"{folder}/word_vectors", schemas.WORD_VECTORS)
    trained_vectors = materialize(
        train_vectors(posts, old_tagger.vectors.width), "trained-vectors"
    )
    is_retrained = not trained_vectors.isEmpty()
    vectors = WordVectors(
        vector_table.replace(
            trained_vectors if is_retrained else old_tagger.vectors.table
        )
    )

    with vectors.stored_points(posts) as points:
        fit = cluster_fitting.refit(
            points, _build_warm_start_model(points, old_tagger.model), tolerance=0.001
        )
        old_to_new = _match_clusters(_compute_overlap_matrix(points, fit.model))
    weights = np.maximum(fit.totals.counts[old_to_new], 1.0)
    model = ClusterModel(
        old_tagger.model.cluster_ids, fit.model.centers[old_to_new], weights
    )
    OutputTable(spark, f"{folder}/model", schemas.CLUSTER_MODEL).replace(
        model.to_table(spark)
    )
    report_df = _report(assign(vectors.points(posts), model), model, lexicon, n_words)
    return report_df.withColumn("vectors_retrained", lit(is_retrained))


def _build_warm_start_model(points: Points, old_model: ClusterModel) -> ClusterModel:
    """Initialize each old cluster's centroid to the mean of its posts in the new embedding space.

    An empty cluster starts halfway between the largest cluster's centroid and the origin, so it
    can pick up some of that cluster's points.
    """
    k = len(old_model.centers)

    def sum_by_cluster(
        matrix: np.ndarray, weights: np.ndarray, old_index: np.ndarray
    ) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(matrix)), matrix])
        return matrices.group_sums(augmented, old_index, weights, k)

    counts, sums = np.hsplit(points.total(sum_by_cluster, "old_index"), [1])
    means = sums / np.maximum(counts, 1)
    return replace(
        old_model, centers=np.where(counts > 0, means, means[counts.argmax()] / 2)
    )


def _compute_overlap_matrix(points: Points, new_model: ClusterModel) -> np.ndarray:
    """Count the posts shared by each old cluster (rows) and each new cluster (columns)."""
    centers = new_model.centers
    k = len(new_model.centers)

    def count_overlaps(
        matrix: np.ndarray, weights: np.ndarray, old_index: np.ndarray
    ) -> np.ndarray:
        new_index, _ = matrices.nearest_centers(matrix, centers)
        return np.bincount(old_index * k + new_index, weights, k * k).reshape(k, k)

    return points.total(count_overlaps, "old_index")


def _match_clusters(overlap: np.ndarray) -> np.ndarray:
    """Return the new cluster index for each old cluster, matched greedily by largest overlap."""
    remaining = overlap.copy()
    old_to_new = np.zeros(len(overlap), dtype=np.int64)
    for _ in range(len(overlap)):
        old_index, new_index = np.unravel_index(remaining.argmax(), remaining.shape)
        old_to_new[old_index] = new_index
        remaining[old_index, :] = remaining[:, new_index] = -1
    return old_to_new


def _report(
    tagged_df: DataFrame, model: ClusterModel, lexicon: Lexicon, n_words: int
) -> DataFrame:
    old_id = lit(model.cluster_ids.tolist())[col("old_index").cast("int")]
    kept_share = total_copies(old_id == col("cluster_id")) / total_copies()
    metrics_df = (
        lexicon.score_tokens(tagged_df)
        .groupBy("cluster_id")
        .agg(
            total_copies().alias("n_tweets"),
            kept_share.alias("kept_share"),
            *share_means(),
        )
    )
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    words_by_cluster = topic_reports.top_words(tagged_df, n_words).groupBy("cluster_id")
    return metrics_df.join(
        words_by_cluster.agg(ranked_words.alias("top_words")), "cluster_id"
    )
