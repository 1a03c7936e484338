"""Content, sentiment and engagement reports per topic, where a topic is a cluster of a model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    lit,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from feedpulse.functions.expressions import desc_sort_keys, first_row
from feedpulse.functions.sentiment import share_means, share_sums
from feedpulse.functions.text import token_text
from feedpulse.functions.times import parse_created_at, utc_date
from feedpulse.operators import engagement
from feedpulse.operators.clustering import ClusterModel, assign
from feedpulse.operators.copies import count_by_text, total_copies, with_copies
from feedpulse.operators.embedding import WordVectors
from feedpulse.operators.relational import top_per_group
from feedpulse.operators.sentiment import Lexicon
from feedpulse.operators.tokens import explode_distinct_words, with_tokens

SENTIMENT_TOTALS_SCHEMA = """
    cluster_id bigint, n_tweets bigint, sum_positive double, sum_negative double,
    sum_neutral double, mean_positive double, mean_negative double, mean_neutral double"""


@dataclass(frozen=True)
class TopicTagger:
    """Assigns topics to posts using word `vectors` and a cluster `model` of the same dimension."""

    vectors: WordVectors
    model: ClusterModel

    def __post_init__(self) -> None:
        self.model.check_width(self.vectors.width)

    def tag(self, posts: DataFrame) -> DataFrame:
        """Add `tokens`, `cluster_id` and `sq_distance`, dropping posts without tokens."""
        return assign(self.vectors.points(with_tokens(posts)), self.model)

    def tag_all(self, posts: DataFrame) -> DataFrame:
        """Like `tag`, but keep posts without tokens, with nulls in the added columns."""
        tagged = assign(
            self.vectors.points(with_tokens(posts, keep_empty=True)), self.model
        )
        has_tokens = col("tokens").isNotNull()
        return tagged.withColumns(
            {
                name: when(has_tokens, col(name))
                for name in ("cluster_id", "sq_distance")
            }
        )


def sentiment_totals(scored: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the post count, sentiment share sums and means, and `extra_aggs` per cluster."""
    grouped = with_copies(scored).groupBy("cluster_id")
    return grouped.agg(
        total_copies().alias("n_tweets"), *share_sums(), *share_means(), *extra_aggs
    )


def top_words(tagged: DataFrame, n: int = 10) -> DataFrame:
    """Return each cluster's top `n` words by post count, with its share of each word's posts."""
    mentions = with_copies(tagged).select(
        "cluster_id", "copies", explode_distinct_words()
    )
    counts = mentions.groupBy("cluster_id", "word").agg(
        total_copies().alias("n_tweets")
    )
    word_total = F.sum("n_tweets").over(Window.partitionBy("word"))
    shares = counts.withColumn("share_of_word", col("n_tweets") / word_total)
    top = top_per_group(shares, ["cluster_id"], [desc("n_tweets"), "word"], n)
    return top.select("cluster_id", "place", "word", "n_tweets", "share_of_word")


def exemplars(tweets: DataFrame, tagger: TopicTagger, n: int = 5) -> DataFrame:
    """Return the `n` texts nearest each cluster's centroid, deduplicated by their tokens.

    Texts with only out-of-vocabulary words are excluded: they all embed to the zero vector and
    are not representative of any cluster.
    """
    distinct_texts = (
        with_tokens(tweets)
        .groupBy("tokens")
        .agg(F.min("row_id").alias("row_id"), count("*").alias("n_tweets"))
    )
    tagged = assign(
        tagger.vectors.points(tagger.vectors.count_matches(distinct_texts)),
        tagger.model,
    )
    candidates = tagged.filter(col("n_matched") > 0)
    top = top_per_group(
        candidates, ["cluster_id"], [F.round("sq_distance", 9), "row_id"], n
    )
    return top.select(
        "cluster_id",
        "place",
        "row_id",
        token_text().alias("token_text"),
        "n_tweets",
        "sq_distance",
    )


def engagement_totals(tweets: DataFrame, tagger: TopicTagger) -> DataFrame:
    """Return original tweets' engagement totals and the most retweeted original per cluster.

    An original is assigned to a cluster by the text of its latest observation, so it is included
    even if it is only seen through retweets. Only those texts are embedded, not every retweet's.
    """
    latest = engagement.latest(
        engagement.observations(tweets, ["row_id", "text"]), carry=["text"]
    )
    top_orig_id = first_row(
        ["orig_id"], [*desc_sort_keys("latest_ret_count"), "orig_id"]
    )["orig_id"]
    return (
        tagger.tag(latest)
        .groupBy("cluster_id")
        .agg(
            count("*").alias("n_originals"),
            *engagement.totals(),
            top_orig_id.alias("top_orig_id")
        )
    )


def trend_by_day(tweets: DataFrame, tagger: TopicTagger, lexicon: Lexicon) -> DataFrame:
    """Return volume, daily share, change in volume and sentiment per posting day and cluster.

    Clusters without posts on a given day are included with a volume of zero.
    """
    dated = tweets.select(
        utc_date(parse_created_at()).alias("tweet_day"), "text"
    ).dropna()
    metrics = struct(
        total_copies().alias("n_tweets"), *share_means("positive", "negative")
    )
    daily_metrics = (
        lexicon.score_tokens(tagger.tag(count_by_text(dated, "tweet_day")))
        .groupBy("tweet_day", "cluster_id")
        .agg(metrics.alias("figures"))
        .groupBy("tweet_day")
        .agg(
            map_from_entries(collect_list(struct("cluster_id", "figures"))).alias(
                "clusters"
            ),
            F.sum("figures.n_tweets").alias("day_total"),
        )
    )
    cluster_ids = lit(tagger.model.cluster_ids.tolist()).cast("array<bigint>")
    cluster_metrics = col("clusters")[col("cluster_id")]
    n_tweets = zeroifnull(cluster_metrics["n_tweets"])
    prev_n_tweets = lag(n_tweets).over(
        Window.partitionBy("cluster_id").orderBy("tweet_day")
    )
    return daily_metrics.withColumn("cluster_id", explode(cluster_ids)).select(
        "tweet_day",
        "cluster_id",
        n_tweets.alias("n_tweets"),
        (n_tweets / col("day_total")).alias("day_share"),
        (n_tweets - prev_n_tweets).alias("n_gained"),
        cluster_metrics["mean_positive"].alias("mean_positive"),
        cluster_metrics["mean_negative"].alias("mean_negative"),
    )
