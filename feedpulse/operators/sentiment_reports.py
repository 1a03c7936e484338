"""Sentiment reports by time, keyword and engagement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lower, when

from feedpulse.functions.expressions import first_row_where
from feedpulse.functions.sentiment import SHARE_COLUMNS, sentiment_label, share_means
from feedpulse.functions.times import parse_created_at, utc_date, utc_hour
from feedpulse.operators import engagement
from feedpulse.operators.copies import count_by_text, total_copies
from feedpulse.operators.relational import top_per_group
from feedpulse.operators.sentiment import Lexicon
from feedpulse.operators.tokens import explode_distinct_words, with_tokens


def by_hour(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return volume and mean sentiment shares per UTC posting hour, skipping null text or dates."""
    dated = tweets.select(
        utc_hour(parse_created_at()).alias("hour_start"), "text"
    ).dropna()
    grouped = lexicon.score(count_by_text(dated, "hour_start")).groupBy("hour_start")
    return grouped.agg(total_copies().alias("n_tweets"), *share_means())


def sentiment_by_keyword(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the tweets containing each token and average their raw-text sentiment shares."""
    scored = lexicon.score(with_tokens(count_by_text(tweets)))
    mentions = scored.select(explode_distinct_words(), "copies", *SHARE_COLUMNS)
    return mentions.groupBy("word").agg(
        total_copies().alias("n_tweets"), *share_means()
    )


def compare_raw_and_token_sentiment(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Cross-tabulate the sentiment labels of the raw text and the tokenized text."""
    scored = lexicon.score(with_tokens(count_by_text(tweets)))
    labeled = scored.select("tokens", "copies", sentiment_label().alias("raw_mood"))
    grouped = lexicon.score_tokens(labeled).groupBy(
        "raw_mood", sentiment_label().alias("token_mood")
    )
    counts = grouped.agg(total_copies().alias("n_tweets"))
    raw_label_total = F.sum("n_tweets").over(Window.partitionBy("raw_mood"))
    return counts.withColumn("share_of_raw_mood", col("n_tweets") / raw_label_total)


def top_sentiment_words_by_day(
    tweets: DataFrame, lexicon: Lexicon, n: int = 10
) -> DataFrame:
    """Return the `n` most frequent words per arrival day and context-adjusted polarity."""
    words = lexicon.explain(
        count_by_text(tweets, utc_date("received_at").alias("batch_day"))
    )
    polarity = when(col("valence") > 0, "positive").otherwise("negative")
    total_valence = F.sum(col("valence") * col("copies"))
    counts = (
        words.filter(col("valence") != 0)
        .groupBy("batch_day", polarity.alias("polarity"), lower("word").alias("word"))
        .agg(
            total_copies().alias("n_occurrences"), total_valence.alias("total_valence")
        )
    )
    top = top_per_group(
        counts, ["batch_day", "polarity"], [desc("n_occurrences"), "word"], n
    )
    return top.select(
        "batch_day", "polarity", "place", "word", "n_occurrences", "total_valence"
    )


def engagement_by_mood(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Aggregate original tweets' engagement by the sentiment label of their first stored record.

    Scoring runs before the shuffle so that only the label is shuffled, not the full text.
    """
    is_original = ~col("is_retweet")
    observed = engagement.observations(tweets, ["row_id", "text"])
    scored = lexicon.score(observed.withColumn("text", when(is_original, col("text"))))
    original = first_row_where(
        is_original, [sentiment_label().alias("mood")], ["row_id"]
    )
    return (
        engagement.latest(scored, original["mood"].alias("mood"))
        .filter(col("mood").isNotNull())
        .groupBy("mood")
        .agg(
            count("*").alias("n_originals"),
            count_if(col("latest_ret_count") > 0).alias("n_retweeted"),
            *engagement.totals(),
        )
    )
