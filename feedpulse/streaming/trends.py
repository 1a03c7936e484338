"""Streaming jobs that track trending words and windowed sentiment in tweets."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, unix_micros, when, zeroifnull

from feedpulse import schemas
from feedpulse.functions.sentiment import POLARITIES, share_in_thousandths
from feedpulse.functions.times import parse_created_at, utc_hour
from feedpulse.operators.clustering import DEFAULT_DECAY
from feedpulse.operators.sentiment import Lexicon
from feedpulse.operators.tokens import explode_distinct_words, token_lists
from feedpulse.scratch import cached
from feedpulse.sources.tables import AppendTable, SnapshotTable
from feedpulse.streaming.job import StreamJob, batch_day

_REJECTED_TWEETS_SCHEMA = f"{schemas.TWEETS}, reason string"

# Sentiment shares are summed as integers, in units of 1/1000.
_WINDOW_SUMS_SCHEMA = """
    window_start timestamp, n_tweets bigint, positive bigint, negative bigint, neutral bigint"""


class TrendingWords(StreamJob):
    """Ranks words by an exponentially decayed score after each batch.

    Each batch multiplies all scores by `decay` and adds the number of its tweets that contain the
    word. All scores are stored in the distributed `scores` table, and the top `n` words are
    appended to `rankings`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        decay: float = DEFAULT_DECAY,
        n: int = 20,
    ):
        super().__init__(spark, folder)
        self.decay = decay
        self.n = n
        scores_schema = "word string, n_tweets bigint, score double"
        self.scores = SnapshotTable(spark, f"{folder}/scores", scores_schema)
        self.rankings = AppendTable(
            spark, f"{folder}/rankings", f"batch_day date, place int, {scores_schema}"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("received_at", "text")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        day = batch_day(batch, "received_at")
        previous_scores = self.scores.before(batch_id)
        if day is None:
            self.scores.replace(previous_scores, batch_id)
            return
        mentions = token_lists(batch).select(explode_distinct_words(), "copies")
        decayed = previous_scores.select(
            "word", (col("score") * self.decay).alias("faded")
        )
        n_tweets = zeroifnull(F.sum("copies"))
        score = zeroifnull(F.sum("faded")) + n_tweets
        by_word = mentions.unionByName(decayed, allowMissingColumns=True).groupBy(
            "word"
        )
        totals = by_word.agg(n_tweets.alias("n_tweets"), score.alias("score"))
        scores = self.scores.replace(totals, batch_id)
        # Round so that floating-point error does not break ties between equal scores.
        sort_keys = [F.round("score", 6).desc(), "word"]
        rank = row_number().over(Window.orderBy(*sort_keys))
        top_words = scores.orderBy(*sort_keys).limit(self.n).withColumn("place", rank)
        self.rankings.append(top_words.withColumn("batch_day", lit(day)), batch_id)


class SentimentWindows(StreamJob):
    """Aggregates tweet volume and sentiment over sliding event-time windows.

    Windows are `hours` long and slide by one hour. A tweet is included if it was posted within
    `tolerance` of its arrival time; otherwise it is written to `set_aside` with a reason. Unlike a
    watermark, which depends on what else has arrived, this check uses only the tweet's own
    timestamps, so the result is independent of batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lexicon: Lexicon,
        hours: int = 6,
        tolerance: timedelta = timedelta(hours=2),
    ):
        super().__init__(spark, folder)
        self.lexicon = lexicon
        self.hours = hours
        self.tolerance = tolerance
        self.set_aside = AppendTable(
            spark, f"{folder}/set_aside", _REJECTED_TWEETS_SCHEMA
        )
        self._sums = SnapshotTable(spark, f"{folder}/windows", _WINDOW_SUMS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay_micros = unix_micros("received_at") - unix_micros("posted_at")
        tolerance_micros = self.tolerance // timedelta(microseconds=1)
        reason = (
            when(delay_micros.isNull(), "undated")
            .when(delay_micros > tolerance_micros, "late")
            .when(delay_micros < -tolerance_micros, "early")
        )
        return stream.withColumn("posted_at", parse_created_at()).withColumn(
            "reason", reason
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        sum_exprs = [F.sum(name).alias(name) for name in ("n_tweets", *POLARITIES)]
        with cached(batch):
            self.set_aside.append(batch.filter(col("reason").isNotNull()), batch_id)
            valid_tweets = batch.filter(
                col("reason").isNull() & col("text").isNotNull()
            )
            scored_tweets = self.lexicon.score(valid_tweets).select(
                utc_hour("posted_at").alias("hour"),
                lit(1).alias("n_tweets"),
                *[
                    share_in_thousandths(polarity).alias(polarity)
                    for polarity in POLARITIES
                ],
            )
            # Pre-aggregate by hour so that only hourly sums are replicated across windows.
            hourly_sums = scored_tweets.groupBy("hour").agg(*sum_exprs)
            window = F.window("hour", f"{self.hours} hours", "1 hour")
            partial_sums = hourly_sums.withColumn("window_start", window["start"]).drop(
                "hour"
            )
            merged = partial_sums.unionByName(self._sums.before(batch_id))
            self._sums.replace(merged.groupBy("window_start").agg(*sum_exprs), batch_id)

    def result(self) -> DataFrame:
        """Return `n_tweets` and the mean sentiment shares per window, including open windows."""
        mean_exprs = [
            f"{polarity} / 1000 / n_tweets AS mean_{polarity}"
            for polarity in POLARITIES
        ]
        return self._sums.read().selectExpr("window_start", "n_tweets", *mean_exprs)
