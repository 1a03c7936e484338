"""Score user influence with PageRank over the retweet graph."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, zeroifnull

from feedpulse.operators import messages
from feedpulse.scratch import cached, materialize, stored, temporary_folder

_USER = "user struct<id: bigint>"
_FIELDS = f"id bigint, {_USER}, retweeted_status struct<{_USER}>"


def build_retweet_edges(messages_df: DataFrame) -> DataFrame:
    """Build edges from `retweeter` to `author`, weighted by the number of distinct retweets.

    The `message` column must contain JSON objects. Self-retweets and messages missing the tweet,
    retweeter or author id are skipped.
    """
    retweets = messages.parse_json_fields(
        messages_df.select("message"), fields=_FIELDS
    ).selectExpr("id", "user.id AS retweeter", "retweeted_status.user.id AS author")
    grouped = retweets.filter("id IS NOT NULL AND retweeter != author").groupBy(
        "retweeter", "author"
    )
    return grouped.agg(count_distinct("id").alias("weight"))


def rank_authors(
    edges: DataFrame, rounds: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute `n_retweeters`, `n_retweets` and `influence` (mean 1) per `user_id` in `edges`.

    In each iteration, users distribute a `damping` fraction of their rank to the authors they
    retweeted, in proportion to edge weight. The remainder is distributed uniformly, so it is
    tracked as a scalar and each iteration writes only the contributions to authors. Contributions
    are partially aggregated before the shuffle, so popular authors do not cause data skew.
    """
    spark = edges.sparkSession
    with stored(edges) as edges, stored(
        _aggregate_user_stats(edges)
    ) as users, temporary_folder(spark) as temp_dir:
        n_users = users.count()
        out_weights = users.selectExpr("user_id AS retweeter", "n_given")
        transitions = edges.join(out_weights, "retweeter").selectExpr(
            "retweeter AS user_id", "author", f"{damping}D * weight / n_given AS part"
        )
        contribs, base_rank = users.selectExpr("user_id", "0D AS passed").limit(0), 1.0
        with cached(transitions):
            for iteration in range(rounds if n_users else 0):
                edge_contrib = (zeroifnull("passed") + base_rank) * col("part")
                by_author = transitions.join(contribs, "user_id", "left").groupBy(
                    "author"
                )
                new_contribs = by_author.agg(F.sum(edge_contrib)).toDF(
                    "user_id", "passed"
                )
                observation, path = Observation(), f"{temp_dir}/{iteration}"
                new_contribs.observe(
                    observation, F.sum("passed").alias("passed")
                ).write.parquet(path)
                contribs = spark.read.schema(new_contribs.schema).parquet(path)
                base_rank = 1 - observation.get["passed"] / n_users
        influence = (zeroifnull("passed") + base_rank).alias("influence")
        joined_df = users.join(contribs, "user_id", "left")
        return materialize(
            joined_df.select(*users.drop("n_given").columns, influence), "influence"
        )


def _aggregate_user_stats(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("stack(2, author, weight, 0L, retweeter, 0L, weight)")
    by_user = endpoints.toDF("user_id", "got", "gave").groupBy("user_id")
    return by_user.agg(
        count_if(col("got") > 0).alias("n_retweeters"),
        F.sum("got").alias("n_retweets"),
        F.sum("gave").alias("n_given"),
    )
