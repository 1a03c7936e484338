"""Tokenization and word counts for posts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode_outer,
    lit,
    posexplode,
    size,
)

from feedpulse.functions import text
from feedpulse.operators.copies import count_by_text, total_copies


def with_clean_text(posts: DataFrame) -> DataFrame:
    """Drop posts with null or empty text and add `clean_text`."""
    non_empty = posts.filter(col("text") != "")
    return non_empty.withColumn("clean_text", text.clean_text())


def with_tokens(
    posts: DataFrame,
    keep_empty: bool = False,
    stop_words: Sequence[str] = text.STOP_WORDS,
) -> DataFrame:
    """Tokenize `text` into `tokens`. Posts without any are dropped, or get null if `keep_empty`."""
    # Exploding an array of zero or one elements filters without running the tokenizer twice.
    tokens = array(text.tokens(stop_words=stop_words))
    non_empty_tokens = F.filter(tokens, lambda token_list: size(token_list) > 0)
    explode = explode_outer if keep_empty else F.explode
    return posts.select("*", explode(non_empty_tokens).alias("tokens"))


def token_lists(posts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return `tokens` and `copies` per group and distinct text, dropping texts without tokens."""
    return with_tokens(count_by_text(posts, *group_cols)).drop("text")


def explode_distinct_words() -> Column:
    """Generate a row for each distinct `word` among a post's tokens."""
    return F.explode(array_distinct("tokens")).alias("word")


def word_counts(posts: DataFrame) -> DataFrame:
    """Return each token's total frequency (`n_occurrences`) and document frequency (`n_tweets`)."""
    tokenized = token_lists(posts).withColumn("firsts", array_distinct("tokens"))
    exploded = tokenized.select(
        "copies",
        size("firsts").alias("n_firsts"),
        posexplode(concat("firsts", "tokens")).alias("place", "word"),
    )
    is_first = col("place") < col("n_firsts")
    return exploded.groupBy("word").agg(
        total_copies(~is_first).alias("n_occurrences"),
        total_copies(is_first).alias("n_tweets"),
    )


def flag_listed_words(
    words: DataFrame, word_table: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking words in `word_table`, which must be unique on `word`."""
    flags = word_table.select("word", lit(True).alias(flag_col))
    return words.join(flags, "word", "left").fillna({flag_col: False})
