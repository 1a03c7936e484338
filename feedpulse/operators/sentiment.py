"""Lexicon-based sentiment scoring for posts."""

from functools import cache, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    inline,
    isnotnull,
    map_from_entries,
    struct,
    when,
)

from feedpulse.functions import sentiment
from feedpulse.functions.expressions import Lookup, build_constant_lookup
from feedpulse.functions.sentiment import SHARE_COLUMNS
from feedpulse.functions.text import token_text
from feedpulse.operators.relational import join_word_lists

MAX_INLINED_WORDS = 50_000


class Lexicon:
    """Scores texts with a table of `valences` and a table of `modifiers`.

    Lexicons of up to `max_inlined_words` are inlined as literals in the query plan, which makes
    scoring a projection. Larger ones stay distributed and are joined to the words of the texts.
    A word in both tables keeps its valence and is not treated as a modifier.
    """

    def __init__(
        self,
        valences: DataFrame,
        modifiers: DataFrame,
        max_inlined_words: int = MAX_INLINED_WORDS,
    ):
        self._entries = valences.select("word", "valence").unionByName(
            modifiers.select("word", "kind"), allowMissingColumns=True
        )
        head = self._entries.take(max_inlined_words + 1)
        self.is_inlined = len(head) <= max_inlined_words
        self._lookup = _inlined_lookup(head) if self.is_inlined else _joined_lookup
        # Cache the expressions: they can embed the whole lexicon and every micro-batch reuses them.
        self._text_shares = cache(partial(sentiment.text_shares, lookup=self._lookup))
        self._token_shares = cache(partial(sentiment.token_shares, lookup=self._lookup))

    def score(self, posts: DataFrame, column: str = "text") -> DataFrame:
        """Add or replace the positive, negative and neutral shares of the text in `column`."""
        shares = self._text_shares(column)
        return self._expand(posts, array(shares), sentiment.lookup_keys(column))

    def score_tokens(self, tokenized_posts: DataFrame) -> DataFrame:
        """Add `token_text` and its sentiment shares.

        Tokenization removes case, punctuation and stop words, so "not good" scores as "good".
        """
        shares = self._token_shares("tokens")
        scored = self._expand(tokenized_posts, array(shares), col("tokens"))
        return scored.withColumn("token_text", token_text())

    def explain(self, posts: DataFrame, column: str = "text") -> DataFrame:
        """Explode each text into rows of 1-based `word_no`, `word` and adjusted `valence`."""
        words = sentiment.word_valences(column, self._lookup)
        return self._expand(posts, words, sentiment.lookup_keys(column))

    def _expand(self, posts: DataFrame, structs: Column, keys: Column) -> DataFrame:
        """Explode `structs` into rows, first joining the entries for `keys` unless inlined."""
        passthrough_cols = [name for name in posts.columns if name not in SHARE_COLUMNS]
        prepared = posts if self.is_inlined else self._with_own_words(posts, keys)
        return prepared.select(*passthrough_cols, inline(structs))

    def _with_own_words(self, posts: DataFrame, keys: Column) -> DataFrame:
        """Add valence and modifier kind lookup maps restricted to each post's `keys`."""

        def collect_map(value_col: str) -> Column:
            entries = collect_list(
                when(isnotnull(value_col), struct("word", value_col))
            )
            return map_from_entries(entries).alias(f"_own_{value_col}")

        words = array_distinct(keys)
        return join_word_lists(
            posts, words, self._entries, collect_map("valence"), collect_map("kind")
        )


def _inlined_lookup(entries: list[Row]) -> Lookup:
    kinds = {word: {"kind": kind} for word, _, kind in entries}
    valences = {
        word: {"valence": valence}
        for word, valence, _ in entries
        if valence is not None
    }
    return build_constant_lookup(kinds | valences, sentiment.ENTRY)


def _joined_lookup(key: str) -> str:
    valence = f"_own_valence[{key}]"
    kind = f"_own_kind[{key}]"
    return f"named_struct('valence', {valence}, 'kind', if({valence} IS NULL, {kind}, NULL))"
