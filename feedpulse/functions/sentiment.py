"""Rule-based sentiment scoring using array expressions, with no shuffles or Python UDFs.

Implements Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis of
Social Media Text" (ICWSM 2014), without idiom handling. Each word's valence is looked up in a
lexicon and adjusted for capitalization, nearby modifiers and "but". The valences are then
aggregated into positive, negative and neutral shares.

The expressions access the lexicon through a `Lookup` from a lowercase word to its `ENTRY`.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import expr

from feedpulse.functions.expressions import Lookup, bind_expressions, quoted, sql_string

# Lexicon words have a valence. Modifiers not in the lexicon have a kind: booster, dampener or negator.
ENTRY = "struct<valence: double, kind: string>"

POLARITIES = ("positive", "negative", "neutral")
SHARE_COLUMNS = tuple(f"{polarity}_sentiment" for polarity in POLARITIES)

# Published VADER weights.
ALL_CAPS_INCREMENT = 0.733
MODIFIER_INCREMENT = 0.293
MODIFIER_DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST_WEIGHT = 0.5
AFTER_CONTRAST_WEIGHT = 1.5
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_INCREMENT = 0.18
MAX_QUESTION_EMPHASIS = 0.96

# Tolerance that keeps floating-point error from affecting ties and half-up rounding.
_ROUNDING_EPSILON = 1e-9

_STRIPPED_TOKEN_SQL = f"btrim(piece, {sql_string(string.punctuation)})"


def text_shares(column: str, lookup: Lookup) -> Column:
    """Return a struct of `SHARE_COLUMNS` with each polarity's share of a text's sentiment.

    Shares are rounded to three decimals. They are null for null text and 0 for text with no words.
    """
    text = quoted(column)
    shares = _sentiment_shares_sql(
        _text_bindings(text, lookup), _punctuation_emphasis_sql(text)
    )
    return expr(f"if({text} IS NULL, NULL, {shares})")


def token_shares(column: str, lookup: Lookup) -> Column:
    """Compute `text_shares` for a token array, skipping tokenization, case handling and emphasis."""
    return expr(
        _sentiment_shares_sql(
            {"keys": quoted(column)} | _valence_bindings(lookup), emphasis="0"
        )
    )


def word_valences(column: str, lookup: Lookup) -> Column:
    """Return an array with the `word_no`, `word` and adjusted `valence` of each word in a text."""
    word_structs = """transform(words, (word, place) ->
        named_struct('word_no', place + 1, 'word', word, 'valence', valences[place]))"""
    return expr(bind_expressions(_text_bindings(quoted(column), lookup), word_structs))


def lookup_keys(column: str) -> Column:
    """Return every lexicon key that may be looked up when scoring a text."""
    key_forms = f"piece -> array(lower(piece), lower({_STRIPPED_TOKEN_SQL}))"
    return expr(
        f"flatten(transform({_split_on_whitespace(quoted(column))}, {key_forms}))"
    )


def share_in_thousandths(polarity: str) -> Column:
    """Return a scored row's `polarity` share in integer thousandths."""
    return expr(_thousandths_sql(f"{polarity}_sentiment"))


def sentiment_label() -> Column:
    """Label a row by comparing its positive and negative shares; 'unscored' if either is null."""
    return expr("""CASE WHEN positive_sentiment > negative_sentiment THEN 'positive'
            WHEN positive_sentiment < negative_sentiment THEN 'negative'
            WHEN positive_sentiment = negative_sentiment THEN 'neutral'
            ELSE 'unscored' END""")


def net_score() -> Column:
    """Return the positive share minus the negative share, in thousandths (-1000 to 1000)."""
    return (share_in_thousandths("positive") - share_in_thousandths("negative")).cast(
        "int"
    )


def share_sums(copies: str = "copies") -> list[Column]:
    """Return `sum_<polarity>` aggregates, weighting each row by the SQL expression `copies`."""
    return [
        expr(f"{_share_sum_sql(polarity, copies)} AS sum_{polarity}")
        for polarity in POLARITIES
    ]


def share_means(*polarities: str, copies: str = "copies") -> list[Column]:
    """Return `mean_<polarity>` aggregates, weighting each row by the SQL expression `copies`.

    Defaults to all three polarities. The means are null if no rows are scored.
    """

    def weighted_mean(polarity: str) -> Column:
        n_scored = f"sum(if({polarity}_sentiment IS NULL, 0, {copies}))"
        return expr(
            f"try_divide({_share_sum_sql(polarity, copies)}, {n_scored}) AS mean_{polarity}"
        )

    return [weighted_mean(polarity) for polarity in polarities or POLARITIES]


def _share_sum_sql(polarity: str, copies: str) -> str:
    # Integer addition is exact, so the sum does not depend on partitioning.
    return f"sum({_thousandths_sql(f'{polarity}_sentiment')} * {copies}) / 1000"


def _thousandths_sql(share: str) -> str:
    return f"floor(({share} + {_ROUNDING_EPSILON}) * 1000 + 0.5)"


def _split_on_whitespace(text: str) -> str:
    return rf"split({text}, r'\s')"


def _is_all_caps(word: str) -> str:
    return f"({word} NOT RLIKE '[a-z]' AND {word} RLIKE '[A-Z]')"


def _text_bindings(text: str, lookup: Lookup) -> dict[str, str]:
    """Build the SQL bindings for a text's `words` and their `valences`.

    The text is split on whitespace. Leading and trailing punctuation is stripped unless the token
    is in the lexicon as is (e.g. an emoticon). Single-character tokens are dropped. All-caps
    emphasis applies only if the text is not entirely uppercase.
    """
    not_in_lexicon = f"{lookup('lower(piece)')}.valence IS NULL"
    word = bind_expressions(
        {"bare": _STRIPPED_TOKEN_SQL},
        f"if(piece = bare OR {not_in_lexicon}, bare, piece)",
    )
    is_emphasized = f"words[place] != keys[place] AND is_mixed_case AND {_is_all_caps('words[place]')}"
    base_valence = f"entry.valence + if({is_emphasized}, sign(entry.valence) * {ALL_CAPS_INCREMENT}, 0)"
    return {
        "words": f"filter(transform({_split_on_whitespace(text)}, piece -> {word}), word -> length(word) > 1)",
        "keys": "transform(words, word -> lower(word))",
        "is_mixed_case": f"NOT forall(words, word -> {_is_all_caps('word')})",
        **_valence_bindings(lookup, base_valence),
    }


def _valence_bindings(
    lookup: Lookup, base_valence: str = "entry.valence"
) -> dict[str, str]:
    """Build the SQL bindings for the `valences` of the lowercase `keys`.

    `base_valence` is SQL for an `entry`'s valence before modifier and contrast adjustments.
    """
    distance_weights = ", ".join(f"{weight}D" for weight in MODIFIER_DISTANCE_WEIGHTS)
    increment = (
        f"sign(value) * {MODIFIER_INCREMENT} * array({distance_weights})[distance - 1]"
    )
    modified_valence = f"""aggregate(sequence(1, {len(MODIFIER_DISTANCE_WEIGHTS)}), {base_valence}, (value, distance) ->
        if(get(entries, place - distance).kind IS NULL, value, CASE entries[place - distance].kind
            WHEN 'booster' THEN value + {increment}
            WHEN 'dampener' THEN value - {increment}
            WHEN 'negator' THEN value * {NEGATION_FACTOR}
            ELSE value END))"""
    contrast_weight = f"""CASE WHEN but_place < 0 OR but_place = place THEN 1D
        WHEN place < but_place THEN {BEFORE_CONTRAST_WEIGHT} ELSE {AFTER_CONTRAST_WEIGHT} END"""
    return {
        "entries": f"transform(keys, key -> {lookup('key')})",
        "but_place": "int(array_position(keys, 'but')) - 1",
        "valences": f"""transform(entries, (entry, place) ->
            if(entry.valence != 0, {modified_valence} * {contrast_weight}, 0D))""",
    }


def _punctuation_emphasis_sql(text: str) -> str:
    def count_char(char: str) -> str:
        return f"(octet_length({text}) - octet_length(replace({text}, '{char}')))"

    question_weights = f"array(0D, 0D, 2D * {QUESTION_INCREMENT}, 3D * {QUESTION_INCREMENT}, {MAX_QUESTION_EMPHASIS})"
    n_exclamations = f"least({count_char('!')}, {MAX_EXCLAMATIONS})"
    return f"{n_exclamations} * {EXCLAMATION_INCREMENT}D + {question_weights}[least({count_char('?')}, 4)]"


def _sentiment_shares_sql(valence_bindings: dict[str, str], emphasis: str) -> str:
    """Return SQL for the struct of sentiment shares.

    Each word has weight 1 + abs(valence). `emphasis` is added to the larger of the positive and
    negative sums.
    """

    def sum_weights(comparison: str) -> str:
        return f"aggregate(charged, 0D, (mass, v) -> if(v {comparison} 0, mass + (abs(v) + 1), mass))"

    bindings = {
        "charged": "filter(valences, v -> v != 0)",
        "praise": sum_weights(">"),
        "blame": sum_weights("<"),
        "positive": f"praise + if(praise - blame > {_ROUNDING_EPSILON}, emphasis, 0)",
        "negative": f"blame + if(blame - praise > {_ROUNDING_EPSILON}, emphasis, 0)",
        "neutral": "size(valences) - size(charged)",
    }
    # Avoid division by zero. The total is below 1 only for text with no words.
    total = "greatest(positive + negative + neutral, 1)"
    fields = [
        f"'{name}', {_thousandths_sql(f'{polarity} / {total}')} / 1000"
        for polarity, name in zip(POLARITIES, SHARE_COLUMNS)
    ]
    shares = f"named_struct({', '.join(fields)})"
    return bind_expressions(
        {"emphasis": emphasis} | valence_bindings | bindings, shares
    )
