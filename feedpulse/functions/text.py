"""Text cleaning and tokenization for topic analysis."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_join, expr, regexp_replace

from feedpulse.functions.expressions import quoted, sql_string

# Words with no topical meaning: English function words and feed artifacts (amp, rt).
STOP_WORDS = tuple("""
    a about above after again against all am amp an and any are as at be because been before
    being below between both but by can did do does doing don down during each few for from
    further get had has have having he her here hers herself him himself his how i if in into is
    it its itself just me more most my myself no nor not now of off on once only or other our
    ours ourselves out over own re rt s same she should so some such t than that the their theirs
    them themselves then there these they this those through to too under until up very was we
    were what when where which while who whom why will with you your yours yourself yourselves
    """.split())

# Matches a lowercase scheme followed by "!", a-z or the range "$" to "_". Stops at "#" and "~".
URL_PATTERN = r"https?://[!$-_a-z]+"

_NON_ASCII = r"[^\x00-\x7F]+"
_PUNCTUATION = r"\p{Punct}"
_TOKEN = r"[^\s\p{Punct}]{2,}"


def clean_text(column: str = "text") -> Column:
    """Remove non-ASCII characters and URLs, lowercase, and replace punctuation with spaces."""
    return regexp_replace(expr(_normalize_text(column)), _PUNCTUATION, " ")


def tokens(column: str = "text", stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return the tokens of `clean_text` in order, excluding stop words and single characters."""
    words = f"regexp_extract_all({_normalize_text(column)}, r'{_TOKEN}', 0)"
    stop_words_sql = ", ".join(map(sql_string, stop_words))
    return expr(
        f"filter({words}, word -> word NOT IN ({stop_words_sql}))"
        if stop_words
        else words
    )


def token_text(column: str = "tokens") -> Column:
    """Join tokens with single spaces."""
    return array_join(column, " ")


def _normalize_text(column: str) -> str:
    # Most texts are ASCII and contain no URL, so two cheap checks each skip a regex pass.
    text = quoted(column)
    is_ascii = f"length({text}) = octet_length({text})"
    ascii_only = f"if({is_ascii}, {text}, regexp_replace({text}, r'{_NON_ASCII}', ''))"
    without_urls = f"regexp_replace({ascii_only}, r'{URL_PATTERN}', '')"
    return f"lower(if(contains({text}, '/'), {without_urls}, {ascii_only}))"
