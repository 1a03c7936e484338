"""Load sentiment lexicons from files, with a small built-in English lexicon as the default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, split

from feedpulse import schemas
from feedpulse.operators.relational import create_local_df

_TSV_EXTENSIONS = (".tsv", ".txt")

# Common words and emoticons, manually rated on the lexicon's valence scale of -4 to 4.
_WORDS_BY_VALENCE = {
    3.0: """amazing awesome beautiful best brilliant excellent fantastic great love loved loves
        outstanding perfect superb thrilled wonderful <3""",
    2.0: """better congrats congratulations enjoy enjoyed excited fun glad good happy joy lovely
        nice proud success thank thanks win winner wins won yay :) :-) :d""",
    1.0: "agree calm cool easy fair fine haha helpful hope interesting lol ok okay safe yes ;)",
    -1.0: "bored boring confused delay doubt hard late meh miss no slow sorry tired weird :/",
    -2.0: """afraid angry annoying bad broken cry fail failed fear hurt lose loser lost pain poor
        problem sad scared sick stupid ugly upset worried worse wrong :( :-(""",
    -3.0: """awful disaster disgusting evil furious hate hated hates horrible miserable nightmare
        terrible tragic worst :'(""",
}

# Words that boost, dampen or negate the valence of the words that follow.
_MODIFIER_WORDS = {
    "booster": "absolutely completely deeply extremely highly incredibly really so totally very",
    "dampener": "almost barely hardly kinda partly slightly somewhat",
    "negator": """ain't aren't can't cannot didn't doesn't don't isn't neither never nor not wasn't
        without won't""",
}


def read_valences(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read `word` and `valence` from Parquet or a `.tsv`/`.txt` file, or use the built-in lexicon.

    Each text line holds a tab-separated word and number; extra fields are ignored. Lines without
    a finite number, such as headers, are skipped. Valences of duplicate words are averaged.
    """
    if path is None:
        return _word_lists_to_df(spark, _WORDS_BY_VALENCE, schemas.LEXICON)
    if not path.endswith(_TSV_EXTENSIONS):
        return spark.read.parquet(path)
    entries_df = _read_tsv_pairs(spark, path).selectExpr(
        "word", "try_cast(value AS double) AS valence"
    )
    valid_df = entries_df.filter("abs(valence) < double('inf')")
    return valid_df.groupBy("word").agg(avg("valence").alias("valence"))


def read_modifiers(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read `word` and `kind` (booster, dampener or negator), or use the built-in modifiers.

    Supports the same file formats as `read_valences`.
    """
    if path is None:
        return _word_lists_to_df(spark, _MODIFIER_WORDS, schemas.MODIFIERS)
    if not path.endswith(_TSV_EXTENSIONS):
        return spark.read.parquet(path)
    entries_df = _read_tsv_pairs(spark, path).filter(
        col("value").isin(*_MODIFIER_WORDS)
    )
    return entries_df.groupBy("word").agg(F.min("value").alias("kind"))


def _word_lists_to_df(
    spark: SparkSession, words_by_value: dict, schema: str
) -> DataFrame:
    rows = [
        (word, value)
        for value, words in words_by_value.items()
        for word in words.split()
    ]
    return create_local_df(spark, rows, schema)


def _read_tsv_pairs(spark: SparkSession, path: str) -> DataFrame:
    # Emoticons contain quotes and backslashes, which a CSV reader treats as special characters.
    fields_df = spark.read.text(path).select(split("value", "\t").alias("fields"))
    entries_df = fields_df.selectExpr(
        "lower(trim(fields[0])) AS word", "trim(get(fields, 1)) AS value"
    )
    return entries_df.filter("word != ''")
