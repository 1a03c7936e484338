"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the input columns and values, including extra columns with
any name. Text is never truncated. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from feedpulse.llm.exact_dedup import drop_exact_duplicates
from feedpulse.llm.language_id import LanguageModel, drop_unidentified
from feedpulse.llm.mixing import apply_mix, plan_mix
from feedpulse.llm.packing import pack_documents
from feedpulse.llm.queries import (
    END_OF_DOCUMENT,
    load_packing_encoder,
    read_table,
    source_weights,
)
from feedpulse.llm.simhash import drop_near_duplicates
from feedpulse.llm.workspace import materialize, workspace


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop unidentified documents.

    A document is dropped if its text is null, has no letters, or has no language with probability
    above 0.5. Duplicate rows and null ids are allowed. A null `lang` only excludes the row from
    training.
    """
    return drop_unidentified(docs, LanguageModel.fit(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id (nulls last).

    Null text is treated as empty. Identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each connected component.

    Rows with a null id are kept. Null and blank texts are near-duplicates of each other, and
    identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to match each source's target weight.

    Null is treated as its own source, and texts with no words are never sampled. Duplicate rows
    count separately, and ties are broken by a seeded ordering.
    """
    return apply_mix(docs, plan_mix(docs, source_weights))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 4,096-token sequences.

    Null or empty text yields a single end-of-document token. Ids may be null.
    """
    chunks = pack_documents(docs, load_packing_encoder(spark), END_OF_DOCUMENT)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, materializing the output of each stage."""
    *filters, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as scratch:
        for _, stage in filters:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
