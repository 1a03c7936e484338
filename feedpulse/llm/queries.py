"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `embeddings` (vec_id, embedding, label)
and `conversations` (conv_id, turn, role, text). When an operator's output is as large as the
corpus, the query returns checksums instead, so that runs can be compared.
"""

from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
)

from feedpulse.llm.chat import render_dialogues, rotate_perspectives
from feedpulse.llm.documents import text_bytes
from feedpulse.llm.embedding_dedup import embedding_components
from feedpulse.llm.exact_dedup import find_exact_duplicates
from feedpulse.llm.language_id import LanguageModel, identify_languages
from feedpulse.llm.line_dedup import remove_repeated_lines
from feedpulse.llm.mixing import plan_mix
from feedpulse.llm.packing import pack_documents
from feedpulse.llm.sharding import write_shards
from feedpulse.llm.simhash import simhash_components
from feedpulse.llm.substring_dedup import remove_repeated_strings
from feedpulse.llm.tokenizing import (
    ByteLevelEncoder,
    TextEncoder,
    WordEncoder,
    tokenizer_path,
)
from feedpulse.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
CHAT_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source by cycling through `SOURCE_WEIGHTS`."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def load_packing_encoder(spark: SparkSession) -> TextEncoder:
    """Load the tokenizer used for sequence packing."""
    return WordEncoder(spark, tokenizer_path(PACKING_TOKENIZER))


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate component."""
    components_df = simhash_components(read_table(spark, sf_dir, "documents"))
    return components_df.withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the ID to keep."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word spans sampled from each document for a corpus-sized weighted mix."""
    mix_df = plan_mix(read_table(spark, sf_dir, "documents"), source_weights)
    return mix_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(
        documents, LanguageModel.fit(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report what was removed from each document."""
    return remove_repeated_strings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as eight shuffled shards of equal row count and return a manifest."""
    sharded_df = write_shards(
        read_table(spark, sf_dir, "documents"), new_scratch_path(spark, "shards")
    )
    return sharded_df.select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's same-label match count (cosine threshold 0.93) and which to keep."""
    return embedding_components(read_table(spark, sf_dir, "embeddings"))


def repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove runs of lines that occurred earlier in the corpus from each document."""
    return remove_repeated_lines(read_table(spark, sf_dir, "documents"))


def rotated_dialogues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render conversations from each participant's perspective as text, tokens and loss masks."""
    dialogues_df = rotate_perspectives(read_table(spark, sf_dir, "conversations"))
    return render_dialogues(
        dialogues_df, ByteLevelEncoder(spark, tokenizer_path(CHAT_TOKENIZER))
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return each chunk's placement."""
    documents = read_table(spark, sf_dir, "documents")
    chunks_df = pack_documents(documents, load_packing_encoder(spark), END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )
