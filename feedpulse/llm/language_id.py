"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lowercased, and any character other than a letter or mark is treated as a word boundary.
Each task counts the n-grams in labelled texts, and Spark aggregates the counts. The resulting
log-probability matrix is broadcast, and each batch of texts is scored as one sparse matrix.

Scoring includes an unknown-language class with a uniform n-gram distribution. Without it, one of
the trained languages would be predicted with full confidence even for text in an unseen script.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from feedpulse.llm.documents import text_bytes
from feedpulse.operators.relational import collect_if_small, create_local_df

UNDETERMINED = "und"

# These limits cap the broadcast matrix at 128 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17

_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_ORDER = 3
_LETTER = r"\p{L}"

# Prior odds of the unknown language against all trained languages combined.
UNKNOWN_ODDS = 0.01

# Sized so that a block's row index and bucket can be packed into 32 bits.
_BLOCK_CHARACTERS = 1 << 16
_BLOCK_ROWS = 1 << 12

# The 32-bit golden ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and n-gram bucket log probabilities for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        documents_per_language: int = 5_000,
        smoothing: float = 0.1,
        seed: int = 42,
    ) -> "LanguageModel":
        """Train on the `text` of documents with a non-null `lang`.

        Priors use all labelled documents. N-gram counts use a seeded sample of about
        `documents_per_language` full texts per language, or all texts if a language has no more.
        """
        labelled = documents.filter(col("lang").isNotNull())
        language_counts = collect_if_small(
            labelled.groupBy("lang").count(), MAX_LANGUAGES
        )
        if language_counts is None:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
        languages, doc_counts = language_counts.sort_by("lang").to_pydict().values()
        sample_fractions = create_local_df(
            documents.sparkSession,
            [
                (lang, i, documents_per_language / doc_counts[i])
                for i, lang in enumerate(languages)
            ],
            "lang string, language int, share double",
        )
        sample_key = xxhash64(lit(seed), "doc_id", "text") / 2.0**64 + 0.5
        texts = labelled.select(
            "lang", text_bytes().alias("text"), sample_key.alias("draw")
        )
        sample = texts.join(broadcast(sample_fractions), "lang").filter("draw <= share")
        ngram_counts = (
            sample.select("language", "text")
            .mapInArrow(_count_by_language, "language long, bucket long, n long")
            .groupBy("language", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.full((len(languages), _NUM_BUCKETS), smoothing)
        counts[
            ngram_counts["language"].to_numpy(), ngram_counts["bucket"].to_numpy()
        ] += ngram_counts["n"].to_numpy()
        log_probabilities = np.log(
            counts / counts.sum(axis=1, keepdims=True), dtype=np.float32
        )
        return cls(
            languages,
            np.log(np.divide(doc_counts, max(sum(doc_counts), 1))),
            log_probabilities,
        )

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct of the full `text`'s most likely language (`lang_pred`) and its `score`.

        The score is the posterior probability, which is near 0 if the text resembles no trained
        language. Ties are broken by language name. Null texts and texts without letters get `und`
        and 0, as do all texts if the model has no languages.
        """
        labels = np.array([*self.languages, UNDETERMINED], dtype=object)
        log_priors = self.log_priors
        broadcast_log_probs = spark.sparkContext.broadcast(self.log_probabilities)

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            label_indices, scores = _predict_languages(
                texts, log_priors, broadcast_log_probs.value
            )
            columns = [pa.array(labels[label_indices], pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return predict_language(text_bytes())


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row of `documents`, including duplicates.

    Texts that are null, empty or have no letters get `und`. Ties are broken by language name, and
    ids may be null. Long texts are not truncated, other columns are ignored, and empty input
    returns no rows.
    """
    prediction = model.prediction(documents.sparkSession).alias("prediction")
    return documents.select("doc_id", prediction).select("doc_id", "prediction.*")


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to documents whose language score exceeds `min_score`, leaving the rows unchanged.

    A model with no languages cannot score texts, so it drops only those without letters.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(_LETTER))
    return documents.filter(
        model.prediction(documents.sparkSession)["score"] > min_score
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            totals = np.zeros(_NUM_BUCKETS, np.int64)
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for _, _, buckets, counts in _sparse_counts(texts):
                np.add.at(totals, buckets, counts)
            nonzero = np.flatnonzero(totals)
            columns = {
                "language": np.full(len(nonzero), language),
                "bucket": nonzero,
                "n": totals[nonzero],
            }
            yield pa.record_batch(columns)


def _predict_languages(
    texts: pa.Array, log_priors: np.ndarray, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's most likely language index and posterior, or -1 and 0 if undetermined."""
    if not len(log_priors):
        return np.full(len(texts), -1), np.zeros(len(texts))
    scores = np.tile(log_priors, (len(texts), 1))
    unknown_scores = np.full(len(texts), np.log(UNKNOWN_ODDS))
    for rows, starts, buckets, counts in _sparse_counts(texts):
        log_likelihoods = [
            np.add.reduceat(weights.take(buckets) * counts, starts)
            for weights in log_probs
        ]
        np.add.at(scores, rows, np.transpose(log_likelihoods))
        np.add.at(
            unknown_scores,
            rows,
            -np.log(_NUM_BUCKETS) * np.add.reduceat(counts, starts),
        )
    relative_scores = np.column_stack([scores, unknown_scores]) - scores.max(
        axis=1, keepdims=True
    )
    posterior = np.exp(-np.logaddexp.reduce(relative_scores, axis=1))
    has_letter = pc.match_substring_regex(
        texts.cast(pa.large_string(), safe=False), _LETTER
    )
    return np.where(has_letter, scores.argmax(axis=1), -1), np.where(
        has_letter, posterior, 0.0
    )


def _sparse_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the n-gram counts of `texts` as compressed sparse row (CSR) blocks.

    Each block is a tuple of text indices, row start offsets, buckets and counts. A long text spans
    multiple blocks.
    """
    for text_indices, chunks in _iter_text_blocks(texts):
        code_points = _to_letter_code_points(" " + " ".join(chunks) + " " * _MAX_ORDER)
        lengths = [len(chunk) + 1 for chunk in chunks]
        row_bits = np.repeat(
            np.arange(len(chunks), dtype=np.uint32) << _BUCKET_BITS, lengths
        )
        keys = [
            (row_bits | buckets)[is_ngram]
            for buckets, is_ngram in _ngrams(code_points, len(row_bits))
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        starts = np.flatnonzero(
            np.diff(keys >> _BUCKET_BITS, prepend=np.uint32(_BLOCK_ROWS))
        )
        rows = np.array(text_indices)[keys[starts] >> _BUCKET_BITS]
        yield rows, starts, (keys & (_NUM_BUCKETS - 1)).astype(np.intp), counts


def _ngrams(
    code_points: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the bucket at each position and a within-word n-gram mask."""
    is_letter = code_points != 0
    hashes = np.ones(size, np.uint32)
    has_letter = np.zeros(size, bool)
    is_within_word = np.ones(size, bool)
    for offset in range(_MAX_ORDER):
        hashes = (
            (hashes >> 15) ^ hashes ^ code_points[offset : offset + size]
        ) * _HASH_MULTIPLIER
        has_letter |= is_letter[offset : offset + size]
        yield hashes >> (32 - _BUCKET_BITS), has_letter & is_within_word
        if offset:
            is_within_word &= is_letter[offset : offset + size]


def _to_letter_code_points(text: str) -> np.ndarray:
    """Return the lowercase code points of `text`, with 0 for anything but letters and marks."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    lookup = np.bincount(codes).astype(np.uint32)
    for code in np.flatnonzero(lookup).tolist():
        is_letter = unicodedata.category(chr(code))[0] in "LM"
        lookup[code] = ord(chr(code).lower()[0]) if is_letter else 0
    return lookup.take(codes)


def _iter_text_blocks(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Yield blocks of source text indices and text chunks, splitting at spaces where possible."""
    text_indices, chunks, size = [], [], 0
    for text_index, value in enumerate(texts):
        text = value.as_py().decode(errors="replace")
        start = 0
        while start < len(text):
            end = start + _BLOCK_CHARACTERS
            if end < len(text):
                end = text.rfind(" ", start, end) + 1 or end
            text_indices.append(text_index)
            chunks.append(text[start:end])
            size, start = size + len(chunks[-1]), end
            if size >= _BLOCK_CHARACTERS or len(chunks) == _BLOCK_ROWS:
                yield text_indices, chunks
                text_indices, chunks, size = [], [], 0
    if chunks:
        yield text_indices, chunks
