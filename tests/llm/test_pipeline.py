"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from feedpulse.llm.workspace import materialize
from tests.llm.corpora import count_rows_by, documents, generate_text


def test_each_stage_processes_previous_stage_output(spark):
    original = generate_text(1, 4000)
    clean = [(1, original, "en", "web"), (2, generate_text(2, 50, "de"), "de", "books")]
    clean += [
        (3, generate_text(3, 50, "fr"), "fr", None),
        (None, generate_text(4, 50), None, "books"),
    ]
    clean += [(n, generate_text(n, 200), "en", "web") for n in range(100, 120)]
    non_alphabetic = [
        (10, None, "en", "web"),
        (11, "", None, None),
        (12, "12 $$$", "de", "web"),
    ]
    duplicates = [(20, original.replace(" ", "\n "), "en", "books"), clean[1]]
    near_duplicates = [(30, original + " and one more", "en", "web")]
    docs = corpus = documents(
        spark, clean + non_alphabetic + duplicates + near_duplicates
    )

    def count_ids(rows: list[tuple]) -> Counter:
        return Counter(row[:1] for row in rows)

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs.append(docs := materialize(stage(spark, docs, ""), name))
    identified_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = (
        stage_outputs
    )
    assert all(df.dtypes == corpus.dtypes for df in stage_outputs[:-1])
    assert count_rows_by(identified_df, "doc_id") == count_ids(
        clean + duplicates + near_duplicates
    )
    assert count_rows_by(exact_deduped_df, "doc_id") == count_ids(
        clean + near_duplicates
    )
    assert count_rows_by(
        near_deduped_df, "doc_id", "text", "lang", "source"
    ) == Counter(clean)

    counts = count_rows_by(mixed_df, "doc_id")
    assert counts[2,] == counts[3,] == counts[None,] == 3
    assert all(counts[doc_id,] <= 1 for doc_id in [1, *range(100, 120)])
    assert count_rows_by(packed_df.filter("piece = 0"), "doc_id") == counts


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
