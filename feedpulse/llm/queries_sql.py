"""DuckDB equivalents of the functions in `queries` that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
    SELECT doc_id, min(doc_id) OVER equal_texts AS keep_id, count(*) OVER equal_texts AS group_size,
        doc_id = min(doc_id) OVER equal_texts AS kept, sha256(normal) AS text_sha256
    FROM (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
        FROM documents)
    WINDOW equal_texts AS (PARTITION BY normal)"""
