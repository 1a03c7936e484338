"""Tests for tokenization, bin-packing local search and the sequence packing round trip."""

import math
from collections import Counter
from itertools import accumulate, combinations, permutations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse.llm import tokenizing
from feedpulse.llm.bin_packing import (
    best_fit_decreasing,
    bin_count_lower_bound,
    improve_packing,
)
from feedpulse.llm.packing import assemble_sequences, pack_documents
from feedpulse.llm.queries import PACKING_TOKENIZER, load_packing_encoder
from feedpulse.llm.tokenizing import TOKEN, TextEncoder, tokenizer_path
from tests.llm.corpora import documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \t\n\v\f\r\x1c\x85\xa0\u3000\u0301\u030c\u0344eEJTΣİß1'sll.<—😀\0",
    "word",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def by_word(spark) -> TextEncoder:
    return load_packing_encoder(spark)


@pytest.fixture(scope="module")
def by_text(spark) -> TextEncoder:
    return TextEncoder(spark, tokenizer_path(PACKING_TOKENIZER))


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(by_word, by_text, texts):
    assert by_word.encode(pa.array(texts)) == by_text.encode(pa.array(texts))


def test_full_word_cache_does_not_affect_encoding(spark, by_text, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_CACHE_BYTES", 3000)
    encoder = load_packing_encoder(spark)
    for seed in range(6):
        texts = pa.array(["skipped", generate_text(seed, 60)])[1:]
        assert encoder.encode(texts) == by_text.encode(texts)


def test_local_search_uses_fewer_bins_than_best_fit_decreasing():
    sizes = [5, 4, 3, 3, 3, 2]
    assert len(best_fit_decreasing(sizes, 10)) == 3
    assert len(improve_packing(best_fit_decreasing(sizes, 10), sizes, 10)) == 2


@settings(max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_local_search_reaches_lower_bound_or_local_optimum(sizes):
    bins = improve_packing([[item] for item in range(len(sizes))], sizes, 30)
    assert sorted(sum(bins, [])) == list(range(len(sizes)))
    sizes_by_bin = [[sizes[item] for item in items] for items in bins]
    assert all(0 < sum(item_sizes) <= 30 for item_sizes in sizes_by_bin)
    assert len(bins) >= bin_count_lower_bound(sizes, 30) >= sum(sizes) / 30
    if len(bins) == bin_count_lower_bound(sizes, 30):
        return
    for target, source in permutations(sizes_by_bin, 2):
        for n_out, n_in in (0, 1), (1, 1), (2, 1), (1, 2):
            swaps = product(combinations(target, n_out), combinations(source, n_in))
            gains = {sum(incoming) - sum(outgoing) for outgoing, incoming in swaps}
            assert not any(
                gain > 0 and sum(source) < sum(target) + gain <= 30 for gain in gains
            )


def test_every_token_is_packed_once_into_nearly_full_sequences(spark, by_word):
    rows = [(n, generate_text(n, n % 37)) for n in range(300)]
    rows += [
        (300, None),
        (301, "a " * 127),
        (302, "a " * 128),
        (303, generate_text(1, 9000, "fr")),
    ]
    rows += [(None, "no id"), (304, "again"), (304, "again")]
    packed_df = pack_documents(
        documents(spark, rows), by_word, 1, capacity=128, pool_sequences=40
    )
    chunks = packed_df.orderBy("sequence_id", "offset").collect()

    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*by_word.tokenizer.encode(text or "").ids, 1], TOKEN)
        for chunk_index, tokens in enumerate(
            np.split(token_ids, range(128, len(token_ids), 128))
        ):
            expected[
                doc_id, chunk_index, chunk_index * 128, len(tokens), tokens.tobytes()
            ] += 1
    assert Counter(chunk[:5] for chunk in chunks) == expected

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) <= math.ceil(sum(chunk.length for chunk in chunks) / 128) + 1
    for sequence in sequences:
        sequence_chunks = [
            chunk for chunk in chunks if chunk.sequence_id == sequence.sequence_id
        ]
        *offsets, total_length = accumulate(sequence.lengths, initial=0)
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and total_length <= 128
        assert sequence.ids == b"".join(chunk.ids for chunk in sequence_chunks)
