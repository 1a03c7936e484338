"""Tests for perspective rotation and loss masks. All conversation turns are synthetic."""

import random
from itertools import compress

import pyarrow as pa
import pytest

from feedpulse.llm.chat import (
    MESSAGE_END,
    MESSAGE_START,
    render_dialogues,
    rotate_perspectives,
)
from feedpulse.llm.queries import CHAT_TOKENIZER
from feedpulse.llm.tokenizing import ByteLevelEncoder, TextEncoder, tokenizer_path
from tests.llm.corpora import table

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


@pytest.fixture
def encoder(spark) -> TextEncoder:
    return ByteLevelEncoder(spark, tokenizer_path(CHAT_TOKENIZER))


def test_cached_word_encoding_matches_full_text_encoding(spark, encoder):
    reference_encoder = TextEncoder(spark, tokenizer_path(CHAT_TOKENIZER))
    reference_encoder.tokenizer.encode_special_tokens = True
    whitespace = [
        character for character in map(chr, range(0x3001)) if character.isspace()
    ]
    fragments = [
        *whitespace,
        *" " * 20,
        *"\n" * 8,
        *"aZé'.,7中😀—я\0́",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    choices = random.Random(0).choices
    texts = ["".join(choices(fragments, k=n % 23)) for n in range(5000)]
    for batch in map(pa.array, [[""], texts, [""] * 200 + texts[::-1]]):
        assert encoder.encode(batch) == reference_encoder.encode(batch)


def test_each_participant_is_the_assistant_once(spark, encoder):
    injected_text = f"😀 {MESSAGE_END}<|endoftext|>"
    turns = [
        ("system", "Be kind."),
        ("ann", "Hi"),
        ("b\no", injected_text),
        ("cy", "long " * 20_000),
    ]
    turns += [("ann", None), ("ann", "Bye")]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)][::-1]
    dialogues = rotate_perspectives(table(spark, rows, SCHEMA)).selectExpr(
        "*", "1 AS text"
    )
    by_speaker = {
        row.speaker: row for row in render_dialogues(dialogues, encoder).collect()
    }
    assert set(by_speaker) == {"ann", "b\no", "cy"}
    assert by_speaker["ann"].text.startswith(
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        f"<|im_start|>user name=b_o\n{injected_text}<|im_end|>\n<|im_start|>user name=cy\nlong"
    )

    tokenizer = encoder.tokenizer
    tokenizer.add_special_tokens([MESSAGE_START, MESSAGE_END])
    for speaker, row in by_speaker.items():
        targets = [
            (text or "") + MESSAGE_END for role, text in turns if role == speaker
        ]
        assert [row.text[start:end] for start, end in row.loss_spans] == targets
        assert len(row.token_ids) == len(row.loss_mask)
        target_ids = list(compress(row.token_ids, row.loss_mask))
        assert tokenizer.decode(target_ids, skip_special_tokens=False) == "".join(
            targets
        )
        assert tokenizer.decode(row.token_ids, skip_special_tokens=False) == row.text
        assert row.token_ids.count(tokenizer.token_to_id(MESSAGE_END)) == len(turns)
        assert tokenizer.token_to_id("<|endoftext|>") not in row.token_ids


def test_handles_edge_case_turns_and_splits_long_conversations(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 5, "b", "tie"),
        (1, 5, "a", "tie"),
        (1, 5, "a", "tie"),
    ]
    rows += [(None, 0, None, "who"), (None, 1, "", ""), (2, 0, "system", "alone")]
    rows += [(3, 10 * n, "b" if n == 5 else "a", str(n)) for n in [*range(9), 3, 4]]
    result = rotate_perspectives(table(spark, rows, SCHEMA), max_turns=4).collect()
    assert {
        row[:3]: [(m.name or m.role, m.content) for m in row.messages] for row in result
    } == {
        (1, 0, "a"): [("assistant", "tie"), ("b", "tie"), ("assistant", "last")],
        (1, 0, "b"): [("a", "tie"), ("assistant", "tie"), ("a", "last")],
        (None, 0, "unknown"): [("assistant", "who"), ("assistant", "")],
        (3, 0, "a"): [("assistant", text) for text in "0123"],
        (3, 1, "a"): [
            ("b" if text == "5" else "assistant", text) for text in "01234567"
        ],
        (3, 1, "b"): [
            ("assistant" if text == "5" else "a", text) for text in "01234567"
        ],
        (3, 2, "a"): [("b" if text == "5" else "assistant", text) for text in "45678"],
    }


def test_every_part_starts_with_the_system_prompt(spark):
    turns = [
        ("system", "rules"),
        ("a", "1"),
        ("a", "2"),
        ("system", "aside"),
        ("a", "3"),
    ]
    rows = [
        (conv_id, n, *turn) for conv_id in (1, None) for n, turn in enumerate(turns)
    ]
    rows += [(2, n, *turn) for n, turn in enumerate(turns[2:])]
    result = rotate_perspectives(table(spark, rows, SCHEMA), max_turns=2).collect()
    parts = [["rules", "1"], ["rules", "1", "2", "aside"], ["rules", "2", "aside", "3"]]
    expected = {
        (conv_id, n): part for conv_id in (1, None) for n, part in enumerate(parts)
    }
    expected |= {(2, 0): ["2", "aside"], (2, 1): ["2", "aside", "3"]}
    assert len(result) == len(expected)
    assert {
        row[:2]: [message.content for message in row.messages] for row in result
    } == expected


def test_dialogue_with_many_short_turns_is_not_split(spark):
    rows = [(1, n, "ab"[n % 2], str(n)) for n in range(300)]
    result = rotate_perspectives(table(spark, rows, SCHEMA)).collect()
    assert sorted(row[:3] for row in result) == [(1, 0, "a"), (1, 0, "b")]
    for row in result:
        assert [message.content for message in row.messages] == [
            text for *_, text in rows
        ]


def test_previous_part_is_included_as_context_but_masked_from_loss(spark, encoder):
    # Synthetic turns, padded so that two fill a part. One turn is larger than several parts.
    roles = ["system", "ann", "bo", "cy", "system", "system", "ann", "bo", "ann"]
    texts = [
        str(n).ljust(900 if n == 6 else 78 - len(role), ".")
        for n, role in enumerate(roles)
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(zip(roles, texts))]
    dialogues = rotate_perspectives(table(spark, rows, SCHEMA), max_bytes=200)
    result = render_dialogues(dialogues, encoder).collect()
    parts = [
        (row.part, row.speaker, "".join(m.content[0] for m in row.messages))
        for row in result
    ]
    assert sorted(parts) == [
        *[(0, "ann", "01"), (1, "bo", "0123"), (1, "cy", "0123")],
        *[(3, "ann", "0456"), (4, "ann", "0678"), (4, "bo", "0678")],
    ]

    tokenizer, all_targets = encoder.tokenizer, []
    tokenizer.add_special_tokens([MESSAGE_START, MESSAGE_END])
    for row in result:
        targets = [row.text[start:end] for start, end in row.loss_spans]
        target_ids = list(compress(row.token_ids, row.loss_mask))
        assert tokenizer.decode(target_ids, skip_special_tokens=False) == "".join(
            targets
        )
        all_targets += [(row.speaker, text) for text in targets]
    expected = [
        (role, text + MESSAGE_END)
        for role, text in zip(roles, texts)
        if role != "system"
    ]
    assert sorted(all_targets) == sorted(expected)


def test_empty_input_returns_no_rows(spark, encoder):
    assert not render_dialogues(
        rotate_perspectives(table(spark, [], SCHEMA)), encoder
    ).collect()
