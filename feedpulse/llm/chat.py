"""Chat formatting by perspective rotation.

A multi-speaker conversation yields one training example per speaker. That speaker becomes the
assistant and everyone else becomes a named user. Only assistant turns contribute to the loss.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    sort_array,
    struct,
)

from feedpulse.llm.batches import split_batches
from feedpulse.llm.documents import text_or_empty
from feedpulse.llm.skew import salted_join, with_exclusive_cumsum
from feedpulse.llm.tokenizing import TOKEN, TextEncoder
from feedpulse.llm.workspace import Workspace, materialize, workspace
from feedpulse.operators.relational import broadcast_if_small

# ChatML special tokens that delimit a message.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"

_RENDER_BATCH_BYTES = 4 << 20

_MESSAGES_SQL = """
    transform(turns, each -> named_struct(
        'role', CASE each.role WHEN 'system' THEN 'system' WHEN speaker THEN 'assistant'
            ELSE 'user' END,
        'name', if(each.role IN ('system', speaker), NULL, each.role),
        'content', each.text,
        'is_context', each.is_context))
"""
_SPEAKERS_SQL = (
    "array_except(filter(turns, each -> NOT each.is_context).role, array('system'))"
)

_RENDERED_SCHEMA = """
    text string, loss_spans array<struct<start: int, end: int>>,
    token_ids array<int>, loss_mask array<boolean>
"""
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def rotate_perspectives(
    turns: DataFrame, max_turns: int | None = None, max_bytes: int = 4 << 20
) -> DataFrame:
    """Build one dialogue per participant from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, `speaker` and the `messages` (role, name, content, is_context) from
    that speaker's perspective. Every role except `system` is a participant.

    To keep each row small enough for memory, a conversation that exceeds `max_bytes` (counting
    roles, texts and special tokens) or the optional `max_turns` is split at turn boundaries into
    parts of roughly that size. Parts are numbered from 0 and rendered once per speaker in the part.
    Later parts are prefixed with the conversation's first turn, if it is a system prompt, and with
    the entire previous part. Those messages are flagged `is_context` and excluded from the loss, so
    each participant turn is trained on once. A part with only system turns yields no example and
    serves only as context for the next part.

    Null or empty roles become `unknown`, null texts become empty, and null IDs form a single
    conversation. Null turn numbers sort last, and ties are broken by role and text. Duplicate rows
    are removed. Long texts are never split, other columns are ignored, and empty input returns no
    rows.
    """
    if max_bytes < 1 or (max_turns is not None and max_turns < 1):
        raise ValueError("A part holds at least one turn and one byte")
    turn_struct = struct(
        col("turn").isNull().alias("lacks_number"),
        "turn",
        coalesce(nullif("role", lit("")), lit("unknown")).alias("role"),
        make_valid_utf8(text_or_empty()).alias("text"),
        lit(False).alias("is_context"),
    )
    normalized_df = turns.select(
        struct("conv_id").alias("conversation"), turn_struct.alias("turn")
    )
    parts = _assign_parts(normalized_df, max_turns, max_bytes).groupBy(
        "conversation", "part"
    )
    dialogues = parts.agg(sort_array(collect_set("turn")).alias("turns"))
    speakers = explode(expr(_SPEAKERS_SQL))
    return dialogues.withColumn("speaker", speakers).select(
        "conversation.conv_id", "part", "speaker", expr(_MESSAGES_SQL).alias("messages")
    )


def render_dialogues(dialogues: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Render `messages` as ChatML, adding `text`, `token_ids` and a loss mask for each.

    `loss_spans` (character offsets) and `loss_mask` (per token) cover assistant content and its end
    token, excluding `is_context` messages. The two special tokens use the first IDs after the
    vocabulary, so message content cannot inject them. In names, characters other than letters,
    digits, `-` and `.` become `_`. Existing columns named like the output columns are overwritten.
    """

    @arrow_udf(_RENDERED_SCHEMA)
    def render(dialogues: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"messages": dialogues})], _RENDER_BATCH_BYTES
        )
        chunks = (batch["messages"].to_pylist() for batch in batches)
        return pa.concat_arrays([_render_batch(chunk, encoder) for chunk in chunks])

    rendered = render("messages")
    output_columns = "text", "loss_spans", "token_ids", "loss_mask"
    return dialogues.withColumns({name: rendered[name] for name in output_columns})


def _assign_parts(turns: DataFrame, max_turns: int | None, max_bytes: int) -> DataFrame:
    """Assign each turn a `part`, and copy it into every part that uses it as context."""
    n_bytes = octet_length("turn.role").cast("long") + octet_length("turn.text")
    n_bytes += len(MESSAGE_START + MESSAGE_END)
    is_long = F.sum(n_bytes) > max_bytes
    # Cap each turn's weight at the part capacity so that part numbers have no gaps.
    weight = least(n_bytes, lit(max_bytes))
    capacity = max_bytes
    if max_turns:
        is_long |= count("*") > max_turns
        weight = greatest(weight * max_turns, lit(capacity))
        capacity = capacity * max_turns
    flagged_df = turns.groupBy("conversation").agg(is_long.alias("is_long"))
    oversized_ids = materialize(
        flagged_df.filter("is_long").select("conversation"), "long-conversation-ids"
    )
    unsplit_df = turns.withColumn("part", lit(0).cast("long"))
    if oversized_ids.isEmpty():
        return unsplit_df

    oversized_ids = broadcast_if_small(oversized_ids)
    with workspace(turns.sparkSession) as work:
        oversized_df = turns.join(oversized_ids, "conversation", "semi").distinct()
        offsets_df = with_exclusive_cumsum(
            oversized_df, "place", weight, ["turn"], work, ["conversation"]
        )
        split_df = materialize(
            offsets_df.selectExpr("*", f"place DIV {capacity} AS part"),
            "long-conversations",
        )
        prompts = materialize(
            _repeat_system_prompts(split_df, work), "repeated-prompts"
        )
    parts_df = split_df.drop("place")
    context_df = parts_df.withColumn("part", col("part") + 1).unionByName(prompts)
    context_df = context_df.withColumn(
        "turn", col("turn").withField("is_context", lit(True))
    )
    return parts_df.unionByName(context_df).unionByName(
        unsplit_df.join(oversized_ids, "conversation", "anti")
    )


def _repeat_system_prompts(split_df: DataFrame, work: Workspace) -> DataFrame:
    """Return a copy of the initial system prompt for each part whose context lacks it."""
    later_parts = split_df.filter("part > 1").select("conversation", "part").distinct()
    part_counts = later_parts.groupBy("conversation").agg(count("*").alias("copies"))
    prompts = split_df.filter("place = 0 AND turn.role = 'system'").select(
        "conversation", "turn"
    )
    prompts = work.store(prompts.join(part_counts, "conversation"))
    return salted_join(later_parts, prompts, ["conversation"]).drop("copies")


def _render_batch(dialogues: list[list[dict]], encoder: TextEncoder) -> pa.Array:
    segments = [list(_iter_segments(messages)) for messages in dialogues]
    texts, spans = zip(*map(_build_text_and_loss_spans, segments))
    segment_texts, is_special, has_loss = zip(*chain.from_iterable(segments))
    token_ids, token_counts = _encode_segments(segment_texts, is_special, encoder)
    offsets = np.append(0, token_counts.cumsum())[np.cumsum([0, *map(len, segments)])]
    columns = {
        "text": pa.array(texts),
        "loss_spans": pa.array(spans, _SPANS_TYPE),
        "token_ids": pa.ListArray.from_arrays(offsets, token_ids),
        "loss_mask": pa.ListArray.from_arrays(
            offsets, np.repeat(has_loss, token_counts)
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _build_text_and_loss_spans(
    segments: list[tuple[str, bool, bool]],
) -> tuple[str, list[tuple[int, int]]]:
    texts, _, has_loss = zip(*segments)
    boundaries = np.cumsum([0, *map(len, texts)])[
        np.diff([False, *has_loss, False])
    ].tolist()
    return "".join(texts), list(zip(boundaries[::2], boundaries[1::2]))


def _encode_segments(
    texts: Sequence[str], is_special: Sequence[bool], encoder: TextEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs of `texts` and the token count of each."""
    encoder.tokenizer.encode_special_tokens = True
    special_tokens = enumerate(
        [MESSAGE_START, MESSAGE_END], encoder.tokenizer.get_vocab_size()
    )
    special_ids = {
        token: np.array(token_id, TOKEN).tobytes() for token_id, token in special_tokens
    }

    # A conversation's perspectives are adjacent and share messages, so encode each text only once.
    unique_texts = list(dict.fromkeys(texts))
    text_ids = dict(
        zip(unique_texts, encoder.encode(pa.array(unique_texts)).to_pylist())
    )
    encoded = [
        (special_ids if special else text_ids)[text]
        for text, special in zip(texts, is_special)
    ]
    token_counts = np.fromiter(map(len, encoded), np.int64) // TOKEN.itemsize
    return np.frombuffer(b"".join(encoded), TOKEN).astype(np.int32), token_counts


def _iter_segments(messages: list[dict]) -> Iterator[tuple[str, bool, bool]]:
    """Yield `(text, is_special, has_loss)` for each ChatML segment of a dialogue."""
    for message in messages:
        header = message["role"]
        has_loss = header == "assistant" and not message.get("is_context")
        if name := message["name"]:
            header += " name=" + "".join(
                c if c.isalnum() or c in "-." else "_" for c in name
            )
        yield MESSAGE_START, True, False
        yield header + "\n", False, False
        yield message["content"], False, has_loss
        yield MESSAGE_END, True, has_loss
        yield "\n", False, False
