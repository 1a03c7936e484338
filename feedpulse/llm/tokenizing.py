"""Text encoding with pre-trained tokenizers from the `tokenizers` library."""

import os
import string
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Token IDs are stored as packed little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")

_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_TEXTS_PER_STEP = 64

_SPACE, _LETTER, _PUNCTUATION = 1, 2, 3
_KINDS = bytes(
    _SPACE * (char == " ")
    + _LETTER * (char in string.ascii_letters)
    + _PUNCTUATION * (char in string.punctuation)
    for char in map(chr, range(256))
)
_FOLDED = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * len(string.whitespace)).encode(),
)

# UTF-8 lead bytes of the combining accents. Some compose only with a lowercase letter.
_ACCENTS = b"\xcc", b"\xcd"

# Bytes that can start a UTF-8 character but never a whitespace character.
_VISIBLE = bytes(
    0x21 <= byte <= 0x7E or 0xC3 <= byte <= 0xE0 or byte > 0xE3 for byte in range(256)
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Broadcasts the tokenizer at `path` for use in tasks, so executors do not need the file."""

    def __init__(self, spark: SparkSession, path: str):
        # Workers reuse broadcast values across tasks, so entries added to this dict persist too.
        self._state = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    @property
    def tokenizer(self) -> Tokenizer:
        """The lazily initialized tokenizer for this process."""
        state = self._state.value
        if "tokenizer" not in state:
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
        return state["tokenizer"]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode `texts`, which must be non-null, as packed token IDs. Adds no special tokens."""
        encodings = (
            self.tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, TOKEN).tobytes() for encoding in encodings],
            pa.binary(),
        )


class CachingEncoder(TextEncoder, ABC):
    """Produces the same IDs several times faster by encoding each distinct word once per worker."""

    def encode(self, texts: pa.Array) -> pa.Array:
        batch_starts = range(0, len(texts), _TEXTS_PER_STEP)
        words, text_offsets = zip(
            *(self._cut(texts[i : i + _TEXTS_PER_STEP]) for i in batch_starts)
        )
        dict_chunks = pa.chunked_array(words).dictionary_encode().chunks
        ids = self._look_up(dict_chunks[-1].dictionary)
        id_lists = map(
            pa.ListArray.from_arrays,
            text_offsets,
            (ids.take(chunk.indices) for chunk in dict_chunks),
        )
        return pa.concat_arrays([pc.binary_join(chunk, b"") for chunk in id_lists])

    @abstractmethod
    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split each text into at least one word. Return the words and each text's word offset."""

    def _ways(self, words: pa.Array) -> list[tuple[Tokenizer, np.ndarray]]:
        """Return (tokenizer, mask) pairs that select the tokenizer for each of `words`."""
        return [(self.tokenizer, np.ones(len(words), bool))]

    def _look_up(self, words: pa.Array) -> pa.Array:
        state = self._state.value
        cached_words, ids = state.get("cache") or (
            pa.array([], pa.string()),
            pa.array([], pa.binary()),
        )
        cache_indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy().copy()
        for tokenizer, mask in self._ways(words):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            new_words = words.take(cache_misses)
            cache_indices[cache_misses] = len(cached_words) + np.arange(len(new_words))
            batches = (
                new_words[i : i + _WORDS_PER_CALL]
                for i in range(0, len(new_words), _WORDS_PER_CALL)
            )
            ids = pa.concat_arrays(
                [ids, *(_encode_words(tokenizer, batch) for batch in batches)]
            )
            cached_words = pa.concat_arrays([cached_words, new_words])
        # Stop updating the cache once it is full: frequent words are among the first to be cached.
        if cached_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            state["cache"] = cached_words, ids
        return ids.take(cache_indices)


class WordEncoder(CachingEncoder):
    """Encoder for tokenizers that lowercase, drop whitespace and encode letter runs separately."""

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of `texts`, including leading spaces, and each text's word offset.

        Lowercase the text and split off trailing punctuation to reduce the number of distinct
        words. If that could change a token ID, treat the whole text as a single word.
        """
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        unsafe_patterns = [
            *_ACCENTS,
            *(token.content.encode().translate(_FOLDED) for token in added_tokens),
        ]
        parts, class_chunks = [], []
        for text in texts.cast(pa.binary()).to_pylist():
            normalized = text.translate(_FOLDED)
            is_unsafe = any(pattern in normalized for pattern in unsafe_patterns)
            parts.append(b" " + (text if is_unsafe else normalized))
            class_chunks.append(bytes([_SPACE]))
            class_chunks.append(
                bytes(len(text)) if is_unsafe else normalized.translate(_KINDS)
            )
        kind = np.frombuffer(b"".join([*class_chunks, bytes([_SPACE])]), np.uint8)
        is_start = kind == _SPACE
        is_start[1:] |= (kind[1:] == _PUNCTUATION) & (kind[:-1] == _LETTER)
        word_starts = np.flatnonzero(is_start)
        text_offsets = word_starts.searchsorted(np.cumsum([0, *map(len, parts)]))
        return (
            _array_from_offsets(b"".join(parts), word_starts, pa.string()),
            text_offsets,
        )

    def _ways(self, words: pa.Array) -> list[tuple[Tokenizer, np.ndarray]]:
        is_lower_alpha = np.array(
            pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        )
        # Words containing only a-z can skip normalization and pre-tokenization.
        return [
            (Tokenizer(self.tokenizer.model), is_lower_alpha),
            (self.tokenizer, ~is_lower_alpha),
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        return super()._look_up(pc.ascii_ltrim(words, " "))


class ByteLevelEncoder(CachingEncoder):
    """Encoder for GPT-2-style byte-level BPE. Special tokens in the input are encoded as plain text."""

    @property
    def tokenizer(self) -> Tokenizer:
        tokenizer = super().tokenizer
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split `texts` only at boundaries where the tokenizer is guaranteed to split.

        These are before a word's leading space, and between a letter and punctuation.
        """
        parts = texts.cast(pa.binary()).to_pylist()
        data = b"".join(parts)
        bounds = np.cumsum([0, *map(len, parts)])
        kind = np.frombuffer(data.translate(_KINDS), np.uint8)
        is_visible = np.append(np.frombuffer(data.translate(_VISIBLE), bool), False)
        is_visible[bounds] = False
        is_start = (kind == _SPACE) & is_visible[1:]
        is_start[1:] |= (kind[1:] == _PUNCTUATION) & (kind[:-1] == _LETTER)
        word_starts = np.flatnonzero(is_start)
        insert_indices = word_starts.searchsorted(bounds)
        words = _array_from_offsets(
            data, np.insert(word_starts, insert_indices, bounds), pa.string()
        )
        return words, insert_indices + np.arange(len(bounds))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    strings = words.to_numpy(zero_copy_only=False).tolist()
    encoding = tokenizer.encode(strings, is_pretokenized=True, add_special_tokens=False)
    token_offsets = np.array(encoding.word_ids, np.int64).searchsorted(
        np.arange(len(words) + 1)
    )
    return _array_from_offsets(
        np.array(encoding.ids, TOKEN).tobytes(),
        token_offsets * TOKEN.itemsize,
        pa.binary(),
    )


def _array_from_offsets(
    data: bytes, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)
