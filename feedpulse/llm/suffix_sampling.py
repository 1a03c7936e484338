"""Minimizer-based sampling of the few suffixes needed to find all long repeats in a text.

A *window* is a substring of the target length. Its *anchor* is the minimizer of its first quarter:
the position of the 8-byte n-gram with the lowest hash (Schleimer, Wilkerson and Aiken, 2003).
Adjacent windows usually share an anchor, and equal windows have it at the same offset. A *seed* is
the bytes starting at an anchor that determine the next anchor; it gives a suffix its initial rank.
An anchor's *core* consists of the seeds contained in all of its windows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIN_WINDOW, MAX_WINDOW = 16, 1 << 16

_NGRAM_BYTES = 8
_CHUNK_SIZE = 1 << 15

# The low bits of each hash are replaced by its chunk offset, so ties go to the leftmost position.
_POSITION_MASK = np.uint64(0xFFFF)

# The 64-bit golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Anchors(NamedTuple):
    """Each anchor's position, the start of its first window, and the number of seeds in its core.

    `first_windows` has one extra element marking the end of the last anchor's windows.
    """

    positions: np.ndarray
    first_windows: np.ndarray
    core_seeds: np.ndarray


def seed_length(window: int) -> int:
    """Return the seed length in bytes."""
    return window // 4 + _NGRAM_BYTES


def concatenate_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated binary `texts` and their boundary offsets, from 0 to total length."""
    lengths = pc.binary_length(texts).to_numpy()
    return b"".join(texts.to_numpy(zero_copy_only=False)), np.append(
        0, lengths.cumsum()
    )


def find_anchors(text: bytes, window: int, bounds: np.ndarray | None = None) -> Anchors:
    """Find the anchors whose seeds fit within `text`, which must be at least `window` bytes long.

    If `bounds` is given, `text` is a concatenation of such texts, each anchored independently. The
    caller must then clip the windows of each text's last anchor.
    """
    bounds = np.array([0, len(text)]) if bounds is None else bounds
    width, seed_len = window // 4, seed_length(window)
    positions, window_starts = _find_minimizers(text, width)
    counts = np.diff(positions.searchsorted(bounds))
    starts = bounds[:-1].repeat(counts)
    ends = bounds[1:].repeat(counts)
    in_bounds = (positions + seed_len <= ends) & (
        np.append(window_starts[1:], len(text)) > starts
    )
    positions = positions[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    first_windows = np.append(
        window_starts[in_bounds].clip(starts, ends - window + 1), len(text) - window + 1
    )
    max_seed_starts = np.minimum(positions + (window - width + 1), ends) - seed_len
    core_seeds = positions.searchsorted(max_seed_starts, "right") - np.arange(
        len(positions)
    )
    return Anchors(positions, first_windows, core_seeds)


def _find_minimizers(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each minimizer's position and first window start, for windows of `width` n-grams."""
    ngrams = np.ndarray(len(text) - _NGRAM_BYTES + 1, "<u8", text, strides=1)
    positions, window_starts = [], []
    for start in range(0, len(ngrams) - width + 1, _CHUNK_SIZE):
        min_hashes = ngrams[start : start + _CHUNK_SIZE + width - 1] * _HASH_MULTIPLIER
        min_hashes &= ~_POSITION_MASK
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        covered_width = 1
        while covered_width < width:
            step = min(covered_width, width - covered_width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered_width += step
        run_starts = np.append(0, np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1)
        positions.append(
            (min_hashes[run_starts] & _POSITION_MASK).astype(np.int64) + start
        )
        window_starts.append(run_starts + start)
    positions = np.concatenate(positions)
    is_new = np.diff(positions, prepend=-1) > 0
    return positions[is_new], np.concatenate(window_starts)[is_new]
