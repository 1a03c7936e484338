"""Row-by-row Python reference implementations used to verify the library's Spark results."""

import json
import math
import re
import string
from collections import defaultdict

import numpy as np

from feedpulse.functions.text import STOP_WORDS
from tests import datasets

WHITESPACE_PATTERN = "[ \t\n\x0b\x0c\r]+"


def classify_line(line: str) -> str:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(value, dict):
        return "non_object"
    return "notice" if "limit" in value else "kept"


def parse_json_object(payload: bytes | None) -> dict | None:
    """Parse a record payload, returning None if it is not a valid JSON object."""
    try:
        line = payload.decode()
    except (AttributeError, ValueError):
        return None
    return json.loads(line) if classify_line(line) in ("kept", "notice") else None


def get_integer_at_path(value, path: str) -> int | None:
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def clean(text: str) -> str:
    ascii_only = "".join(character for character in text if character.isascii())
    without_urls = re.sub(r"https?://[!\x24-\x5fa-z]+", "", ascii_only)
    return "".join(" " if c in string.punctuation else c for c in without_urls).lower()


def tokens(text: str | None) -> list[str]:
    raw_tokens = re.split(WHITESPACE_PATTERN, clean(text or ""))
    return [token for token in raw_tokens if len(token) > 1 and token not in STOP_WORDS]


def valences(text: str) -> list[tuple[str, float]]:
    def is_all_caps(word: str) -> bool:
        return bool(re.search("[A-Z]", word)) and not re.search("[a-z]", word)

    lexicon = datasets.VALENCES
    modifiers = datasets.MODIFIERS
    raw_tokens = re.split(WHITESPACE_PATTERN, text)
    words = [
        t if t.lower() in lexicon else t.strip(string.punctuation) for t in raw_tokens
    ]
    words = [word for word in words if len(word) > 1]
    keys = [word.lower() for word in words]
    adjusted = []
    for pos, word in enumerate(words):
        valence = lexicon.get(keys[pos], 0.0)
        if is_all_caps(word) and not all(map(is_all_caps, words)):
            valence += 0.733 * np.sign(valence)
        for prev_word, weight in zip(reversed(keys[:pos]), (1, 0.95, 0.9)):
            kind = None if prev_word in lexicon else modifiers.get(prev_word)
            valence += (
                {"booster": 0.293, "dampener": -0.293}.get(kind, 0)
                * weight
                * np.sign(valence)
            )
            valence *= -0.74 if kind == "negator" else 1
        if "but" in keys:
            valence *= 1 + 0.5 * np.sign(pos - keys.index("but"))
        adjusted.append((word, float(valence)))
    return adjusted


def sentiment_scores(text: str) -> tuple[float, float, float]:
    values = [value for _, value in valences(text)]
    raw_scores = [
        sum(1 + value for value in values if value > 0),
        sum(1 - value for value in values if value < 0),
        values.count(0),
    ]
    n_question_marks = text.count("?")
    emphasis = 0.292 * min(text.count("!"), 4) + {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(
        n_question_marks, 0.96
    )
    if abs(raw_scores[0] - raw_scores[1]) > 1e-9:
        raw_scores[raw_scores[1] > raw_scores[0]] += emphasis
    total = sum(raw_scores) or 1
    return tuple(
        math.floor((score / total + 1e-9) * 1000 + 0.5) / 1000 for score in raw_scores
    )


class Embedding:
    """Embed texts by mean-pooling a dataset's word vectors."""

    def __init__(self, folder: str):
        rows = datasets.read(folder, "word_vectors")
        self.known = {row["word"]: np.array(row["vector"]) for row in rows}
        self.tweets = [
            row for row in datasets.read(folder, "tweets") if tokens(row["text"])
        ]
        self.points = self.of(row["text"] for row in self.tweets)

    def of(self, texts) -> np.ndarray:
        token_vectors = [
            [self.known[t] for t in tokens(text) if t in self.known] for text in texts
        ]
        means = [
            np.mean(vectors or [np.zeros(datasets.VECTOR_DIM)], axis=0)
            for vectors in token_vectors
        ]
        return np.reshape(means, (-1, datasets.VECTOR_DIM))


def model(folder: str, name: str) -> tuple[list[int], np.ndarray, np.ndarray]:
    rows = sorted(tuple(row.values()) for row in datasets.read(folder, name))
    cluster_ids, centers, weights = zip(*rows)
    return list(cluster_ids), np.array(centers), np.array(weights)


def find_nearest_centers(points: np.ndarray, centers) -> tuple[np.ndarray, np.ndarray]:
    distances = np.array([((points - center) ** 2).sum(axis=1) for center in centers])
    return distances.argmin(axis=0), distances.min(axis=0)


def online_kmeans_step(
    points: np.ndarray, centers: np.ndarray, weights: np.ndarray, decay: float = 0.6
):
    """Return the updated centers and weights, and the point count per cluster, for one batch."""
    labels, _ = find_nearest_centers(points, centers)
    counts = np.bincount(labels, minlength=len(centers))
    centers, weights = centers.copy(), weights * decay
    for index in np.flatnonzero(counts):
        weighted_sum = weights[index] * centers[index] + points[labels == index].sum(
            axis=0
        )
        weights[index] += counts[index]
        centers[index] = weighted_sum / weights[index]
    smallest = weights.argmin()
    largest = weights.argmax()
    if weights[smallest] < 1e-8 * weights[largest]:
        weights[smallest] = weights[largest] = (
            weights[smallest] + weights[largest]
        ) / 2
        epsilon = 1e-14 * np.maximum(abs(centers[largest]), 1)
        centers[smallest], centers[largest] = (
            centers[largest] - epsilon,
            centers[largest] + epsilon,
        )
    return centers, weights, counts


def group_by_day(rows: list[dict], time_column: str) -> list[tuple]:
    """Group rows by UTC date and return (date, rows) pairs in ascending date order."""
    rows_by_date = defaultdict(list)
    for row in rows:
        rows_by_date[row[time_column].date()].append(row)
    return sorted(rows_by_date.items())


def observations(folder: str) -> list[dict]:
    """Return tweets with `orig_id` added, excluding those with a null `id` or `orig_id`."""
    tweets = datasets.read(folder, "tweets")
    with_orig_id = [
        row | {"orig_id": (row["retweeted_status"] or row)["id"]} for row in tweets
    ]
    return [row for row in with_orig_id if None not in (row["id"], row["orig_id"])]
