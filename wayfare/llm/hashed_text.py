"""Hashed word and character n-gram features, and the bounded samples that classifiers train on.

A text's features are the counts of its hashed lower-case words, with one
feature for all words that repeat the word before them, and of its hashed 4-byte
character n-grams. Counts are divided by a power of how many there are: the
fourth root for words, so that a few telling ones still count in a long text,
and the square root for n-grams. Scores are sums of weights over a whole text, so they are computed
without building feature vectors.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.text import FOLDED, Texts, texts_of, word_hashes, words_of

BITS = 16
SIZE = 1 << BITS
POWERS = (0.25, 0.5)
MOST_CLASSES = 100


class Hashed(NamedTuple):
    """Feature numbers of some texts with their document and value; words first, then n-grams."""

    features: np.ndarray
    docs: np.ndarray
    values: np.ndarray


def _parts(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    words = words_of(texts)
    hashes = word_hashes(texts.data, words.starts, words.ends, FOLDED)
    features = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    features[1:][(hashes[1:] == hashes[:-1]) & (words.docs[1:] == words.docs[:-1])] = 0
    parts = [(features, words.docs)]
    data = texts.data.astype(np.uint32)
    if len(data) >= 4:
        grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
        docs = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
        whole = docs[:-3] == docs[3:]
        grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)
        parts.append((SIZE + grams[whole].astype(np.int64), docs[:-3][whole]))
    return parts


def hashed(texts: Texts) -> Hashed:
    """Distinct features of each text with their values."""
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for first, part in texts.slices():
        for (features, docs), power in zip(_parts(part), POWERS):
            counts = np.bincount(docs, minlength=len(part))
            keys, n = np.unique(docs * (2 * SIZE) + features, return_counts=True)
            docs = keys // (2 * SIZE)
            out.append((keys % (2 * SIZE), first + docs, n / counts[docs] ** power))
    return Hashed(*(np.concatenate(x) for x in zip(*out)))


def scores(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """Weighted feature sum of every text; 0 for an empty one."""
    out = np.zeros(len(texts))
    for first, part in texts.slices():
        for (features, docs), power in zip(_parts(part), POWERS):
            total = np.bincount(docs, weights=weights[features], minlength=len(part))
            out[first : first + len(part)] += total / np.maximum(np.bincount(docs, minlength=len(part)), 1) ** power
    return out


def sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(label, text) of at most `per_class` labelled documents per class, chosen by a hash of doc_id.

    More than MOST_CLASSES classes are an error.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    classes = [r[0] for r in known.select("label").distinct().limit(MOST_CLASSES + 1).collect()]
    if len(classes) > MOST_CLASSES:
        raise ValueError(f"{label} has more than {MOST_CLASSES} classes")
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("label") == c).orderBy(order, "doc_id").limit(per_class) for c in sorted(classes)]
    if not picked:
        return documents.select(F.lit(0).alias("label"), "text").limit(0)
    chosen = picked[0]
    for more in picked[1:]:
        chosen = chosen.union(more)
    # At most MOST_CLASSES * per_class ids.
    return documents.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id").select("label", "text")


def trained(rows: DataFrame, fit: Callable[[Hashed, np.ndarray, int], np.ndarray]) -> np.ndarray | None:
    """Run fit(features, labels, rows) in one task on a bounded sample; None without rows."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("label", "ascending"), ("text", "ascending")])
        labels = table["label"].to_numpy().astype(np.int64)
        return pa.table({"model": pa.array([fit(hashed(texts_of(table["text"])), labels, len(labels)).astype(np.float64).tobytes()], pa.binary())})

    found = rows.withColumn("one", F.lit(1)).groupBy("one").applyInArrow(run, "model binary").first()
    return np.frombuffer(found[0], np.float64) if found else None


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, rate: float, steps: int) -> np.ndarray:
    """Minimise by Adam with a linearly falling rate."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for k in range(1, steps + 1):
        g = gradient(at)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        step = rate * (1 - (k - 1) / steps)
        at -= step * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return at


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
