"""Keep or reject documents by fixed text rules and a trained quality model.

The model is a logistic regression on hashed words and character n-grams,
trained on labelled rows. Its probabilities are calibrated on rows it was not
fitted to, each class weighing what it weighs among all labelled rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wayfare.llm.hashed_text import SIZE, Hashed, descend, sample, scores, sigmoid, trained
from wayfare.llm.text import SPACE, Texts, mix, texts_of, window_hashes, word_hashes, words_of

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

FACTS = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,quality_probability:double>"


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 2000) -> np.ndarray | None:
    """Weights of the quality model, then calibration slope and offset; None without both classes.

    Args:
        documents: doc_id and text.
        labels: doc_id and a 0/1 column named by `label`; 1 is good.
        per_class: training rows per class at most, chosen by a hash of doc_id.
    """

    known = labels.where("doc_id is not null")
    bad, good = known.agg(*(F.count(F.when(F.col(label) == k, 1)) for k in (0, 1))).first()

    def fit(x: Hashed, y: np.ndarray, n: int) -> np.ndarray:
        if len(set(y)) < 2:
            return np.zeros(0)
        held = np.arange(n) % 5 == 0
        weight = np.where(y == 1, good / max(1, (held & (y == 1)).sum()), bad / max(1, (held & (y == 0)).sum())) / (bad + good)
        balance = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))

        def score(w: np.ndarray) -> np.ndarray:
            return np.bincount(x.docs, weights=w[x.features] * x.values, minlength=n)

        def gradient(w: np.ndarray) -> np.ndarray:
            error = np.where(held, 0, (sigmoid(score(w)) - y) * balance)
            return np.bincount(x.features, weights=error[x.docs] * x.values, minlength=2 * SIZE) + 1e-4 * np.sign(w)

        weights = descend(gradient, np.zeros(2 * SIZE), 0.1, 100)
        found = score(weights)

        def calibration(p: np.ndarray) -> np.ndarray:
            error = np.where(held, (sigmoid(p[0] * found + p[1]) - y) * weight, 0)
            return np.array([(error * found).sum(), error.sum()]) + np.array([1e-3 * (p[0] - 1), 0])

        return np.concatenate([weights, descend(calibration, np.array([1.0, 0.0]), 0.05, 200)])

    model = trained(sample(documents, labels, label, per_class), fit)
    return model if model is not None and len(model) else None


def with_good(labels: DataFrame) -> DataFrame:
    """Labels with `good`: 1 for good quality that isn't toxic, 0 for the others, null where that is unknown."""
    good = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 0).when(F.col("quality") == 1, 1)
    return labels.withColumn("good", good)


def text_facts(texts: Texts, model: np.ndarray | None) -> list[np.ndarray]:
    """The columns of FACTS for some texts."""
    out = [np.zeros(len(texts), np.int64) for _ in range(5)]
    for first, part in texts.slices():
        n, words = len(part), words_of(part)
        at = slice(first, first + n)
        docs = np.repeat(np.arange(n), np.diff(part.offsets))
        out[0][at] = np.bincount(words.docs, minlength=n)
        starts_character = (part.data & 0xC0) != 0x80
        out[1][at] = np.bincount(docs[starts_character & ~SPACE[part.data]], minlength=n)
        out[2][at] = np.bincount(docs[SYMBOLS[part.data]], minlength=n)
        data, bounds = part.data.tobytes(), part.offsets.tolist()
        for k in range(n):
            lines = [line for line in data[bounds[k] : bounds[k + 1]].split(b"\n") if line.strip()]
            out[3][first + k] = len(lines) - len(set(lines))
        starts, keys = window_hashes(word_hashes(part.data, words.starts, words.ends), words.docs, 3)
        _, inverse, counts = np.unique(mix(keys ^ mix(words.docs[starts].astype(np.uint64))), return_inverse=True, return_counts=True)
        covered = np.zeros(len(words.docs), dtype=bool)
        for k in range(3):
            covered[starts[counts[inverse] > 1] + k] = True
        out[4][at] = np.bincount(words.docs[covered], minlength=n)
    quality = np.ones(len(texts)) if model is None else sigmoid(model[-2] * scores(texts, model[:-2]) + model[-1])
    return [*out, quality]


def facts(text: Column, model: np.ndarray | None) -> Column:
    """Rule figures and quality probability of a whole text; a null text is empty."""
    names = [field.split(":")[0] for field in FACTS[7:-1].split(",")]
    shared = None if model is None else SparkSession.active().sparkContext.broadcast(model)

    @arrow_udf(FACTS)
    def of(column: pa.Array) -> pa.Array:
        found = text_facts(texts_of(column), shared and shared.value)
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names=names)

    return of.asNondeterministic()(text)


def judge(documents: DataFrame, model: np.ndarray | None, min_words: int = 50, max_repeat_percent: int = 50, min_quality: float = 0.75) -> DataFrame:
    """Add a struct column `rules` to every row: the figures, base_failed and kept.

    A document fails the base rules with fewer than `min_words` words, or when
    more than `max_repeat_percent` percent of them lie in three-word windows
    found twice or more. It is kept when it passes and the model gives it a
    probability of good quality of at least `min_quality`. Without a model (no
    labelled rows of both classes) the base rules decide alone. A null or empty
    text fails. Other columns, nulls and repeated rows pass through; a column
    named `rules` is replaced.
    """
    rules = F.col("rules")
    failed = (rules["n_words"] < min_words) | (100 * rules["n_repeat_words"] > max_repeat_percent * rules["n_words"])
    found = documents.withColumn("rules", facts(F.col("text"), model))
    found = found.withColumn("rules", rules.withField("base_failed", failed))
    return found.withColumn("rules", rules.withField("kept", ~rules["base_failed"] & (rules["quality_probability"] >= min_quality)))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Rule figures, quality probability and verdict of every document, trained on the labelled ones."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = fit_quality(documents, with_good(spark.read.parquet(f"{tables}/labels.parquet")), "good")
    return judge(documents, model).select("doc_id", "rules.*")
