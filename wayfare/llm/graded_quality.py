"""Grade documents by ordinal regression on graded ratings.

One set of hashed-text weights and ordered thresholds give the probability of
every grade (cumulative logits), hence an expected grade and a tail probability
to select by.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wayfare.llm.hashed_text import SIZE, Hashed, descend, sample, scores, sigmoid, trained
from wayfare.llm.text import texts_of


def fit_grades(documents: DataFrame, ratings: DataFrame, grades: int, per_grade: int = 2000) -> np.ndarray:
    """Weights, then grades - 1 rising thresholds.

    Args:
        documents: doc_id and text.
        ratings: doc_id and `grade`, a whole number from 0 to grades - 1.
        per_grade: training rows per grade at most, chosen by a hash of doc_id.
    """

    def fit(x: Hashed, y: np.ndarray, n: int) -> np.ndarray:
        def cuts(gaps: np.ndarray) -> np.ndarray:
            return np.concatenate([[-np.inf], np.cumsum([gaps[0], *np.exp(gaps[1:])]), [np.inf]])

        def gradient(p: np.ndarray) -> np.ndarray:
            w, gaps = p[: 2 * SIZE], p[2 * SIZE :]
            score = np.bincount(x.docs, weights=w[x.features] * x.values, minlength=n)
            upper, lower = (sigmoid(cuts(gaps)[y + k] - score) for k in (1, 0))
            # d log P(grade) / d cut, for the cut above and the one below.
            likely = np.maximum(upper - lower, 1e-9)
            up, down = upper * (1 - upper) / likely / n, lower * (1 - lower) / likely / n
            cut = np.bincount(y, weights=-up, minlength=grades)[:-1] + np.bincount(y, weights=down, minlength=grades)[1:]
            tail = np.cumsum(cut[::-1])[::-1]
            weights = np.bincount(x.features, weights=(up - down)[x.docs] * x.values, minlength=2 * SIZE)
            return np.concatenate([weights + 1e-4 * np.sign(w), tail[:1], tail[1:] * np.exp(gaps[1:])])

        p = descend(gradient, np.concatenate([np.zeros(2 * SIZE), [-1.0], np.zeros(grades - 2)]), 0.2, 200)
        return np.concatenate([p[: 2 * SIZE], cuts(p[2 * SIZE :])[1:-1]])

    model = trained(sample(documents, ratings, "grade", per_grade), fit)
    return np.concatenate([np.zeros(2 * SIZE), np.zeros(grades - 1)]) if model is None else model


def grade(text: Column, model: np.ndarray, at_least: int) -> Column:
    """Struct of expected_grade and tail_probability, P(grade >= at_least), of a whole text."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @arrow_udf("struct<expected_grade:double,tail_probability:double>")
    def of(column: pa.Array) -> pa.Array:
        weights, cuts = shared.value[: 2 * SIZE], shared.value[2 * SIZE :]
        above = sigmoid(scores(texts_of(column), weights)[:, None] - cuts)
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, at_least - 1])], names=["expected_grade", "tail_probability"])

    return of.asNondeterministic()(text)


def graded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of every document and whether it is likely to be clean.

    Labels give three grades: 0 low quality, 1 readable but toxic, 2 clean. A
    document is kept when P(grade 2) is at least one half. A null text is
    empty; an empty text scores by the thresholds alone.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    rank = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    ratings = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", rank.alias("grade"))
    found = documents.select("doc_id", grade(F.col("text"), fit_grades(documents, ratings, 3), 2).alias("g")).select("doc_id", "g.*")
    return found.withColumn("kept", F.col("tail_probability") >= 0.5)
