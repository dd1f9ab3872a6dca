"""Quality rules against plain counts; both classifiers on held-out rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wayfare.llm.graded_quality import fit_grades, grade
from wayfare.llm.quality_rules import fit_quality, judge, with_good

SCHEMA = "doc_id long, text string, rules string"


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_figures_equal_plain_counts(spark):
    pick = random.Random(1)
    texts = ["".join(pick.choices(["ab ", "é# ", "\n", "line one\n", "x y ", "\U0001f600", "a b c "], k=n)) for n in range(80)]
    texts += [None, "", "\n\n", "word " * 20_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    for r in judge(spark.createDataFrame(rows, SCHEMA), None).collect():
        x = r.rules
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == counts(texts[r.doc_id])
        assert x.base_failed == (x.n_words < 50 or 100 * x.n_repeat_words > 50 * x.n_words)
        assert x.kept == (not x.base_failed)


@pytest.fixture(scope="module")
def corpus(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    return documents, spark.read.parquet(f"{sf01}/labels.parquet")


def test_quality_model_on_held_out_rows(corpus):
    documents, labels = corpus
    model = fit_quality(documents, labels.where("doc_id % 3 != 0"))
    held = judge(documents, model).join(labels.where("doc_id % 3 = 0"), "doc_id")
    right = held.select(F.avg(((F.col("rules.quality_probability") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.9


def test_toxic_documents_are_dropped(corpus):
    documents, labels = corpus
    model = fit_quality(documents, with_good(labels).where("doc_id % 3 != 0"), "good")
    held = judge(documents, model).where("not rules.base_failed").join(labels.where("doc_id % 3 = 0 and quality = 1"), "doc_id")
    kept = dict(held.groupBy(F.coalesce("toxic", F.lit(0))).agg(F.avg(F.col("rules.kept").cast("int"))).collect())
    assert kept[1] < 0.7 and kept[0] > 0.9


def test_probabilities_are_calibrated(spark):
    tables = f"{data_root()}/sf0.1"
    documents, labels = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), with_good(spark.read.parquet(f"{tables}/labels.parquet"))
    held = judge(documents, fit_quality(documents, labels.where("doc_id % 3 != 0"), "good")).join(labels.where("doc_id % 3 = 0 and good is not null"), "doc_id")
    p = F.col("rules.quality_probability")
    bins = held.groupBy((p >= 0.4).cast("int") + (p >= 0.8).cast("int")).agg(F.avg(p).alias("said"), F.avg("good").alias("true")).collect()
    assert len(bins) == 3 and all(abs(r.said - r.true) < 0.12 for r in bins)
    scored = held.where("not rules.base_failed and quality = 1").groupBy(F.coalesce("toxic", F.lit(0))).agg(F.avg(F.col("rules.kept").cast("int")))
    kept = dict(scored.collect())
    assert kept[0] > 0.98 and kept[1] < 0.2


def test_too_many_classes_are_an_error(spark):
    labels = spark.range(200).select(F.col("id").alias("doc_id"), F.col("id").alias("quality"))
    with pytest.raises(ValueError, match="classes"):
        fit_quality(spark.createDataFrame([], SCHEMA), labels)


def test_grades_on_held_out_rows(spark, corpus):
    documents, labels = corpus
    labels = labels.withColumn("grade", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2))
    model = fit_grades(documents, labels.where("doc_id % 3 != 0"), 3)
    assert (model[-2:] == sorted(model[-2:])).all()
    held = documents.join(labels.where("doc_id % 3 = 0"), "doc_id").withColumn("g", grade(F.col("text"), model, 2))
    right = held.select(F.avg(((F.col("g.tail_probability") >= 0.5) == (F.col("grade") == 2)).cast("int"))).first()[0]
    assert right > 0.85
    means = dict(held.groupBy("grade").agg(F.avg("g.expected_grade")).collect())
    assert means[0] < means[1] < means[2]


def test_without_labels(spark):
    rows = spark.createDataFrame([(1, "some text", ""), (None, None, None)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int, grade int")
    assert fit_quality(rows, none) is None
    assert judge(rows.limit(0), None).count() == 0
    model = fit_grades(rows, none, 3)
    assert rows.select(grade(F.col("text"), model, 2).alias("g")).select("g.expected_grade").distinct().count() == 1
