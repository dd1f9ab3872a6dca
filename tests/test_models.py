"""Learners on separable data, missing classes, voting and metrics."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wayfare.operators.features import to_vector, with_label_classes
from wayfare.operators.sampling import with_side
from wayfare.plans import models
from wayfare.plans.evaluation import confusion_long, confusion_wide, metrics


def separable(spark, labels=(0, 1, 2), n=300, num_classes=3):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        label = labels[i % len(labels)]
        k = i % 3
        x = [(1.0 if j == k else 0.0) + rnd.uniform(-0.1, 0.1) for j in range(3)]
        rows.append((f"r{i}", x, float(label)))
    df = spark.createDataFrame(rows, "id string, features array<double>, label double")
    return with_label_classes(with_side(to_vector(df), "id"), num_classes).cache()


def accuracy(model, df):
    return model.transform(df.where("side = 'test'")).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


@pytest.fixture(scope="module")
def data(spark):
    return separable(spark)


def test_tree(data):
    assert accuracy(models.fit_tree(data.where("side = 'train'")), data) >= 0.95


def test_forest(data):
    assert accuracy(models.fit_forest(data.where("side = 'train'"), num_trees=8, max_depth=4, max_bins=32), data) >= 0.95


def test_logistic(data):
    assert accuracy(models.fit_logistic(data.where("side = 'train'")), data) >= 0.95


def test_mlp(data):
    m = models.fit_mlp(data.where("side = 'train'"), layers=[3, 5, 3], max_iter=200)
    assert accuracy(m, data) >= 0.95


def test_svm_one_vs_rest(data):
    m = models.fit_svm_ovr(data.where("side = 'train'"), 3, [0, 1, 2], max_iter=50)
    scored = m.transform(data.where("side = 'test'"))
    assert scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] >= 0.95


def test_missing_class_keeps_its_code(spark):
    # Four dictionary classes, labels 0, 1 and 3: code 2 has no rows.
    data = separable(spark, labels=(0, 1, 3), num_classes=4)
    train = data.where("side = 'train'")
    tree = models.fit_tree(train)
    assert tree.numClasses == 4
    assert accuracy(tree, data) >= 0.95
    svm = models.fit_svm_ovr(train, 4, [0, 1, 3], max_iter=50)
    preds = {r.prediction for r in svm.transform(data).select("prediction").distinct().collect()}
    assert 2.0 not in preds


def test_fixed_seed_repeats(data):
    a = models.fit_forest(data.where("side = 'train'"), num_trees=5, max_depth=3, max_bins=16)
    b = models.fit_forest(data.where("side = 'train'"), num_trees=5, max_depth=3, max_bins=16)
    assert a.toDebugString.split("\n", 1)[1] == b.toDebugString.split("\n", 1)[1]


def test_forest_remembers_the_nodes_of_rows_and_learns_the_same(data):
    learner, train = models.forest(num_trees=5, max_depth=6, max_bins=16), data.where("side = 'train'")
    assert learner.getCacheNodeIds()
    walked = learner.copy({learner.cacheNodeIds: False}).fit(train)
    assert learner.fit(train).toDebugString.split("\n", 1)[1] == walked.toDebugString.split("\n", 1)[1]


def test_metrics_and_matrices(spark):
    pairs = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 0.0)]
    pred = spark.createDataFrame(pairs, "label double, prediction double")
    m = metrics(pred).first()
    assert (m.rows, m.accuracy, m.precision, m.recall, m.f_score) == (5, 0.6, 0.6, 0.6, 0.6)
    names = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "code int, name string")
    wide = {r.actual_code: list(r.counts) for r in confusion_wide(pred, names, 3).collect()}
    assert wide == {0: [1, 1, 0], 1: [0, 2, 0], 2: [1, 0, 0]}
    long = {(r.actual, r.predicted): r.n for r in confusion_long(pred, names).collect()}
    assert long == {("a", "a"): 1, ("a", "b"): 1, ("b", "b"): 2, ("c", "a"): 1}
    empty = metrics(pred.where("false")).first()
    assert empty.rows == 0 and empty.accuracy is None


def test_metrics_agree_with_spark_evaluator(data):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    scored = models.fit_tree(data.where("side = 'train'")).transform(data.where("side = 'test'"))
    ours = metrics(scored).first().accuracy
    theirs = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    assert abs(ours - theirs) < 1e-12


def test_training_partitions_follow_rows_not_earlier_shuffles(spark):
    rows = spark.range(12_000).repartition(200)
    dealt = models.spread(rows, 12_000)
    assert dealt.rdd.getNumPartitions() <= 3
    assert dealt.count() == 12_000
    assert models.spread(rows, 100 * models.MANY_ROWS).rdd.getNumPartitions() == 101
