"""Destination jobs on the sign-up tables: the laws their results obey."""

from __future__ import annotations

import tempfile
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from wayfare.operators.cleaning import clean, exclude_labels
from wayfare.operators.features import to_vector
from wayfare.operators.sampling import cap_per_class, with_side
from wayfare.plans import destination as dest
from wayfare.plans import embeddings, tuning
from wayfare.plans.models import fit_svm_ovr
from wayfare.schema import SIGNUP_SCHEMA
from wayfare.sources.tables import bind_schema, read_csv


@pytest.fixture(scope="module")
def clean_test_side(spark, sf01):
    rows = clean(spark.read.parquet(f"{sf01}/signups.parquet"))
    return with_side(rows).where("side = 'test'").cache()


def test_tree_beats_the_commonest_class(spark, sf01, clean_test_side):
    report = dest.tree_destination_report(spark, sf01)
    conf = report.confusion.collect()
    total = sum(r.n for r in conf)
    assert total == clean_test_side.count()
    accuracy = sum(r.n for r in conf if r.actual == r.predicted) / total
    commonest = clean_test_side.groupBy("country_destination").count().agg(F.max("count")).first()[0] / total
    assert accuracy > commonest - 0.05
    m = report.metrics.first()
    assert abs(m.accuracy - accuracy) < 1e-12 and m.precision == m.recall == m.f_score == m.accuracy


def test_capped_tree_keeps_classes_under_the_cap(spark, sf01):
    report = dest.run_destination_model(spark, sf01, "test_tree_capped", "tree_capped")
    per_class = report.class_counts.groupBy("name").agg(F.sum("count").alias("n")).collect()
    assert all(r.n <= 1299 for r in per_class)


def test_scaled_forest_reports_both_sides_without_ndf(spark, sf001):
    out = dest.forest_destination_scaled(spark, sf001).collect()
    assert {r.split for r in out} == {"train", "test"}
    assert all(r.actual != "NDF" for r in out)
    rows = exclude_labels(clean(spark.read.parquet(f"{sf001}/signups.parquet"))).count()
    assert sum(r.n for r in out) == rows


def test_svm_never_predicts_a_class_absent_from_training(spark, sf001):
    conf = dest.svm_destination_ovr(spark, sf001).collect()
    rows = clean(spark.read.parquet(f"{sf001}/signups.parquet"))
    seen = {r.country_destination for r in with_side(rows).where("side = 'train'").select("country_destination").distinct().collect()}
    assert {r.predicted for r in conf} <= seen


def test_tree_predictions_repeat(spark, sf001):
    a = sorted(map(tuple, dest.tree_predictions(spark, sf001).collect()))
    b = sorted(map(tuple, dest.tree_predictions(spark, sf001).collect()))
    assert a == b and len(a) > 0


def test_mlp_accuracy_per_side(spark, sf001):
    out = {r.split: r for r in dest.mlp_destination(spark, sf001).collect()}
    assert set(out) == {"train", "test"}
    assert all(0.0 <= r.accuracy <= 1.0 for r in out.values())


def test_grid_search_ranks(spark, sf001):
    rows = sorted(tuning.tree_grid_search(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, 9))
    assert all(a.accuracy >= b.accuracy for a, b in zip(rows, rows[1:]))


def test_tree_on_embeddings_counts_the_test_side(spark, sf001):
    out = embeddings.tree_on_embeddings(spark, sf001).collect()
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet").where("embedding is not null and label is not null")
    test = with_side(emb.withColumn("id", F.col("vec_id"))).where("side = 'test'").count()
    assert sum(r.n for r in out) == test


def test_unequal_vectors_fail(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(ValueError, match="unequal"):
        embeddings.vector_examples(df, "vec_id", "embedding", "label")


def test_preset_runs_on_a_csv_export(spark, sf001):
    folder = tempfile.mkdtemp(prefix="wayfare-csv-")
    spark.read.parquet(f"{sf001}/signups.parquet").coalesce(1).write.option("header", True).csv(f"{folder}/export")
    raw = bind_schema(read_csv(spark, f"{folder}/export", SIGNUP_SCHEMA), SIGNUP_SCHEMA)
    report = dest.run_preset(spark, raw, "tree", f"{folder}/work")
    expected = with_side(clean(spark.read.parquet(f"{sf001}/signups.parquet"))).where("side = 'test'").count()
    assert sum(r.n for r in report.confusion.collect()) == expected


def test_forest_feature_importance(spark, sf001):
    from wayfare.operators.features import LAYOUT_A

    rows = dest.forest_feature_importance(spark, sf001).collect()
    assert sorted(r.feature for r in rows) == sorted(LAYOUT_A.features)
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    ranked = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 15))
    assert all(a.importance >= b.importance for a, b in zip(ranked, ranked[1:]))


@pytest.mark.parametrize("preset", ["forest", "forest_capped", "logistic", "mlp", "mlp_deep", "svm"])
def test_presets_count_every_row_of_their_sides(spark, sf001, preset, tmp_path):
    raw = spark.read.parquet(f"{sf001}/signups.parquet")
    chosen = dest.PRESETS[preset]
    cap = chosen.cap and 9
    if cap:
        chosen = replace(chosen, cap=cap)
    report = dest.run_preset(spark, raw, chosen, str(tmp_path))
    rows = clean(raw)
    if chosen.exclude_ndf:
        rows = exclude_labels(rows)
    kept = [r.country_destination for r in rows.select("country_destination").collect()]
    if cap:
        assert max(Counter(kept).values()) > cap
        rows = cap_per_class(rows, cap)
    want = Counter((r.side, r.country_destination) for r in with_side(rows, weight=chosen.weight).collect())
    assert {(r.side, r.name): r["count"] for r in report.class_counts.collect()} == want
    sides = Counter()
    for r in report.confusion.collect():
        sides[r["split"] if chosen.score_train else "test", r.actual] += r.n
    assert sides == {key: n for key, n in want.items() if chosen.score_train or key[0] == "test"}
    for r in report.metrics.collect():
        side = r["side"] if chosen.score_train else "test"
        hits = sum(c.n for c in report.confusion.collect() if c.actual == c.predicted and (not chosen.score_train or c["split"] == side))
        assert r.rows == sum(n for (s, _), n in want.items() if s == side)
        assert abs(r.accuracy - hits / r.rows) < 1e-12


def test_hard_vote_is_the_lowest_class_that_says_yes(spark):
    """Made-up points where none, one or several of three classes say yes."""
    rows = [(i, float(1 + i % 3), [float(i % 3 == k) + 0.01 * (i % 7) for k in range(3)]) for i in range(60)]
    rows += [(100 + i, 1.0, [(-1.0) ** (i >> k) for k in range(3)]) for i in range(8)]
    table = to_vector(spark.createDataFrame(rows, "id long, label double, features array<double>")).cache()
    model = fit_svm_ovr(table.where("id < 100"), 4, [1, 2, 3], max_iter=5)
    voted = {r.id: r.prediction for r in model.transform(table, vote="hard").collect()}
    lowest = dict.fromkeys(voted, 0.0)
    for code in (3, 2, 1):
        for r in model.models[code].transform(table).where("prediction = 1").select("id").collect():
            lowest[r.id] = float(code)
    assert voted == lowest and set(voted.values()) == {0.0, 1.0, 2.0, 3.0}
