"""Comparisons of learners, cleaning rules and feature sets."""

from __future__ import annotations

from collections import Counter
from statistics import median

from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from wayfare.operators.cleaning import clean, exclude_labels
from wayfare.operators.features import LAYOUT_B
from wayfare.operators.sampling import with_side
from wayfare.plans import comparisons, feature_jobs, session_features, signup_reports
from wayfare.plans.prepare import build_examples, persisted_dictionary


def test_session_features_equal_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same(session_features.user_session_features(spark, folder), duck(folder), session_features.USER_SESSION_FEATURES_SQL, digits=9)


def test_session_features_of_odd_logs(spark):
    ids = spark.createDataFrame([("a",), ("b",)], "id string")
    schema = "user_id string, action_type string, device_type string, secs_elapsed double"
    empty = session_features.session_features(spark.createDataFrame([], schema), ids).collect()
    assert {(r.id, r.rows, len(r.action_type_counts), r.total_secs) for r in empty} == {("a", 0, 0, None), ("b", 0, 0, None)}
    rows = [("a", "é", "x", 3.0), ("a", None, "x", None), ("a", "Z", "y", 5.0), (None, "only here", "x", 1.0), ("c", "a", "x", 1.0)]
    found = {r.id: r for r in session_features.session_features(spark.createDataFrame(rows, schema), ids).collect()}
    assert found["a"].action_type_counts == [1, 1, 0, 0, 1] and found["a"].device_type_counts == [2, 1]
    assert (found["a"].rows, found["a"].timed_rows, found["a"].mean_secs, found["b"].rows) == (3, 2, 4.0, 0)


def test_both_forests_score_the_same_rows(spark, sf001):
    found = session_features.forest_with_session_features(spark, sf001).collect()
    test = with_side(clean(spark.read.parquet(f"{sf001}/signups.parquet"))).where("side = 'test'")
    want = {(r.y, r["count"]) for r in test.groupBy(F.year("date_account_created").alias("y")).count().collect()}
    for features in ("signup", "signup_sessions"):
        assert {(r.created_year, r.rows) for r in found if r.features == features} == want


def test_scaling_bounds_come_from_training_rows(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same(feature_jobs.train_fitted_scaling(spark, folder), duck(folder), feature_jobs.TRAIN_FITTED_SCALING_SQL)


def test_test_rows_leave_the_bounds_alone(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/signups.parquet")
    dictionary = persisted_dictionary(spark, raw, str(tmp_path / "dictionary"))
    rows = with_side(exclude_labels(clean(raw)), weight=0.7)
    aged = rows.withColumn("age", F.when(F.col("side") == "test", 99.0).otherwise(F.col("age")))
    bounds = []
    for k, table in enumerate((rows, aged)):
        path = str(tmp_path / f"bounds{k}")
        build_examples(table.drop("side"), dictionary, LAYOUT_B, scale=True, weight=0.7, bounds_path=path, fit_on="train").release()
        bounds.append(sorted(map(tuple, spark.read.parquet(path).collect())))
    assert bounds[0] == bounds[1]


def test_capped_statistics_equal_sql(spark, sf01):
    assert_same(signup_reports.describe_signups_capped(spark, sf01), duck(sf01), signup_reports.DESCRIBE_SIGNUPS_CAPPED_SQL)


def test_ages_become_the_median_of_their_gender(spark):
    known = [("F", 20.0), ("F", 30.0), ("F", 31.0), ("F", 60.0), ("M", 40.0), ("M", 50.0), ("M", 51.0)]
    table = spark.createDataFrame(known, "gender string, age double")
    rows = [("F", 33.0), ("F", None), ("M", float("nan")), ("M", 2014.0), ("X", 17.5), (None, 100.0)]
    found = comparisons.impute_age(spark.createDataFrame(rows, "gender string, age double"), table).collect()
    overall = median(age for _, age in known)
    want = [("F", 33.0, "valid"), ("F", 30.5, "imputed"), ("M", 50.0, "imputed"), ("M", 50.0, "imputed"), ("X", overall, "imputed"), (None, 100.0, "valid")]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_both_age_rules_score_the_same_rows(spark, sf001):
    found = comparisons.age_imputed_tree(spark, sf001).collect()
    rows = {rule: {r.test_age: r.rows for r in found if r.age_rule == rule} for rule in ("drop", "impute")}
    assert rows["drop"] == rows["impute"] and set(rows["drop"]) == {"valid", "imputed"}
    valid = with_side(clean(spark.read.parquet(f"{sf001}/signups.parquet"))).where("side = 'test'").count()
    assert rows["drop"]["valid"] == valid


def test_learners_are_ranked_beside_the_majority(spark, sf001):
    found = {r.model: r for r in comparisons.classifier_comparison(spark, sf001).collect()}
    assert set(found) == {"tree", "forest", "logistic", "svm", "perceptron", "majority"}
    order = sorted(found.values(), key=lambda r: (-r.test_accuracy, r.model))
    assert [r.rank for r in order] == [1, 2, 3, 4, 5, 6]
    rows = with_side(exclude_labels(clean(spark.read.parquet(f"{sf001}/signups.parquet"))), weight=0.7)
    labels = {side: Counter(r[0] for r in rows.where(F.col("side") == side).select("country_destination").collect()) for side in ("train", "test")}
    commonest = min(labels["train"], key=lambda name: (-labels["train"][name], name))
    for side, counts in labels.items():
        assert {r[f"{side}_rows"] for r in found.values()} == {counts.total()}
        assert abs(found["majority"][f"{side}_accuracy"] - counts[commonest] / counts.total()) < 1e-12
