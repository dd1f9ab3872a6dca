"""Keyed split and per-class cap."""

from __future__ import annotations

from pyspark.sql import functions as F

from wayfare.operators.sampling import cap_per_class, split, with_side


def test_cap_keeps_min_of_n_and_cap(spark):
    rows = [(f"u{i}", "A") for i in range(1298)] + [(f"v{i}", "B") for i in range(1299)] + [(f"w{i}", "C") for i in range(1300)]
    df = spark.createDataFrame(rows, "id string, country_destination string")
    got = {r.country_destination: r["count"] for r in cap_per_class(df).groupBy("country_destination").count().collect()}
    assert got == {"A": 1298, "B": 1299, "C": 1299}


def test_cap_orders_ids_as_strings(spark):
    df = spark.createDataFrame([("u2", "A"), ("u10", "A")], "id string, country_destination string")
    assert [r.id for r in cap_per_class(df, cap=1).collect()] == ["u10"]


def test_cap_plans_a_partial_top_k_before_the_shuffle(spark):
    df = spark.range(10000).select(F.col("id").cast("string").alias("id"), (F.col("id") % 3).cast("string").alias("country_destination"))
    plan = cap_per_class(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_split_is_disjoint_exhaustive_and_partition_independent(spark):
    df = spark.range(5000).select(F.format_string("id%d", "id").alias("id"))
    train, test = split(df, "id", 0.8, 42)
    a = {r.id for r in train.collect()}
    b = {r.id for r in test.collect()}
    assert not a & b and len(a | b) == 5000
    assert 0.75 < len(a) / 5000 < 0.85
    again = {r.id for r in with_side(df.repartition(13), "id").where("side = 'train'").collect()}
    assert again == a
