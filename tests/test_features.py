"""Date parts, scaling, relabelling and class-score helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wayfare.functions.dates import day_of_month, epoch_millis, month_index, weekday_index, years_since_1900
from wayfare.functions.vectors import argmax, first_positive
from wayfare.operators.features import apply_bounds, assemble, fit_bounds, one_vs_rest_label


def test_date_parts_of_a_sunday(spark):
    df = spark.createDataFrame([(dt.date(2014, 1, 5),)], "d date")
    c = F.col("d")
    r = df.select(epoch_millis(c), month_index(c), years_since_1900(c), weekday_index(c), day_of_month(c)).first()
    assert tuple(r) == (1388880000000.0, 0, 114, 0, 5)


def test_date_parts_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(dt.date(2014, 1, 5),)], "d date")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = df.select(epoch_millis(F.col("d"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1388880000000.0


def test_min_max_scaling_and_constant_feature(spark):
    df = spark.createDataFrame([(10.0, 5.0), (20.0, 5.0), (30.0, 5.0)], "x double, k double")
    bounds = fit_bounds(df, ["x", "k"])
    got = apply_bounds(df, bounds, ["x", "k"]).orderBy("x").collect()
    assert [(r.x, r.k) for r in got] == [(0.0, 0.5), (0.5, 0.5), (1.0, 0.5)]


def test_one_vs_rest_label(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (1.0,)], "label double")
    got = [r.binary_label for r in one_vs_rest_label(df, F.lit(2.0)).collect()]
    assert got == [0.0, 1.0, 0.0]


def test_argmax_and_hard_vote(spark):
    df = spark.createDataFrame([([0.0, 1.0, 1.0],), ([0.0, 0.0, 0.0],), ([-1.0, 0.2, 0.9],)], "s array<double>")
    got = [(r.a, r.h) for r in df.select(argmax(F.col("s")).alias("a"), first_positive(F.col("s")).alias("h")).collect()]
    assert got == [(1, 1), (0, 0), (2, 1)]


def test_assemble_names_the_null_column(spark):
    df = spark.createDataFrame([("u1", 1.0, None, 0.0)], "id string, a double, b double, label double")
    try:
        assemble(df, ["a", "b"]).collect()
        raise AssertionError("expected a failure")
    except Exception as e:
        assert "feature column b" in str(e)
