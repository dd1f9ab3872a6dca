"""Dictionary numbering, encoding and decoding."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayfare.operators.dictionary import build_dictionary, decode, encode, number_sorted


def test_null_first_then_code_point_order(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",), ("B",), (" a",)], "c string")
    got = {r.value: r.code for r in build_dictionary(df, ["c"]).collect()}
    assert got == {None: 0, " a": 1, "B": 2, "a": 3, "b": 4}


def test_encode_unseen_and_null(spark):
    d = build_dictionary(spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "c string"), ["c"])
    probe = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "k int, c string")
    got = {r.k: r.c_code for r in encode(probe, d, ["c"]).collect()}
    assert got == {1: 1.0, 2: 0.0, 3: -1.0}


def test_decode_rounds_half_up_and_rejects_out_of_range(spark):
    d = build_dictionary(spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "c string"), ["c"])
    codes = spark.createDataFrame([("c", x) for x in [1.4, 1.5, -1.0, 7.0, -0.5, 0.2]], "column_name string, code double")
    got = {r.code: (r.found, r.value) for r in decode(codes, d).collect()}
    assert got == {1.4: (True, "a"), 1.5: (True, "b"), -1.0: (False, None), 7.0: (False, None),
                   -0.5: (True, None), 0.2: (True, None)}


def test_numbering_spans_many_partitions(spark):
    # Enough distinct values over many partitions that groups straddle partition edges.
    values = spark.range(0, 5000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, "x").when(F.col("id") % 3 == 1, "y").otherwise("z").alias("g"),
        F.format_string("%05d", (F.col("id") * 7919) % 5000).alias("v"),
    ).distinct()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        numbered = number_sorted(values, "g", "v").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    by_group = {}
    for r in numbered:
        by_group.setdefault(r.g, []).append((r.v, r.code))
    for rows in by_group.values():
        rows.sort()
        assert [c for _, c in rows] == list(range(len(rows)))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aAb -é", max_size=3)), min_size=1, max_size=12))
def test_decode_inverts_encode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    d = build_dictionary(df, ["c"])
    coded = encode(df, d, ["c"]).select(F.lit("c").alias("column_name"), F.col("c"), F.col("c_code").alias("code"))
    back = decode(coded, d).collect()
    assert all(r.found and r.value == r.c for r in back)


def test_shuffled_join_agrees(spark):
    df = spark.createDataFrame([("b", "x"), (None, "y"), ("a", None), ("b", "q")], "c string, e string")
    d = build_dictionary(df, ["c", "e"])
    probe = spark.createDataFrame([(1, "a", "y"), (2, None, None), (3, "z", "x")], "k int, c string, e string")
    small = sorted(map(tuple, encode(probe, d, ["c", "e"]).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = encode(probe, d, ["c", "e"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
        assert sorted(map(tuple, joined.collect())) == small
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_numbers_follow_a_sort_over_many_partitions(spark):
    rows = [(f"v{i % 37}", f"w{(i * 7) % 53}" if i % 11 else None) for i in range(400)]
    found = build_dictionary(spark.createDataFrame(rows, "a string, b string"), ["a", "b"]).collect()
    for k, column in enumerate("ab"):
        values = sorted({r[k] for r in rows}, key=lambda v: (v is not None, v or ""))
        assert {r.value: r.code for r in found if r.column_name == column} == {v: i for i, v in enumerate(values)}
