"""Keyed upserts into snapshot-versioned tables."""

from __future__ import annotations

import tempfile

from wayfare.sources.versioned import VersionedTable


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="wayfare-table-")
    table = VersionedTable(spark, f"{path}/t", ["k"], spark.createDataFrame([], "k string, v int").schema)
    assert table.read().count() == 0
    batch = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 9)], "k string, v int")
    table.upsert(batch)
    once = sorted(map(tuple, table.read().collect()), key=repr)
    table.upsert(batch)
    assert sorted(map(tuple, table.read().collect()), key=repr) == once
    assert len(once) == 3
    table.upsert(spark.createDataFrame([("a", 5), ("c", 3)], "k string, v int"))
    assert sorted(map(tuple, table.read().collect()), key=repr) == sorted([("a", 5), ("b", 2), ("c", 3), (None, 9)], key=repr)


def test_a_version_written_again_replaces_itself(spark):
    path = tempfile.mkdtemp(prefix="wayfare-table-")
    schema = spark.createDataFrame([], "k string, v int").schema
    table = VersionedTable(spark, f"{path}/t", ["k"], schema)
    table.upsert(spark.createDataFrame([("a", 1)], "k string, v int"), version=0)
    table.upsert(spark.createDataFrame([("b", 2)], "k string, v int"), version=1)
    table.upsert(spark.createDataFrame([("b", 2)], "k string, v int"), version=1)
    assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 2)]


def test_update_log_keeps_the_newest_update_per_key(spark):
    from wayfare.sources.versioned import UpdateLog

    path = tempfile.mkdtemp(prefix="wayfare-log-")
    schema = spark.createDataFrame([], "k string, v int").schema
    log = UpdateLog(spark, f"{path}/t", ["k"], schema)
    assert log.read().count() == 0
    log.write(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int"), 0)
    log.write(spark.createDataFrame([("a", 5)], "k string, v int"), 1)
    log.write(spark.createDataFrame([("a", 5)], "k string, v int"), 1)
    log.write(spark.createDataFrame([("b", 7), ("b", 7)], "k string, v int"), 2)
    got = sorted(map(tuple, log.read().collect()), key=repr)
    assert got == sorted([("a", 5), ("b", 7), (None, 3)], key=repr)


def test_update_log_tombstones_and_reads_as_of_a_batch(spark):
    from wayfare.sources.versioned import UpdateLog

    path = tempfile.mkdtemp(prefix="wayfare-log-")
    schema = spark.createDataFrame([], "k string, v int").schema
    log = UpdateLog(spark, f"{path}/t", ["k"], schema)
    log.write(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int"), 0)
    # Batch 1 replaces a and b by a merged a; b is removed, a is rewritten.
    removed = spark.createDataFrame([("a",), ("b",)], "k string")
    log.write(spark.createDataFrame([("a", 9)], "k string, v int"), 1, removed=removed)
    assert sorted(map(tuple, log.read().collect())) == [("a", 9), ("c", 3)]
    assert sorted(map(tuple, log.read(before=1).collect())) == [("a", 1), ("b", 2), ("c", 3)]
    log.write(spark.createDataFrame([("b", 4)], "k string, v int"), 2)
    assert sorted(map(tuple, log.read().collect())) == [("a", 9), ("b", 4), ("c", 3)]


def test_bucketed_update_log_reads_only_the_keys_buckets(spark):
    from wayfare.sources.versioned import UpdateLog

    path = tempfile.mkdtemp(prefix="wayfare-log-")
    schema = spark.createDataFrame([], "u string, t int, v int").schema
    log = UpdateLog(spark, f"{path}/t", ["u", "t"], schema, bucket_by=["u"], buckets=8)
    rows = [(f"user{i}", j, i * j) for i in range(40) for j in range(3)]
    log.write(spark.createDataFrame(rows, schema), 0)
    log.write(spark.createDataFrame([("user3", 1, 99)], schema), 1, removed=spark.createDataFrame([("user3", 2)], "u string, t int"))
    whole = sorted(map(tuple, log.read().collect()))
    expected = sorted([r for r in rows if r[:2] not in {("user3", 1), ("user3", 2)}] + [("user3", 1, 99)])
    assert whole == expected
    keys = spark.createDataFrame([("user3",), ("user7",)], "u string")
    part = log.read(keys=keys)
    got = sorted(tuple(r) for r in part.where("u in ('user3', 'user7')").collect())
    assert got == sorted(r for r in expected if r[0] in ("user3", "user7"))
    assert part.count() < len(expected)
