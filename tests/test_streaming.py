"""Streaming jobs: stopped and restarted part-way, with a replayed batch,
their final tables equal the batch results."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag
from wayfare.operators.cleaning import clean
from wayfare.operators.sessions import visits
from wayfare.schema import SESSION_SCHEMA, SIGNUP_SCHEMA
from wayfare.streaming import jobs


def land_file(df, path):
    """Write ``df`` as one Parquet file at ``path``, as an exporter would."""
    scratch = tempfile.mkdtemp(prefix="wayfare-chunk-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/out")
    (part,) = [f for f in os.listdir(f"{scratch}/out") if f.endswith(".parquet")]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    shutil.copy(f"{scratch}/out/{part}", path)
    return path


def land(df, folder, parts):
    """Write ``df`` as ``parts`` files, returning their paths in order."""
    return [land_file(chunk, f"{folder}/part-{i:03d}.parquet") for i, chunk in enumerate(df.randomSplit([1.0] * parts, seed=1))]


def staged(spark, df, parts, schema):
    """A landing folder that first holds half the files, then all of them."""
    root = tempfile.mkdtemp(prefix="wayfare-stream-")
    all_files = f"{root}/all"
    land(df, all_files, parts)
    landing = f"{root}/landing"
    os.makedirs(landing)
    names = sorted(os.listdir(all_files))
    return root, landing, [f"{all_files}/{n}" for n in names]


def arrive(files, landing):
    for f in files:
        shutil.copy(f, f"{landing}/{os.path.basename(f)}")


def replay_last_batch(checkpoint):
    """Forget that the last batch committed, as after a crash before commit."""
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


@pytest.fixture(scope="module")
def signups(spark, sf01):
    return spark.read.parquet(f"{sf01}/signups.parquet")


@pytest.fixture(scope="module")
def log(spark, sf01):
    return spark.read.parquet(f"{sf01}/web_sessions.parquet")


def test_clean_stream_resumes_without_loss_or_repeats(spark, signups):
    root, landing, files = staged(spark, signups, 4, SIGNUP_SCHEMA)
    out = f"{root}/out"
    arrive(files[:2], landing)
    jobs.clean_signup_stream(spark, landing, out, max_files=1)
    replay_last_batch(f"{out}/_checkpoint")
    arrive(files[2:], landing)
    got = jobs.clean_signup_stream(spark, landing, out, max_files=1)
    assert as_bag(got.collect()) == as_bag(clean(signups).collect())
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined + got.count() == signups.count()


def test_class_counts_stream(spark, signups):
    root, landing, files = staged(spark, signups, 3, SIGNUP_SCHEMA)
    out = f"{root}/out"
    arrive(files[:1], landing)
    jobs.class_count_stream(spark, landing, out, max_files=1)
    replay_last_batch(f"{out}/_checkpoint")
    arrive(files[1:], landing)
    got = jobs.class_count_stream(spark, landing, out, max_files=1)
    exp = clean(signups).groupBy("country_destination").count()
    assert as_bag(got.collect()) == as_bag(exp.collect())


def test_sessions_streams_equal_batch(spark, log, sf01):
    # The log lies grouped by user, so event times jump back by months from file to file.
    root = tempfile.mkdtemp(prefix="wayfare-stream-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    rows = pq.read_table(f"{sf01}/web_sessions.parquet")
    size = len(rows) // 5 + 1
    exp = log.groupBy(F.date_trunc("hour", "logged_at").alias("window_start"), "device_type").agg(F.count(F.lit(1)).alias("rows"))
    for first, last in ((0, 3), (3, 5)):
        for i in range(first, last):
            pq.write_table(rows.slice(i * size, size), f"{landing}/part{i}.parquet")
        hourly = jobs.hourly_count_stream(spark, landing, f"{root}/hourly", max_files=1)
        dedup = jobs.dedupe_session_stream(spark, landing, f"{root}/dedupe", max_files=1)
        for name in ("hourly", "dedupe"):
            replay_last_batch(f"{root}/{name}/_checkpoint")
    assert as_bag(hourly.collect()) == as_bag(exp.collect())
    assert as_bag(dedup.collect()) == as_bag(log.distinct().collect())
    per_user = jobs.user_activity_stream(spark, landing, f"{root}/activity", max_files=3)
    exp_user = log.where("user_id is not null").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("secs_elapsed").alias("total_secs"),
        F.min("logged_at").alias("first_logged"), F.max("logged_at").alias("last_logged"))
    assert as_bag(per_user.collect()) == as_bag(exp_user.collect())


def test_visit_stream_merges_late_rows(spark):
    t = dt.datetime(2014, 5, 1, 10, 0, 0)
    m = dt.timedelta(minutes=1)
    batches = [
        [("a", t, 1.0), ("a", t + 50 * m, 2.0), ("b", t, None)],
        [("a", t + 25 * m, None), ("b", t + 31 * m, 1.0)],       # late row bridges a's two visits
        [("a", t - 30 * m, 4.0), ("b", t + 200 * m, None)],       # extends a's visit backwards
        [("a", t - 100 * m, 1.0)],                                 # a separate earlier visit
    ]
    root = tempfile.mkdtemp(prefix="wayfare-visits-")
    landing = f"{root}/landing"
    out = f"{root}/out"
    all_rows = []
    for i, rows in enumerate(batches):
        full = [(u, "view", None, None, "Desktop", s, ts) for u, ts, s in rows]
        all_rows += full
        land_file(spark.createDataFrame(full, SESSION_SCHEMA), f"{landing}/b{i}.parquet")
        got = jobs.visit_stream(spark, landing, out, max_files=1)
    exp = visits(spark.createDataFrame(all_rows, SESSION_SCHEMA))
    assert as_bag(got.collect()) == as_bag(exp.collect())
