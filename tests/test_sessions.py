"""Visits against a brute-force sessionizer, including a hot user, ties,
exact 30-minute gaps, visits crossing bucket edges and long intervals."""

from __future__ import annotations

import datetime as dt
import random


from wayfare.operators import sessions
from wayfare.operators.sessions import distinct_lines, merge_intervals, visits
from wayfare.plans.session_reports import actions_before_booking_request, orphan_session_users

GAP = dt.timedelta(minutes=30)


def brute_visits(rows):
    by_user = {}
    for u, t, s in rows:
        if u is not None:
            by_user.setdefault(u, []).append((t, s))
    out = set()
    for u, items in by_user.items():
        items.sort(key=lambda x: x[0])
        start = last = None
        n, secs = 0, None
        for t, s in items:
            if start is not None and t - last > GAP:
                out.add((u, start, last + GAP, n, secs))
                start, n, secs = None, 0, None
            if start is None:
                start = t
            last = t
            n += 1
            if s is not None:
                secs = (secs or 0.0) + s
        out.add((u, start, last + GAP, n, secs))
    return out


def make_rows(seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2014, 3, 1, 0, 0, 0)
    rows = []
    for u in range(20):
        t = base + dt.timedelta(minutes=rnd.randint(0, 600))
        for _ in range(rnd.randint(1, 30)):
            rows.append((f"user{u}", t, rnd.choice([None, 1.0, 30.0])))
            t += dt.timedelta(minutes=rnd.choice([0, 1, 5, 29, 30, 31, 45, 90, 600]))
    t = base
    for _ in range(800):  # one hot user with many rows
        rows.append(("hot", t, 2.0))
        t += dt.timedelta(minutes=rnd.choice([0, 10, 30, 31]))
    rows.append((None, base, 1.0))
    rows += rows[:25]  # exact repeats
    return rows


def test_visits_match_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "user_id string, logged_at timestamp, secs_elapsed double")
    got = {tuple(r) for r in visits(df).collect()}
    assert got == brute_visits(rows)


def test_visits_do_not_depend_on_bucket_width(spark):
    rows = make_rows(5)
    df = spark.createDataFrame(rows, "user_id string, logged_at timestamp, secs_elapsed double")
    a = {tuple(r) for r in visits(df, bucket_seconds=600).collect()}
    b = {tuple(r) for r in visits(df, bucket_seconds=86400).collect()}
    assert a == b == brute_visits(rows)


def test_long_intervals_carry_across_buckets(spark):
    t = dt.datetime(2014, 1, 1)
    h = dt.timedelta(hours=1)
    rows = [
        ("a", t, t + 5 * h, 3, 1.0),                               # spans five one-hour buckets
        ("a", t + 2 * h, t + 2 * h, 1, None),                      # inside it
        ("a", t + 5 * h + dt.timedelta(minutes=30), t + 6 * h, 2, 2.0),  # exactly one gap later
        ("a", t + 8 * h, t + 8 * h, 1, None),                      # separate
    ]
    df = spark.createDataFrame(rows, "user_id string, start timestamp, last timestamp, rows long, secs double")
    got = sorted(tuple(r) for r in merge_intervals(df, "user_id").collect())
    assert got == [("a", t, t + 6 * h, 6, 3.0), ("a", t + 8 * h, t + 8 * h, 1, None)]


def test_visit_plan_stays_in_the_jvm(spark):
    df = spark.createDataFrame(make_rows(), "user_id string, logged_at timestamp, secs_elapsed double")
    plan = visits(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_visits_with_one_user_holding_a_third_of_the_log(spark):
    # Made-up log: 60,000 rows, one shared account holds a third of them.
    rnd = random.Random(11)
    base = dt.datetime(2014, 2, 1)
    rows = []
    t = base
    for _ in range(20000):
        rows.append(("shared", t, float(rnd.randint(0, 60))))
        t += dt.timedelta(seconds=rnd.choice([0, 5, 60, 600, 1800, 1801, 7200]))
    for u in range(4000):
        t = base + dt.timedelta(hours=rnd.randint(0, 2000))
        for _ in range(10):
            rows.append((f"u{u}", t, None if rnd.random() < 0.2 else 1.0))
            t += dt.timedelta(minutes=rnd.choice([1, 20, 30, 31, 240]))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "user_id string, logged_at timestamp, secs_elapsed double").repartition(16)
    got = {tuple(r) for r in visits(df).collect()}
    assert got == brute_visits(rows)


def test_merging_shuffles_reduced_rows_twice(spark):
    df = spark.createDataFrame([], "user_id string, start timestamp, last timestamp, rows long, secs double").repartition(4)
    plan = merge_intervals(df, "user_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_tasks_that_compare_lines_follow_the_length_of_the_log(spark, monkeypatch):
    monkeypatch.setattr(sessions, "LINES", 20)
    lines = [(u, "view", t) for u, t, _ in make_rows()]
    df = spark.createDataFrame(lines, "user_id string, action string, logged_at timestamp")
    found = distinct_lines(df)
    assert found.rdd.getNumPartitions() > len(lines) // 40
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, set(lines)))


def test_actions_shuffle_the_log_reduced(spark, tmp_path):
    schema = "user_id string, action string, action_type string, action_detail string, device_type string, secs_elapsed double, logged_at timestamp"
    row = ("a", "view", "booking_request", None, "phone", 1.0, dt.datetime(2014, 1, 1))
    spark.createDataFrame([row], schema).write.parquet(f"{tmp_path}/web_sessions.parquet")
    found = actions_before_booking_request(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan
    assert [tuple(r) for r in found.collect()] == [("view", 1, 0, 0.0)]
    # Times are written out only where a user's rows have met; a plan lists what runs last first.
    assert plan.index("timestamp_micros") < plan.index("Exchange hashpartitioning(user_id")


def test_requests_follow_actions_across_half_hours(spark, tmp_path):
    """A made-up log before 1970 and in 2300, whose visits cross half hours."""
    rows = []
    for user, start in (("old", dt.datetime(1969, 12, 31, 23, 45)), ("far", dt.datetime(2300, 5, 1, 11, 59, 59))):
        moment = dt.timedelta(milliseconds=1)
        rows += [(user, "view", None, start), (user, "pay", "booking_request", start + GAP), (user, "late", None, start + GAP), (user, "view", None, start + 2 * GAP + moment)]
        rows += [(user, "pay", "booking_request", start + 2 * GAP + 2 * moment)]
    schema = "user_id string, action string, action_type string, logged_at timestamp, action_detail string, device_type string, secs_elapsed double"
    spark.createDataFrame([(*r, None, "phone", None) for r in rows], schema).write.parquet(f"{tmp_path}/web_sessions.parquet")
    found = {r.action: (r.visits, r.requested) for r in actions_before_booking_request(spark, str(tmp_path)).collect()}
    assert found == {"view": (4, 4), "pay": (4, 0), "late": (2, 0)}


def test_orphans_are_joined_after_the_log_is_reduced(spark, sf001):
    plan = orphan_session_users(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # A plan lists what runs last first.
    assert "Join" in plan and plan.index("Join") < plan.index("partial_count")
