"""Weekly ranking of accounts by their chance to book."""

from __future__ import annotations

import datetime as dt

import pytest

from wayfare.plans.next_booking import LAST, LAST_TRAINED, booking_next_week, in_tenths, with_behaviour


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_tenths_hold_every_later_snapshot(spark, scale, request):
    folder = request.getfixturevalue(scale)
    accounts = {r.id: r for r in spark.read.parquet(f"{folder}/signups.parquet").select("id", "date_account_created", "date_first_booking").collect()}
    days = [LAST_TRAINED + dt.timedelta(7 * k) for k in range(1, (LAST - LAST_TRAINED).days // 7 + 1)]
    week, month = dt.timedelta(7), dt.timedelta(28)
    known = [(r, d) for r in accounts.values() for d in days if d - month <= r.date_account_created < d and not (r.date_first_booking and r.date_first_booking < d)]
    found = sorted(booking_next_week(spark, folder).collect())
    assert sum(r.snapshots for r in found) == len(known)
    assert sum(r.booked for r in found) == sum(bool(r.date_first_booking and r.date_first_booking < d + week) for r, d in known)
    assert [r.tenth for r in found] == list(range(1, 11)) or len(known) < 10
    assert max(r.snapshots for r in found) - min(r.snapshots for r in found) <= 1
    assert all(a.mean_probability >= b.mean_probability - 1e-12 for a, b in zip(found, found[1:]))


def test_only_earlier_log_rows_count(spark):
    monday = dt.date(2014, 1, 6)
    rows = spark.createDataFrame([("a", monday), ("a", monday + dt.timedelta(7)), ("b", monday)], "id string, monday date")
    times = [dt.datetime(2014, 1, 5, 23, 59, 59), dt.datetime(2014, 1, 6), dt.datetime(2014, 1, 13)]
    log = spark.createDataFrame([("a", t, 2.0, "booking_request") for t in times], "user_id string, logged_at timestamp, secs_elapsed double, action_type string")
    found = {(r.id, r.monday.day): (r.log_rows, r.log_secs, r.log_requests) for r in with_behaviour(rows, log).collect()}
    assert found == {("a", 6): (1, 2.0, 1), ("a", 13): (2, 4.0, 2), ("b", 6): (0, 0.0, 0)}


def test_equal_chances_fill_equal_tenths(spark, tmp_path):
    rows = spark.range(103).selectExpr("cast(id as string) as id", "date'2014-01-06' as monday", "0.5D as chance")
    sizes = in_tenths(rows, f"{tmp_path}/scored").groupBy("tenth").count().collect()
    assert len(sizes) == 10 and {r["count"] for r in sizes} == {10, 11}
