"""Approximate queries against exact values computed in DuckDB."""

from __future__ import annotations

import math

import pytest

from tests.conftest import duck
from wayfare.plans import session_reports as sess
from wayfare.plans import signup_reports as rep
from wayfare.plans.sql_common import CLEAN_SIGNUPS_SQL, UNIQUE_SIGNUPS_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_distinct_counts(spark, folder):
    con = duck(folder)
    got = {(r.table_name, r.column_name): r.approx_distinct for r in rep.distinct_counts_approx(spark, folder).collect()}
    for table in ("signups", "web_sessions"):
        cols = [c[0] for c in con.execute(f"DESCRIBE {table}").fetchall()]
        for c in cols:
            exact = con.execute(f"SELECT count(DISTINCT {c}) FROM {table}").fetchone()[0]
            approx = got[(table, c)]
            if exact < 100:
                assert approx == exact, (table, c)
            else:
                assert abs(approx - exact) <= 0.05 * exact, (table, c, approx, exact)


def test_daily_active_users(spark, folder):
    con = duck(folder)
    exact = dict(con.execute(
        "SELECT CAST(logged_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT user_id) FROM web_sessions "
        "WHERE user_id IS NOT NULL GROUP BY 1").fetchall())
    rows = dict(con.execute(
        "SELECT CAST(logged_at AT TIME ZONE 'UTC' AS DATE), count(*) FROM web_sessions WHERE user_id IS NOT NULL GROUP BY 1").fetchall())
    got = sess.daily_active_users_approx(spark, folder).collect()
    assert {r.day for r in got} == set(exact)
    assert all(r.rows == rows[r.day] for r in got)
    close = sum(abs(r.approx_users - exact[r.day]) <= 0.05 * exact[r.day] for r in got)
    assert close >= 0.95 * len(got)


def _rank_ok(values, q, v):
    """v is a value of the group whose rank is within 1% of the group size of ceil(q*n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_age_deciles(spark, folder):
    con = duck(folder)
    ages = {}
    for g, a in con.execute(f"SELECT gender, age FROM ({CLEAN_SIGNUPS_SQL})").fetchall():
        ages.setdefault(g, []).append(a)
    got = rep.age_quantiles_approx(spark, folder).collect()
    assert {(r.gender, r.decile) for r in got} == {(g, d) for g in ages for d in range(1, 10)}
    for r in got:
        assert r.rows == len(ages[r.gender])
        assert _rank_ok(ages[r.gender], r.decile / 10, r.age_at), (r.gender, r.decile)


def test_booking_lag_quantiles(spark, folder):
    con = duck(folder)
    lags = {}
    for d, lag in con.execute(
        f"SELECT country_destination, date_first_booking - date_account_created FROM ({UNIQUE_SIGNUPS_SQL}) "
        "WHERE date_first_booking IS NOT NULL AND date_account_created IS NOT NULL").fetchall():
        lags.setdefault(d, []).append(lag)
    got = rep.booking_lag_quantiles_approx(spark, folder).collect()
    assert {r.country_destination for r in got} == set(lags)
    for r in got:
        assert r.users == len(lags[r.country_destination])
        assert _rank_ok(lags[r.country_destination], 0.5, r.p50)
        assert _rank_ok(lags[r.country_destination], 0.9, r.p90)
