"""The cleaning rules on one valid row changed one column at a time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wayfare.operators.cleaning import clean, cleaning_funnel, exclude_labels, quarantine
from wayfare.schema import SIGNUP_SCHEMA
from wayfare.sources.tables import bind_schema

BASE = dict(
    id="u1", date_account_created=dt.date(2014, 1, 5), timestamp_first_active=20140105010203,
    date_first_booking=dt.date(2014, 12, 1), gender="FEMALE", age=38.0, signup_method="basic",
    signup_flow=0, language="en", affiliate_channel="direct", affiliate_provider="direct",
    first_affiliate_tracked="untracked", signup_app="Web", first_device_type="Desktop",
    first_browser="Chrome", country_destination="FR",
)

# (column, value, kept by the seven rules, kept once NDF is also excluded)
CASES = [
    ("age", 18.0, True, True),
    ("age", 100.0, True, True),
    ("age", 17.9, False, False),
    ("age", 100.1, False, False),
    ("age", 2014.0, False, False),
    ("age", float("nan"), False, False),
    ("age", None, False, False),
    ("date_first_booking", None, False, False),
    ("gender", "-unknown-", False, False),
    ("gender", None, False, False),
    ("gender", "-UNKNOWN-", True, True),
    ("gender", " -unknown-", True, True),
    ("first_affiliate_tracked", None, False, False),
    ("first_browser", "-unknown-", False, False),
    ("first_browser", None, True, True),
    ("language", None, True, True),
    ("signup_flow", None, False, False),
    ("date_account_created", None, True, True),
    ("country_destination", None, False, False),
    ("country_destination", "NDF", True, False),
    ("country_destination", "US", True, True),
]


@pytest.fixture(scope="module")
def table(spark):
    rows = []
    for i, (col, value, _, _) in enumerate(CASES):
        row = dict(BASE)
        row["id"] = f"case{i:02d}"
        row[col] = value
        rows.append(tuple(row[f.name] for f in SIGNUP_SCHEMA.fields))
    return spark.createDataFrame(rows, SIGNUP_SCHEMA)


def test_each_rule_case(table):
    kept = {r.id for r in clean(table).collect()}
    kept_no_ndf = {r.id for r in exclude_labels(clean(table)).collect()}
    for i, (col, value, keep, keep_without_ndf) in enumerate(CASES):
        assert (f"case{i:02d}" in kept) == keep, (col, value)
        assert (f"case{i:02d}" in kept_no_ndf) == keep_without_ndf, (col, value)


def test_quarantine_lists_exactly_the_removed_rows(table):
    kept = {r.id for r in clean(table).collect()}
    removed = {r.id: (r.first_rule, r.rules_broken) for r in quarantine(table).collect()}
    assert kept.isdisjoint(removed)
    assert len(kept) + len(removed) == len(CASES)
    assert removed["case06"] == ("age", 1)


def test_first_rule_and_count_on_a_row_breaking_several(spark):
    row = dict(BASE, date_first_booking=None, gender=None, signup_flow=None)
    df = spark.createDataFrame([tuple(row[f.name] for f in SIGNUP_SCHEMA.fields)], SIGNUP_SCHEMA)
    (r,) = quarantine(df).collect()
    assert (r.first_rule, r.rules_broken) == ("booking_date", 3)


def test_funnel_laws(table):
    steps = cleaning_funnel(table).orderBy("step").collect()
    assert steps[0].rows_before == table.count()
    for a, b in zip(steps, steps[1:]):
        assert a.rows_after == b.rows_before
    assert steps[-1].rows_after == clean(table).count()


def test_clean_predicates_reach_the_parquet_scan(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = clean(spark.read.parquet(f"{sf01}/signups.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: [") :].split("]", 1)[0]
    for f in ["IsNotNull(date_first_booking)", "GreaterThanOrEqual(age,18.0)", "LessThanOrEqual(age,100.0)",
              "Not(EqualTo(gender,-unknown-))", "IsNotNull(first_affiliate_tracked)", "IsNotNull(signup_flow)",
              "IsNotNull(country_destination)"]:
        assert f in pushed, (f, pushed)


def test_bind_schema_names_a_missing_column(spark):
    df = spark.createDataFrame([("u1", 1)], "id string, age int")
    with pytest.raises(ValueError, match="date_account_created"):
        bind_schema(df, SIGNUP_SCHEMA)


def test_bind_schema_reorders_and_widens(spark):
    row = dict(BASE)
    df = spark.createDataFrame([tuple(row[f.name] for f in SIGNUP_SCHEMA.fields)], SIGNUP_SCHEMA)
    shuffled = df.select(*reversed(df.columns)).withColumn("age", F.col("age").cast("float")).withColumn("extra", F.lit(1))
    bound = bind_schema(shuffled, SIGNUP_SCHEMA)
    assert bound.schema == SIGNUP_SCHEMA
    assert bound.first().age == 38.0


def test_single_rule_operators(spark):
    from wayfare.operators.cleaning import drop_sentinel, keep_range, require_not_null

    df = spark.createDataFrame(
        [(1, 18.0, "-unknown-"), (2, None, None), (3, float("nan"), "x"), (4, 100.0, "-UNKNOWN-"), (5, 101.0, "x")],
        "k int, age double, b string",
    )
    assert sorted(r.k for r in require_not_null(df, ["age", "b"]).collect()) == [1, 3, 4, 5]
    assert sorted(r.k for r in keep_range(df, "age", 18, 100).collect()) == [1, 4]
    assert sorted(r.k for r in drop_sentinel(df, "b", "-unknown-", keep_null=True).collect()) == [2, 3, 4, 5]
    assert sorted(r.k for r in drop_sentinel(df, "b", "-unknown-", keep_null=False).collect()) == [3, 4, 5]
