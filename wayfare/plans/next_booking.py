"""Rank accounts without a booking by their chance to book within a week.

An account is looked at every Monday of its first four weeks. Its features hold
only what was known by then: the sign-up, and the session log up to that Monday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.dictionary import build_dictionary, encode
from wayfare.operators.features import CODE_FEATURES, with_label_classes
from wayfare.plans.models import fit_forest
from wayfare.plans.prepare import one_per_id, signups
from wayfare.plans.session_reports import session_log
from wayfare.schema import CATEGORY_FEATURES
from wayfare.session import run_dir

FIRST, LAST_TRAINED, LAST = dt.date(2014, 1, 6), dt.date(2014, 3, 31), dt.date(2014, 6, 23)
BEHAVIOUR = ["log_rows", "log_secs", "log_requests", "log_weeks"]
NUMBERS = ["days_since_created", "age", "signup_flow", "timestamp_first_active", *BEHAVIOUR]


def snapshots(accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Accounts on each Monday of the 28 days after their creation on which they
    have no booking yet; ``booked`` is 1.0 if one follows within seven days."""
    created, booking = F.col("date_account_created").cast("date"), F.col("date_first_booking").cast("date")
    monday = F.next_day(created, "Mon")
    rows = accounts.select("*", F.explode(F.array(*(F.date_add(monday, 7 * k) for k in range(4)))).alias("monday"))
    rows = rows.where(F.col("monday").between(first, last) & (booking.isNull() | (booking >= F.col("monday"))))
    booked = F.coalesce(booking < F.date_add("monday", 7), F.lit(False)).cast("double")
    return rows.select("*", booked.alias("booked"), F.date_diff("monday", created).alias("days_since_created")).drop("date_first_booking", "country_destination")


def with_behaviour(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Add figures of each account's log rows before its Monday, zero without any."""
    # A user with a large share of the log becomes one row per week before the join.
    weeks = log.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id"), F.next_day("logged_at", "Mon").alias("known_from")).agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.sum("secs_elapsed").alias("log_secs"),
        F.count_if(F.col("action_type") == "booking_request").alias("log_requests"),
        F.lit(1).alias("log_weeks"),
    )
    seen = rows.select("id", "monday").join(weeks, "id").where("known_from <= monday")
    return rows.join(seen.groupBy("id", "monday").agg(*(F.sum(c).alias(c) for c in BEHAVIOUR)), ["id", "monday"], "left").fillna(0, BEHAVIOUR)


def in_tenths(scored: DataFrame, path: str) -> DataFrame:
    """``scored`` written to ``path`` from the highest chance to the lowest, with its
    ``tenth``. Rows are sorted in ranges, so no task holds them all."""
    order = [F.desc("chance"), F.xxhash64("id", "monday"), "id", "monday"]
    ranged = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.withColumn("range", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)).write.parquet(path)
    table = scored.sparkSession.read.parquet(path)
    sizes = table.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    # One row per range.
    before = sizes.alias("a").join(F.broadcast(sizes.alias("b")), F.col("b.range") < F.col("a.range"), "left")
    before = before.groupBy(F.col("a.range").alias("range")).agg(F.coalesce(F.sum("b.n"), F.lit(0)).alias("before"))
    total = table.agg(F.count(F.lit(1))).scalar()
    tenth = F.floor(10 * (F.col("before") + F.col("place")) / total) + 1
    return table.join(before, "range").withColumn("tenth", tenth.cast("int"))


def booking_next_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each tenth of the accounts, likeliest first, book within the week.

    A forest learns from the Mondays up to March 2014 and scores those after;
    every scored account is written with its Monday and chance.
    """
    log = session_log(spark, tables_dir)
    folder = run_dir(spark, "booking_next_week", tables_dir)
    with_behaviour(snapshots(one_per_id(signups(spark, tables_dir)), FIRST, LAST), log).write.parquet(f"{folder}/snapshots")
    rows = spark.read.parquet(f"{folder}/snapshots")
    learned = F.col("monday") <= F.lit(LAST_TRAINED)
    coded = encode(rows, build_dictionary(rows.where(learned), CATEGORY_FEATURES), CATEGORY_FEATURES)
    features = F.array(*(F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(-1.0)), F.lit(-1.0)) for c in [*NUMBERS, *CODE_FEATURES]))
    examples = with_label_classes(coded.select("monday", "id", F.col("booked").alias("label"), array_to_vector(features).alias("features")), 2)
    model = fit_forest(examples.where(learned), max_depth=6)
    scored = model.transform(examples.where(~learned))
    scored = scored.select("monday", "id", F.col("label").alias("booked"), vector_to_array("probability")[1].alias("chance"))
    return in_tenths(scored, f"{folder}/scored").groupBy("tenth").agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum("booked").cast("long").alias("booked"), F.avg("chance").alias("mean_probability")
    )
