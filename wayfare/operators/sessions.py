"""Web session log operators: visits, per-user totals and time buckets.

Visits are runs of a user's rows with no gap above ``gap``. One shared
account can hold a large share of the log, so visits are built without
gathering a user's rows in one task: rows are first grouped by user and
time bucket, visits are cut inside each bucket, and a small per-bucket
summary stitches visits that cross bucket edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 3600
#: Log lines compared in one task.
LINES = 1_000_000


def _secs(c):
    """Timestamp as fractional epoch seconds (microsecond precision)."""
    return F.unix_micros(c) / F.lit(1_000_000.0)


def slot_start(ts: Column, gap_seconds: int = GAP_SECONDS) -> Column:
    """Start of the slot, as long as the gap, that a time lies in; epoch microseconds.
    Rows of a user in one slot always belong to one visit."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(max(int(gap_seconds * 1_000_000), 1)))


def with_slot_visit(slots: DataFrame, key: str, slot: str, first: str, last: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Add ``visit_start`` to rows reduced to slots, each with the first start and the last end it covers.

    A user's rows meet in one task only here, where their number is bounded by
    the slots between the first and the last, not by the log.
    """
    in_order = Window.partitionBy(key).orderBy(slot)
    reach = F.max(last).over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    opened = slots.withColumn("_reach", reach).withColumn("_first", F.min(first).over(Window.partitionBy(key, slot)))
    new = F.col("_reach").isNull() | (_secs(F.col("_first")) - _secs(F.col("_reach")) > float(gap_seconds))
    start = F.last(F.when(new, F.col("_first")), ignorenulls=True).over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return opened.withColumn("visit_start", start).drop("_reach", "_first")


def merge_intervals(intervals: DataFrame, key: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Merge ``(key, start, last, rows, secs)`` intervals closer than the gap.

    Two intervals of a key join when the later one starts at most
    ``gap_seconds`` after the running latest ``last`` (an exact gap joins).
    Returns one row per merged visit: key, visit_start, visit_last, rows,
    total_secs (null when no interval had seconds). Intervals without a key
    or start are left out.

    Intervals that start in one slot are merged before they are shuffled.
    """
    usable = intervals.where(F.col(key).isNotNull() & F.col("start").isNotNull())
    slots = usable.groupBy(key, slot_start(F.col("start"), gap_seconds).alias("_slot")).agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.sum("rows").alias("rows"), F.sum("secs").alias("secs")
    )
    return with_slot_visit(slots, key, "_slot", "start", "last", gap_seconds).groupBy(key, "visit_start").agg(
        F.max("last").alias("visit_last"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("secs").alias("total_secs"),
    )


def row_intervals(log: DataFrame, key: str = "user_id", ts: str = "logged_at", secs: str = "secs_elapsed") -> DataFrame:
    """Each log row as a one-point interval."""
    return log.select(
        F.col(key), F.col(ts).alias("start"), F.col(ts).alias("last"),
        F.lit(1).cast("long").alias("rows"), F.col(secs).cast("double").alias("secs"),
    )


def with_visit(
    log: DataFrame,
    key: str = "user_id",
    ts: str = "logged_at",
    gap_seconds: int = GAP_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Log rows with ``visit_start``, the time of the first row of their visit.
    Rows without a key are left out.

    Rows are points in time, so the latest time reached before a bucket is
    the previous bucket's last row: one per-bucket summary (one row per user
    and hour) carries both that and the visit still open, and the log is
    windowed once per (user, bucket).
    """
    gap = float(gap_seconds)
    names = {key: "_k", ts: "_t"}
    rows = log.where(F.col(key).isNotNull()).withColumnsRenamed(names).withColumn("_b", F.floor(_secs(F.col("_t")) / bucket_seconds))
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t")
    rows = rows.withColumn("_prev", F.lag("_t").over(in_bucket)).withColumn(
        "_inner", F.coalesce(_secs(F.col("_t")) - _secs(F.col("_prev")) > gap, F.lit(False))
    )
    across = Window.partitionBy("_k").orderBy("_b")
    summary = (
        rows.groupBy("_k", "_b").agg(
            F.min("_t").alias("_min"), F.max("_t").alias("_max"),
            F.max(F.when(F.col("_inner"), F.col("_t"))).alias("_last_inner"),
        )
        .withColumn("_before", F.lag("_max").over(across))
        .withColumn("_new", F.col("_before").isNull() | (_secs(F.col("_min")) - _secs(F.col("_before")) > gap))
        .withColumn("_open", F.coalesce(F.col("_last_inner"), F.when(F.col("_new"), F.col("_min"))))
        .withColumn("_open_end", F.last("_open", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_carry", F.lag("_open_end").over(across))
        .select("_k", "_b", "_new", "_carry")
    )
    tagged = rows.join(summary, ["_k", "_b"]).withColumn(
        "_flag", F.col("_inner") | (F.col("_prev").isNull() & F.col("_new"))
    )
    start_w = Window.partitionBy("_k", "_b").orderBy(F.col("_t"), F.col("_flag").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    visit = F.coalesce(F.last(F.when(F.col("_flag"), F.col("_t")), ignorenulls=True).over(start_w), F.col("_carry"))
    return tagged.select(*(F.col(names.get(c, c)).alias(c) for c in log.columns), visit.alias("visit_start"))


def visits(
    log: DataFrame,
    key: str = "user_id",
    ts: str = "logged_at",
    gap_seconds: int = GAP_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
    secs: str = "secs_elapsed",
) -> DataFrame:
    """Visits of each user: a new visit starts after more than ``gap_seconds``
    without a row. (key, visit_start, visit_end = last row + gap, rows,
    total_secs). Rows without a key are left out.
    """
    rows = with_visit(log.select(key, ts, F.col(secs).cast("double").alias(secs)), key, ts, gap_seconds, bucket_seconds)
    return rows.groupBy(key, "visit_start").agg(
        (F.max(ts) + F.make_interval(secs=F.lit(gap_seconds))).alias("visit_end"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(secs).alias("total_secs"),
    )


def per_user_totals(log: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows, distinct actions, total seconds, first and last log time per user.

    The distinct count is planned as a two-level aggregation keyed first by
    (user, action), so a user with a large share of the log is spread over
    many tasks before its rows are combined.
    """
    return log.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("action").alias("distinct_actions"),
        F.sum("secs_elapsed").alias("total_secs"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
    )


def distinct_lines(log: DataFrame) -> DataFrame:
    """One row per distinct log line.

    Few lines repeat, so they are dealt to tasks first, as many as the log's
    length asks for, and compared there: no task holds more of a longer log.
    Each task gets a span of time, so that writing by day makes few files.
    """
    parts = max(log.sparkSession.sparkContext.defaultParallelism, log.count() // LINES + 1)
    return log.repartitionByRange(parts, "logged_at", "user_id", "action").distinct()


def hour_start(ts):
    return F.date_trunc("hour", ts)
