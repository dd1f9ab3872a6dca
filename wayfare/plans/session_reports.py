"""Reports over the web session log: per-user totals, visits, hourly and
daily activity, device time, top actions, orphans and deduplication.

The log is the largest table and one shared account holds a large share of
its rows, so every report reduces rows with partial (map-side) aggregation
before any shuffle, and joins with other tables only after aggregating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.operators.profiling import value_profile
from wayfare.operators.sessions import GAP_SECONDS, distinct_lines, hour_start, per_user_totals, slot_start, visits, with_slot_visit
from wayfare.plans.prepare import one_per_id, prospects, signups
from wayfare.plans.sql_common import UNIQUE_SIGNUPS_SQL
from wayfare.schema import LABEL, SESSION_SCHEMA
from wayfare.session import configure, run_dir
from wayfare.sources.tables import bind_schema, read_table

# DuckDB reads logged_at as a zoned timestamp; the reference queries compare
# it as a plain UTC timestamp, like Spark's TIMESTAMP in a UTC session.
LOGGED_AT_SQL = "(logged_at AT TIME ZONE 'UTC')"

#: Microseconds of a half hour, whose rows of one user always belong to one visit.
SLOT = GAP_SECONDS * 1_000_000


def session_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return bind_schema(read_table(spark, tables_dir, "web_sessions"), SESSION_SCHEMA)


SESSIONS_PER_USER_SQL = f"""
SELECT user_id, count(*) AS rows, count(DISTINCT action) AS distinct_actions, sum(secs_elapsed) AS total_secs,
       min({LOGGED_AT_SQL}) AS first_logged, max({LOGGED_AT_SQL}) AS last_logged
FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""


def sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct actions, seconds and first/last log time per user."""
    return per_user_totals(session_log(spark, tables_dir))


TOP_SESSION_ACTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, action ASC) AS INTEGER) AS rank, action, rows
FROM (SELECT action, count(*) AS rows FROM web_sessions WHERE action IS NOT NULL GROUP BY action)
ORDER BY rows DESC, action ASC LIMIT 20
"""


def top_session_actions(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent actions: rank, action, rows (ties by action)."""
    counts = session_log(spark, tables_dir).where(F.col("action").isNotNull()).groupBy("action").agg(
        F.count(F.lit(1)).alias("rows")
    )
    top = counts.orderBy(F.col("rows").desc(), F.col("action").asc()).limit(k)
    # The window runs over at most k rows, after the distributed top-k.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("action").asc())))
    return ranked.select(F.col("rank").cast("int"), "action", "rows")


SESSION_SECS_BY_DEVICE_SQL = """
SELECT device_type, count(*) AS rows, count(secs_elapsed) AS timed_rows, sum(secs_elapsed) AS total_secs,
       avg(secs_elapsed) AS mean_secs, max(secs_elapsed) AS max_secs
FROM web_sessions GROUP BY device_type
"""


def session_secs_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, timed rows, total, mean and maximum seconds per device type."""
    return session_log(spark, tables_dir).groupBy("device_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("secs_elapsed").alias("timed_rows"),
        F.sum("secs_elapsed").alias("total_secs"),
        F.avg("secs_elapsed").alias("mean_secs"),
        F.max("secs_elapsed").alias("max_secs"),
    )


DEDUPE_SESSIONS_SQL = f"""
SELECT DISTINCT user_id, action, action_type, action_detail, device_type, secs_elapsed,
       {LOGGED_AT_SQL} AS logged_at
FROM web_sessions
"""


def dedupe_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct log line (null equal to null); the result is written."""
    out = f"{run_dir(spark, 'dedupe_sessions', tables_dir)}/sessions"
    distinct_lines(session_log(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


ORPHAN_SESSION_USERS_SQL = """
SELECT user_id, count(*) AS rows FROM web_sessions w
WHERE user_id IS NULL
   OR (NOT EXISTS (SELECT 1 FROM signups s WHERE s.id = w.user_id)
       AND NOT EXISTS (SELECT 1 FROM prospects p WHERE p.id = w.user_id))
GROUP BY user_id
"""


def orphan_session_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log users matching no sign-up or prospect id, with their row counts;
    null user ids form one row.

    The log is first reduced to one row per user, so the join sees no hot key
    however many rows a user has. It is an outer join because Spark moves an
    anti join below the reduction, where it would take every row of the log.
    """
    per_user = session_log(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    ids = signups(spark, tables_dir).select("id").unionByName(prospects(spark, tables_dir).select("id")).distinct()
    return per_user.join(ids, per_user["user_id"] == ids["id"], "left").where(ids["id"].isNull()).select("user_id", "rows")


def daily_active_users_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Rows and approximate distinct users per UTC day (HyperLogLog++ sketches
    merged per day; relative standard deviation ``rsd``)."""
    log = session_log(spark, tables_dir).where(F.col("user_id").isNotNull())
    return log.groupBy(F.to_date("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("user_id", rsd).alias("approx_users")
    )


SESSION_ACTIVITY_BY_DESTINATION_SQL = f"""
WITH u AS ({UNIQUE_SIGNUPS_SQL}),
per_user AS (SELECT user_id, count(*) AS rows, sum(secs_elapsed) AS secs FROM web_sessions
             WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.country_destination, count(*) AS users, CAST(sum(p.rows) AS BIGINT) AS rows,
       sum(p.rows) / count(*) AS rows_per_user, coalesce(sum(p.secs), 0.0) AS total_secs
FROM per_user p JOIN u ON p.user_id = u.id
GROUP BY u.country_destination
"""


def session_activity_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination of matched sign-ups: users with rows, rows, rows per
    user and total seconds. The log is aggregated per user before the join."""
    per_user = (
        session_log(spark, tables_dir).where(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"), F.sum("secs_elapsed").alias("_secs"))
    )
    users = one_per_id(signups(spark, tables_dir)).select("id", LABEL)
    joined = per_user.join(users, per_user["user_id"] == users["id"])
    return joined.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("_rows").cast("long").alias("rows"),
        (F.sum("_rows") / F.count(F.lit(1))).alias("rows_per_user"),
        F.coalesce(F.sum("_secs"), F.lit(0.0)).alias("total_secs"),
    )


HOURLY_SESSION_COUNTS_SQL = f"""
SELECT date_trunc('hour', {LOGGED_AT_SQL}) AS window_start, device_type, count(*) AS rows,
       count(DISTINCT user_id) AS users
FROM web_sessions GROUP BY 1, 2
"""


def hourly_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct users per whole UTC hour and device type."""
    log = session_log(spark, tables_dir)
    return log.groupBy(hour_start(F.col("logged_at")).alias("window_start"), "device_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )


SESSION_WINDOWS_SQL = f"""
WITH r AS (
  SELECT user_id, {LOGGED_AT_SQL} AS t, count(*) AS n, sum(secs_elapsed) AS secs
  FROM web_sessions WHERE user_id IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY user_id ORDER BY t) IS NULL
                   OR t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS new_visit
  FROM r
), v AS (
  SELECT *, sum(new_visit) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM g
)
SELECT user_id, min(t) AS visit_start, max(t) + INTERVAL 30 MINUTE AS visit_end, CAST(sum(n) AS BIGINT) AS rows,
       sum(secs) AS total_secs
FROM v GROUP BY user_id, visit
"""


def session_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per user: a gap above 30 minutes starts a new one."""
    return visits(session_log(spark, tables_dir))


ACTIONS_BEFORE_BOOKING_REQUEST_SQL = f"""
WITH r AS (
  SELECT DISTINCT user_id, {LOGGED_AT_SQL} AS t, action, action_type FROM web_sessions WHERE user_id IS NOT NULL
), g AS (
  SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS before FROM r
), v AS (
  SELECT *, sum(CASE WHEN before IS NULL OR t - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY t) AS visit FROM g
), a AS (
  SELECT user_id, visit, action, min(t) AS first_seen FROM v GROUP BY ALL
), b AS (
  SELECT user_id, visit, max(t) AS last_request FROM v WHERE action_type = 'booking_request' GROUP BY ALL
)
SELECT action, count(*) AS visits, count(CASE WHEN last_request > first_seen THEN 1 END) AS requested,
       count(CASE WHEN last_request > first_seen THEN 1 END) / count(*) AS share
FROM a LEFT JOIN b USING (user_id, visit) GROUP BY action
"""


def actions_before_booking_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per action, the visits it occurs in, and how many of them go on to a booking request later."""
    log = session_log(spark, tables_dir).where("user_id is not null and logged_at is not null")
    slot = slot_start(F.col("logged_at"))
    # One row per user, half hour and action, all of one visit. Half hours are numbered and
    # times counted from their start until a user's rows have met: small numbers shuffle as fewer bytes.
    inside = (F.unix_micros("logged_at") - slot).cast("int")
    slots = log.groupBy("user_id", F.round(slot / SLOT).cast("int").alias("slot"), "action").agg(
        F.min(inside).alias("first_seen"), F.max(inside).alias("last_seen"),
        F.max(F.when(F.col("action_type") == "booking_request", inside)).alias("last_request"),
    ).repartition("user_id")
    slots = slots.withColumns({c: F.timestamp_micros(F.col("slot").cast("long") * SLOT + F.col(c)) for c in ("first_seen", "last_seen", "last_request")})
    seen = with_slot_visit(slots, "user_id", "slot", "first_seen", "last_seen").groupBy("user_id", "visit_start", "action").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_request").alias("last_request")
    )
    last = F.max("last_request").over(Window.partitionBy("user_id", "visit_start"))
    found = seen.select("action", F.coalesce(last > F.col("first_seen"), F.lit(False)).alias("later"))
    return found.groupBy("action").agg(F.count(F.lit(1)).alias("visits"), F.count_if("later").alias("requested")).withColumn(
        "share", F.col("requested") / F.col("visits")
    )


def column_profile_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, nulls, exact distinct values, min and max of each log column."""
    return value_profile(session_log(spark, tables_dir))


def _session_profile_sql() -> str:
    text = {
        "string": "{c}",
        "double": "regexp_replace(regexp_replace(CAST(CAST({c} AS DECIMAL(38,6)) AS VARCHAR), '0+$', ''), '\\.$', '')",
        "timestamp": "strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')",
    }
    parts = []
    for i, f in enumerate(SESSION_SCHEMA.fields):
        t = f.dataType.simpleString()
        lo = text[t].format(c=f"min({f.name})")
        hi = text[t].format(c=f"max({f.name})")
        parts.append(
            f"SELECT CAST({i} AS INTEGER) AS position, '{f.name}' AS column_name, '{t}' AS data_type, "
            f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, count(DISTINCT {f.name}) AS distinct_values, "
            f"{lo} AS min, {hi} AS max FROM web_sessions"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SESSIONS_SQL = _session_profile_sql()
