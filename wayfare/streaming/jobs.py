"""Streaming versions of the cleaning, counting, session and scoring jobs.

Each job has a general form taking a source path and an output folder, and
a form taking a table folder that streams that folder's table into the
shared job folder. Sinks are written per micro-batch under the batch id
(folders ``batch_id=<n>``), so a batch that is replayed after a failure
overwrites its own output instead of adding to it. Keyed sinks keep only
each batch's changed rows and tombstones; the newest record of a key wins
when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.operators.cleaning import clean, split_clean
from wayfare.operators.sessions import GAP_SECONDS, distinct_lines, merge_intervals, row_intervals
from wayfare.plans.scoring import PREDICTION_SCHEMA, ProspectScorer, model_dir, train_prospect_model
from wayfare.schema import LABEL, PROSPECT_SCHEMA, SESSION_COLUMNS, SESSION_SCHEMA, SIGNUP_SCHEMA
from wayfare.session import job_dir
from wayfare.sources.model_store import ModelStore
from wayfare.sources.tables import table_path
from wayfare.sources.versioned import UpdateLog, null_safe_key_match
from wayfare.streaming.runner import file_stream, read_batches, run_batches

QUARANTINE_SCHEMA = T.StructType(
    SIGNUP_SCHEMA.fields
    + [T.StructField("first_rule", T.StringType()), T.StructField("rules_broken", T.IntegerType())]
)


# --- sign-ups -------------------------------------------------------------------

def clean_signup_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Append clean rows to ``<out>/clean`` and removed rows with their first
    broken rule to ``<out>/quarantine``; returns the clean table."""
    stream = file_stream(spark, source, SIGNUP_SCHEMA, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_clean(batch)
        good.write.mode("overwrite").parquet(f"{out}/clean/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    run_batches(stream, write, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/clean", SIGNUP_SCHEMA)


def stream_clean_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the sign-up export through the cleaning rules into the clean table."""
    out = job_dir(spark, "stream_clean_signups", tables_dir)
    return clean_signup_stream(spark, table_path(tables_dir, "signups"), out)


COUNT_SCHEMA = T.StructType([T.StructField(LABEL, T.StringType()), T.StructField("n", T.LongType())])


def class_count_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Running clean-row counts per class, upserted into ``<out>/counts``."""
    stream = clean(file_stream(spark, source, SIGNUP_SCHEMA, max_files))
    counts = stream.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    table = UpdateLog(spark, f"{out}/counts", [LABEL], COUNT_SCHEMA)
    run_batches(counts, lambda b, i: table.write(b, i), f"{out}/_checkpoint", "update")
    return table.read()


def stream_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_class_counts", tables_dir)
    return class_count_stream(spark, table_path(tables_dir, "signups"), out)


# --- session log --------------------------------------------------------------------

HOURLY_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("device_type", T.StringType()),
     T.StructField("rows", T.LongType())]
)


def hourly_count_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Rows per event-time hour and device.

    Each micro-batch stores its own counts under ``<out>/hourly``, which add up
    on read. So a row counts however late it arrives, and no state is kept.
    """
    log = file_stream(spark, source, SESSION_SCHEMA, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.date_trunc("hour", "logged_at").alias("window_start"), "device_type")
        counts.agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{out}/hourly/batch_id={batch_id}")

    run_batches(log, write, f"{out}/_checkpoint")
    stored = read_batches(spark, f"{out}/hourly", HOURLY_SCHEMA)
    return stored.groupBy("window_start", "device_type").agg(F.sum("rows").alias("rows"))


def stream_hourly_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_hourly_session_counts", tables_dir)
    return hourly_count_stream(spark, table_path(tables_dir, "web_sessions"), out)


def dedupe_session_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Each distinct log line once, appended to ``<out>/sessions``.

    A micro-batch is compared with the stored lines of the days it touches, so
    copies are found however late they arrive.
    """
    log = file_stream(spark, source, SESSION_SCHEMA, max_files)
    stored_schema = T.StructType(SESSION_SCHEMA.fields + [T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = distinct_lines(batch).withColumn("day", F.to_date("logged_at"))
        # One date per day of the log, however many rows it has.
        days = [r.day for r in batch.select(F.to_date("logged_at").alias("day")).distinct().collect()]
        stored = read_batches(spark, f"{out}/sessions", stored_schema).where(F.col("batch_id") < batch_id)
        stored = stored.where(F.col("day").isin([d for d in days if d]) | F.col("day").isNull())
        fresh = fresh.join(stored, null_safe_key_match(fresh, stored, SESSION_COLUMNS), "left_anti")
        fresh.write.partitionBy("day").mode("overwrite").parquet(f"{out}/sessions/batch_id={batch_id}")

    run_batches(log, write, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/sessions", SESSION_SCHEMA)


def stream_dedupe_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_dedupe_sessions", tables_dir)
    return dedupe_session_stream(spark, table_path(tables_dir, "web_sessions"), out)


ACTIVITY_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("rows", T.LongType()),
     T.StructField("total_secs", T.DoubleType()), T.StructField("first_logged", T.TimestampType()),
     T.StructField("last_logged", T.TimestampType())]
)


def user_activity_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Per-user totals kept as streaming state and upserted into ``<out>/activity``.

    The aggregation is partial per micro-batch partition before the state
    update, so a user with a large share of rows does not load one task.
    """
    log = file_stream(spark, source, SESSION_SCHEMA, max_files).where(F.col("user_id").isNotNull())
    totals = log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("secs_elapsed").alias("total_secs"),
        F.min("logged_at").alias("first_logged"), F.max("logged_at").alias("last_logged"),
    )
    table = UpdateLog(spark, f"{out}/activity", ["user_id"], ACTIVITY_SCHEMA)
    run_batches(totals, lambda b, i: table.write(b, i), f"{out}/_checkpoint", "update")
    return table.read()


def stream_sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "stream_sessions_per_user", tables_dir)
    return user_activity_stream(spark, table_path(tables_dir, "web_sessions"), out)


VISIT_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("visit_start", T.TimestampType()),
     T.StructField("visit_last", T.TimestampType()), T.StructField("rows", T.LongType()),
     T.StructField("total_secs", T.DoubleType())]
)


def visit_stream(
    spark: SparkSession, source: str, out: str, max_files: int | None = None, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Visits (30-minute gaps) kept as an update log ``<out>/visits``.

    Stored visits of the batch's users within one gap of the batch's rows
    are read back (only the log's user buckets those users hash to) and
    merged with those rows; the batch writes only the
    merged visits and tombstones for the stored visits they replace, so late
    rows of any age extend or join nothing but the visits they touch.
    Returns (user_id, visit_start, visit_end, rows, total_secs).
    """
    log = file_stream(spark, source, SESSION_SCHEMA, max_files).where(F.col("user_id").isNotNull())
    table = UpdateLog(spark, f"{out}/visits", ["user_id", "visit_start"], VISIT_SCHEMA, bucket_by=["user_id"])
    gap = F.make_interval(secs=F.lit(gap_seconds))

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = merge_intervals(row_intervals(batch), "user_id", gap_seconds).persist()
        touched = fresh.groupBy("user_id").agg(F.min("visit_start").alias("_lo"), F.max("visit_last").alias("_hi"))
        base = table.read(before=batch_id, keys=touched)
        near = base.join(touched, "user_id").where(
            (F.col("visit_start") - gap <= F.col("_hi")) & (F.col("visit_last") + gap >= F.col("_lo"))
        ).select(*[f.name for f in VISIT_SCHEMA.fields]).persist()
        if near.isEmpty():
            table.write(fresh, batch_id)
        else:
            intervals = near.unionByName(fresh).withColumnsRenamed({"visit_start": "start", "visit_last": "last", "total_secs": "secs"})
            table.write(merge_intervals(intervals, "user_id", gap_seconds), batch_id, removed=near.select("user_id", "visit_start"))
        near.unpersist()
        fresh.unpersist()

    run_batches(log, write, f"{out}/_checkpoint")
    return table.read().select(
        "user_id", "visit_start", (F.col("visit_last") + gap).alias("visit_end"), "rows", "total_secs"
    )


def stream_session_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming visits; (user_id, visit_start, visit_end, rows)."""
    out = job_dir(spark, "stream_session_windows", tables_dir)
    return visit_stream(spark, table_path(tables_dir, "web_sessions"), out).select(
        "user_id", "visit_start", "visit_end", "rows"
    )


# --- scoring ------------------------------------------------------------------------

def prospect_score_stream(spark: SparkSession, source: str, out: str, saved_model: str, max_files: int | None = None) -> DataFrame:
    """Score arriving prospects with the saved model (loaded once) and upsert
    one prediction per id into ``<out>/predictions``."""
    scorer = ProspectScorer(spark, saved_model)
    table = UpdateLog(spark, f"{out}/predictions", ["id"], PREDICTION_SCHEMA)
    stream = file_stream(spark, source, PROSPECT_SCHEMA, max_files)
    run_batches(stream, lambda b, i: table.write(scorer.score(b), i), f"{out}/_checkpoint")
    return table.read()


def stream_score_prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the prospects table through the model saved by the batch
    scoring job (trained first if it has not been saved yet)."""
    saved = model_dir(spark, tables_dir)
    if ModelStore(spark, saved).served() is None:
        train_prospect_model(spark, tables_dir, saved)
    out = job_dir(spark, "stream_score_prospects", tables_dir)
    return prospect_score_stream(spark, table_path(tables_dir, "prospects"), out, saved)


# Reference SQL: each streaming job's final table equals a batch result.
def _stream_sql():
    from wayfare.plans.session_reports import DEDUPE_SESSIONS_SQL, LOGGED_AT_SQL, SESSION_WINDOWS_SQL
    from wayfare.plans.signup_reports import CLASS_COUNTS_CLEAN_SQL

    hourly = (
        f"SELECT date_trunc('hour', {LOGGED_AT_SQL}) AS window_start, device_type, count(*) AS rows "
        "FROM web_sessions GROUP BY 1, 2"
    )
    per_user = (
        f"SELECT user_id, count(*) AS rows, sum(secs_elapsed) AS total_secs, min({LOGGED_AT_SQL}) AS first_logged, "
        f"max({LOGGED_AT_SQL}) AS last_logged FROM web_sessions WHERE user_id IS NOT NULL GROUP BY user_id"
    )
    windows = f"SELECT user_id, visit_start, visit_end, rows FROM ({SESSION_WINDOWS_SQL})"
    return CLASS_COUNTS_CLEAN_SQL, hourly, DEDUPE_SESSIONS_SQL, per_user, windows


(
    STREAM_CLASS_COUNTS_SQL,
    STREAM_HOURLY_SESSION_COUNTS_SQL,
    STREAM_DEDUPE_SESSIONS_SQL,
    STREAM_SESSIONS_PER_USER_SQL,
    STREAM_SESSION_WINDOWS_SQL,
) = _stream_sql()
