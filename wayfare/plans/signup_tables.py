"""Jobs that write sign-up tables: ingest, clean, quarantine, dedupe, cap, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.cleaning import cleaning_funnel as funnel
from wayfare.operators.cleaning import quarantine
from wayfare.operators.cleaning import clean
from wayfare.operators.sampling import cap_per_class as cap_rows
from wayfare.plans.prepare import signups
from wayfare.plans.sql_common import CLEAN_SIGNUPS_SQL, UNIQUE_SIGNUPS_SQL
from wayfare.schema import SIGNUP_RECORD_SCHEMA, SIGNUP_SCHEMA
from wayfare.session import configure, run_dir
from wayfare.sources.csv_export import read_cells, split_readable
from wayfare.sources.ingest import validate
from wayfare.sources.tables import bind_schema, read_table
from wayfare.sources.versioned import VersionedTable


def _write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


BIND_SIGNUP_SCHEMA_SQL = """
SELECT id, CAST(date_account_created AS TIMESTAMP) AS date_account_created, timestamp_first_active,
       CAST(date_first_booking AS TIMESTAMP) AS date_first_booking, gender, age, signup_method, signup_flow,
       language, affiliate_channel, affiliate_provider, first_affiliate_tracked, signup_app,
       first_device_type, first_browser, country_destination
FROM signups
"""


def bind_signup_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sign-up row bound by name to the record schema (dates as
    midnight-UTC timestamps); a missing column fails, naming it."""
    return bind_schema(read_table(spark, tables_dir, "signups"), SIGNUP_RECORD_SCHEMA)


INGEST_SIGNUPS_SQL = """
SELECT * FROM signups
WHERE id IS NOT NULL AND id <> ''
  AND regexp_full_match(CAST(timestamp_first_active AS VARCHAR), '[0-9]{14}')
  AND try_strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') IS NOT NULL
"""


def ingest_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw export: good rows become the typed users table, bad
    rows go with their reason to a quarantine table. Returns the users table."""
    out = run_dir(spark, "ingest_signups", tables_dir)
    good, bad = validate(read_table(spark, tables_dir, "signups"))
    _write(spark, bad, f"{out}/quarantine")
    return _write(spark, good, f"{out}/users")


def ingest_csv(spark: SparkSession, export: str, out: str) -> DataFrame:
    """Read a CSV sign-up export into a typed users table under ``out``, a new
    folder. Rows with an unreadable cell go to ``out/quarantine`` as text, with the
    names of those columns; no cell turns into null unseen. Returns the users table."""
    configure(spark)
    good, bad = split_readable(read_cells(spark, export), SIGNUP_SCHEMA)
    bad.write.parquet(f"{out}/quarantine")
    good.write.parquet(f"{out}/users")
    return spark.read.parquet(f"{out}/users")


CLEAN_SIGNUPS_TABLE_SQL = CLEAN_SIGNUPS_SQL


def clean_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven cleaning rules applied; the cleaned table is written."""
    out = run_dir(spark, "clean_signups", tables_dir)
    return _write(spark, clean(signups(spark, tables_dir)), f"{out}/clean")


QUARANTINE_SIGNUPS_SQL = """
SELECT id,
  CASE WHEN date_first_booking IS NULL THEN 'booking_date'
       WHEN NOT coalesce(age BETWEEN 18 AND 100 AND NOT isnan(age), false) THEN 'age'
       WHEN gender IS NULL OR gender = '-unknown-' THEN 'gender'
       WHEN first_affiliate_tracked IS NULL THEN 'affiliate_tracked'
       WHEN first_browser IS NOT DISTINCT FROM '-unknown-' THEN 'browser'
       WHEN country_destination IS NULL THEN 'destination'
       WHEN signup_flow IS NULL THEN 'signup_flow' END AS first_rule,
  CAST((date_first_booking IS NULL)::INT
     + (NOT coalesce(age BETWEEN 18 AND 100 AND NOT isnan(age), false))::INT
     + (gender IS NULL OR gender = '-unknown-')::INT
     + (first_affiliate_tracked IS NULL)::INT
     + (first_browser IS NOT DISTINCT FROM '-unknown-')::INT
     + (country_destination IS NULL)::INT
     + (signup_flow IS NULL)::INT AS INTEGER) AS rules_broken
FROM signups
WHERE date_first_booking IS NULL
   OR NOT coalesce(age BETWEEN 18 AND 100 AND NOT isnan(age), false)
   OR gender IS NULL OR gender = '-unknown-'
   OR first_affiliate_tracked IS NULL
   OR first_browser IS NOT DISTINCT FROM '-unknown-'
   OR country_destination IS NULL
   OR signup_flow IS NULL
"""


def quarantine_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, first_rule, rules_broken) of every removed row; the list is written."""
    out = run_dir(spark, "quarantine_signups", tables_dir)
    return _write(spark, quarantine(signups(spark, tables_dir)), f"{out}/quarantine")


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows reaching, removed by and left after each rule, in order."""
    return funnel(signups(spark, tables_dir))


DEDUPE_SIGNUPS_SQL = UNIQUE_SIGNUPS_SQL


def dedupe_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct sign-up row (null equal to null), values unchanged."""
    return signups(spark, tables_dir).distinct()


CAP_PER_CLASS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY country_destination ORDER BY id) AS rn FROM ({CLEAN_SIGNUPS_SQL})
) WHERE rn <= 1299
"""


def cap_per_class(spark: SparkSession, tables_dir: str, cap: int = 1299) -> DataFrame:
    """At most ``cap`` cleaned rows per destination, smallest ids first; written."""
    configure(spark)
    out = run_dir(spark, "cap_per_class", tables_dir)
    return _write(spark, cap_rows(clean(signups(spark, tables_dir)), cap), f"{out}/capped")


MERGE_SIGNUP_BATCH_SQL = UNIQUE_SIGNUPS_SQL


def merge_batch(users: VersionedTable, batch: DataFrame) -> DataFrame:
    """Upsert a sign-up batch into the users table by id."""
    return users.upsert(bind_schema(batch, SIGNUP_SCHEMA))


def merge_signup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the sign-up export into a users table keyed by id, twice: the
    second merge of the same batch leaves the table unchanged."""
    path = f"{run_dir(spark, 'merge_signup_batch', tables_dir)}/users"
    users = VersionedTable(spark, f"{path}/{_run_tag()}", ["id"], SIGNUP_SCHEMA)
    batch = read_table(spark, tables_dir, "signups")
    merge_batch(users, batch)
    return merge_batch(users, batch)


def _run_tag() -> str:
    import uuid

    return uuid.uuid4().hex[:12]


def _funnel_sql() -> str:
    preds = [
        ("booking_date", "date_first_booking IS NOT NULL"),
        ("age", "coalesce(age BETWEEN 18 AND 100 AND NOT isnan(age), false)"),
        ("gender", "coalesce(gender IS NOT NULL AND gender <> '-unknown-', false)"),
        ("affiliate_tracked", "first_affiliate_tracked IS NOT NULL"),
        ("browser", "first_browser IS DISTINCT FROM '-unknown-'"),
        ("destination", "country_destination IS NOT NULL"),
        ("signup_flow", "signup_flow IS NOT NULL"),
    ]
    cols = ", ".join(f"{p} AS p{i}" for i, (_, p) in enumerate(preds))
    parts = []
    for i, (name, _) in enumerate(preds):
        reach = " AND ".join(f"p{j}" for j in range(i)) or "true"
        parts.append(
            f"SELECT CAST({i + 1} AS INTEGER) AS step, '{name}' AS rule, "
            f"count(*) FILTER (WHERE {reach}) AS rows_before, "
            f"count(*) FILTER (WHERE {reach} AND NOT p{i}) AS removed, "
            f"count(*) FILTER (WHERE {reach} AND p{i}) AS rows_after FROM t"
        )
    return f"WITH t AS (SELECT {cols} FROM signups)\n" + "\nUNION ALL\n".join(parts)


CLEANING_FUNNEL_SQL = _funnel_sql()
