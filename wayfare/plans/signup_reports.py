"""Reports over the sign-up table: class counts, booking rates, cohorts,
booking lags, age bands, drift against prospects and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions.dates import lag_days
from wayfare.functions.rules import age_in_range, booked, holds
from wayfare.operators.cleaning import clean
from wayfare.operators.dictionary import long_values
from wayfare.operators.profiling import class_counts, column_profile, describe, preview, quality_report
from wayfare.operators.sampling import cap_per_class
from wayfare.plans.prepare import one_per_id, prospects, signups
from wayfare.plans.sql_common import CLEAN_SIGNUPS_SQL, UNIQUE_PROSPECTS_SQL, UNIQUE_SIGNUPS_SQL
from wayfare.schema import CATEGORY_FEATURES, LABEL
from wayfare.session import configure
from wayfare.sources.tables import read_table

CAP = 1299


def _with_total(df: DataFrame, value: str, total_name: str, partition: list[str] | None = None) -> DataFrame:
    """Add the sum of ``value`` over ``partition`` (the whole frame if None).

    Used on already aggregated rows. A whole-frame total is a scalar
    subquery: computed once and handed to every task, with no join.
    """
    if partition:
        return df.withColumn(total_name, F.sum(value).over(Window.partitionBy(*partition)))
    return df.withColumn(total_name, df.agg(F.sum(value)).scalar())


# --- class counts ---------------------------------------------------------

CLASS_COUNTS_RAW_SQL = "SELECT country_destination, count(*) AS n FROM signups GROUP BY country_destination"


def class_counts_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per destination class in the raw sign-ups, null as its own class."""
    return class_counts(signups(spark, tables_dir), LABEL)


CLASS_COUNTS_CLEAN_SQL = f"SELECT country_destination, count(*) AS n FROM ({CLEAN_SIGNUPS_SQL}) GROUP BY country_destination"


def class_counts_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per destination class after the cleaning rules."""
    return class_counts(clean(signups(spark, tables_dir)), LABEL)


CLASS_COUNTS_CAPPED_SQL = f"""
SELECT country_destination, count(*) AS n_before, CAST(least(count(*), {CAP}) AS BIGINT) AS n_after
FROM ({CLEAN_SIGNUPS_SQL}) GROUP BY country_destination
"""


def class_counts_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per class before and after the 1,299-row cap, both counted."""
    configure(spark)
    rows = clean(signups(spark, tables_dir))
    before = class_counts(rows, LABEL, "n_before")
    after = class_counts(cap_per_class(rows, CAP), LABEL, "n_after")
    return before.join(after, LABEL, "left").select(
        LABEL, "n_before", F.coalesce(F.col("n_after"), F.lit(0)).cast("long").alias("n_after")
    )


# --- booking behaviour ------------------------------------------------------

BOOKING_RATE_BY_CHANNEL_SQL = f"""
SELECT affiliate_channel, affiliate_provider, count(*) AS users,
       CAST(sum(CASE WHEN country_destination IS NOT NULL AND country_destination <> 'NDF' THEN 1 ELSE 0 END) AS BIGINT) AS booked,
       sum(CASE WHEN country_destination IS NOT NULL AND country_destination <> 'NDF' THEN 1 ELSE 0 END) / count(*) AS booking_rate
FROM ({UNIQUE_SIGNUPS_SQL}) GROUP BY affiliate_channel, affiliate_provider
"""


def booking_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, bookers and booking rate per affiliate channel and provider."""
    users = one_per_id(signups(spark, tables_dir))
    return (
        users.groupBy("affiliate_channel", "affiliate_provider")
        .agg(F.count(F.lit(1)).alias("users"), F.sum(booked(F.col(LABEL)).cast("long")).alias("booked"))
        .withColumn("booking_rate", F.col("booked") / F.col("users"))
    )


SIGNUP_FUNNEL_BY_APP_DEVICE_SQL = f"""
SELECT signup_app, first_device_type, signup_method, count(*) AS users,
       CAST(sum(CASE WHEN country_destination IS NOT NULL AND country_destination <> 'NDF' THEN 1 ELSE 0 END) AS BIGINT) AS booked,
       sum(CASE WHEN country_destination IS NOT NULL AND country_destination <> 'NDF' THEN 1 ELSE 0 END) / count(*) AS booking_rate,
       count(*) / sum(count(*)) OVER () AS share_of_all
FROM ({UNIQUE_SIGNUPS_SQL}) GROUP BY signup_app, first_device_type, signup_method
"""


def signup_funnel_by_app_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, bookers, booking rate and share of all users per app, device and method."""
    users = one_per_id(signups(spark, tables_dir))
    grouped = users.groupBy("signup_app", "first_device_type", "signup_method").agg(
        F.count(F.lit(1)).alias("users"), F.sum(booked(F.col(LABEL)).cast("long")).alias("booked")
    )
    return (
        _with_total(grouped, "users", "_all")
        .withColumn("booking_rate", F.col("booked") / F.col("users"))
        .withColumn("share_of_all", F.col("users") / F.col("_all"))
        .drop("_all")
    )


DESTINATION_SHARE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', date_account_created) AS DATE) AS cohort_month, country_destination,
       count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', date_account_created) AS DATE)) AS share
FROM ({UNIQUE_SIGNUPS_SQL}) GROUP BY 1, 2
"""


def destination_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly sign-up cohort and destination: users and share of the cohort."""
    users = one_per_id(signups(spark, tables_dir))
    grouped = users.groupBy(
        F.trunc("date_account_created", "month").alias("cohort_month"), F.col(LABEL)
    ).agg(F.count(F.lit(1)).alias("users"))
    # Window over aggregated rows: one partition per month, a few classes each.
    return _with_total(grouped, "users", "_month", ["cohort_month"]).withColumn(
        "share", F.col("users") / F.col("_month")
    ).drop("_month")


BOOKING_LAG_BY_DESTINATION_SQL = f"""
SELECT country_destination, count(*) AS users,
       CAST(min(date_first_booking - date_account_created) AS INTEGER) AS min_lag,
       CAST(max(date_first_booking - date_account_created) AS INTEGER) AS max_lag,
       avg(date_first_booking - date_account_created) AS mean_lag,
       CAST(sum(CASE WHEN date_first_booking < date_account_created THEN 1 ELSE 0 END) AS BIGINT) AS negative
FROM ({UNIQUE_SIGNUPS_SQL})
WHERE date_first_booking IS NOT NULL AND date_account_created IS NOT NULL
GROUP BY country_destination
"""


def _lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = one_per_id(signups(spark, tables_dir)).where(
        F.col("date_first_booking").isNotNull() & F.col("date_account_created").isNotNull()
    )
    return users.select(LABEL, lag_days(F.col("date_first_booking"), F.col("date_account_created")).alias("lag"))


def booking_lag_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from account creation to first booking per destination."""
    return _lags(spark, tables_dir).groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("users"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.avg("lag").alias("mean_lag"),
        F.sum((F.col("lag") < 0).cast("long")).alias("negative"),
    )


def booking_lag_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the booking lag per destination.

    ``percentile_approx`` merges per-partition sketches; with ``accuracy`` the
    rank error is at most 1/accuracy of the group size.
    """
    return _lags(spark, tables_dir).groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("lag", [0.5, 0.9], accuracy).alias("_q"),
    ).select(LABEL, "users", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


AGE_BAND_BY_DESTINATION_SQL = f"""
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, country_destination, count(*) AS users
FROM ({CLEAN_SIGNUPS_SQL}) GROUP BY 1, 2
"""


def age_band_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sign-ups per ten-year age band and destination."""
    rows = clean(signups(spark, tables_dir))
    return rows.groupBy(
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), F.col(LABEL)
    ).agg(F.count(F.lit(1)).alias("users"))


def age_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate age deciles of cleaned sign-ups per gender, with exact group sizes."""
    rows = clean(signups(spark, tables_dir))
    qs = [i / 10 for i in range(1, 10)]
    per_gender = rows.groupBy("gender").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("age", qs, accuracy).alias("_q")
    )
    return per_gender.select(
        "gender", F.posexplode("_q").alias("_i", "age_at"), "rows"
    ).select("gender", (F.col("_i") + 1).cast("int").alias("decile"), F.col("age_at").cast("double"), "rows")


TOP_DESTINATION_BY_LANGUAGE_SQL = """
WITH dict AS (
    SELECT value, CAST(row_number() OVER (ORDER BY value ASC NULLS FIRST) - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT country_destination AS value FROM signups)
), counts AS (
    SELECT s.language, d.code, d.value, count(*) AS n
    FROM signups s JOIN dict d ON s.country_destination IS NOT DISTINCT FROM d.value
    GROUP BY 1, 2, 3
)
SELECT language, code AS predicted_code, value AS predicted, n FROM (
    SELECT *, row_number() OVER (PARTITION BY language ORDER BY n DESC, code ASC) AS rk FROM counts
) WHERE rk = 1
"""


def top_destination_by_language(spark: SparkSession, tables_dir: str, dictionary: DataFrame | None = None) -> DataFrame:
    """Per language, the destination code with most sign-ups (lowest code on ties)."""
    from wayfare.operators.dictionary import encode
    from wayfare.plans.prepare import signup_dictionary

    raw = signups(spark, tables_dir)
    if dictionary is None:
        dictionary = signup_dictionary(spark, tables_dir, "top_destination_by_language").table
    coded = encode(raw.select("language", LABEL), dictionary, [LABEL])
    counts = coded.groupBy("language", F.col(f"{LABEL}_code").cast("int").alias("code"), F.col(LABEL).alias("name")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # max over (n, -code): most rows first, then the lowest code.
    best = counts.groupBy("language").agg(F.max(F.struct("n", (-F.col("code")).alias("neg"), "name")).alias("b"))
    return best.select(
        "language",
        (-F.col("b.neg")).cast("int").alias("predicted_code"),
        F.col("b.name").alias("predicted"),
        F.col("b.n").alias("n"),
    )


DESTINATION_FACTS_BOOKINGS_SQL = f"""
WITH u AS ({UNIQUE_SIGNUPS_SQL}),
booked AS (SELECT count(*) AS total FROM u WHERE country_destination IS NOT NULL AND country_destination <> 'NDF')
SELECT d.country_destination, d.distance_km, d.destination_language,
       CAST(count(u.id) AS BIGINT) AS bookings,
       CAST(count(CASE WHEN u.language = d.destination_language THEN 1 END) AS BIGINT) AS same_language,
       CASE WHEN (SELECT total FROM booked) = 0 THEN NULL
            ELSE count(u.id) / (SELECT total FROM booked) END AS share
FROM destinations d LEFT JOIN u ON u.country_destination = d.country_destination
GROUP BY d.country_destination, d.distance_km, d.destination_language
"""


def destination_facts_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per destination beside its facts, zero for unbooked destinations.

    Sign-ups are reduced to counts per (destination, language) before they
    meet the destinations table, so the join sees only aggregated rows.
    """
    users = one_per_id(signups(spark, tables_dir))
    per_lang = users.groupBy(LABEL, "language").agg(F.count(F.lit(1)).alias("k"))
    dest = read_table(spark, tables_dir, "destinations").select(LABEL, "distance_km", "destination_language")
    joined = dest.join(per_lang, LABEL, "left")
    per_dest = joined.groupBy(LABEL, "distance_km", "destination_language").agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("bookings"),
        F.coalesce(F.sum(F.when(F.col("language") == F.col("destination_language"), F.col("k"))), F.lit(0))
        .cast("long").alias("same_language"),
    )
    total = per_lang.where(booked(F.col(LABEL))).agg(F.sum("k")).scalar()
    return (
        per_dest.withColumn("_total", total)
        .withColumn("share", F.when(F.coalesce(F.col("_total"), F.lit(0)) > 0, F.col("bookings") / F.col("_total")))
        .drop("_total")
    )


CATEGORY_DRIFT_PROSPECTS_SQL = f"""
WITH s AS ({UNIQUE_SIGNUPS_SQL}), p AS ({UNIQUE_PROSPECTS_SQL}),
sc AS (
    {' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value FROM s" for c in CATEGORY_FEATURES)}
), pc AS (
    {' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value FROM p" for c in CATEGORY_FEATURES)}
), sa AS (SELECT column_name, value, count(*) AS k FROM sc GROUP BY 1, 2),
pa AS (SELECT column_name, value, count(*) AS k FROM pc GROUP BY 1, 2)
SELECT coalesce(sa.column_name, pa.column_name) AS column_name,
       coalesce(sa.value, pa.value) AS value,
       coalesce(sa.k, 0) / (SELECT count(*) FROM s) AS share_signups,
       coalesce(pa.k, 0) / (SELECT count(*) FROM p) AS share_prospects,
       sa.k IS NULL AS unseen
FROM sa FULL OUTER JOIN pa
  ON sa.column_name = pa.column_name AND sa.value IS NOT DISTINCT FROM pa.value
"""


def category_drift_prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each category value among sign-ups and among prospects.

    Both tables are reduced to (column, value, users) counts first; the outer
    join then only meets aggregated rows.
    """
    s = one_per_id(signups(spark, tables_dir))
    p = one_per_id(prospects(spark, tables_dir))

    def shares(df: DataFrame, name: str) -> DataFrame:
        counts = long_values(df, CATEGORY_FEATURES).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_k"))
        total = df.agg(F.count(F.lit(1))).scalar()
        return counts.select("column_name", "value", (F.col("_k") / total).alias(name))

    a, b = shares(s, "share_signups"), shares(p, "share_prospects")
    joined = a.join(b, (a["column_name"] == b["column_name"]) & a["value"].eqNullSafe(b["value"]), "full_outer")
    return joined.select(
        F.coalesce(a["column_name"], b["column_name"]).alias("column_name"),
        F.when(a["column_name"].isNotNull(), a["value"]).otherwise(b["value"]).alias("value"),
        F.coalesce(F.col("share_signups"), F.lit(0.0)).alias("share_signups"),
        F.coalesce(F.col("share_prospects"), F.lit(0.0)).alias("share_prospects"),
        a["column_name"].isNull().alias("unseen"),
    )


# --- profiles -----------------------------------------------------------------

PREVIEW_SIGNUPS_SQL = "SELECT * FROM signups ORDER BY id LIMIT 10"


def preview_signups(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` sign-up rows with the smallest ids."""
    return preview(signups(spark, tables_dir), n, "id")


def column_profile_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, type and distinct values (null counted) of every sign-up column."""
    return column_profile(read_table(spark, tables_dir, "signups"))


def describe_signups_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of numeric and string sign-up columns."""
    return describe(signups(spark, tables_dir))


def describe_signups_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same statistics after cleaning."""
    return describe(clean(signups(spark, tables_dir)))


def describe_signups_capped(spark: SparkSession, tables_dir: str, cap: int = 1299) -> DataFrame:
    """The same statistics of the cleaned rows left when each destination keeps
    at most ``cap``, those with the smallest ids."""
    return describe(cap_per_class(clean(signups(spark, tables_dir)), cap))


def signup_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, NaN, sentinels, padded values and out-of-range values per column."""
    raw = signups(spark, tables_dir)
    tfa = F.col("timestamp_first_active")
    return quality_report(
        raw,
        out_of_range={
            "age": F.col("age").isNotNull() & ~holds(age_in_range(F.col("age"))),
            "timestamp_first_active": tfa.isNotNull() & ~tfa.between(10**13, 10**14 - 1),
            "date_first_booking": F.col("date_first_booking") < F.col("date_account_created"),
        },
    )


def distinct_counts_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct non-null values of every sign-up and session-log
    column (HyperLogLog++, exact for small counts)."""
    from wayfare.operators.profiling import approx_distinct_counts

    a = approx_distinct_counts(read_table(spark, tables_dir, "signups"), "signups", rsd)
    b = approx_distinct_counts(read_table(spark, tables_dir, "web_sessions"), "web_sessions", rsd)
    return a.unionByName(b)


def _signup_profile_sql() -> str:
    from wayfare.schema import SIGNUP_FIELDS

    return "\nUNION ALL\n".join(
        f"SELECT CAST({i} AS INTEGER) AS position, '{n}' AS column_name, '{t.simpleString()}' AS data_type, "
        f"CAST(count(DISTINCT {n}) + max(CAST({n} IS NULL AS INTEGER)) AS BIGINT) AS distinct_values FROM signups"
        for i, (n, t) in enumerate(SIGNUP_FIELDS)
    )


COLUMN_PROFILE_SIGNUPS_SQL = _signup_profile_sql()


def _describe_sql(source: str) -> str:
    from pyspark.sql import types as T

    from wayfare.schema import SIGNUP_FIELDS

    parts = []
    for n, t in SIGNUP_FIELDS:
        if isinstance(t, T.DateType):
            continue
        if isinstance(t, T.StringType):
            parts.append(
                f"SELECT '{n}' AS column_name, count({n}) AS count, CAST(NULL AS DOUBLE) AS mean, "
                f"CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, "
                f"min({n}) AS min_text, max({n}) AS max_text FROM ({source})"
            )
        else:
            x = f"CAST({n} AS DOUBLE)"
            parts.append(
                f"SELECT '{n}' AS column_name, count({n}) AS count, avg({x}) AS mean, stddev_samp({x}) AS stddev, "
                f"min({x}) AS min_number, max({x}) AS max_number, CAST(NULL AS VARCHAR) AS min_text, "
                f"CAST(NULL AS VARCHAR) AS max_text FROM ({source})"
            )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_SIGNUPS_RAW_SQL = _describe_sql("SELECT * FROM signups")
DESCRIBE_SIGNUPS_CLEAN_SQL = _describe_sql(CLEAN_SIGNUPS_SQL)
DESCRIBE_SIGNUPS_CAPPED_SQL = _describe_sql(f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY country_destination ORDER BY id) AS rn FROM ({CLEAN_SIGNUPS_SQL})
) WHERE rn <= 1299
""")


def _quality_sql() -> str:
    from pyspark.sql import types as T

    from wayfare.operators.profiling import WHITE_SPACE_CLASS
    from wayfare.schema import SIGNUP_FIELDS

    oor = {
        "age": "age IS NOT NULL AND NOT coalesce(age BETWEEN 18 AND 100 AND NOT isnan(age), false)",
        "timestamp_first_active": "timestamp_first_active IS NOT NULL AND NOT (timestamp_first_active BETWEEN 10000000000000 AND 99999999999999)",
        "date_first_booking": "date_first_booking < date_account_created",
    }
    parts = []
    for i, (n, t) in enumerate(SIGNUP_FIELDS):
        is_str = isinstance(t, T.StringType)
        nans = f"count(*) FILTER (WHERE isnan({n}))" if isinstance(t, T.DoubleType) else "0"
        sent = f"count(*) FILTER (WHERE lower({n}) = '-unknown-')" if is_str else "0"
        pad = (
            f"count(*) FILTER (WHERE regexp_matches({n}, '^{WHITE_SPACE_CLASS}|{WHITE_SPACE_CLASS}$'))"
            if is_str else "0"
        )
        out = f"count(*) FILTER (WHERE {oor[n]})" if n in oor else "0"
        parts.append(
            f"SELECT CAST({i} AS INTEGER) AS position, '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL) AS nulls, "
            f"CAST({nans} AS BIGINT) AS nans, CAST({sent} AS BIGINT) AS sentinels, CAST({pad} AS BIGINT) AS padded, "
            f"CAST({out} AS BIGINT) AS out_of_range FROM signups"
        )
    return "\nUNION ALL\n".join(parts)


SIGNUP_QUALITY_REPORT_SQL = _quality_sql()
