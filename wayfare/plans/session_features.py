"""Session-log behaviour as features of sign-ups, and what it adds to a model.

Log rows are counted per user and category before any join, so a user with a
large share of the log reaches other tables as a handful of rows.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.vectors import dense_array
from wayfare.operators.dictionary import build_dictionary, dictionary_sizes, encode
from wayfare.operators.features import LAYOUT_A, feature_table, with_label_classes
from wayfare.operators.sampling import with_side
from wayfare.plans.models import fit_forest
from wayfare.plans.prepare import one_per_id, select_rows, signup_dictionary, signups
from wayfare.plans.session_reports import session_log
from wayfare.session import run_dir

COUNTED = ["action_type", "device_type"]
SECONDS = ["total_secs", "mean_secs", "max_secs", "stddev_secs"]


def _list_sql(column: str) -> str:
    """Per sign-up id, counts over all values of a log column, null first and then by code point."""
    return f"""(
  SELECT i.id, list(coalesce(c.n, 0) ORDER BY v.{column} ASC NULLS FIRST) AS {column}_counts
  FROM ids i CROSS JOIN (SELECT DISTINCT {column} FROM web_sessions) v
  LEFT JOIN (SELECT user_id, {column}, count(*) AS n FROM web_sessions GROUP BY user_id, {column}) c
    ON c.user_id = i.id AND c.{column} IS NOT DISTINCT FROM v.{column}
  GROUP BY i.id)"""


USER_SESSION_FEATURES_SQL = f"""
WITH ids AS (SELECT DISTINCT id FROM signups), totals AS (
  SELECT user_id, count(*) AS rows, count(secs_elapsed) AS timed_rows, sum(secs_elapsed) AS total_secs,
         avg(secs_elapsed) AS mean_secs, max(secs_elapsed) AS max_secs, stddev_samp(secs_elapsed) AS stddev_secs
  FROM web_sessions GROUP BY user_id)
SELECT i.id, coalesce(t.rows, 0) AS rows, a.action_type_counts, d.device_type_counts,
       coalesce(t.timed_rows, 0) AS timed_rows, total_secs, mean_secs, max_secs, stddev_secs
FROM ids i LEFT JOIN totals t ON t.user_id = i.id
JOIN {_list_sql("action_type")} a ON a.id = i.id
JOIN {_list_sql("device_type")} d ON d.id = i.id
"""


def session_features(log: DataFrame, ids: DataFrame, columns: list[str] = COUNTED) -> DataFrame:
    """One row per id of ``ids`` with figures of its log rows.

    rows; for each of ``columns`` a list ``<column>_counts`` with one count per
    distinct value in the whole log (null first, then code point order); and
    timed_rows, total_secs, mean_secs, max_secs and stddev_secs of secs_elapsed.
    An id without log rows has zeros and null seconds.
    """
    known = log.where(F.col("user_id").isNotNull())
    totals = known.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("secs_elapsed").alias("timed_rows"),
        F.sum("secs_elapsed").alias("total_secs"),
        F.avg("secs_elapsed").alias("mean_secs"),
        F.max("secs_elapsed").alias("max_secs"),
        F.stddev_samp("secs_elapsed").alias("stddev_secs"),
    )
    # Rows without a user belong to nobody, but their values take a place in the lists.
    counts = log.groupBy("user_id", *columns).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    dictionary = build_dictionary(counts, columns)
    sizes = dictionary_sizes(dictionary)
    out = ids.select("id").join(totals.withColumnRenamed("user_id", "id"), "id", "left")
    for c in columns:
        size = sizes[c][0] if c in sizes else 0
        per_value = counts.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id"), c).agg(F.sum("n").alias("n"))
        coded = encode(per_value, dictionary, [c])
        found = coded.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct(F.col(f"{c}_code").cast("int"), "n"))).alias("_found"))
        out = out.join(found, "id", "left").withColumn(f"{c}_counts", _counts(F.col("_found"), size)).drop("_found")
    lists = [f"{c}_counts" for c in columns]
    return out.fillna(0, ["rows", "timed_rows"]).select("id", "rows", *lists, "timed_rows", *SECONDS)


def _counts(found: Column, size: int) -> Column:
    if not size:
        return F.array().cast("array<bigint>")
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda k: F.coalesce(found[k], F.lit(0).cast("long")))


def user_session_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session-log counts and seconds of every sign-up, with or without log rows."""
    return session_features(session_log(spark, tables_dir), one_per_id(signups(spark, tables_dir)))


def forest_with_session_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of the 64-tree forest with and without session features, per
    year of account creation. Both forests see the same rows and the same split."""
    dictionary = signup_dictionary(spark, tables_dir, "forest_with_session_features")
    raw = signups(spark, tables_dir)
    table = feature_table(select_rows(raw), dictionary.table, LAYOUT_A, keep=["date_account_created"])
    seen = session_features(session_log(spark, tables_dir), one_per_id(raw))
    rows = table.join(seen, "id")
    more = [F.transform(f"{c}_counts", lambda x: x.cast("double")) for c in COUNTED]
    more.append(F.array(*(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("rows", "timed_rows", *SECONDS))))
    base = dense_array(LAYOUT_A.features)
    rows = rows.select(
        "id", "label", F.year("date_account_created").alias("created_year"),
        array_to_vector(base).alias("signup"), array_to_vector(F.concat(base, *more)).alias("signup_sessions"),
    )
    path = f"{run_dir(spark, 'forest_with_session_features', tables_dir)}/examples"
    rows.write.parquet(path)
    examples = with_label_classes(with_side(spark.read.parquet(path)), dictionary.num_classes())
    out = None
    for features in ("signup", "signup_sessions"):
        chosen = examples.select("label", "side", "created_year", F.col(features).alias("features"))
        model = fit_forest(chosen.where("side = 'train'"))
        scored = model.transform(chosen.where("side = 'test'")).groupBy("created_year").agg(
            F.count(F.lit(1)).alias("rows"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")
        )
        part = scored.select(F.lit(features).alias("features"), "created_year", "rows", "accuracy").checkpoint()
        out = part if out is None else out.union(part)
    return out
