"""Dictionary, encoding, feature-table, split and rule-predictor jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.cleaning import clean, exclude_labels
from wayfare.operators.dictionary import decode, encode
from wayfare.operators.features import (
    LAYOUT_A,
    LAYOUT_B,
    apply_bounds,
    assemble,
    calendar_parts,
    feature_table,
    fit_bounds,
    one_vs_rest_label,
)
from wayfare.operators.sampling import with_side
from wayfare.plans.evaluation import confusion_wide, metrics
from wayfare.plans.prepare import Dictionary, prospects, scaled, signup_dictionary, signups
from wayfare.plans.sql_common import CLEAN_SIGNUPS_SQL, DICTIONARY_SQL
from wayfare.schema import CATEGORY_FEATURES, ENCODED_COLUMNS, LABEL
from wayfare.session import run_dir

CATEGORY_DICTIONARY_SQL = DICTIONARY_SQL


def category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category dictionary of the raw sign-ups, written under the job folder."""
    return signup_dictionary(spark, tables_dir, "category_dictionary").table


ENCODE_PROSPECTS_SQL = f"""
WITH dict AS ({DICTIONARY_SQL})
SELECT p.id,
{','.join(f'''
  coalesce((SELECT CAST(d.code AS DOUBLE) FROM dict d WHERE d.column_name = '{c}' AND d.value IS NOT DISTINCT FROM p.{c}), -1.0) AS {c}_code''' for c in CATEGORY_FEATURES)}
FROM prospects p
"""


def encode_prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prospects' nine category columns as sign-up dictionary codes, -1 when unseen."""
    dictionary = signup_dictionary(spark, tables_dir, "encode_prospects")
    coded = encode(prospects(spark, tables_dir), dictionary.table, CATEGORY_FEATURES)
    return coded.select("id", *[f"{c}_code" for c in CATEGORY_FEATURES])


def decode_codes(codes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(column_name, code, found, value) for numeric codes of encoded columns."""
    return decode(codes.select("column_name", F.col("code").cast("double")), dictionary).select(
        "column_name", "code", "found", "value"
    )


DATE_FEATURES_SQL = """
SELECT id,
  CAST(epoch_ms(CAST(date_account_created AS TIMESTAMP)) AS DOUBLE) AS created_ms,
  CAST(month(date_account_created) - 1 AS INTEGER) AS created_month,
  CAST(year(date_account_created) - 1900 AS INTEGER) AS created_year,
  CAST(dayofweek(date_account_created) AS INTEGER) AS created_weekday,
  CAST(day(date_account_created) AS INTEGER) AS created_day,
  CAST(epoch_ms(CAST(date_first_booking AS TIMESTAMP)) AS DOUBLE) AS booking_ms,
  CAST(month(date_first_booking) - 1 AS INTEGER) AS booking_month,
  CAST(year(date_first_booking) - 1900 AS INTEGER) AS booking_year,
  CAST(dayofweek(date_first_booking) AS INTEGER) AS booking_weekday,
  CAST(day(date_first_booking) AS INTEGER) AS booking_day
FROM signups
"""


def date_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch ms, 0-based month, years since 1900, weekday (Sunday = 0) and day
    of month of both sign-up dates."""
    raw = signups(spark, tables_dir)
    return raw.select("id", *calendar_parts("date_account_created", "created"), *calendar_parts("date_first_booking", "booking"))


def _layout_a_sql() -> str:
    codes = ",\n".join(
        f"  coalesce((SELECT CAST(d.code AS DOUBLE) FROM dict d WHERE d.column_name = '{c}' AND d.value IS NOT DISTINCT FROM s.{c}), -1.0) AS {c}_code"
        for c in ENCODED_COLUMNS
    )
    return f"""
WITH dict AS ({DICTIONARY_SQL}), s AS ({CLEAN_SIGNUPS_SQL}), coded AS (
SELECT s.*,
{codes}
FROM s)
"""


FEATURE_TABLE_A_SQL = _layout_a_sql() + """
SELECT id,
  CAST(epoch_ms(CAST(date_account_created AS TIMESTAMP)) AS DOUBLE) AS account_created_ms,
  CAST(timestamp_first_active AS DOUBLE) AS first_active,
  CAST(epoch_ms(CAST(date_first_booking AS TIMESTAMP)) AS DOUBLE) AS first_booking_ms,
  gender_code, CAST(age AS DOUBLE) AS age, signup_method_code, CAST(signup_flow AS DOUBLE) AS signup_flow,
  language_code, affiliate_channel_code, affiliate_provider_code, first_affiliate_tracked_code,
  signup_app_code, first_device_type_code, first_browser_code, country_destination_code AS label
FROM coded
"""


def _features(spark: SparkSession, tables_dir: str, job: str, layout, exclude_ndf: bool) -> tuple[DataFrame, Dictionary]:
    dictionary = signup_dictionary(spark, tables_dir, job)
    rows = clean(signups(spark, tables_dir))
    if exclude_ndf:
        rows = exclude_labels(rows)
    return feature_table(rows, dictionary.table, layout), dictionary


def _persist_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_table_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sign-ups as id, the 14 layout-A features and the label code;
    the table is written under the job folder."""
    table, _ = _features(spark, tables_dir, "feature_table_a", LAYOUT_A, False)
    return _persist_table(spark, table, f"{run_dir(spark, 'feature_table_a', tables_dir)}/features")


FEATURE_TABLE_B_SQL = _layout_a_sql() + """
SELECT id,
  CAST(epoch_ms(CAST(date_account_created AS TIMESTAMP)) AS DOUBLE) AS account_created_ms,
  CAST(month(date_account_created) - 1 AS DOUBLE) AS account_created_month,
  CAST(epoch_ms(CAST(date_first_booking AS TIMESTAMP)) AS DOUBLE) AS first_booking_ms,
  CAST(month(date_first_booking) - 1 AS DOUBLE) AS first_booking_month,
  gender_code, CAST(age AS DOUBLE) AS age, signup_method_code, CAST(signup_flow AS DOUBLE) AS signup_flow,
  language_code, affiliate_channel_code, affiliate_provider_code, first_affiliate_tracked_code,
  signup_app_code, first_device_type_code, first_browser_code, country_destination_code AS label
FROM coded WHERE country_destination <> 'NDF'
"""


def feature_table_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sign-ups without NDF as id, the 15 layout-B features and the label code."""
    table, _ = _features(spark, tables_dir, "feature_table_b", LAYOUT_B, True)
    return table


def assemble_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, features array of the 14 layout-A values, label)."""
    table, _ = _features(spark, tables_dir, "assemble_examples", LAYOUT_A, False)
    return assemble(table, LAYOUT_A.features)


FEATURE_BOUNDS_SQL = "WITH b AS (" + FEATURE_TABLE_B_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, CAST(min({f}) AS DOUBLE) AS min, CAST(max({f}) AS DOUBLE) AS max FROM b"
    for f in LAYOUT_B.features
)


def feature_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(feature, min, max) of the 15 layout-B features over cleaned, NDF-free rows."""
    table, _ = _features(spark, tables_dir, "feature_bounds", LAYOUT_B, True)
    return fit_bounds(table, LAYOUT_B.features)


MIN_MAX_SCALED_FEATURES_SQL = (
    "WITH b AS (" + FEATURE_TABLE_B_SQL + "), bounds AS (SELECT "
    + ", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in LAYOUT_B.features)
    + " FROM b)\nSELECT id, "
    + ", ".join(
        f"CASE WHEN hi_{f} = lo_{f} THEN 0.5 ELSE ({f} - lo_{f}) / (hi_{f} - lo_{f}) END AS {f}"
        for f in LAYOUT_B.features
    )
    + ", label FROM b, bounds"
)


def min_max_scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout-B features scaled to [0, 1] by bounds over all selected rows
    (a constant feature gives 0.5); the bounds are written for scoring."""
    table, _ = _features(spark, tables_dir, "min_max_scaled_features", LAYOUT_B, True)
    path = f"{run_dir(spark, 'min_max_scaled_features', tables_dir)}/bounds"
    bounds = _persist_table(spark, fit_bounds(table, LAYOUT_B.features), path)
    return apply_bounds(table, bounds, LAYOUT_B.features)


TRAIN_FITTED_SCALING_SQL = (
    "WITH b AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) < "
    + f"{int(0.7 * 2**32)} THEN 'train' ELSE 'test' END AS side FROM ("
    + FEATURE_TABLE_B_SQL
    + ")), bounds AS (SELECT "
    + ", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in LAYOUT_B.features)
    + " FROM b WHERE side = 'train')\nSELECT id, side, "
    + ", ".join(
        f"CASE WHEN hi_{f} = lo_{f} THEN 0.5 ELSE ({f} - lo_{f}) / (hi_{f} - lo_{f}) END AS {f}"
        for f in LAYOUT_B.features
    )
    + ", label FROM b, bounds"
)


def train_fitted_scaling(spark: SparkSession, tables_dir: str, weight: float = 0.7, seed: int = 42) -> DataFrame:
    """Layout-B features of both sides of the split, scaled by bounds over the
    training side alone, so test values may lie outside [0, 1]. The bounds are
    written for scoring."""
    table, _ = _features(spark, tables_dir, "train_fitted_scaling", LAYOUT_B, True)
    path = f"{run_dir(spark, 'train_fitted_scaling', tables_dir)}/bounds"
    rows = with_side(scaled(table, LAYOUT_B, path, weight, seed, fit_on="train"), weight=weight, seed=seed)
    return rows.select("id", "side", *LAYOUT_B.features, "label")


def one_vs_rest_labels(spark: SparkSession, tables_dir: str, positive: str = "US") -> DataFrame:
    """(id, label, binary_label): 1.0 where the label is the code of ``positive``."""
    table, dictionary = _features(spark, tables_dir, "one_vs_rest_labels", LAYOUT_A, False)
    code = dictionary.table.where((F.col("column_name") == LABEL) & (F.col("value") == positive)).agg(
        F.max(F.col("code").cast("double"))
    ).scalar()
    return one_vs_rest_label(table.select("id", "label"), code).select(
        "id", "label", F.coalesce(F.col("binary_label"), F.lit(0.0)).alias("binary_label")
    )


KEYED_SPLIT_SQL = f"""
SELECT DISTINCT id,
  CASE WHEN CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) < {int(0.8 * 2**32)} THEN 'train' ELSE 'test' END AS side
FROM ({CLEAN_SIGNUPS_SQL})
"""


def keyed_split(spark: SparkSession, tables_dir: str, weight: float = 0.8, seed: int = 42) -> DataFrame:
    """(id, side) for every distinct clean id, by the seeded hash of the id."""
    ids = clean(signups(spark, tables_dir)).select("id").distinct()
    return with_side(ids, "id", weight, seed)


# --- rule-based predictor -------------------------------------------------------

# The fixed predictor: 'US' for users whose language is exactly 'en', else 'other'.
RULE_PREDICTION_SQL = "CASE WHEN language = 'en' THEN 'US' ELSE 'other' END"


def rule_prediction(language: Column) -> Column:
    return F.when(language == F.lit("en"), F.lit("US")).otherwise(F.lit("other"))


def _rule_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = clean(signups(spark, tables_dir))
    return rows.select("id", "signup_app", F.col(LABEL).alias("actual"), rule_prediction(F.col("language")).alias("predicted"))


RULE_CONFUSION_LONG_SQL = f"""
SELECT country_destination AS actual, {RULE_PREDICTION_SQL} AS predicted, count(*) AS n
FROM ({CLEAN_SIGNUPS_SQL}) GROUP BY 1, 2
"""


def rule_confusion_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(actual, predicted, n) of the rule predictor on cleaned sign-ups."""
    return _rule_rows(spark, tables_dir).groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def rule_confusion_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per label dictionary class: counts by predicted code, zero-filled."""
    dictionary = signup_dictionary(spark, tables_dir, "rule_confusion_wide")
    rows = _rule_rows(spark, tables_dir)
    coded = encode(rows.select("actual", "predicted"), dictionary.table.where(F.col("column_name") == LABEL)
                   .withColumn("column_name", F.lit("actual")), ["actual"], suffix="_code")
    coded = encode(coded, dictionary.table.where(F.col("column_name") == LABEL)
                   .withColumn("column_name", F.lit("predicted")), ["predicted"], suffix="_code")
    predictions = coded.select(F.col("actual_code").alias("label"), F.col("predicted_code").alias("prediction"))
    return confusion_wide(predictions, dictionary.names(LABEL), dictionary.num_classes(LABEL))


RULE_METRICS_SQL = f"""
WITH r AS (
  SELECT {RULE_PREDICTION_SQL} = country_destination AS hit,
    CASE WHEN CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) < {int(0.8 * 2**32)} THEN 'train' ELSE 'test' END AS side
  FROM ({CLEAN_SIGNUPS_SQL})
), scopes AS (SELECT * FROM (VALUES ('all'), ('train'), ('test')) t(scope))
SELECT s.scope, count(r.hit) AS rows,
  avg(CAST(r.hit AS DOUBLE)) AS accuracy, avg(CAST(r.hit AS DOUBLE)) AS precision,
  avg(CAST(r.hit AS DOUBLE)) AS recall, avg(CAST(r.hit AS DOUBLE)) AS f_score
FROM scopes s LEFT JOIN r ON s.scope = 'all' OR s.scope = r.side
GROUP BY s.scope
"""


def rule_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and micro precision, recall and F-score of the rule predictor,
    overall and per side of the keyed split; null where a scope is empty."""
    rows = with_side(_rule_rows(spark, tables_dir)).select(
        F.col("side"), F.col("actual").alias("label"), F.col("predicted").alias("prediction")
    )
    per_side = metrics(rows, ["side"]).withColumnRenamed("side", "scope")
    overall = metrics(rows).withColumn("scope", F.lit("all"))
    found = per_side.unionByName(overall)
    scopes = spark.createDataFrame([("all",), ("train",), ("test",)], "scope string")
    return scopes.join(F.broadcast(found), "scope", "left").select(
        "scope", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "accuracy", "precision", "recall", "f_score",
    )


RULE_ACCURACY_BY_APP_SQL = f"""
SELECT signup_app, count(*) AS rows,
  avg(CASE WHEN {RULE_PREDICTION_SQL} = country_destination THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({CLEAN_SIGNUPS_SQL}) GROUP BY signup_app
"""


def rule_accuracy_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and rule-predictor accuracy per sign-up app."""
    rows = _rule_rows(spark, tables_dir)
    return rows.groupBy("signup_app").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"),
    )


RULE_CONFUSION_WIDE_SQL = f"""
WITH dict AS (
    SELECT value, CAST(row_number() OVER (ORDER BY value ASC NULLS FIRST) - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT country_destination AS value FROM signups)
), r AS (
    SELECT a.code AS ac, p.code AS pc
    FROM ({CLEAN_SIGNUPS_SQL}) s JOIN dict a ON s.country_destination = a.value
    JOIN dict p ON p.value = {RULE_PREDICTION_SQL}
), grid AS (SELECT d.code AS ac, j.code AS pc FROM dict d CROSS JOIN dict j),
cnt AS (SELECT g.ac, g.pc, count(r.ac) AS n FROM grid g LEFT JOIN r ON r.ac = g.ac AND r.pc = g.pc GROUP BY 1, 2)
SELECT d.code AS actual_code, d.value AS actual, list(cnt.n ORDER BY cnt.pc) AS counts
FROM dict d JOIN cnt ON cnt.ac = d.code GROUP BY 1, 2
"""

ONE_VS_REST_LABELS_SQL = (
    "WITH a AS (" + FEATURE_TABLE_A_SQL + "), pos AS (SELECT CAST(code AS DOUBLE) AS c FROM ("
    + DICTIONARY_SQL
    + ") WHERE column_name = 'country_destination' AND value = 'US')\n"
    "SELECT id, label, CASE WHEN label = (SELECT c FROM pos) THEN 1.0 ELSE 0.0 END AS binary_label FROM a"
)

ASSEMBLE_EXAMPLES_SQL = (
    "WITH a AS (" + FEATURE_TABLE_A_SQL + ")\nSELECT id, ["
    + ", ".join(LAYOUT_A.features)
    + "] AS features, label FROM a"
)
