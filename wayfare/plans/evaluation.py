"""Accuracy, micro-averaged metrics and confusion tables as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def metrics(predictions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """rows, accuracy, precision, recall and f_score (per group of ``by``).

    Micro-averaged precision, recall and F-score over all classes equal
    accuracy; they are reported under their own names. Empty input gives
    nulls.
    """
    hit = (F.col("prediction") == F.col("label")).cast("double")
    grouped = predictions.groupBy(*(by or [])) if by else predictions.groupBy()
    acc = F.avg(hit)
    return grouped.agg(
        F.count(F.lit(1)).alias("rows"),
        acc.alias("accuracy"),
        acc.alias("precision"),
        acc.alias("recall"),
        acc.alias("f_score"),
    )


def class_names(dictionary: DataFrame, column: str) -> DataFrame:
    """(code, name) of one column's dictionary."""
    return dictionary.where(F.col("column_name") == column).select(
        F.col("code").cast("int").alias("code"), F.col("value").alias("name")
    )


def confusion_codes(predictions: DataFrame) -> DataFrame:
    """(actual_code, predicted_code, n) for pairs that occur."""
    return predictions.groupBy(
        F.col("label").cast("int").alias("actual_code"), F.col("prediction").cast("int").alias("predicted_code")
    ).agg(F.count(F.lit(1)).alias("n"))


def confusion_long(predictions: DataFrame, names: DataFrame) -> DataFrame:
    """(actual, predicted, n) with class names; ``names`` is (code, name)."""
    counts = confusion_codes(predictions)
    # One row per class: Spark broadcasts it when its statistics show it is small.
    a = names.select(F.col("code").alias("actual_code"), F.col("name").alias("actual"))
    p = names.select(F.col("code").alias("predicted_code"), F.col("name").alias("predicted"))
    return counts.join(a, "actual_code", "left").join(p, "predicted_code", "left").select("actual", "predicted", "n")


def confusion_wide(predictions: DataFrame, names: DataFrame, num_classes: int) -> DataFrame:
    """One row per class of ``names``: actual_code, actual, and ``counts``, an
    array of ``num_classes`` counts indexed by predicted code, zero-filled.

    Counts are grouped per actual class first (at most ``num_classes``
    entries each), so no row set larger than the class count is gathered.
    """
    counts = confusion_codes(predictions)
    per_actual = counts.groupBy("actual_code").agg(
        F.map_from_entries(F.collect_list(F.struct("predicted_code", "n"))).alias("_m")
    )
    row = F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)), lambda j: F.coalesce(F.col("_m")[j], F.lit(0).cast("long")))
    return (
        names.select(F.col("code").alias("actual_code"), F.col("name").alias("actual"))
        .join(per_actual, "actual_code", "left")
        .select("actual_code", "actual", row.alias("counts"))
    )
