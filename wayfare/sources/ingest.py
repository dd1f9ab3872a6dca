"""Validation of raw sign-up exports: good rows to the users table, bad rows
with a reason to a quarantine table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.schema import SIGNUP_SCHEMA
from wayfare.sources.tables import bind_schema


def valid_first_active(c: Column) -> Column:
    """The number has exactly 14 digits forming a valid yyyyMMddHHmmss time."""
    text = c.cast("string")
    return F.coalesce(
        text.rlike(r"^[0-9]{14}$") & F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss")).isNotNull(),
        F.lit(False),
    )


def ingest_reason(df: DataFrame) -> Column:
    """Why a row is rejected, or null for a good row."""
    return F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit("missing_id")).when(
        ~valid_first_active(F.col("timestamp_first_active")), F.lit("invalid_timestamp_first_active")
    )


def validate(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with ``reason``), both bound to the export schema.

    Binding happens first, so a missing column fails before any data is read.
    Each row lands on exactly one side; values are not trimmed or recased.
    """
    bound = bind_schema(df, SIGNUP_SCHEMA)
    tagged = bound.withColumn("reason", ingest_reason(bound))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad
