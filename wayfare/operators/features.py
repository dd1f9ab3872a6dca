"""Numeric feature layouts, vector assembly and min-max scaling.

Layout A has 14 features: both sign-up dates as epoch milliseconds, the
first-activity number, age, sign-up page and nine category codes. Layout B
has 15: it adds the 0-based month of both dates (and moves the first-activity
number out). Category codes are continuous numbers; no feature carries
nominal metadata, so trees split codes as ordered values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.dates import day_of_month, epoch_millis, month_index, weekday_index, years_since_1900
from wayfare.functions.vectors import dense_array
from wayfare.operators.dictionary import encode
from wayfare.schema import CATEGORY_FEATURES, LABEL

CODE_FEATURES = [f"{c}_code" for c in CATEGORY_FEATURES]


@dataclass(frozen=True)
class Layout:
    name: str
    features: list[str]


LAYOUT_A = Layout(
    "A",
    ["account_created_ms", "first_active", "first_booking_ms", "gender_code", "age",
     "signup_method_code", "signup_flow", "language_code", "affiliate_channel_code",
     "affiliate_provider_code", "first_affiliate_tracked_code", "signup_app_code",
     "first_device_type_code", "first_browser_code"],
)

LAYOUT_B = Layout(
    "B",
    ["account_created_ms", "account_created_month", "first_booking_ms", "first_booking_month",
     "gender_code", "age", "signup_method_code", "signup_flow", "language_code",
     "affiliate_channel_code", "affiliate_provider_code", "first_affiliate_tracked_code",
     "signup_app_code", "first_device_type_code", "first_browser_code"],
)

# For new users the booking date is unknown: layout A without it.
LAYOUT_PROSPECT = Layout("prospect", [f for f in LAYOUT_A.features if f != "first_booking_ms"])


CALENDAR_PARTS = ("ms", "month", "year", "weekday", "day")


def calendar_parts(column: str, prefix: str, parts=CALENDAR_PARTS) -> list[Column]:
    """Calendar features of a date column, named ``<prefix>_<part>``: epoch
    milliseconds (double), 0-based month, years since 1900, weekday with
    Sunday = 0 and day of month. A null date gives nulls."""
    c = F.col(column)
    exprs = {
        "ms": epoch_millis(c),
        "month": month_index(c).cast("int"),
        "year": years_since_1900(c).cast("int"),
        "weekday": weekday_index(c).cast("int"),
        "day": day_of_month(c).cast("int"),
    }
    return [exprs[p].alias(f"{prefix}_{p}") for p in parts]


def _base_features() -> dict[str, Column]:
    return {
        "account_created_ms": epoch_millis(F.col("date_account_created")),
        "account_created_month": month_index(F.col("date_account_created")).cast("double"),
        "first_booking_ms": epoch_millis(F.col("date_first_booking")),
        "first_booking_month": month_index(F.col("date_first_booking")).cast("double"),
        "first_active": F.col("timestamp_first_active").cast("double"),
        "age": F.col("age").cast("double"),
        "signup_flow": F.col("signup_flow").cast("double"),
    }


def feature_table(
    df: DataFrame,
    dictionary: DataFrame,
    layout: Layout = LAYOUT_A,
    key: str = "id",
    label: str | None = LABEL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``key``, the layout's features in order, and ``label`` (the label's code),
    all as doubles, then the input columns named in ``keep``. Category codes come
    from ``dictionary``; unseen values get -1.
    """
    to_encode = [c for c in CATEGORY_FEATURES if f"{c}_code" in layout.features]
    if label is not None:
        to_encode.append(label)
    encoded = encode(df, dictionary, to_encode)
    base = _base_features()
    cols = [F.col(key)]
    for f in layout.features:
        cols.append((base[f] if f in base else F.col(f)).alias(f))
    if label is not None:
        cols.append(F.col(f"{label}_code").alias("label"))
    return encoded.select(*cols, *keep)


def assemble(df: DataFrame, features: list[str], key: str = "id", label: str = "label") -> DataFrame:
    """(key, features array<double>, label); a null feature fails the job,
    naming its column."""
    return df.select(F.col(key), dense_array(features).alias("features"), F.col(label).cast("double").alias(label))


def to_vector(df: DataFrame, features: str = "features") -> DataFrame:
    """Replace an array<double> column by an ML dense vector of the same name."""
    return df.withColumn(features, array_to_vector(F.col(features)))


def with_label_classes(df: DataFrame, num_classes: int, label: str = "label") -> DataFrame:
    """Tag the label column as nominal with ``num_classes`` values.

    Learners read the class count from this metadata, so a class that has no
    training rows keeps its code and the model still has an output for it.
    """
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_classes), "name": label}}
    return df.withColumn(label, F.col(label).alias(label, metadata=meta))


def fit_bounds(df: DataFrame, features: list[str]) -> DataFrame:
    """(feature, min, max) of each feature over all rows of ``df``."""
    aggs = []
    for f in features:
        aggs += [F.min(F.col(f)).cast("double").alias(f"min_{f}"), F.max(F.col(f)).cast("double").alias(f"max_{f}")]
    wide = df.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f"min_{f}").alias("min"), F.col(f"max_{f}").alias("max")) for f in features]
    )
    return wide.select(F.inline(rows))


def apply_bounds(df: DataFrame, bounds: DataFrame, features: list[str]) -> DataFrame:
    """Scale each feature to (x - min) / (max - min); max = min gives 0.5.

    ``bounds`` has one row per feature. It is folded into one map that
    reaches every task as a scalar subquery (attached once as a column), so
    scaling is a projection.
    """
    entries = F.map_from_entries(F.collect_list(F.struct("feature", F.struct("min", "max"))))
    with_bounds = df.select("*", bounds.where(F.col("feature").isin(features)).agg(entries).scalar().alias("_bounds"))
    b = F.col("_bounds")
    out = []
    for c in df.columns:
        if c in features:
            lo, hi = b[c].getField("min"), b[c].getField("max")
            scaled = F.when(hi == lo, F.lit(0.5)).otherwise((F.col(c) - lo) / (hi - lo))
            out.append(scaled.alias(c))
        else:
            out.append(F.col(c))
    return with_bounds.select(*out)


def one_vs_rest_label(df: DataFrame, positive: Column, label: str = "label", out: str = "binary_label") -> DataFrame:
    """Add ``out``: 1.0 where the label equals ``positive``, else 0.0."""
    return df.withColumn(out, F.when(F.col(label) == positive, 1.0).otherwise(0.0))
