"""Row-removal cleaning: the clean table, the quarantine list and the funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.rules import Rule, age_in_range, all_pass, holds, not_sentinel, signup_rules
from wayfare.schema import LABEL, NO_BOOKING


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def keep_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Keep lo <= value <= hi, both ends included; null and NaN are dropped."""
    return df.where(age_in_range(F.col(column), lo, hi))


def drop_sentinel(df: DataFrame, column: str, sentinel: str, keep_null: bool) -> DataFrame:
    """Drop rows whose value is exactly ``sentinel``; nulls stay only if ``keep_null``."""
    return df.where(not_sentinel(F.col(column), sentinel, keep_null))


def clean(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Rows passing every rule, unchanged; nothing is imputed or trimmed.

    The rules form one conjunction, so Catalyst can push its null and range
    tests into the Parquet scan.
    """
    return df.where(all_pass(rules or signup_rules()))


def exclude_labels(df: DataFrame, values: list[str] = (NO_BOOKING,), label: str = LABEL) -> DataFrame:
    """Drop rows whose label is null or one of ``values``."""
    return df.where(F.col(label).isNotNull() & ~F.col(label).isin(list(values)))


def quarantine(df: DataFrame, rules: list[Rule] | None = None, key: str = "id") -> DataFrame:
    """Rows that break at least one rule: key, first broken rule, rules broken."""
    rules = rules or signup_rules()
    first = F.coalesce(*[F.when(~holds(r.passes), F.lit(r.name)) for r in rules])
    broken = sum((F.when(holds(r.passes), 0).otherwise(1) for r in rules), F.lit(0))
    return (
        df.select(F.col(key), first.alias("first_rule"), broken.cast("int").alias("rules_broken"))
        .where(F.col("first_rule").isNotNull())
    )


def split_clean(df: DataFrame, rules: list[Rule] | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean rows, removed rows with ``first_rule`` and ``rules_broken``)."""
    rules = rules or signup_rules()
    first = F.coalesce(*[F.when(~holds(r.passes), F.lit(r.name)) for r in rules])
    broken = sum((F.when(holds(r.passes), 0).otherwise(1) for r in rules), F.lit(0))
    tagged = df.select("*", first.alias("first_rule"), broken.cast("int").alias("rules_broken"))
    good = tagged.where(F.col("first_rule").isNull()).drop("first_rule", "rules_broken")
    bad = tagged.where(F.col("first_rule").isNotNull())
    return good, bad


def cleaning_funnel(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Rows reaching, removed by and left after each rule, in rule order.

    One scan computes all counts: a row reaches step k when it passes rules
    1..k-1, and is removed there when it also breaks rule k.
    """
    rules = rules or signup_rules()
    aggs = []
    reach = F.lit(True)
    for i, r in enumerate(rules):
        aggs.append(F.sum(F.when(reach, 1).otherwise(0)).alias(f"before_{i}"))
        aggs.append(F.sum(F.when(reach & ~holds(r.passes), 1).otherwise(0)).alias(f"removed_{i}"))
        reach = reach & holds(r.passes)
    counts = df.agg(*aggs)
    steps = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(r.name).alias("rule"),
                F.coalesce(F.col(f"before_{i}"), F.lit(0)).cast("long").alias("rows_before"),
                F.coalesce(F.col(f"removed_{i}"), F.lit(0)).cast("long").alias("removed"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(steps)).withColumn(
        "rows_after", F.col("rows_before") - F.col("removed")
    )
