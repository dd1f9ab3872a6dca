"""The sign-up cleaning rules as column predicates.

Each rule is a named predicate that is true when a row passes and false or
null when it fails, so that in a filter it stays a plain comparison Catalyst
can push into the Parquet scan. ``holds`` turns it into a null-free flag for
counting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfare.schema import NO_BOOKING, UNKNOWN

MIN_AGE = 18.0
MAX_AGE = 100.0


@dataclass(frozen=True)
class Rule:
    name: str
    passes: Column


def holds(predicate: Column) -> Column:
    """True where the predicate is true; false where it is false or null."""
    return F.coalesce(predicate, F.lit(False))


def age_in_range(c: Column, lo: float = MIN_AGE, hi: float = MAX_AGE) -> Column:
    """lo <= value <= hi; null and NaN fail (NaN sorts above every number)."""
    return (c >= lo) & (c <= hi) & ~F.isnan(c)


def not_sentinel(c: Column, sentinel: str = UNKNOWN, keep_null: bool = False) -> Column:
    """The value is not exactly the sentinel; a null passes only if ``keep_null``."""
    if keep_null:
        return ~c.eqNullSafe(F.lit(sentinel))
    return c.isNotNull() & (c != F.lit(sentinel))


def signup_rules() -> list[Rule]:
    """The seven row-removal rules, in the order they are applied.

    Comparisons are exact: '-UNKNOWN-' and ' -unknown-' pass. A null gender
    fails while a null browser passes.
    """
    return [
        Rule("booking_date", F.col("date_first_booking").isNotNull()),
        Rule("age", age_in_range(F.col("age"))),
        Rule("gender", not_sentinel(F.col("gender"))),
        Rule("affiliate_tracked", F.col("first_affiliate_tracked").isNotNull()),
        Rule("browser", not_sentinel(F.col("first_browser"), keep_null=True)),
        Rule("destination", F.col("country_destination").isNotNull()),
        Rule("signup_flow", F.col("signup_flow").isNotNull()),
    ]


def all_pass(rules: list[Rule]) -> Column:
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passes
    return cond


def booked(label: Column) -> Column:
    """A user booked when the label is set and is not 'NDF'."""
    return F.coalesce(label != F.lit(NO_BOOKING), F.lit(False))
