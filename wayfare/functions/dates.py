"""Calendar features of date columns.

All of them work on calendar dates, so their values do not depend on the
session time zone; a timestamp is first reduced to its date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def epoch_millis(c: Column) -> Column:
    """Milliseconds from 1970-01-01 to midnight UTC of the date, as a double."""
    return (F.unix_date(c.cast("date")).cast("long") * MS_PER_DAY).cast("double")


def month_index(c: Column) -> Column:
    """Month with January = 0."""
    return F.month(c) - 1


def years_since_1900(c: Column) -> Column:
    return F.year(c) - 1900


def weekday_index(c: Column) -> Column:
    """Day of the week with Sunday = 0."""
    return F.dayofweek(c) - 1


def day_of_month(c: Column) -> Column:
    return F.dayofmonth(c)


def lag_days(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``; negative when reversed."""
    return F.datediff(later, earlier)
