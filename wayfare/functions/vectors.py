"""Array and vector expressions for features and class scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def required(c: Column, name: str) -> Column:
    """The value, or a job failure naming the column when it is null."""
    return F.when(c.isNull(), F.raise_error(F.lit(f"null value in feature column {name}"))).otherwise(c)


def dense_array(columns: list[str], check_nulls: bool = True) -> Column:
    """The columns' values as one ordered array<double>."""
    items = [F.col(c).cast("double") for c in columns]
    if check_nulls:
        items = [required(v, c) for v, c in zip(items, columns)]
    return F.array(*items)


def argmax(scores: Column) -> Column:
    """0-based index of the largest score; the lowest index wins ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def first_positive(scores: Column, default: int = 0) -> Column:
    """0-based index of the first score above zero, else ``default``."""
    pos = F.array_position(F.transform(scores, lambda s: s > 0), True)
    return F.when(pos > 0, pos - 1).otherwise(F.lit(default)).cast("int")
