"""Category dictionaries: numbering, encoding and decoding.

A dictionary is a DataFrame ``(column_name, value, code)``: per column every
distinct raw value, null included, numbered from 0 with null first and then
by ascending value (binary string order, i.e. Unicode code point order).
Encoding replaces a value by its code (``-1`` when unseen) with one join per
column; Spark decides from the dictionary's size whether to broadcast it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every cell of ``columns``, values as text."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return df.select(F.inline(cells))


def number_sorted(values: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``code``: 0-based position of ``order`` within its ``group``,
    nulls first, then ascending.

    The rows are range-partitioned and sorted once across the cluster; each
    row gets its offset inside its partition, and a small table of per
    partition counts (one row per group and partition) turns those into
    positions within the group. No group is gathered into a single task,
    however many distinct values it holds. The sorted rows are checkpointed
    so that both uses see the same partitioning.
    """
    ordered = (
        values.orderBy(F.col(group).asc(), F.col(order).asc_nulls_first())
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
        .checkpoint(eager=True)
    )
    per_part = ordered.groupBy(group, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    w = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        group, "_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    # offsets has one row per (group, partition): bounded by the partition count.
    return (
        ordered.join(F.broadcast(offsets), [group, "_part"])
        .select(
            *[c for c in values.columns],
            (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("int").alias("code"),
        )
    )


def build_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """The dictionary of ``columns`` in ``df`` (before any cleaning), numbered
    by a distributed sort of the distinct (column, value) pairs."""
    numbered = number_sorted(long_values(df, columns).distinct(), "column_name", "value")
    # Written to the checkpoint folder, so that every use sees the same codes.
    return numbered.select("column_name", "value", "code").checkpoint()


def dictionary_sizes(dictionary: DataFrame) -> dict[str, tuple[int, int]]:
    """Entries and text bytes per column: one small row per column."""
    rows = dictionary.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.length("value")), F.lit(0)).alias("bytes")
    ).collect()
    return {r["column_name"]: (int(r["n"]), int(r["bytes"])) for r in rows}


def encode(
    df: DataFrame, dictionary: DataFrame, columns: list[str], suffix: str = "_code", unseen: float = -1.0
) -> DataFrame:
    """Add ``<column><suffix>``: the value's code as a double, ``unseen`` if absent.

    Null matches the dictionary's null entry.
    """
    out = df
    for c in columns:
        side = dictionary.where(F.col("column_name") == c).select(
            F.col("value").alias("_dict_value"), F.col("code").alias("_dict_code")
        )
        out = (
            out.join(side, F.col(c).cast("string").eqNullSafe(F.col("_dict_value")), "left")
            .withColumn(f"{c}{suffix}", F.coalesce(F.col("_dict_code").cast("double"), F.lit(unseen)))
            .drop("_dict_value", "_dict_code")
        )
    return out


def decode(
    codes: DataFrame,
    dictionary: DataFrame,
    column: str = "column_name",
    code: str = "code",
) -> DataFrame:
    """Add ``found`` and ``value`` for numeric codes of named columns.

    A code is rounded half up (``floor(code + 0.5)``). It is not found when it
    is exactly -1 or its rounded value is outside the column's dictionary; the
    value is then null, as it is for the dictionary's null entry.
    """
    side = dictionary.select(
        F.col("column_name").alias("_dict_column"),
        F.col("code").alias("_dict_code"),
        F.col("value").alias("_dict_value"),
    )
    rounded = F.floor(F.col(code) + F.lit(0.5)).cast("long")
    keyed = codes.withColumn("_rounded", F.when(F.col(code) != F.lit(-1.0), rounded))
    joined = keyed.join(
        side,
        (keyed[column] == side["_dict_column"]) & (keyed["_rounded"] == side["_dict_code"]),
        "left",
    )
    found = F.col("_dict_code").isNotNull()
    return joined.select(
        *codes.columns,
        found.alias("found"),
        F.when(found, F.col("_dict_value")).alias("value"),
    )


def code_of(dictionary: DataFrame, column: str, value: str) -> DataFrame:
    """One-row frame with the code of ``value`` in ``column`` (empty if absent)."""
    return dictionary.where((F.col("column_name") == column) & (F.col("value") == value)).select("code")
