"""CSV exports that lose nothing, and reading them cell by cell.

A null is written as nothing between two commas and an empty text as `""`.
Quotes are doubled, and white space, commas, backslashes and line breaks stay.
Every cell is read as text first, so one that is no value of its column's type is
found instead of turning into null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column with a line that has too few or too many cells.
BROKEN = "_broken_line"
#: What a cell of a type other than text looks like. Casts alone would also take '2014-02' or '12d'.
FORMS = {
    T.DateType: r"^\d{4}-\d{2}-\d{2}$",
    T.LongType: r"^[+-]?\d+$",
    T.IntegerType: r"^[+-]?\d+$",
    T.DoubleType: r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)$",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write to a new folder, with a header line in each file."""
    df.write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, dateFormat="yyyy-MM-dd")


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """All columns of an export as text, plus BROKEN.

    Cells may hold line breaks, so a file is read by one task: exports of many
    files are read in parallel.
    """
    # Spark reads an empty text as null unless it has a name of its own.
    empty = uuid.uuid4().hex
    options = {"header": True, "escape": '"', "multiLine": True, "emptyValue": empty, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    names = spark.read.options(**options).csv(path).columns
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*names, BROKEN]])
    cells = spark.read.options(**options, columnNameOfCorruptRecord=BROKEN).schema(schema).csv(path)
    return cells.select(*(F.when(F.col(name) != empty, F.col(name)).when(F.col(name) == empty, "").alias(name) for name in names), BROKEN)


def typed(cell: Column, kind: T.DataType) -> Column:
    """The cell's value, or null if it has none of this type."""
    if isinstance(kind, T.StringType):
        return cell
    form = FORMS.get(type(kind))
    return (F.when(cell.rlike(form), cell) if form else cell).try_cast(kind)


def split_readable(cells: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(rows with the schema's columns and types, rows with a cell that can't be read).

    Columns are bound by name; a missing one raises ValueError, and others are
    left out. Bad rows keep their cells as text, with the names of the unreadable
    columns in ``unreadable``.
    """
    missing = [f.name for f in schema.fields if f.name not in cells.columns]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")
    failed = [F.when(F.col(f.name).isNotNull() & typed(F.col(f.name), f.dataType).isNull(), f.name) for f in schema.fields]
    if BROKEN in cells.columns:
        failed.append(F.when(F.col(BROKEN).isNotNull(), BROKEN))
    tagged = cells.withColumn("unreadable", F.array_compact(F.array(*failed)))
    good = tagged.where(F.size("unreadable") == 0).select(*(typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields))
    return good, tagged.where(F.size("unreadable") > 0)
