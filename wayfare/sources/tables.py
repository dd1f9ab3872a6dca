"""Readers for a folder of Parquet tables and for CSV exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a table folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV export with a header row.

    With a schema the file is parsed once with those types; without one Spark
    infers them, which costs an extra pass over the data.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def _convert(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(target, T.TimestampType) and isinstance(source, T.DateType):
        # A calendar date becomes midnight UTC whatever the session zone is.
        return F.timestamp_seconds(F.unix_date(c).cast("long") * 86400)
    if isinstance(target, T.DateType) and isinstance(source, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    if source == target:
        return c
    return c.cast(target)


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, with its types.

    Extra columns are dropped. A missing column raises ``ValueError`` naming
    it, before any data is read.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")
    return df.select(
        *[_convert(F.col(f.name), present[f.name], f.dataType).alias(f.name) for f in schema.fields]
    )


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The stream source lists a folder or a glob. A single file is turned into
    a glob that matches only that file.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet") and not path.endswith("]"):
        return f"{path[:-1]}[{path[-1]}]"
    return path
