"""Table profiles: previews, per-column statistics, class counts, quality.

Every profile is one aggregation pass whose single result row is turned
into one row per column with ``inline``; nothing but that row is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)

# Unicode white space: the characters Unicode gives the White_Space property.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _fields(df: DataFrame, columns: list[str] | None) -> list[T.StructField]:
    return [f for f in df.schema.fields if columns is None or f.name in columns]


def preview(df: DataFrame, n: int = 10, order_by: str | None = "id") -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a distributed top-n), or any ``n``."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(F.col(order_by).asc_nulls_first()).limit(n)


def class_counts(df: DataFrame, label: str, name: str = "n") -> DataFrame:
    """Rows per label value, null included (partial counts per partition first)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(name))


def column_profile(df: DataFrame) -> DataFrame:
    """position, column_name, data_type and distinct_values (non-null distinct
    values, plus one when the column has a null) for every column."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append((F.count_distinct(c) + F.max(c.isNull().cast("int"))).alias(f"d{i}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("long").alias("distinct_values"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.inline(rows))


def describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max per numeric or string column.

    Numeric columns fill mean, stddev, min_number and max_number; string
    columns min_text and max_text (binary, i.e. code point, order). Date and
    timestamp columns are left out. NaN counts as a value and sorts above
    every number.
    """
    fields = [
        f for f in _fields(df, columns) if isinstance(f.dataType, NUMERIC + (T.StringType,))
    ]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"n{i}"))
        if isinstance(f.dataType, NUMERIC):
            x = c.cast("double")
            aggs += [F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                     F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        else:
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    rows = []
    for i, f in enumerate(fields):
        numeric = isinstance(f.dataType, NUMERIC)
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").cast("long").alias("count"),
                (F.col(f"mean{i}") if numeric else null_d).alias("mean"),
                (F.col(f"sd{i}") if numeric else null_d).alias("stddev"),
                (F.col(f"lo{i}") if numeric else null_d).alias("min_number"),
                (F.col(f"hi{i}") if numeric else null_d).alias("max_number"),
                (null_s if numeric else F.col(f"lo{i}")).alias("min_text"),
                (null_s if numeric else F.col(f"hi{i}")).alias("max_text"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def _padded(c: Column) -> Column:
    return c.rlike(f"^{WHITE_SPACE_CLASS}|{WHITE_SPACE_CLASS}$")


def quality_report(df: DataFrame, sentinel: str = "-unknown-", out_of_range: dict | None = None) -> DataFrame:
    """Per column: nulls, nans, sentinels (equal to ``sentinel`` ignoring case),
    padded (first or last character is Unicode white space) and out_of_range
    (a caller-supplied predicate per column, 0 for others)."""
    out_of_range = out_of_range or {}
    zero = F.lit(0).cast("long")
    aggs, rows = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        is_str = isinstance(f.dataType, T.StringType)
        aggs.append(F.sum(c.isNull().cast("long")).alias(f"nulls{i}"))
        if isinstance(f.dataType, FLOATING):
            aggs.append(F.sum(F.coalesce(F.isnan(c), F.lit(False)).cast("long")).alias(f"nans{i}"))
        if is_str:
            aggs.append(F.sum(F.coalesce(F.lower(c) == sentinel, F.lit(False)).cast("long")).alias(f"sent{i}"))
            aggs.append(F.sum(F.coalesce(_padded(c), F.lit(False)).cast("long")).alias(f"pad{i}"))
        if f.name in out_of_range:
            aggs.append(F.sum(F.coalesce(out_of_range[f.name], F.lit(False)).cast("long")).alias(f"oor{i}"))
        rows.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.coalesce(F.col(f"nulls{i}"), zero).alias("nulls"),
                (F.coalesce(F.col(f"nans{i}"), zero) if isinstance(f.dataType, FLOATING) else zero).alias("nans"),
                (F.coalesce(F.col(f"sent{i}"), zero) if is_str else zero).alias("sentinels"),
                (F.coalesce(F.col(f"pad{i}"), zero) if is_str else zero).alias("padded"),
                (F.coalesce(F.col(f"oor{i}"), zero) if f.name in out_of_range else zero).alias("out_of_range"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def plain_number(c: Column) -> Column:
    """A number as text in plain decimal form: no exponent, no trailing zeros."""
    text = c.try_cast("decimal(38,6)").cast("string")
    stripped = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.when(text.contains("."), stripped).otherwise(text)


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, NUMERIC):
        return plain_number(c)
    return c.cast("string")


def value_profile(df: DataFrame) -> DataFrame:
    """Per column: position, column_name, data_type, nulls, distinct_values
    (exact, non-null) and min / max as text; timestamps as
    'yyyy-MM-dd HH:mm:ss' in the session zone, numbers in plain decimal form.

    Two single-row aggregations, run side by side as scalar subqueries:
    plain ones (nulls, min, max) and the exact distinct counts, which
    Catalyst expands per column and aggregates partially before the shuffle.
    Kept apart, neither drags the other's columns through the expansion.
    """
    fields = df.schema.fields
    plain = df.agg(
        F.struct(
            *[F.sum(F.col(f.name).isNull().cast("long")).alias(f"nulls{i}") for i, f in enumerate(fields)],
            *[F.min(F.col(f.name)).alias(f"lo{i}") for i, f in enumerate(fields)],
            *[F.max(F.col(f.name)).alias(f"hi{i}") for i, f in enumerate(fields)],
        )
    ).scalar()
    distinct = df.agg(
        F.struct(*[F.count_distinct(F.col(f.name)).alias(f"d{i}") for i, f in enumerate(fields)])
    ).scalar()
    # Both aggregations are subqueries of one single-row projection, so Spark
    # runs them side by side.
    wide = df.sparkSession.range(1).select(plain.alias("_plain"), distinct.alias("_distinct")).select(
        "_plain.*", "_distinct.*"
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.coalesce(F.col(f"nulls{i}"), F.lit(0).cast("long")).alias("nulls"),
                F.col(f"d{i}").cast("long").alias("distinct_values"),
                _as_text(F.col(f"lo{i}"), f.dataType).alias("min"),
                _as_text(F.col(f"hi{i}"), f.dataType).alias("max"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.inline(rows))


def approx_distinct_counts(df: DataFrame, table_name: str, rsd: float = 0.02, exact_below: int = 100) -> DataFrame:
    """(table_name, column_name, approx_distinct) for every column.

    One pass of HyperLogLog++ sketches (merged map-side) estimates every
    column. Columns estimated below a safe margin over ``exact_below`` are
    then counted exactly in a second pass over just those columns, where the
    map-side distinct keeps at most a few hundred values per task.
    """
    fields = df.schema.fields
    approx = df.agg(
        *[F.approx_count_distinct(F.col(f.name), rsd).alias(f"a{i}") for i, f in enumerate(fields)]
    ).first()
    estimates = {f.name: int(approx[f"a{i}"]) for i, f in enumerate(fields)}
    small = [f.name for f in fields if estimates[f.name] < 2 * exact_below]
    if small:
        exact = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in small]).first()
        for c in small:
            estimates[c] = int(exact[c])
    rows = [(table_name, f.name, estimates[f.name]) for f in fields]
    return df.sparkSession.createDataFrame(rows, "table_name string, column_name string, approx_distinct bigint")
