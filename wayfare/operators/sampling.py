"""Keyed train/test splits and per-class caps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.hashing import in_first_share
from wayfare.schema import LABEL


def with_side(df: DataFrame, key: str = "id", weight: float = 0.8, seed: int = 42, side: str = "side") -> DataFrame:
    """Add ``side``: 'train' for about ``weight`` of the keys, else 'test'.

    The side is a function of the key and the seed alone: every row of one
    key lands on one side, on every run and under any partitioning.
    """
    return df.withColumn(
        side, F.when(in_first_share(F.col(key), weight, seed), F.lit("train")).otherwise(F.lit("test"))
    )


def split(df: DataFrame, key: str = "id", weight: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(train, test) by ``with_side``; disjoint and together exhaustive."""
    cond = in_first_share(F.col(key), weight, seed)
    return df.where(cond), df.where(~cond)


def cap_per_class(df: DataFrame, cap: int = 1299, label: str = LABEL, order_by: str = "id") -> DataFrame:
    """Keep at most ``cap`` rows per class, those first by ``order_by``.

    Planned as a partial top-``cap`` per class inside each input partition
    before the shuffle (Spark's window group limit), so even a class holding
    most rows moves at most ``cap`` rows per partition.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if threshold <= cap:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(cap + 1))
    w = Window.partitionBy(label).orderBy(F.col(order_by).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap).drop("_rn")
