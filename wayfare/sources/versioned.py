"""Keyed tables kept as numbered snapshot versions in a folder.

Without a transactional table format, a keyed upsert is written as a new
snapshot ``v=<n>`` beside the old ones; a snapshot counts once Spark has
written its ``_SUCCESS`` marker. Readers take the newest complete snapshot, so
a failed write is never seen, and writing a given version again replaces it,
which makes a replayed streaming batch (version = batch id) idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                found.append(int(name[2:]))
    return sorted(found)


def null_safe_key_match(left: DataFrame, right: DataFrame, key: list[str]) -> Column:
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class VersionedTable:
    """A table at ``path`` with a key, updated by writing new snapshots."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [v for v in _versions(self.spark, self.path) if before is None or v < before]
        return versions[-1] if versions else None

    def read(self, before: int | None = None) -> DataFrame:
        """The newest complete snapshot (older than ``before`` if given)."""
        version = self.latest_version(before)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={version:010d}")

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        out = f"{self.path}/v={version:010d}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "overwrite"
        ).parquet(out)
        return self.spark.read.schema(self.schema).parquet(out)

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def upsert(self, batch: DataFrame, version: int | None = None) -> DataFrame:
        """Replace rows whose key occurs in ``batch``, insert the others.

        Keys compare null-safely, and one row per key of the batch is kept,
        so applying the same batch again changes nothing. ``version`` pins
        the snapshot number (a streaming batch id); the base is then the
        newest snapshot older than it.
        """
        if version is None:
            version = self.next_version()
        base = self.read(before=version)
        fresh = batch.dropDuplicates(self.key)
        kept = base.join(fresh, null_safe_key_match(base, fresh, self.key), "left_anti")
        return self.commit(kept.unionByName(fresh.select(*base.columns)), version)

    def replace(self, remove: DataFrame, add: DataFrame, version: int | None = None) -> DataFrame:
        """Delete rows whose key is in ``remove``, then append ``add``."""
        if version is None:
            version = self.next_version()
        base = self.read(before=version)
        kept = base.join(remove, null_safe_key_match(base, remove, self.key), "left_anti")
        return self.commit(kept.unionByName(add.select(*base.columns)), version)


class UpdateLog:
    """A keyed table kept as one folder of changed rows per batch.

    Writing costs only the batch: ``write(rows, batch_id, removed)`` stores
    the batch's new or changed rows, plus a tombstone for each key in
    ``removed`` that the batch does not write again, under ``batch_id=<n>``
    (a replayed batch overwrites its own folder). Reading resolves each key to
    its record from the newest batch and drops keys whose newest record is a
    tombstone; a key contributes at most one record per batch. Suited to sinks
    whose every update carries the key's full current values, as a streaming
    aggregation in update mode emits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        schema: T.StructType,
        bucket_by: list[str] | None = None,
        buckets: int = 64,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.bucket_by = list(bucket_by) if bucket_by else None
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(c) for c in self.bucket_by]), F.lit(self.buckets)).cast("int")

    def write(self, rows: DataFrame, batch_id: int, removed: DataFrame | None = None) -> None:
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        out = rows.dropDuplicates(self.key).select(*cols, F.lit(False).alias("_deleted"))
        if removed is not None:
            gone = removed.select(*self.key).dropDuplicates()
            gone = gone.join(out, null_safe_key_match(gone, out, self.key), "left_anti")
            out = out.unionByName(
                gone.select(
                    *[F.col(f.name) if f.name in self.key else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in self.schema.fields],
                    F.lit(True).alias("_deleted"),
                )
            )
        target = f"{self.path}/batch_id={batch_id}"
        if self.bucket_by:
            # Dealt by bucket, or every task would write a file to each.
            out.withColumn("bucket", self._bucket()).hint("rebalance", "bucket").write.partitionBy("bucket").mode("overwrite").parquet(target)
        else:
            out.write.mode("overwrite").parquet(target)

    def read(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The table as of the end of the newest batch (before ``before`` if given).

        With ``bucket_by`` and ``keys`` (rows holding the ``bucket_by``
        columns), only the buckets those keys hash to are read: the result
        holds every row of those keys, and possibly rows of other keys that
        share their buckets. The bucket list is at most ``buckets`` numbers.
        """
        fs, jpath = _fs(self.spark, self.path)
        if not fs.exists(jpath):
            return self.spark.createDataFrame([], self.schema)
        extra = [T.StructField("_deleted", T.BooleanType()), T.StructField("batch_id", T.LongType())]
        if self.bucket_by:
            extra.append(T.StructField("bucket", T.IntegerType()))
        updates = self.spark.read.schema(T.StructType(self.schema.fields + extra)).parquet(self.path)
        if before is not None:
            updates = updates.where(F.col("batch_id") < before)
        if self.bucket_by and keys is not None:
            wanted = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
            updates = updates.where(F.col("bucket").isin(wanted))
        values = [f.name for f in self.schema.fields if f.name not in self.key] + ["_deleted"]
        newest = updates.groupBy(*self.key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
        return newest.where(~F.col("_row._deleted")).select(
            *[F.col(f.name) if f.name in self.key else F.col(f"_row.{f.name}").alias(f.name) for f in self.schema.fields]
        )
