"""Starting file-stream queries and reading their sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wayfare.session import configure
from wayfare.sources.tables import stream_path


# Bytes of files in a micro-batch unless a job is told a number of files. Each batch
# looks up what is stored already, so many small ones would read that over and over.
MAX_BYTES = 8 << 30


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving under ``source`` (a folder, glob or one file),
    read with a fixed schema: no inference pass."""
    configure(spark)
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", MAX_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    return reader.parquet(stream_path(source))


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` for every micro-batch.

    With ``until_caught_up`` the query processes what has arrived and stops
    (an available-now trigger); restarting with the same checkpoint resumes
    after the last committed batch.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All ``batch_id=<n>`` folders under ``path`` as one table (empty if none)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        # Known to be empty when planned, so that joins with it cost nothing.
        return spark.createDataFrame([], schema).where(F.lit(False))
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
