"""Exact best inner products, by a three-phase uniform threshold.

A score is the sum of two partial scores, one per half of the vector. First,
every slice of the vectors ranks the first halves alone, and sends what the best
give in full. The k-th best of these is a safe cutoff, sent to all slices. Each
then collects the vectors whose first half leaves a chance to reach it, given the
lengths of the second halves, and only for these resolves the rest exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Distinct vectors in a slice, and queries in a block.
SLICE_ROWS = 4096
QUERY_ROWS = 1024


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """Components as floor(scale * x); null for a vector with a null or non-finite component."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(scale * x.cast("double"))))


def best_matches(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for every query.

    Args:
        queries, vectors: vec_id (long) and v (array of long); other columns
            are ignored. Rows with a null in either column take no part, nor do
            vectors of another length than the query. Repeated rows count once.
        k: matches per query; a query gets fewer only when there are fewer.

    Returns query_id, rank (from 1), vec_id, score. Ties go to the smaller
    vec_id. A query never matches the row with its own vec_id. Empty tables
    give an empty result.
    """
    queries, vectors = (x.select("vec_id", "v").where("vec_id is not null and v is not null and size(v) > 0").distinct() for x in (queries, vectors))
    # Equal vectors have equal scores, so their k + 1 smallest ids are enough.
    order = Window.partitionBy("v").orderBy("vec_id")
    first = vectors.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    points = first.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    count = _blocks(vectors, SLICE_ROWS)
    number = F.pmod(F.xxhash64("v"), F.lit(count)).cast("int")
    slices = points.groupBy(F.size("v").alias("width"), number.alias("slice")).agg(F.collect_list(F.struct("ids", "v")).alias("points"))
    slices = slices.checkpoint()
    blocks = _blocks(queries, QUERY_ROWS)

    gathered = _ranked(_compared(slices, count, queries.withColumn("cutoff", F.lit(None).cast("long")), blocks, k), k)
    cutoffs = gathered.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff"))
    known = queries.join(cutoffs, queries["vec_id"] == cutoffs["query_id"]).select("vec_id", "v", F.coalesce("cutoff", F.lit(-(1 << 62))).alias("cutoff"))
    return _ranked(_compared(slices, count, known, blocks, k), k)


def _blocks(rows: DataFrame, size: int) -> int:
    return rows.count() // size + 1


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _compared(slices: DataFrame, count: int, queries: DataFrame, blocks: int, k: int) -> DataFrame:
    """Exact scores worth knowing of every query against every slice of vectors."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asked = queries.groupBy(F.size("v").alias("width"), block.alias("block")).agg(F.collect_list(F.struct("vec_id", "v", "cutoff")).alias("queries"))
    # Queries travel to the slices, which are many and of one size. There is a copy of
    # them for every slice, which a broadcast would gather in the driver.
    copies = asked.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    met = copies.hint("merge").join(slices, ["width", "slice"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                points, asks = (batch[c][row].values for c in ("points", "queries"))
                yield _scored(points, asks, k)

    return met.select("points", "queries").mapInArrow(compare, "query_id long, vec_id long, score long")


def _scored(points: pa.StructArray, asks: pa.StructArray, k: int) -> pa.RecordBatch:
    v, q = (x.field("v").flatten().to_numpy().reshape(len(x), -1) for x in (points, asks))
    if float(np.abs(v).max()) * float(np.abs(q).max()) * v.shape[1] < 1 << 53:
        v, q = v.astype(np.float64), q.astype(np.float64)  # exact, and much faster
    half = v.shape[1] // 2
    left = q[:, :half] @ v[:, :half].T
    cutoff = asks.field("cutoff")
    if cutoff.null_count:
        n = min(k + 1, len(v))
        asker = np.repeat(np.arange(len(q)), n)
        point = np.argpartition(-left, n - 1, axis=1)[:, :n].ravel()
        least = np.full(len(q), -(1 << 62))
    else:
        least = cutoff.to_numpy()
        # No product exceeds that of the lengths; one more covers rounding.
        lengths = [np.sqrt((x[:, half:].astype(np.float64) ** 2).sum(axis=1)) for x in (q, v)]
        asker, point = np.nonzero(left + np.multiply.outer(*lengths) * (1 + 1e-9) + 1 >= least[:, None])
    score = (left[asker, point] + _products(q[:, half:], v[:, half:], asker, point)).astype(np.int64)
    enough = score >= least[asker]
    asker, point, score = asker[enough], point[enough], score[enough]
    # Expand every vector to its ids, without the query's own.
    ids = points.field("ids")
    firsts, counts = ids.offsets.to_numpy()[:-1][point], np.diff(ids.offsets.to_numpy())[point]
    pair = np.repeat(np.arange(len(point)), counts)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
    vec_id = ids.values.to_numpy()[firsts[pair] + place]
    query_id = asks.field("vec_id").to_numpy()[asker[pair]]
    other = query_id != vec_id
    return pa.RecordBatch.from_arrays([pa.array(x[other]) for x in (query_id, vec_id, score[pair])], names=["query_id", "vec_id", "score"])


def _products(q: np.ndarray, v: np.ndarray, asker: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Inner products of some pairs; where these are many, one product of the matrices is faster."""
    if 8 * len(asker) > len(q) * len(v):
        return (q @ v.T)[asker, point]
    return np.einsum("ij,ij->i", q[asker], v[point])


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", whole_numbers(F.col("embedding")).alias("v"))
    return best_matches(rows.where(F.col("vec_id") % 50 == 0), rows, 5)
