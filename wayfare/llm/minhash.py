"""MinHash near-duplicates: one-permutation signatures, banded buckets and star-shaped candidates.

A document is the set of its word shingles. One hash deals every shingle into a
bin and orders the bins' members; the least of each bin is the signature. An
empty bin borrows from the first filled one in an order of its own (optimal
densification). Documents that agree in a whole band of bins share a bucket.

A bucket proposes a star: its busiest member against all others. Sets that
differ from their star's centre are then compared with the rest of the star, so
that no link inside a bucket is missed, and only links leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wayfare.llm.components import components
from wayfare.llm.exchange import firsts_of
from wayfare.llm.text import FOLDED, mix, texts_of, window_hashes, word_hashes, words_of

#: Bins in a band, and bands. Two sets with similarity 0.8 share no band once in 200,000 times.
ROWS, BANDS = 6, 40
#: Sets of a star that are compared in one go.
STAR_ROWS = 256
_SALT = np.uint64(0xD6E8FEB86659FD93)
#: For each bin, the place of every bin in the order in which it looks for a filled one.
_PLACES = np.random.default_rng(11).permuted(np.tile(np.arange(ROWS * BANDS, dtype=np.int16), (ROWS * BANDS, 1)), axis=1)
_WEIGHTS = np.random.default_rng(12).integers(1, 1 << 64, ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a text of fewer words is one shingle."""
    for _, part in texts_of(column).slices():
        words = words_of(part)
        hashes = word_hashes(part.data, words.starts, words.ends, FOLDED)
        starts, found = window_hashes(hashes, words.docs, size)
        bounds = np.searchsorted(words.docs[starts], np.arange(len(part) + 1)).tolist()
        firsts = np.searchsorted(words.docs, np.arange(len(part) + 1)).tolist()
        for a, b, first, last in zip(bounds, bounds[1:], firsts, firsts[1:]):
            if a == b and first < last:
                yield mix(np.bitwise_xor.reduce(mix(hashes[first:last] + np.arange(1, last - first + 1, dtype=np.uint64)), keepdims=True))
            else:
                yield np.unique(found[a:b])


def name_of(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a set: among 10^9 sets, the chance that any two share one is 3 in 100."""
    total = np.bitwise_xor.reduce(mix(shingles ^ _SALT)) + np.uint64(len(shingles))
    return int(mix(np.array([total])).view(np.int64)[0])


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least hash of each bin, with empty bins filled from others. The set must not be empty."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(ROWS * BANDS) >> np.uint64(32)).astype(np.int64)
    first = firsts_of(bins)
    filled = bins[first]
    out = np.zeros(ROWS * BANDS, np.uint64)
    out[filled] = shingles[first]
    if len(filled) < len(out):
        empty = np.delete(np.arange(len(out)), filled)
        out[empty] = out[filled[_PLACES[np.ix_(empty, filled)].argmin(axis=1)]]
    return out


def bands_of(shingles: np.ndarray) -> np.ndarray:
    """One signed 64-bit bucket key per band."""
    rows = mix(signature(shingles)).reshape(BANDS, ROWS)
    return mix((rows * _WEIGHTS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its group of near-duplicates.

    Args:
        documents: needs doc_id (long) and text; other columns are ignored.
        shingle: words in a shingle; a shorter text is one shingle.
        percent: least share of common shingles, of all shingles of both texts,
            that links two documents. Below 70, raise BANDS.

    Returns doc_id, n_shingles (distinct ones) and component_id, the smallest
    doc_id reachable over links. Words are compared with A-Z as a-z. A text
    without words, a null one included, has no shingle and links with nothing,
    not even another such text. A null doc_id takes part but never names a
    component. Repeated rows give repeated results; an empty table gives an
    empty one.
    """

    @arrow_udf("struct<node:long,n:long,bands:array<long>>")
    def of(column: pa.Array) -> pa.Array:
        found = [(name_of(s), len(s), bands_of(s)) if len(s) else (None, 0, None) for s in shingle_sets(column, shingle)]
        node, n, bands = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(node, pa.int64()), pa.array(n, pa.int64()), pa.array(bands, pa.list_(pa.int64()))], names=["node", "n", "bands"])

    # Hashing reads every word, so its small result is kept for the uses below.
    found = documents.select("doc_id", of.asNondeterministic()("text").alias("set")).select("doc_id", "set.*").checkpoint()
    sets = found.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    stars = stars_of(sets.select("node", F.explode("bands").alias("bucket"))).checkpoint()
    wanted = stars.select(F.explode(F.array("centre", "node")).alias("node")).distinct()
    shingles = shingles_of(documents, found.select("doc_id", "node").join(wanted, "node", "left_semi"), shingle).checkpoint()
    roots = components(links(stars, shingles, percent))

    members = sets.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = found.join(members.join(least, "root").select("node", "component_id"), "node", "left")
    return named.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def stars_of(members: DataFrame) -> DataFrame:
    """Distinct (centre, node) for the buckets (bucket, node) that hold several nodes.

    The centre is the node that meets most others over all its buckets, which in
    a family of edited copies is the text they come from.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = members.join(sizes, "bucket").checkpoint()
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    busiest = shared.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("centre"))
    return shared.join(busiest, "bucket").where("node != centre").select("centre", "node").distinct()


def shingles_of(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(node, n, shingles) of the wanted (doc_id, node), with 32 bits of each shingle's hash.

    That much tells the shingles of two texts apart: texts of 1,000 words count one
    too many common shingles in 4,000 pairs.
    """

    @arrow_udf("struct<node:long,n:int,shingles:binary>")
    def of(column: pa.Array) -> pa.Array:
        found = [(name_of(s), len(s), (s & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes()) for s in shingle_sets(column, size)]
        node, n, data = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(node, pa.int64()), pa.array(n, pa.int32()), pa.array(data, pa.binary())], names=["node", "n", "shingles"])

    # One document stands for each set, but its doc_id may be null or have other texts too.
    one = wanted.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    texts = documents.select("doc_id", "text").join(one.select("first_id").distinct(), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    found = texts.select(of.asNondeterministic()("text").alias("set")).select("set.*")
    return found.join(one.select("node"), "node", "left_semi").dropDuplicates(["node"])


def links(stars: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all nodes of a star whose sets are similar enough."""
    held = _blocks(stars.withColumn("root", F.col("node")), shingles)
    centres = stars.select("centre").distinct().join(shingles, F.col("centre") == F.col("node"))
    centres = centres.select("centre", F.array(F.struct("node", F.col("node").alias("root"), "n", "shingles")).alias("asks"))
    first = centres.join(held, "centre").mapInArrow(_comparing(percent), "a long, b long").checkpoint()

    roots = components(first)
    rooted = stars.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    own = stars.select("centre").distinct().join(roots, F.col("centre") == F.col("node"), "left").select("centre", F.coalesce("root", "centre").alias("own"))
    apart = rooted.join(own, "centre").where("root != own").select("centre", "node", "root").checkpoint()
    # A star of two has no more pairs to compare.
    open_stars = stars.groupBy("centre").agg(F.count("*").alias("size")).where("size > 1").select("centre").join(apart, "centre", "left_semi").checkpoint()
    asks = _blocks(apart.join(open_stars, "centre", "left_semi"), shingles).withColumnRenamed("rows", "asks")
    rest = _blocks(rooted.join(open_stars, "centre", "left_semi"), shingles)
    return first.union(asks.join(rest, "centre").mapInArrow(_comparing(percent), "a long, b long"))


def _blocks(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """(centre, rows) with about STAR_ROWS members of one star, and their sets, in each row."""
    sizes = members.groupBy("centre").agg(F.ceil(F.count("*") / STAR_ROWS).alias("blocks"))
    # Grouped by a key of its own, each block of a large star goes to another task.
    block = F.xxhash64("centre", F.pmod(F.xxhash64("node"), F.col("blocks")))
    dealt = members.join(sizes, "centre").select("centre", "node", "root", block.alias("block"))
    rows = F.collect_list(F.struct("node", "root", "n", "shingles")).alias("rows")
    return dealt.join(shingles, "node").groupBy("block").agg(F.first("centre").alias("centre"), rows).drop("block")


def _comparing(percent: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for asks, rows in zip(batch["asks"], batch["rows"]):
                found.append(similar(asks.values, rows.values, percent))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], names=["a", "b"])

    return compare


def similar(asks: pa.StructArray, rows: pa.StructArray, percent: int) -> np.ndarray:
    """Links from each asking set to one similar set of every other root, as a (2, n) array."""
    node, root, n = (rows.field(k).to_numpy() for k in ("node", "root", "n"))
    sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows.field("shingles")]
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    out = [np.zeros((2, 0), np.int64)]
    for ask, its_root, size, data in zip(*(asks.field(k) for k in ("node", "root", "n", "shingles"))):
        wanted = np.frombuffer(data.as_buffer(), np.uint32)
        low, high = np.searchsorted(values, wanted), np.searchsorted(values, wanted, side="right")
        counts = high - low
        met = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        common = np.bincount(owner[met], minlength=len(sets))
        near = np.flatnonzero((100 * common >= percent * (n + size.as_py() - common)) & (root != its_root.as_py()))
        near = near[np.unique(root[near], return_index=True)[1]]
        out.append(np.stack([np.full(len(near), ask.as_py()), node[near]]))
    return np.concatenate(out, axis=1)


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's near-duplicate group by pairs of words, and whether it is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
