"""Draw documents that resemble a target corpus, by importance weights over hashed n-grams.

Both corpora count their n-grams in a fixed number of buckets. A document's
weight is the mean log ratio of its buckets' shares in the target and in the
source; random noise from its doc_id turns the highest sums into a draw without
replacement.

Inside a task, n-grams are interned: an open-addressed table keyed by XXH64 gives
every occurrence the slot of its n-gram, after its bytes were compared. So each
distinct n-gram is put into a bucket once, and its occurrences look up by slot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import floor, log
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wayfare.llm.text import LOWER, Texts, texts_of, words_of

#: Words are runs of ASCII letters and digits, and of anything beyond ASCII.
BETWEEN = np.ones(256, dtype=bool)
BETWEEN[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False
#: Bytes of text whose n-grams share a table.
TABLE_TEXT = 1 << 18
#: The five multipliers of XXH64.
_PRIMES = tuple(map(np.uint64, (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)))
#: What a byte adds to a CRC-32, worked out from one-byte texts.
_CRC_STEPS = np.array([~crc32(bytes([k ^ 255])) & 0xFFFFFFFF ^ 0x00FFFFFF for k in range(256)], np.uint32)


class Grams(NamedTuple):
    """N-gram occurrences as places in `data`, where one space separates words; the text of each; words per text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    n_words: np.ndarray


def grams_of(texts: Texts, longest: int) -> Grams:
    words = words_of(texts, BETWEEN)
    lengths = words.ends - words.starts
    # Each word is written with a space after it.
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    data = np.full(int(ends[-1]) + 1 if len(ends) else 0, ord(" "), np.uint8)
    inside = np.ones(len(data), dtype=bool)
    inside[ends] = False
    data[inside] = LOWER[texts.data[~BETWEEN[texts.data]]]
    first, last, docs = [], [], []
    for n in range(1, longest + 1):
        at = np.flatnonzero(words.docs[: max(0, len(starts) - n + 1)] == words.docs[n - 1 :])
        first.append(starts[at])
        last.append(ends[at + n - 1])
        docs.append(words.docs[at])
    return Grams(data.tobytes(), *map(np.concatenate, (first, last, docs)), np.bincount(words.docs, minlength=len(texts)))


class Table(NamedTuple):
    """Slots of distinct n-grams: bucket and number of occurrences; and the slot of each occurrence."""

    bucket: np.ndarray
    count: np.ndarray
    slot: np.ndarray


class Bytes:
    """Hashes and compares n-gram occurrences, all of them at once."""

    def __init__(self, grams: Grams) -> None:
        self.data, self.starts, self.lengths = grams.data, grams.starts, grams.ends - grams.starts
        self.single = np.frombuffer(grams.data + bytes(16), np.uint8)
        data = self.single.astype(np.uint64)
        #: The eight bytes that begin at each place, as one number.
        self.eight = np.zeros(len(data) - 8, np.uint64)
        for k in range(8):
            self.eight |= data[k : k + len(self.eight)] << np.uint64(8 * k)

    def xxh64(self) -> np.ndarray:
        """XXH64 with seed 0. The few n-grams of 32 bytes and more go through the library."""
        p1, p2, p3, p4, p5 = _PRIMES
        out = p5 + self.lengths.astype(np.uint64)
        for done in range(0, 24, 8):
            at = np.flatnonzero(self.lengths >= done + 8)
            lane = _turned(self.eight[self.starts[at] + done] * p2, 31) * p1
            out[at] = _turned(out[at] ^ lane, 27) * p1 + p4
        at = np.flatnonzero(self.lengths & 4)
        half = self.eight[self.starts[at] + (self.lengths[at] & ~7)] & np.uint64(0xFFFFFFFF)
        out[at] = _turned(out[at] ^ half * p1, 23) * p2 + p3
        for k in range(3):
            at = np.flatnonzero(self.lengths & 3 > k)
            byte = self.single[self.starts[at] + (self.lengths[at] & ~3) + k].astype(np.uint64)
            out[at] = _turned(out[at] ^ byte * p5, 11) * p1
        out = (out ^ out >> np.uint64(33)) * p2
        out = (out ^ out >> np.uint64(29)) * p3
        out ^= out >> np.uint64(32)
        for k in np.flatnonzero(self.lengths >= 32).tolist():
            out[k] = xxhash.xxh64_intdigest(self.text(k))
        return out

    def text(self, k: int) -> bytes:
        return self.data[self.starts[k] : self.starts[k] + self.lengths[k]]

    def crc32(self, which: np.ndarray) -> np.ndarray:
        """CRC-32 of some occurrences, a byte of each at a time; long ones go through the library."""
        out = np.full(len(which), 0xFFFFFFFF, np.uint32)
        lengths, starts = self.lengths[which], self.starts[which]
        left = np.flatnonzero(lengths < 64)
        for done in range(64):
            left = left[lengths[left] > done]
            now = out[left]
            out[left] = _CRC_STEPS[(now ^ self.single[starts[left] + done]) & np.uint32(255)] ^ now >> np.uint32(8)
        out = ~out
        for k in np.flatnonzero(lengths >= 64).tolist():
            out[k] = crc32(self.text(which[k]))
        return out

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of occurrences have the same bytes."""
        equal = self.lengths[a] == self.lengths[b]
        left, done = np.flatnonzero(equal), 0
        while len(left):
            spare = np.maximum(done + 8 - self.lengths[a[left]], 0).astype(np.uint64) * np.uint64(8)
            differs = (self.eight[self.starts[a[left]] + done] ^ self.eight[self.starts[b[left]] + done]) << spare != 0
            equal[left[differs]] = False
            done += 8
            left = left[~differs]
            left = left[self.lengths[a[left]] > done]
        return equal


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def interned(grams: Grams, buckets: int, keys: np.ndarray | None = None) -> Table:
    """keys: XXH64 of the occurrences if not given."""
    places = Bytes(grams)
    keys = places.xxh64() if keys is None else keys
    size = 1 << (2 * len(keys)).bit_length()
    # The occurrence that claimed a slot stands for its n-gram.
    owner = np.full(size, -1, np.int64)
    slot = (keys & np.uint64(size - 1)).astype(np.int64)
    left = np.arange(len(keys))
    while len(left):
        free = left[owner[slot[left]] < 0]
        owner[slot[free]] = free
        holder = owner[slot[left]]
        found = keys[holder] == keys[left]
        found[found] = places.same(holder[found], left[found])
        left = left[~found]
        slot[left] = (slot[left] + 1) & (size - 1)
    bucket = np.zeros(size, np.int64)
    used = np.flatnonzero(owner >= 0)
    bucket[used] = places.crc32(owner[used]) % buckets
    return Table(bucket, np.bincount(slot, minlength=size), slot)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(bucket, n) with the n-gram occurrences of the column `text`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in texts_of(batch["text"]).slices(TABLE_TEXT):
                table = interned(grams_of(part, longest), buckets)
                total += np.bincount(table.bucket, weights=table.count, minlength=buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def gains_of(source: DataFrame, target: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in target and source, one added to every count."""
    both = bucket_counts(source, longest, buckets).withColumn("side", F.lit(0)).union(bucket_counts(target, longest, buckets).withColumn("side", F.lit(1)))
    counts = np.zeros((2, buckets))
    for bucket, n, side in both.collect():  # two rows per bucket at most
        counts[side, bucket] = n
    in_source, in_target = (float(x.sum()) + buckets for x in counts)
    return np.array([floor(1000 * log((t + 1) * in_source / ((s + 1) * in_target))) for s, t in counts.T.tolist()], np.int64)


def weighed(text: Column, gains: np.ndarray, longest: int) -> Column:
    """Struct of a text's n_words, n_features (n-grams) and weight, the floored mean of their gains."""
    # One number per bucket, whatever the data.
    shared = SparkSession.active().sparkContext.broadcast(gains)

    @arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def of(column: pa.Array) -> pa.Array:
        found = [np.zeros((3, 0), np.int64)]
        for _, part in texts_of(column).slices(TABLE_TEXT):
            grams = grams_of(part, longest)
            table = interned(grams, len(shared.value))
            n = np.bincount(grams.docs, minlength=len(part))
            total = np.zeros(len(part), np.int64)
            np.add.at(total, grams.docs, shared.value[table.bucket][table.slot])
            found.append(np.stack([grams.n_words, n, total // np.maximum(n, 1)]))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], names=["n_words", "n_features", "weight"])

    return of.asNondeterministic()(text)


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Every document's importance weight, and the rank of those drawn.

    Args:
        documents: needs doc_id and text; other columns are ignored.
        target: texts to resemble, in a column `text`.
        percent: share drawn of the documents that have at least `least_words` words.
        longest: n-grams have 1 to this many words.
        seed: of the noise, which depends on nothing else but the doc_id.

    Returns doc_id, n_features (n-grams of the text), weight, score (weight plus
    noise, both in thousandths) and rank: 1 for the highest score and so on, ties
    to the smaller doc_id, null if not drawn. A text without words, a null one
    included, has weight 0 and is never drawn while least_words is above 0. Rows
    without doc_id share their noise. Repeated rows are drawn one by one. Empty
    tables give an empty result; with an empty target all buckets count as equal
    there.
    """
    gains = gains_of(documents, target, longest, buckets)
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2.0**32)))
    found = documents.select("doc_id", weighed(F.col("text"), gains, longest).alias("made")).select("doc_id", "made.*")
    # Weighing reads every word, so its small result is kept for the uses below.
    found = found.withColumn("score", F.col("weight") + noise).withColumn("eligible", F.col("n_words") >= least_words).checkpoint()

    # Scores are whole numbers within a few ten thousand, so their counts are a small table at any size.
    sizes = found.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    drawn = found.where("eligible").count() * percent // 100
    higher = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = sizes.select("score", F.lit(True).alias("eligible"), higher.alias("higher")).where(F.col("higher") < drawn)
    placed = found.join(F.broadcast(cut), ["score", "eligible"], "left")
    rank = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    out = ["doc_id", "n_features", "weight", "score"]
    near = placed.where("higher is not null").select(*out, rank.alias("rank")).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return near.union(placed.where("higher is null").select(*out, F.lit(None).cast("long").alias("rank")))


def benchmark_like(spark: SparkSession, tables: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
