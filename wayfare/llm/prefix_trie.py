"""The trie of prefixes that conversations share, with totals of every subtree.

A node is a distinct sequence of first turns. Subtree totals are found by
time-forward processing: nodes come sorted by reverse level order, and each sends
its total to its parent through a priority queue, which spills to disk when it is
long. Subtrees that few conversations pass are dealt into shards and done there;
the few nodes above them follow, starting from what the shards' roots sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from tempfile import TemporaryFile
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Nodes above the shards number at most this many, and the root.
TOP_NODES = 1 << 14
#: Messages that a task's queue holds in memory.
HELD = 1 << 20
#: Numbers in a message: the parent's place in the order (3), leaves and saved tokens.
_WIDTH = 5
_ID = ["a", "b"]


class SpillingQueue:
    """Messages by ascending key; all but `held` lie in unnamed files that vanish with the task."""

    def __init__(self, held: int = HELD) -> None:
        self.held, self.heap, self.runs = held, [], []

    def push(self, message: tuple[int, ...]) -> None:
        heappush(self.heap, message)
        if len(self.heap) > self.held:
            file = TemporaryFile()
            file.write(np.array(sorted(self.heap), np.int64).tobytes())
            file.seek(0)
            self.heap = []
            self._advance(self._read(file), len(self.runs))

    @staticmethod
    def _read(file: IO[bytes]) -> Iterator[tuple[int, ...]]:
        with file:
            while data := file.read(8 * _WIDTH * 4096):
                yield from map(tuple, np.frombuffer(data, np.int64).reshape(-1, _WIDTH).tolist())

    def _advance(self, run: Iterator[tuple[int, ...]], number: int) -> None:
        if message := next(run, None):
            heappush(self.runs, (message, number, run))

    def take(self, key: tuple[int, int, int]) -> tuple[int, int, int]:
        """Remove the messages of a key; how many they were, and the sums of what they say."""
        n = leaves = saved = 0
        while self.heap and self.heap[0][:3] == key:
            *_, more_leaves, more_saved = heappop(self.heap)
            n, leaves, saved = n + 1, leaves + more_leaves, saved + more_saved
        while self.runs and self.runs[0][0][:3] == key:
            (*_, more_leaves, more_saved), number, run = heappop(self.runs)
            n, leaves, saved = n + 1, leaves + more_leaves, saved + more_saved
            self._advance(run, number)
        return n, leaves, saved


def subtree_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add n_children, n_leaves and saved_tokens to nodes that come by (depth descending, a, b).

    The columns children, leaves and saved hold what nodes outside have sent.
    """
    queue = SpillingQueue()
    for batch in batches:
        out = []
        columns = ("depth", "a", "b", "parent_a", "parent_b", "sends", "own", "children", "leaves", "saved")
        for depth, a, b, parent_a, parent_b, sends, own, children, leaves, saved in zip(*(batch[c].to_pylist() for c in columns)):
            n, more_leaves, more_saved = queue.take((-depth, a, b))
            children += n
            leaves = leaves + more_leaves if children else 1
            saved += more_saved + own
            if sends:
                queue.push((1 - depth, parent_a, parent_b, leaves, saved))
            out.append((children, leaves, saved))
        totals = np.array(out, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, totals)], names=[*batch.schema.names, "n_children", "n_leaves", "saved_tokens"])


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, ends_sha256) from rows (a, b, conv_id) that come sorted; no list of ids is held."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            text = b"" if conv_id is None else b"%d" % conv_id
            if node == (a, b):
                digest.update(b"," + text)
            else:
                done.append((node, digest))
                node, digest = (a, b), hashlib.sha256(text)
        yield _digested(done)
    yield _digested([(node, digest)])


def _digested(done: list[tuple]) -> pa.RecordBatch:
    rows = [(*node, digest.hexdigest()) for node, digest in done if node]
    a, b, text = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())], names=[*_ID, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, top: int = TOP_NODES) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (depth 0) included.

    Args:
        turns: conv_id (long), turn, role and text; other columns are ignored.
            Null roles and texts are empty. Turns follow `turn`, nulls first;
            equal ones follow a hash of role and text, and repeated rows stay.
            Rows without conv_id are one conversation, whose id is written as
            an empty text.
        conversations: conv_id of conversations that may have no turns.
        top: most nodes (besides the root) that are left to a single task.

    Returns conv_id, the smallest of the conversations that begin so; depth;
    parent_conv_id, the same of the parent; n_convs; n_children; n_leaves, nodes
    without children in the subtree; saved_tokens, bytes of the subtree's last
    texts that all conversations but one need not repeat; and ends_sha256, of
    the comma-joined ids, ascending, that end here. Nodes are told apart by 128
    bits of hash. An empty table gives an empty one.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"), F.octet_length(text).cast("long").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    placed = hashed.select("conv_id", "x", "y", "bytes", F.row_number().over(order).cast("long").alias("depth"), F.lead("bytes").over(order).isNull().alias("last"))
    # Each place adds a hash of its own, so the sum by exclusive-or names the whole sequence.
    placed = placed.withColumn("x", F.xxhash64("x", "y", "depth")).withColumn("y", F.xxhash64("depth", "y", "x"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    paths = placed.select("conv_id", "depth", "bytes", "last", "x", "y", *(F.bit_xor(c).over(so_far).alias(name) for c, name in zip("xy", _ID)))
    paths = paths.select("conv_id", "depth", "bytes", "last", *_ID, F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"))

    begun = turns.select("conv_id").distinct()
    every = begun if conversations is None else begun.union(conversations.select("conv_id")).distinct()
    known = begun.withColumn("begun", F.lit(True)).withColumnRenamed("conv_id", "known_id")
    root = every.join(known, F.col("conv_id").eqNullSafe(F.col("known_id")), "left")
    zero = F.lit(0).cast("long")
    root = root.select("conv_id", zero.alias("depth"), zero.alias("bytes"), F.col("begun").isNull().alias("last"), *(zero.alias(c) for c in (*_ID, "parent_a", "parent_b")))
    paths = paths.union(root).checkpoint()

    # Nodes that more than `limit` conversations pass are at most `top`, whatever the input.
    limit = paths.count() // top
    above = paths.groupBy(*_ID).agg(F.count("*").alias("n")).where((F.col("n") > limit) | (F.col("a") == 0) & (F.col("b") == 0))
    above = above.select(*_ID, F.lit(True).alias("above"))
    marked = paths.join(F.broadcast(above), _ID, "left")
    shard = F.first(F.when(F.col("above").isNull(), F.col("a")), ignorenulls=True).over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0))
    nodes = marked.withColumn("shard", shard).groupBy("depth", *_ID, "parent_a", "parent_b")
    nodes = nodes.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("bytes").alias("bytes"), F.first("shard").alias("shard"))
    nodes = nodes.withColumn("own", (F.col("n_convs") - 1) * F.col("bytes")).drop("bytes").checkpoint()

    result = "depth long, a long, b long, parent_a long, parent_b long, conv_id long, n_convs long, shard long, own long, sends boolean, children long, leaves long, saved long, n_children long, n_leaves long, saved_tokens long"
    columns = [c.split()[0] for c in result.split(", ")]
    level_order = [F.desc("depth"), *_ID]
    below = nodes.where("shard is not null").withColumn("sends", F.col("shard") != F.col("a"))
    below = below.select("*", *(zero.alias(c) for c in ("children", "leaves", "saved"))).select(columns[:-3])
    below = below.repartition("shard").sortWithinPartitions(*level_order).mapInArrow(subtree_totals, result).checkpoint()
    sent = below.where("not sends").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
    sent = sent.agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    upper = nodes.where("shard is null").join(sent, _ID, "left").fillna(0, ["children", "leaves", "saved"]).withColumn("sends", F.col("depth") > 0)
    upper = upper.select(columns[:-3]).repartition(1).sortWithinPartitions(*level_order).mapInArrow(subtree_totals, result).checkpoint()

    # A node above the shards may have any number of children, so its row is sent to them.
    parents = [x.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")) for x in (upper, below)]
    under_top = upper.union(below.where("not sends")).join(F.broadcast(parents[0]), ["parent_a", "parent_b"])
    done = under_top.unionByName(below.where("sends").join(parents[1], ["parent_a", "parent_b"]))
    ends = paths.where("last").select(*_ID, "conv_id").repartition(*_ID).sortWithinPartitions(*_ID, "conv_id").mapInArrow(digests, "a long, b long, ends_sha256 string")
    done = done.join(ends, _ID, "left")
    parent = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return done.select("conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens", digest)


def conversation_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """What the conversations of a tables folder share."""
    return prefix_trie(spark.read.parquet(f"{tables}/conversations.parquet"))
