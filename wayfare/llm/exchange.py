"""Look up facts about hashed keys of whole texts without shuffling a row per key.

Documents are dealt into blocks. A block sends each bucket of the key space one
packed array of its distinct keys; the bucket answers each block in the same
order; the block then reads the answers beside its texts. So a key that fills
the corpus travels once per block, and texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "block int, bucket int, payload binary"
#: Blocks of a small corpus.
LEAST_BLOCKS = 12


def block_count(documents: DataFrame, size: int = 12_000_000) -> int:
    """Blocks of about `size` bytes of text, so that a task's memory does not grow with the corpus."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(LEAST_BLOCKS, total // size)


def in_blocks(documents: DataFrame, blocks: int) -> DataFrame:
    """(block, row): whole rows dealt into blocks that follow the order of doc_id, nulls last."""
    # Blocks need arrays of many megabytes again and again. Keep their memory in the task's process.
    kept = str(1 << 30)
    documents.sparkSession.sparkContext.environment |= {"NUMPY_MADVISE_HUGEPAGE": "0", "MALLOC_MMAP_THRESHOLD_": kept, "MALLOC_TRIM_THRESHOLD_": kept}
    points = [k / blocks for k in range(1, blocks)]
    bounds = documents.agg(F.percentile_approx("doc_id", points, 10 * blocks)).first()[0] or []
    splits = [-float("inf"), *sorted({float(x) for x in bounds}), float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("double").alias("at"))
    dealt = Bucketizer(splits=splits, inputCol="at", outputCol="block", handleInvalid="keep").transform(rows)
    return dealt.select(F.col("block").cast("int").alias("block"), "row")


def ordered(table: pa.Table) -> pa.StructArray:
    """The rows of a block by doc_id, nulls last; equal ids by text, so that every task agrees."""
    row = table["row"].combine_chunks()
    keys = pa.table({"id": row.field("doc_id"), "text": row.field("text")})
    return row.take(pc.sort_indices(keys, sort_keys=[("id", "ascending"), ("text", "ascending")]))


def firsts_of(keys: np.ndarray) -> np.ndarray:
    """Where each distinct value of sorted keys begins, as a mask."""
    first = np.ones(len(keys), dtype=bool)
    np.not_equal(keys[1:], keys[:-1], out=first[1:])
    return first


def bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins and ends in sorted 64-bit keys."""
    firsts = np.array([(k << 64) // buckets for k in range(1, buckets)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, firsts), [len(keys)]]).astype(np.int64)


def packed(block: int, payloads: list[tuple[int, bytes]]) -> pa.Table:
    buckets, data = [p[0] for p in payloads], [p[1] for p in payloads]
    return pa.table({"block": pa.array([block] * len(data), pa.int32()), "bucket": pa.array(buckets, pa.int32()), "payload": pa.array(data, pa.binary())})


def ask(texts: DataFrame, request: Callable, answer: Callable) -> DataFrame:
    """Answers (block, bucket, payload) to the packed requests of every block.

    Args:
        texts: from in_blocks.
        request: (block number, rows by doc_id) -> [(bucket, payload)].
        answer: see answered.
    """

    def send(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        return packed(block, request(block, ordered(table)))

    return answered(texts.groupBy("block").applyInArrow(send, PACKED), answer)


def answered(requests: DataFrame, answer: Callable) -> DataFrame:
    """Call answer(payloads of one bucket by block) -> one payload for each of them."""

    def reply(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        payload = pa.array(answer([x.as_buffer() for x in table["payload"]]), pa.binary())
        return table.set_column(2, "payload", payload)

    return requests.groupBy("bucket").applyInArrow(reply, PACKED)


def joined(*arrays: np.ndarray) -> bytes:
    """Some arrays as one payload."""
    return b"".join([np.array([x.nbytes for x in arrays], np.int64).tobytes(), *(x.tobytes() for x in arrays)])


def parted(payload: pa.Buffer, *types: type) -> list[np.ndarray]:
    """The arrays of a payload made by joined."""
    sizes = np.frombuffer(payload, np.int64, len(types))
    ends = np.cumsum(sizes) + 8 * len(types)
    return [np.frombuffer(payload, t, n // np.dtype(t).itemsize, end - n) for t, n, end in zip(types, sizes.tolist(), ends.tolist())]


def beside(texts: DataFrame, answers: DataFrame, use: Callable, schema: str) -> DataFrame:
    """Call use(block number, rows by doc_id, payloads by bucket) -> table for every block."""

    def read(left: pa.Table, right: pa.Table) -> pa.Table:
        payloads = [x.as_buffer() for x in right.sort_by("bucket")["payload"]]
        return use(left["block"][0].as_py(), ordered(left), payloads)

    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(read, schema)
