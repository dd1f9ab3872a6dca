"""Remove passages that repeat across a corpus, by Rabin-Karp hashes of word windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from wayfare.llm.exchange import ask, beside, block_count, bucket_bounds, firsts_of, in_blocks
from wayfare.llm.text import Texts, Words, texts_of, window_hashes, window_starts, word_hashes, words_of

_INTERVALS = ArrayType(StructType([StructField("first", IntegerType()), StructField("last", IntegerType())]))


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Cut every word covered by a window that also starts earlier in the corpus.

    A window is `window` consecutive words of one document. Its first
    occurrence (smallest doc_id, then earliest start) stays; all others go, and
    overlapping ones merge into maximal intervals. Windows are judged on the
    input, not on what is left. They are compared by a 64-bit hash: among 10^9
    distinct windows, the chance of any false match is below 3 in 100.

    Args:
        documents: needs doc_id and text; every other column passes through.

    Returns the rows of `documents` with the shortened text, plus n_words (of
    the input text), n_removed, and removed: [first word, word after the last]
    of each interval. These three replace input columns of the same name. White
    space between kept words stays as it was. A null text has no words and
    stays null. Rows that repeat a doc_id count as later documents; those
    without a doc_id come last. An empty table gives an empty one.
    """
    blocks = block_count(documents)
    texts = in_blocks(documents, blocks)

    def request(_: int, rows: pa.StructArray) -> list[tuple[int, bytes]]:
        keys = _keys(texts_of(rows.field("text")), window)
        keys.sort()
        keys = keys[firsts_of(keys)]
        bounds = bucket_bounds(keys, blocks)
        return [(k, keys[a:b].tobytes()) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]

    def answer(payloads: list[pa.Buffer]) -> list[bytes]:
        """One bit per key: whether an earlier block has it."""
        keys = [np.frombuffer(p, np.uint64) for p in payloads]
        later = np.ones(sum(map(len, keys)), dtype=bool)
        later[np.unique(np.concatenate(keys), return_index=True)[1]] = False
        return [np.packbits(x).tobytes() for x in np.split(later, np.cumsum([len(k) for k in keys])[:-1])]

    def use(_: int, rows: pa.StructArray, payloads: list[pa.Buffer]) -> pa.Table:
        column = rows.field("text")
        source = texts_of(column)
        keys = _keys(source, window)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = firsts_of(keys)
        sizes = [n for n in np.diff(bucket_bounds(keys[first], blocks)) if n]
        bits = [np.unpackbits(np.frombuffer(p, np.uint8), count=n) for p, n in zip(payloads, sizes, strict=True)]
        repeated = np.concatenate([*bits, np.zeros(0, np.uint8)]).astype(bool)
        marked = np.empty(len(keys), dtype=bool)
        marked[order] = ~first | repeated[np.cumsum(first) - 1]
        return _without(rows, column, source, marked, window)

    out = StructType(
        [
            StructField("row", documents.select(F.struct("*").alias("row")).schema["row"].dataType),
            StructField("text", StringType()),
            StructField("n_words", LongType()),
            StructField("n_removed", LongType()),
            StructField("removed", _INTERVALS),
        ]
    )
    found = beside(texts, ask(texts, request, answer), use, out)
    made = ("n_words", "n_removed", "removed")
    kept = [F.col("row").getField(c).alias(c) if c != "text" else F.col("text") for c in documents.columns if c not in made]
    return found.select(*kept, *made)


def _keys(texts: Texts, size: int) -> np.ndarray:
    """Hashes of all windows, in order."""
    out = [np.zeros(0, np.uint64)]
    for _, part in texts.slices():
        words = words_of(part)
        out.append(window_hashes(word_hashes(part.data, words.starts, words.ends), words.docs, size)[1])
    return np.concatenate(out)


def _without(rows: pa.StructArray, column: pa.Array, texts: Texts, marked: np.ndarray, size: int) -> pa.Table:
    """The rows with every word cut that a marked window covers."""
    done, pieces, lengths, spans, columns = 0, [], [0], [], []
    for _, part in texts.slices():
        words = words_of(part)
        starts = window_starts(words.docs, size)
        mine = starts[marked[done : done + len(starts)]]
        done += len(starts)
        data, *facts = _cut(part, words, mine, size)
        pieces.append(data)
        lengths[-1:] = [lengths[-1], *(lengths[-1] + facts.pop(0))]
        spans.append(facts.pop(0))
        columns.append(facts)
    data = np.concatenate([*pieces, np.zeros(0, np.uint8)])
    text = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.array(lengths, np.int64)), pa.py_buffer(data))
    text = pc.if_else(column.is_valid(), text.cast(pa.string()), None)
    n_words, n_removed, n_spans = (np.concatenate(x) for x in zip(*columns))
    firsts, lasts = np.concatenate(spans, axis=1)
    removed = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (firsts, lasts)], names=["first", "last"])
    removed = pa.ListArray.from_arrays(np.append(0, np.cumsum(n_spans)).astype(np.int32), removed)
    return pa.table({"row": rows, "text": text, "n_words": n_words, "n_removed": n_removed, "removed": removed})


def _cut(texts: Texts, words: Words, starts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """What is left of some texts: bytes, where each text ends, removed intervals, and counts per text."""
    n, count = len(texts), len(words.starts)
    n_words = np.bincount(words.docs, minlength=n)
    if not len(starts):
        none = np.zeros(n, np.int64)
        return texts.data, texts.offsets[1:], np.zeros((2, 0), np.int64), n_words, none, none
    steps = np.bincount(starts, minlength=count + 1) - np.bincount(starts + size, minlength=count + 1)
    gone = np.cumsum(steps[:-1]) > 0
    # Maximal runs of removed words, cut where a document ends.
    joined = gone[1:] & gone[:-1] & (words.docs[1:] == words.docs[:-1])
    firsts = np.flatnonzero(gone & ~np.append(False, joined))
    lasts = np.flatnonzero(gone & ~np.append(joined, False))
    owner = words.docs[firsts]
    # A removed word goes with the white space after it.
    ends = np.minimum(np.append(words.starts[1:], len(texts.data))[lasts], texts.offsets[1:][owner])
    kept = np.ones(len(texts.data), dtype=bool)
    for a, b in zip(words.starts[firsts].tolist(), ends.tolist()):
        kept[a:b] = False
    lengths = np.append(0, np.cumsum(kept))[texts.offsets[1:]]
    spans = np.stack([firsts, lasts + 1]) - np.searchsorted(words.docs, owner)
    return texts.data[kept], lengths, spans, n_words, np.bincount(words.docs[gone], minlength=n), np.bincount(owner, minlength=n)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once passages of 20 or more repeated words are cut."""
    found = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
