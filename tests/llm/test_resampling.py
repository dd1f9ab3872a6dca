"""Importance resampling against a plain version that counts with dictionaries."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash

from wayfare.llm.resampling import Bytes, grams_of, interned, resample
from wayfare.llm.text import texts_of

SCHEMA = "doc_id long, text string, score string, rank string"


def features(text: str | None) -> tuple[int, list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain(docs: list, target: list, buckets: int, percent: int, least: int) -> list:
    s, t = (Counter(crc32(g.encode()) % buckets for text in texts for g in features(text)[1]) for texts in ([d[1] for d in docs], target))
    out = []
    for key, text, *_ in docs:
        n, grams = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in (crc32(g.encode()) % buckets for g in grams)]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n >= least])
    able = sorted((r for r in out if r[5]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


def invented() -> tuple[list, list]:
    """Made-up texts, a third of them in the target's words, and odd ones."""
    pick = random.Random(3)
    common, rare = [f"Word{i}" for i in range(60)], [f"é{i}x-y" for i in range(60)]
    docs = [(i, " ".join(pick.choices(rare if i % 3 == 0 else common, k=pick.randrange(40))), "", "") for i in range(400)]
    odd = [None, "", " \t", "one", "a\x00b a.b A_B", "x " * 60_000, "longerthanthirtytwobytes" * 9 + " z", "  é"]
    docs += [(500 + i, text, "clash", "") for i, text in enumerate(odd)] + [(7, docs[7][1], "", "")] * 3 + [(None, "w " * 30, "", "")]
    return docs, [" ".join(pick.choices(rare, k=30)) for _ in range(40)] + [None, ""]


def test_weights_and_draw_equal_a_plain_version(spark):
    docs, target = invented()
    for buckets, percent, least in ((10_000, 25, 20), (50, 100, 0)):
        found = resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"), percent, least, buckets=buckets)
        assert sorted(map(tuple, found.collect()), key=str) == plain(docs, target, buckets, percent, least)


def test_drawn_documents_resemble_the_target(spark):
    docs, target = invented()
    found = resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string")).where("rank is not null").collect()
    assert sum(r.doc_id < 400 and r.doc_id % 3 == 0 for r in found) > 0.8 * len(found)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).count() == 0
    docs = spark.createDataFrame([(1, "a b", "", "")], SCHEMA)
    assert [tuple(r) for r in resample(docs, none).select("n_features", "rank").collect()] == [(3, None)]


def test_equal_keys_are_told_apart_by_their_bytes():
    grams = grams_of(texts_of(pa.array(["ab cd ab abcdefgh1 abcdefgh2 ab", "cd", ""])), 2)
    table = interned(grams, 1000, np.full(len(grams.starts), 5, np.uint64))
    texts = [grams.data[a:b] for a, b in zip(grams.starts, grams.ends)]
    assert len({*zip(texts, table.slot.tolist())}) == len(set(texts)) == len(set(table.slot.tolist()))
    assert table.count[table.slot[0]] == 3
    assert np.array_equal(table.bucket[table.slot], [crc32(t) % 1000 for t in texts])


def test_hashes_equal_the_libraries():
    grams = grams_of(texts_of(pa.array([" ".join("é" * (n // 2) + "ab"[: n % 2 + 1] for n in range(80))])), 2)
    places, every = Bytes(grams), np.arange(len(grams.starts))
    texts = [grams.data[a:b] for a, b in zip(grams.starts, grams.ends)]
    assert places.xxh64().tolist() == [xxhash.xxh64_intdigest(t) for t in texts]
    assert places.crc32(every).tolist() == [crc32(t) for t in texts]
