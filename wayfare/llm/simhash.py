"""SimHash near-duplicates: fingerprints of word shingles, linked at a small bit distance.

Distinct fingerprints are dealt into tiles by the number of set bits in each
third of the fingerprint. A pair at distance r differs by at most r in the sum
over thirds of those counts, so only tile pairs within r are compared, exactly,
by exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wayfare.llm.components import components, spanning
from wayfare.llm.text import texts_of

#: First bit and mask of the three parts whose set bits are counted.
PARTS = ((0, 0x1FFFFF), (21, 0x1FFFFF), (42, 0x3FFFFF))
#: Fingerprints of a tile that are compared in one go.
TILE_ROWS = 4096
_STEP = 64


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=-1))[1:]
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint as a signed long. A null text has no words."""

    @arrow_udf("long")
    def of(column: pa.Array) -> pa.Array:
        texts = texts_of(column)
        data = texts.data.tobytes()
        found = [fingerprint(data[a:b], shingle) for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return documents.select("doc_id", of.asNondeterministic()("text").alias("fingerprint"))


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document with its fingerprint and its group of near-duplicates.

    Args:
        documents: needs doc_id (long) and text; other columns are ignored.
        shingle: words in a shingle; a shorter text is one shingle.
        distance: fingerprints that differ in at most this many bits link.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id
    reachable over links. Texts without words have fingerprint 0 and link like
    any other. A null doc_id takes part but never names a component. Repeated
    rows give repeated results; an empty table gives an empty one.
    """
    # Shingle hashing reads every word, so its small result is kept for the two uses below.
    found = fingerprints(documents, shingle).checkpoint()
    classes = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(classes.select("fingerprint"), distance))
    root = F.coalesce("root", "fingerprint")
    members = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", root.alias("root"))
    named = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(named, "root").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `distance` bits.

    Each comparison of two tiles returns a spanning forest of its matches, so a
    large group of similar texts gives links in proportion to its size.
    """
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit(mask))) for first, mask in PARTS]
    tile = sum((n + distance) * _STEP**i for i, n in enumerate(counts))
    dealt = fingerprints.select("fingerprint", tile.cast("long").alias("tile"))
    # At most 22 * 22 * 23 tiles exist, whatever the input.
    sizes = dealt.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    tiles = dealt.join(F.broadcast(sizes), "tile").groupBy("tile", block.alias("block")).agg(F.collect_list("fingerprint").alias("rows"))
    steps = F.array(*(F.lit(step) for step in _steps(distance)))
    near = tiles.select(F.explode(steps).alias("step"), "tile", "block", "rows")
    near = near.select((F.col("tile") + F.col("step")).alias("tile"), "step", F.col("block").alias("other_block"), F.col("rows").alias("others"))
    pairs = tiles.join(near, "tile").where((F.col("step") > 0) | (F.col("block") <= F.col("other_block")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The join gives one tile's partners in a row, so they are compared together.
            rows, others = batch["rows"], batch["others"]
            owner = batch["tile"].to_numpy() * (1 << 32) + batch["block"].to_numpy()
            runs = [*np.flatnonzero(np.diff(owner, prepend=-1)).tolist(), len(batch)]
            bounds, values = others.offsets.to_numpy(), others.values.to_numpy().view(np.uint64)
            found = [np.zeros((2, 0), np.int64)]
            for first, last in zip(runs, runs[1:]):
                own = rows[first].values.to_numpy().view(np.uint64)
                found.append(_matches(own, values[bounds[first] : bounds[last]], distance))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], names=["a", "b"])

    return pairs.select("tile", "block", "rows", "others").mapInArrow(compare, "a long, b long")


def _steps(distance: int) -> list[int]:
    """Half of the differences between tiles that can hold a pair, and zero."""
    near = (d for d in product(range(-distance, distance + 1), repeat=3) if sum(map(abs, d)) <= distance)
    return sorted(step for d in near if (step := sum(x * _STEP**i for i, x in enumerate(d))) >= 0)


def _matches(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Signed (2, n) array of links that connect every pair of a x b within the distance."""
    links = np.zeros((2, 0), np.int64)
    rows = max(1, (1 << 20) // max(1, len(b)))
    for first in range(0, len(a), rows):
        near = np.bitwise_count(a[first : first + rows, None] ^ b)
        x, y = np.nonzero((near <= distance) & (near > 0))
        if len(x):
            pairs = np.stack([a[first + x], b[y]]).view(np.int64)
            nodes, ends = np.unique(np.concatenate([links, pairs], axis=1), return_inverse=True)
            root = spanning(len(nodes), *ends.reshape(2, -1))
            linked = root != np.arange(len(nodes))
            links = np.stack([nodes[linked], nodes[root[linked]]])
    return links


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and near-duplicate group, from whole texts."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
