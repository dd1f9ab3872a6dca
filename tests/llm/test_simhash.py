"""SimHash groups against a comparison of all pairs."""

import random
import re

import xxhash

from wayfare.llm.simhash import _matches, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string"


def brute_fingerprint(text: str | None, shingle: int) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "").encode())
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(rows: list, shingle: int, distance: int) -> dict:
    prints = {i: brute_fingerprint(t, shingle) for i, t, _ in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance:
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (prints[i], root[i]) for i in prints}


def invented_rows() -> list:
    """Made-up texts: families of edited copies, exact copies, and odd ones."""
    pick = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(400)]
    rows = []
    for _ in range(12):
        words = pick.choices(vocabulary, k=pick.choice([3, 60, 300]))
        for _ in range(5):
            copy = list(words)
            copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            rows.append(" ".join(copy))
    rows += [None, "", " \n\t", "One", "one", "one two", "É É", "a b c\x1fd", "x " * 30_000]
    return [(3 * i + 1, text, "clash") for i, text in enumerate(rows)]


def test_groups_equal_all_pairs(spark):
    rows = invented_rows()
    for shingle, distance in ((3, 3), (2, 6)):
        found = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle, distance).collect()
        got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in found}
        assert got == brute_groups(rows, shingle, distance)
        assert len(found) == len(rows)


def test_empty_repeated_and_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(2, "a b c", ""), (2, "a b c", ""), (None, "a b c", ""), (None, "q", "")]
    found = {(r.doc_id, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(2, 2), (None, 2), (None, None)}


def test_matches_connect_a_large_family():
    import numpy as np

    base = np.uint64(0xF0F0F0F0F0F0F0F0)
    family = np.array([base ^ np.uint64(1 << a | 1 << b) for a in range(64) for b in range(a)], dtype=np.uint64)
    links = _matches(family, family, 3)
    assert links.shape[1] == len(family) - 1
