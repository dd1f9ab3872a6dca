"""MinHash groups against a comparison of all pairs of sets."""

import random
import re

import numpy as np

from wayfare.llm.minhash import BANDS, ROWS, near_duplicates, signature
from wayfare.llm.text import mix

SCHEMA = "doc_id long, text string, component_id string"


def brute_set(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def brute_groups(rows: list, size: int, percent: int) -> dict:
    sets = {i: brute_set(t, size) for i, t, _ in rows}
    near = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = {i: i for i in sets}
    while any(root[a] != root[b] for a, b in near):
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i]) for i, s in sets.items()}


def invented_rows() -> list:
    """Made-up texts: families whose copies drift away from each other, exact copies, and odd ones."""
    pick = random.Random(5)
    vocabulary = [f"W{i}é" for i in range(300)]
    rows = []
    for family in range(25):
        words = pick.choices(vocabulary, k=pick.choice([4, 9, 30, 80, 300]))
        for _ in range(9):
            rows.append(" ".join(words))
            # Every second family is a chain: each copy is made from the one before.
            copy = words if family % 2 else list(words)
            for _ in range(pick.randrange(1 + len(words) // 12)):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            rows.append(" ".join(copy))
    pick.shuffle(rows)
    rows += [None, "", " \n\t", "One", "one", "one two", "ONE  two", "É É", "é é", "x " * 30_000, "x x"]
    return [(3 * i + 1, text, "clash") for i, text in enumerate(rows)]


def test_groups_equal_all_pairs(spark):
    rows = invented_rows()
    for size, percent in ((2, 80), (5, 80)):
        found = near_duplicates(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, size, percent)
        assert len(found) == len(rows)


def test_a_large_family_without_its_source(spark):
    """Made-up copies of one text that mostly link through others, not to one centre."""
    pick = random.Random(9)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(700):
        copy = list(words)
        for _ in range(pick.choice([3, 6, 9, 12])):
            copy[pick.randrange(len(copy))] = f"v{pick.randrange(40)}"
        rows.append((i, " ".join(copy), ""))
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, 2, 80)


def test_empty_repeated_and_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(2, "a b c", ""), (2, "a b c", ""), (2, "q r", ""), (None, "a b c", ""), (None, "z", ""), (None, None, ""), (7, "Q R", ""), (9, None, "")]
    found = [(r.doc_id, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted([(2, 2), (2, 2), (2, 2), (None, 2), (None, None), (None, None), (7, 2), (9, 9)], key=str)


def test_bins_agree_as_often_as_sets_are_similar():
    for size in (8, 80, 4000):
        agreed = []
        for trial in range(60):
            hashes = mix(np.arange(trial * 10_000, trial * 10_000 + size, dtype=np.uint64))
            agreed.append(np.mean(signature(np.sort(hashes[: size * 9 // 10])) == signature(np.sort(hashes[size // 10 :]))))
        similarity = (size * 9 // 10 - size // 10) / size
        assert len(signature(hashes[:1])) == ROWS * BANDS
        assert abs(np.mean(agreed) - similarity) < 0.05
