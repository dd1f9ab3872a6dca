"""The language model: base scores by hand, probabilities that add up, and gains on held-out texts."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from wayfare.llm.seating import EXACT, gamma, score_texts, seated
from wayfare.llm.text import mix

SCHEMA = "doc_id long, text string, held_out boolean, score string"


def test_base_scores_and_odd_rows(spark):
    texts = ["The cat", "the  CAT\tsat", None, "", "É é", "the dog", "x " * 20_000, "the cat"]
    rows = [(i, t, i == 5, "clash") for i, t in enumerate(texts)] + [(None, "the end", None, ""), (1, texts[1], False, "")]
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), None] for r in rows]
    counts = Counter(w for r, text in zip(rows, words) if not r[2] for w in text)
    n, v = counts.total(), len(counts)
    want = sorted((r[0] or -1, len(t), sum(counts[w] > 0 for w in t), n, round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), 6)) for r, t in zip(rows, words))
    found = score_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)
    assert score_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_probabilities_of_all_texts_add_up_to_one(spark):
    learned = ["a", "b", "a b", "b a", "a", "", "a a"] * 3
    # z stands for the one word that was never seen.
    every = [" ".join(t) for n in range(7) for t in itertools.product("abz", repeat=n)]
    rows = [(i, t, False, "") for i, t in enumerate(learned)] + [(100 + i, t, True, "") for i, t in enumerate(every)]
    total = score_texts(spark.createDataFrame(rows, SCHEMA), strength=1.0).where("held_out").select(F.sum(F.pow(F.lit(10.0), "score"))).first()[0]
    assert 0.95 < total < 1 + 1e-9


def one_by_one(texts: list[str], discount: float, strength: float, sweeps: int) -> float:
    """Probability of a new word after a new word, by a sampler that moves one customer at a time."""
    pick, end = random.Random(4), "."
    words = [[*t.split(), end] for t in texts]
    pairs = [(a, b) for text in words for a, b in zip([end, *text], text)]
    n = len({b for _, b in pairs}) + 1
    tables = defaultdict(lambda: defaultdict(list))

    def weight(place: str | None) -> float:
        return strength + discount * sum(map(len, tables[place].values()))

    def chance(word: str) -> float:
        here = tables[None]
        return (sum(here[word]) - discount * len(here[word]) + weight(None) / n) / (strength + sum(map(sum, here.values())))

    def sit(place: str | None, word: str) -> None:
        sizes = tables[place][word]
        new = weight(place) * (chance(word) if place else 1 / n)
        k = pick.choices(range(len(sizes) + 1), [*(x - discount for x in sizes), new])[0]
        if k < len(sizes):
            sizes[k] += 1
        else:
            sizes.append(1)
            if place:
                sit(None, word)

    def leave(place: str | None, word: str) -> None:
        sizes = tables[place][word]
        k = pick.choices(range(len(sizes)), sizes)[0]
        sizes[k] -= 1
        if not sizes[k]:
            del sizes[k]
            if place:
                leave(None, word)

    for pair in pairs:
        sit(*pair)
    found = []
    for sweep in range(sweeps):
        for pair in pairs:
            leave(*pair)
            sit(*pair)
        if sweep >= sweeps // 4:
            found.append(chance("new"))
    return sum(found) / len(found)


def test_sweeps_agree_with_moving_one_customer_at_a_time(spark):
    pick = random.Random(1)
    texts = [" ".join(pick.choices("abcdefgh", [30, 20, 9, 5, 3, 2, 1, 1], k=12)) for _ in range(60)]
    rows = [(i, t, False, "") for i, t in enumerate(texts)] + [(100, "x y", True, ""), (101, "x y z", True, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    want = math.log10(one_by_one(texts, 0.5, 5.0, 400))
    for sweeps in (4, 8, 16):
        # Many chains, so that what is left is the sampler's bias and not its noise.
        found = {r.doc_id: r.score for r in score_texts(table, 0.5, 5.0, chains=256 // sweeps, sweeps=sweeps, unused=2).where("held_out").collect()}
        assert abs(found[101] - found[100] - want) < math.log10(1.1)


def test_held_out_texts_gain(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", (F.col("doc_id") % 7 == 2).alias("held_out"))
    gain = score_texts(docs).where("held_out").select(F.sum("score") - F.sum("base_score")).first()[0]
    assert gain > 0


def test_tables_follow_their_exact_distribution():
    """Against the number of tables under all weights of ways to seat, summed with plain fractions."""
    keys = mix(np.arange(40_000, dtype=np.uint64))
    for customers, weight, discount in ((2, 0.3, 0.75), (9, 0.05, 0.75), (60, 2.0, 0.5), (100, 40.0, 0.75)):
        ways = {1: 1.0}
        for n in range(1, customers):
            ways = {t: ways.get(t - 1, 0) + ways.get(t, 0) * (n - discount * t) for t in range(1, n + 2)}
        total = sum(w * weight**t for t, w in ways.items())
        mean = sum(t * w * weight**t for t, w in ways.items()) / total
        tables = seated(np.full(len(keys), customers), np.full(len(keys), weight), discount, keys, 3)
        assert abs(tables.mean() - mean) < 0.02 * mean


def test_many_customers_go_on_where_few_end():
    keys = mix(np.arange(40_000, dtype=np.uint64))
    for weight in (0.01, 0.5, 5.0, 60.0):
        exact, near = (seated(np.full(len(keys), n), np.full(len(keys), weight), 0.75, keys, 3).mean() for n in (EXACT, EXACT + 1))
        assert abs(near - exact) < 0.05 * exact


def test_gamma_moments():
    keys = mix(np.arange(50_000, dtype=np.uint64))
    for shape in (0.25, 1.0, 30.0):
        found = gamma(np.full(len(keys), shape), keys, 5)
        assert abs(found.mean() - shape) < 0.03 * shape and abs(found.var() - shape) < 0.08 * shape
