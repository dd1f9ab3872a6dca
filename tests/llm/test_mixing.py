"""Mixed token shares against the weights that the exponent asks for."""

import math
from collections import Counter

import pytest

from wayfare.llm.mixing import find_exponent, mix_sources

SCHEMA = "doc_id long, source string, text string, position string"


@pytest.fixture(scope="module")
def table(spark):
    sizes = {"web": 8000, "news": 1000, None: 2000}
    rows = [(i, source, "w " * (1 + i % 7), "clash") for source, n in sizes.items() for i in range(n)]
    rows += [(None, "web", None, None), (1, "blank", "", None), (2, "web", "long " * 5000, None)]
    return spark.createDataFrame(rows, SCHEMA)


def shares(rows: list) -> dict:
    tokens = Counter()
    for r in rows:
        tokens[r.source] += r.n_tokens
    return {k: n / tokens.total() for k, n in tokens.items()}


def test_repeats_stay_within_the_limit(table):
    rows = mix_sources(table, max_repeats=2.5).collect()
    seen = Counter((r.doc_id, r.source) for r in rows)
    assert len(seen) == 11_002
    assert max(seen.values()) == 3 and max(r.repeat for r in rows) == 2
    before = Counter()
    for r in table.collect():
        before[r.source] += len((r.text or "").split())
    # The smallest source meets the limit; the largest is read once.
    exponent = 1 - math.log(2.5) / math.log(before["web"] / before["news"])
    weights = {k: n**exponent for k, n in before.items() if n}
    found = shares(rows)
    for k, w in weights.items():
        assert abs(found[k] - w / sum(weights.values())) < 0.01
    early = shares([r for r in rows if r.position < 0.5])
    assert all(abs(early[k] - found[k]) < 0.03 for k in weights)


def test_entropy_target(spark, table):
    totals = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    exponent = find_exponent(totals, entropy=1.2)
    weights = [n**exponent for n in (900, 90, 10)]
    assert abs(-sum(w / sum(weights) * math.log2(w / sum(weights)) for w in weights) - 1.2) < 1e-3
    assert find_exponent(totals, entropy=9.0) < 1e-6
    assert mix_sources(table.limit(0)).count() == 0
