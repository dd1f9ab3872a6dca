"""Feature selection against counts and logarithms in plain Python."""

from __future__ import annotations

from collections import Counter
from math import log2

import pytest

from wayfare.operators.features import LAYOUT_A
from wayfare.operators.sampling import split
from wayfare.plans.feature_jobs import feature_table_a
from wayfare.plans.selection import MEASURED, equal_parts, ranked_features, select_signup_features


def information(x: list, y: list) -> float:
    n, both, a, b = len(x), Counter(zip(x, y)), Counter(x), Counter(y)
    return sum(k / n * log2(k * n / (a[i] * b[j])) for (i, j), k in both.items())


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_ranks_equal_a_plain_selection(spark, scale, request):
    folder = request.getfixturevalue(scale)
    rows = split(feature_table_a(spark, folder))[0].toPandas()
    columns = {c: rows[c].tolist() for c in [*LAYOUT_A.features, "label"]}
    for c in MEASURED:
        ordered = sorted(columns[c])
        smaller = {v: k for k, v in reversed(list(enumerate(ordered)))}
        columns[c] = [10 * smaller[v] // len(ordered) for v in columns[c]]
    left, chosen = sorted(LAYOUT_A.features), []
    found = select_signup_features(spark, folder).orderBy("rank").collect()
    assert [r.rank for r in found] == list(range(1, 15))
    for r in found:
        redundancy = {f: sum(information(columns[f], columns[c]) for c in chosen) / max(len(chosen), 1) for f in left}
        score = {f: information(columns[f], columns["label"]) - redundancy[f] for f in left}
        assert r.feature == next(f for f in left if score[f] >= max(score.values()) - 1e-9)
        assert r.relevance == pytest.approx(information(columns[r.feature], columns["label"]), abs=1e-9)
        assert r.redundancy == pytest.approx(redundancy[r.feature], abs=1e-9)
        left.remove(r.feature)
        chosen.append(r.feature)


def test_parts_of_repeated_values(spark):
    values = [5.0] * 6 + [1.0, 2.0, 7.0, 9.0]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    found = {r.x: r.part for r in rows.select("x", equal_parts(rows, ["x"])["x"].alias("part")).collect()}
    assert found == {1.0: 0, 2.0: 1, 5.0: 2, 7.0: 8, 9.0: 9}


def test_ties_go_by_name():
    known = {(a, b): 0.5 for a in "abc" for b in [*"abc", "label"]}
    assert [f for _, f, *_ in ranked_features(known, ["c", "a", "b"])] == ["a", "b", "c"]
