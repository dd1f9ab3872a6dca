"""Best matches against a full sort of all scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfare.llm import top_matches
from wayfare.llm.top_matches import best_matches, whole_numbers

SCHEMA = "vec_id long, embedding array<float>, v string"


def brute(rows: list, k: int, every: int) -> list:
    usable = {i: [math.floor(256 * x) for x in e] for i, e, _ in rows if i is not None and e and all(x is not None and math.isfinite(x) for x in e)}
    out = []
    for q in usable:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], usable[i])), i) for i in usable if i != q and len(usable[i]) == len(usable[q]))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("slice_rows", [4096, 40])
def test_equals_full_sort(spark, slice_rows, monkeypatch):
    monkeypatch.setattr(top_matches, "SLICE_ROWS", slice_rows)
    random = np.random.default_rng(4)
    vectors = np.round(random.normal(size=(300, 7)), 1).astype(np.float32)
    vectors[100:180] = vectors[0]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(400, None, ""), (401, [1.0, None] * 3 + [1.0], ""), (402, [float("nan")] * 7, ""), (403, [float("inf")] * 7, "")]
    rows += [(None, [1.0] * 7, ""), (450, [1.0, 2.0], ""), (451, [1.0, 2.0], ""), (500, [], ""), rows[0], rows[110]]
    table = spark.createDataFrame(rows, SCHEMA).select("vec_id", whole_numbers(F.col("embedding")).alias("v"))
    found = best_matches(table.where("vec_id % 10 = 0"), table, 5)
    assert sorted(map(tuple, found.collect())) == brute(rows, 5, 10)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert best_matches(table.limit(0), table, 5).count() == best_matches(table, table.limit(0), 5).count() == 0


def test_copies_of_queries_are_not_broadcast(spark, capsys):
    row = spark.createDataFrame([(1, [1, 2], None)], "vec_id long, v array<long>, cutoff long")
    slices = spark.createDataFrame([(2, 0, [([1], [1, 2])])], "width int, slice int, points array<struct<ids array<long>, v array<long>>>")
    top_matches._compared(slices, 1000, row, 1, 5).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
