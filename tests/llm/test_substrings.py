"""Repeated windows against a literal reading of the rule."""

import random
import re

from wayfare.llm.substrings import remove_repeats

SCHEMA = "doc_id long, text string, removed string, lang string"


def brute(rows: list, window: int) -> dict:
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc_id] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    return out


def test_equals_brute_force(spark):
    pick = random.Random(3)
    vocabulary = ["a", "b", "ü", "wörd", "z z"]
    passage = pick.choices(vocabulary, k=40)
    rows = []
    for i in range(150):
        words = pick.choices(vocabulary, k=pick.randrange(12))
        if i % 3 == 0:
            words += passage[pick.randrange(10) :]
        words += pick.choices(vocabulary, k=pick.randrange(12))
        rows.append((i * 7 % 150, pick.choice([" ", "\n", " \t "]).join(words), "clash", "x"))
    rows += [(500, "", "", "x"), (501, "a " * 50_000, "", "x"), (502, rows[0][1], "", None)]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA), 6).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, r.text.split()) for r in found}
    # str.split also splits at the no-break space, so compare joined texts.
    want = {k: (n, m, " ".join(words).split()) for k, (n, m, words) in brute(rows, 6).items()}
    assert got == want
    for r in found:
        assert sum(x["last"] - x["first"] for x in r.removed) == r.n_removed


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(1, text, "", "x"), (1, text, "", "y"), (None, text, "", "z"), (2, None, "", "x")]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.text) for r in found if r.doc_id != 2) == [(0, 25, ""), (1, 0, text), (1, 25, "")]
    assert [r.text for r in found if r.doc_id == 2] == [None]
    assert found[0].asDict().keys() == {"doc_id", "text", "lang", "n_words", "n_removed", "removed"}
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
