"""The trie of shared prefixes against dictionaries of whole prefixes."""

import hashlib
import random
from collections import defaultdict

from wayfare.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute(talks: dict) -> list:
    """Rows from {conv_id: [(role, text)]}."""
    members, children = defaultdict(list), defaultdict(set)
    for key, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(key)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))

    def totals(node: tuple) -> tuple[int, int]:
        below = [totals(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(x for x, _ in below) or 1, own + sum(x for _, x in below)

    out = []
    for node, keys in list(members.items()):
        ends = ",".join(str(k) for k in sorted(k for k in keys if len(talks[k]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(keys), len(node), parent, len(keys), len(children[node]), *totals(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def invented(n: int) -> tuple[list, dict]:
    """Made-up talks that share beginnings, some without turns, with null and repeated turns."""
    pick = random.Random(n)
    rows, talks = [], {}
    for key in range(n):
        turns = [(pick.choice(["user", "assistant", None]), pick.choice(["", "é", "long " * 9, None])) for _ in range(pick.choice([0, 1, 2, 3, 9]))]
        if pick.random() < 0.3:
            turns = [("system", "Be kind.")] + turns
        rows += [(key, None if i == 0 and key % 2 else i, *turn, "clash") for i, turn in enumerate(turns)]
        talks[key] = [(role or "", text or "") for role, text in turns]
    pick.shuffle(rows)
    return rows, talks


def test_nodes_equal_brute_force(spark):
    rows, talks = invented(300)
    for top in (1 << 14, 12):
        found = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(k,) for k in talks], "conv_id long"), top)
        assert sorted(map(tuple, found.collect()), key=str) == brute(talks)


def test_odd_tables(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(5, 1, "user", "a", ""), (5, 1, "user", "a", ""), (None, None, "user", "a", "")] + [(6, i, "user", "x" * 100, "") for i in range(3000)]
    found = {(r.depth, r.n_convs): r for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), top=1).where("depth in (0, 1, 2, 3000)").collect()}
    assert found[1, 2].conv_id == 5 and found[1, 2].saved_tokens == 1
    assert found[1, 2].ends_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[0, 3].n_leaves == 2 and found[3000, 1].parent_conv_id == 6


def test_queue_gives_back_what_it_spilled():
    pick, queue, want = random.Random(1), SpillingQueue(50), defaultdict(lambda: [0, 0, 0])
    for _ in range(3000):
        key = (pick.randrange(-3, 3), pick.randrange(20), 0)
        leaves, saved = pick.randrange(9), pick.randrange(1 << 40)
        queue.push((*key, leaves, saved))
        want[key] = [want[key][0] + 1, want[key][1] + leaves, want[key][2] + saved]
    assert queue.runs
    assert {key: list(queue.take(key)) for key in sorted(want)} == want
    assert not queue.heap and not queue.runs
