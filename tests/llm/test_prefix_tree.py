"""The tree of shared conversation prefixes, compared with brute force.

All chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from claimgate.llm import prefix_tree
from claimgate.llm.prefix_tree import build_prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected(rows: list[tuple], ids: list[int]) -> Counter:
    turns = defaultdict(list, {c: [] for c in ids})
    for c, turn, role, text in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(x[2:] for x in sorted(own)) for c, own in turns.items()}
    members = defaultdict(list)
    for c, own in whole.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saving = Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saving[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    return Counter(
        (
            min(inside),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(inside),
            children[node],
            leaves[node],
            saving[node],
            hashlib.sha256(",".join(str(c) for c in sorted(inside) if whole[c] == node).encode()).hexdigest(),
        )
        for node, inside in members.items()
    )


def test_nodes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "_CHUNK_IDS", 7)
    rng = random.Random(11)
    rows = []
    for c in range(60):
        for turn in range(rng.choice([0, 1, 2, 3, 8, 9])):
            rows.append((c, turn, rng.choice(["user", "assistant"]), rng.choice(["hi", "é?", "tell me more", "ok"]) * rng.randrange(2)))
    rows += [(100, turn, "user", "again and again") for turn in range(37)]
    rows += [(101, turn, "user", "again and again") for turn in range(21)]
    rows += [(102, None, None, None), (102, 0, "user", "hi"), (102, 0, "user", "hi"), (None, 0, "user", "hi"), (103, 1, "", None)]
    ids = [*range(60), 200, 200]
    turns = spark.createDataFrame([(*row, "a column of the same name") for row in rows], SCHEMA)
    conversations = spark.createDataFrame([(c, "x") for c in ids], "conv_id long, turn string")
    found = build_prefix_tree(turns, conversations).collect()
    assert Counter(tuple(row) for row in found) == expected(rows, ids)


def test_no_conversation_gives_no_node(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert build_prefix_tree(turns, turns).count() == 0
