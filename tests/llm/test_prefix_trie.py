"""The prefix trie against one built turn by turn in plain Python.

All dialogues here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from viewrank.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def plain_trie(rows, splices):
    """The same result from whole rebuilt dialogues; ``splices`` maps an id to its base and head."""
    own = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            own[c].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        of, head = splices.get(c, (c, 0))
        rebuilt = tuple(own.get(of, [])[:head] + own[c][head:])
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(c)
        ends[rebuilt].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            up = node[:-1]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    return sorted(
        (
            m[0], len(node), members[node[:-1]][0] if node else None, len(m), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, m in members.items()
    )


def result(df):
    return sorted(tuple(r) for r in df.collect())


def test_random_dialogues(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "STRETCH", 3)
    monkeypatch.setattr(prefix_trie, "_IDS", 4)
    rnd = random.Random(2)
    rows = [
        (c, rnd.choice([None, *range(6)]), rnd.choice(["user", "bot", None]), rnd.choice(["a", "é b", "", None]), "x")
        for c in [None, *range(40)]
        for _ in range(rnd.randint(0, 9))
    ]
    rows += [(c, t, "user", "same", "x") for c in range(50, 70) for t in range(7)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert result(prefix_trie.prefix_trie(turns)) == plain_trie(rows, {})
    splices = {c: (rnd.randrange(75), rnd.randrange(9)) for c in range(0, 70, 2)}
    given = spark.createDataFrame([(c, *s) for c, s in splices.items()], "conv_id long, base_id long, head int")
    assert result(prefix_trie.prefix_trie(turns, given)) == plain_trie(rows, splices)


def test_no_dialogues(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(turns).count() == 0
