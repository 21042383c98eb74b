"""Spelling variants against a comparison of all pairs of words.

All words here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

from viewrank.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes ``a`` of ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_variants(counts: dict[str, int]) -> list[tuple]:
    forms, near_words = {}, {}
    for w, n in counts.items():
        near_words[w] = [v for v in counts if near(w, v)]
        best = min(near_words[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * n:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    rows = [(w, forms.get(w), root(w), n, len(near_words[w]), counts.get(forms.get(w))) for w, n in counts.items()]
    return sorted(rows, key=lambda r: r[0])


def variants(df) -> list[tuple]:
    return sorted((tuple(r) for r in spelling.group_variants(df).collect()), key=lambda r: r[0])


def test_random_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_WHOLE_ROTATION", 7)
    rnd = random.Random(3)
    counts = {"".join(rnd.choices("aabé\0😀", k=rnd.randint(1, 9))): rnd.choice([1, 2, 3, 5, 9, 20, 60]) for _ in range(900)}
    assert variants(spark.createDataFrame(list(counts.items()), "word string, n long")) == plain_variants(counts)


def test_odd_counts(spark):
    rows = [("spelling", 4, 1), ("spelling", 4, 2), ("speling", 4, 3), (None, 9, 4), ("spellings", None, 5), ("", 1, 6)]
    df = spark.createDataFrame(rows, "word string, n int, id int")
    assert variants(df) == plain_variants({"spelling": 8, "speling": 4, "": 1})
    assert variants(df.limit(0)) == []


def test_words_of_texts(spark):
    texts = ["Ärger, ärger; STRAßE×2 naïve", "", None, "x" * 200_000, "a.b"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = Counter(tuple(r) for r in spelling.words_of(docs, keep=["doc_id", "word"]).collect())
    assert found == Counter(
        [(0, "Ärger"), (0, "ärger"), (0, "straße×"), (0, "naïve"), (3, "x" * 200_000), (4, "a"), (4, "b")]
    )
    counted = spelling.count_words(docs.select("word"), min_count=5)
    assert [tuple(r) for r in counted.collect()] == []
    assert [tuple(r) for r in spelling.count_words(docs.select("word"), 4, 5).collect()] == [("mine", 5)]


def test_very_long_words(spark):
    word = "ab" * 50_000
    counts = {word: 9, word + "b": 3, "b" + word[1:]: 4}
    assert variants(spark.createDataFrame(list(counts.items()), "word string, n long")) == plain_variants(counts)
