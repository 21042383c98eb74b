"""The corpus pipeline as a whole, and its site scores against plain Python.

All documents here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from viewrank.llm import byte_bpe, queries, site_quality

WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "te", "lo") for b in ("nda", "rin", "sel", "tup", "gom", "vik", "pra")]


def prose(rnd: random.Random, n: int = 60) -> str:
    return " ".join(rnd.choices(WORDS, k=n))


@pytest.fixture
def base(spark, tmp_path):
    """A small corpus: clean texts, a copy, a repetitive, an insulting, a contaminated one, and rows without id or text."""
    rnd = random.Random(4)
    texts = [prose(rnd) for _ in range(60)]
    passage = prose(rnd, 20)
    bad = [prose(rnd, 40) + " awful insult" for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100, texts[7]), (101, "again and again " * 40), (102, f"{texts[8][::-1]} {passage}"), (None, prose(rnd))]
    rows += [(None, None), (103, ""), *((200 + i, t) for i, t in enumerate(bad))]
    docs = [(i, t, "en", "site", "mine", 1.5) for i, t in rows]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, kept string, `a.b` double"),
        "labels": ([(i, int(i < 100), 0) for i in [*range(50), *range(200, 225)]], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, passage), (2, WORDS[0])], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_documents_become_tokens(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert set(docs.columns) <= set(stage(spark, docs, base).columns)
    got = corpus_pipeline.run(spark, base).collect()
    # The copy, the repetitive, the insulting, the contaminated and the empty texts are gone.
    assert sorted(r["doc_id"] for r in got if r["doc_id"] is not None) == list(range(60))
    assert len(got) == 61 and all(r["exact"] for r in got)
    ranks = byte_bpe.codec(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")).ranks
    library = tiktoken.Encoding("own", pat_str=r" ?\w+", mergeable_ranks=ranks, special_tokens={})
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    one = next(r for r in got if r["doc_id"] == 3)
    assert np.frombuffer(one["ids"], "<u4").tolist() == library.encode_ordinary(texts[3])


def test_an_empty_corpus(spark, base, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, os.path.join(tmp_path, "none")).count() == 0


def plain_site_scores(rows):
    """The expected ``site_score`` and mean of the others of each ``(host, path, score)``."""
    spread = np.var([s for *_, s in rows], ddof=1)
    mean = np.mean([s for *_, s in rows])
    hosts, paths = defaultdict(list), defaultdict(list)
    for h, p, s in rows:
        hosts[h].append(s)
        paths[h, p].append(s)

    def weight(groups, above):
        n = sum(map(len, groups.values()))
        squares = sum(((np.array(g) - np.mean(g)) ** 2).sum() for g in groups.values())
        within = (squares + site_quality.PRIOR_TEXTS * spread) / (n - len(groups) + site_quality.PRIOR_TEXTS)
        between = sum(len(g) * (np.mean(g) - above(k)) ** 2 for k, g in groups.items()) - len(groups) * within
        return within / max(between / n, within * 1e-6)

    of_host = weight(hosts, lambda h: mean)
    of_path = weight(paths, lambda k: (sum(hosts[k[0]]) + of_host * mean) / (len(hosts[k[0]]) + of_host))
    out = []
    for h, p, s in rows:
        others = (sum(x for *_, x in rows) - s) / (len(rows) - 1)
        host = (sum(hosts[h]) - s + of_host * others) / (len(hosts[h]) - 1 + of_host)
        out.append(((sum(paths[h, p]) - s + of_path * host) / (len(paths[h, p]) - 1 + of_path), others))
    return out


def test_site_scores(spark):
    rnd = random.Random(9)
    # Hosts of one document, of many, and one that is not known.
    rows = [(h, rnd.choice("xy"), min(max(rnd.gauss(0.4 + 0.1 * i, 0.2), 0.0), 1.0)) for i, h in enumerate(["a", "b", None]) for _ in range(40)]
    rows += [(f"single{i}", "x", rnd.random()) for i in range(30)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, __host string, __path string, text_score double")
    got = sorted(site_quality.with_site_scores(df).collect(), key=lambda r: r["i"])
    for row, (site, mean) in zip(got, plain_site_scores(rows), strict=True):
        assert math.isclose(row["site_score"], site, rel_tol=1e-6) and math.isclose(row["__mean"], mean, rel_tol=1e-6)
        if (row["__host"] or "").startswith("single"):
            assert math.isclose(site, mean, rel_tol=1e-6)
