"""Graphs against brute force, models against held-out data, sketches within bounds."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from compare import duckdb_result

from viewrank.operators import graph
from viewrank.plans import models, quality, reference_sql


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(4)
    nodes = [f"n{i}" for i in range(12)]
    edges = {(rnd.choice(nodes[:9]), rnd.choice(nodes)): rnd.randint(1, 9) for _ in range(40)}
    edges = {k: v for k, v in edges.items() if k[0] != k[1]}
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "src string, dst string, weight long")
    got = {r["node"]: r["score"] for r in graph.pagerank(df).collect()}
    names = sorted({a for a, _ in edges} | {b for _, b in edges})
    ix = {b: i for i, b in enumerate(names)}
    m = np.zeros((len(names), len(names)))
    for (a, b), w in edges.items():
        m[ix[a], ix[b]] += w
    out = m.sum(1)
    s = np.full(len(names), 1 / len(names))
    for _ in range(5000):
        flow = (s[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(0)
        s = 0.15 / len(names) + 0.85 * (flow + s[out == 0].sum() / len(names))
    assert set(got) == set(names)
    assert max(abs(got[b] - s[ix[b]]) for b in names) < 1e-10
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_match_union_find(spark):
    rnd = random.Random(9)
    nodes = [f"b{i:02d}" for i in range(30)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(18)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    n_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    e_df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in graph.connected_components(n_df, e_df).collect()}
    assert got == {n: find(n) for n in nodes}


def made_up_audiences(spark, sessions=60):
    """Two audiences: one views brands A*, the other brands B*; some rows lack a brand."""
    rows = []
    for s in range(sessions):
        group = "AB"[s % 2]
        for i in range(12):
            brand = f"{group}{(s + i) % 4}"
            rows.append((f"s{s:03d}", f"https://shop.test/{brand}", 1704067200000 + i * 1000, brand, i))
    return spark.createDataFrame(rows, "session_id string, url string, ts_ms long, brand_name string, step int")


def test_recommendations_are_new_brands(spark):
    views = made_up_audiences(spark).filter("step % 4 <> 0")
    recs = models.recommend_brands(views, top_k=2).toPandas()
    seen = views.select("session_id", "brand_name").distinct().toPandas()
    assert not pd.merge(recs, seen, on=["session_id", "brand_name"]).shape[0]
    assert recs.groupby("session_id")["rank"].max().max() <= 2
    # Whatever a visitor has seen, two of the eight brands are left to recommend unless fewer are.
    n_seen = seen.groupby("session_id").size()
    assert recs.groupby("session_id").size().reindex(n_seen.index, fill_value=0).eq((8 - n_seen).clip(upper=2)).all()


def test_next_brand_model_beats_popularity_on_held_out_views(spark):
    views = made_up_audiences(spark, 80)
    steps = models.brand_steps(views.drop("step"))
    train = steps.filter("ts_ms < 1704067206000")
    test = steps.filter("ts_ms >= 1704067206000")
    result = models.next_brand_accuracy(models.fit_next_brand(train), test).first()
    assert result["accuracy"] > result["baseline"] + 0.3


def test_segments_separate_the_two_audiences(spark):
    views = made_up_audiences(spark, 40).drop("step")
    seg = models.segment_sessions(views, k=2).toPandas()
    seg["group"] = seg["session_id"].str[1:].astype(int) % 2
    purity = seg.groupby("segment")["group"].agg(lambda g: g.value_counts().iloc[0] / len(g))
    assert (purity == 1.0).all()


def test_dwell_quantiles_within_rank_bounds(spark, sf001):
    got = quality.approx_dwell_quantiles(spark, sf001).toPandas()
    exact = duckdb_result(sf001, reference_sql("exact/approx_dwell_quantiles"), ["page_views", "catalog_items"])
    both = pd.merge(got, exact, on="brand_name", how="outer", suffixes=("", "_exact"))
    assert len(both) == len(exact) == len(got)
    for r in both.itertuples():
        values = list(r.dwells)
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert v in values
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_hitters_within_bounds(spark, sf001):
    got = quality.heavy_hitter_items(spark, sf001).toPandas()
    counts = duckdb_result(
        sf001,
        "SELECT substr(url, 19, 100) AS item_key, count(*) AS views FROM page_views "
        "WHERE url IS NOT NULL GROUP BY 1",
        ["page_views"],
    )
    n = counts["views"].sum()
    truth = dict(zip(counts["item_key"], counts["views"]))
    reported = dict(zip(got["item_key"], got["views_est"]))
    assert {k for k, v in truth.items() if v >= 0.01 * n} <= set(reported)
    assert all(truth[k] >= 0.009 * n for k in reported)
    assert all(abs(v - truth[k]) <= 0.001 * n for k, v in reported.items())


def test_components_of_a_long_path_are_whole(spark):
    n = 2000
    order = [(i * 701) % n for i in range(n)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    nodes = spark.range(n + 1).withColumnRenamed("id", "node")
    got = {r["node"]: r["component"] for r in graph.connected_components(nodes, edges).collect()}
    assert got == {**{i: 0 for i in range(n)}, n: n}


def test_pagerank_raises_when_it_does_not_converge(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("c", "b", 1.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError, match="not converged"):
        graph.pagerank(edges, max_iter=10)


def test_share_vectors_hold_only_viewed_brands(spark):
    rows = [("a", "Ava"), ("a", "Bo"), ("b", "Cy"), ("c", None)]
    vectors = models.brand_share_vectors(spark.createDataFrame(rows, "session_id string, brand_name string"))
    found = {r.session_id: r.features for r in vectors.collect()}
    assert {s: (v.size, v.indices.tolist(), v.values.tolist()) for s, v in found.items()} == {
        "a": (3, [0, 1], [0.5, 0.5]),
        "b": (3, [2], [1.0]),
        "c": (3, [], []),
    }


def test_share_vectors_are_built_without_python_rows(spark):
    views = spark.createDataFrame([("a", "Ava"), ("b", "Bo")], "session_id string, brand_name string")
    plan = models.brand_share_vectors(views)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
