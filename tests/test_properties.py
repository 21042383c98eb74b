"""Laws of the rankings on random made-up logs."""

from __future__ import annotations

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewrank.operators import dwell as dwell_ops
from viewrank.operators import enrich, ranking
from viewrank.plans.rankings import top_brands_by_count, top_brands_by_time
from viewrank.sources import files

ITEMS = [("Alder", "A1"), ("Birch", "B1"), ("Cedar", "C1"), ("Dune", "D1"), ("Elm", "E1"), ("Fir", "F1")]
VIEW = st.tuples(
    st.sampled_from(["s1", "s2", "s3", None]),
    st.sampled_from(["A1", "B1", "C1", "D1", "E1", "F1", "Z9"]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=10_000_000)),
)


def frames(spark, views):
    rows = [(s, f"https://shop.test/{i}", None if t is None else str(1704067200000 + t), "2024-01-01") for s, i, t in views]
    raw = spark.createDataFrame(rows, "session_id string, url string, timestamp string, partition string")
    dictionary = spark.createDataFrame(ITEMS, "brand_name string, item_id string")
    return enrich.branded_views(raw, dictionary)


@settings(max_examples=12, deadline=None)
@given(st.lists(VIEW, min_size=1, max_size=40), st.integers(min_value=1, max_value=6))
def test_ranking_laws(spark, views, top_x):
    v = frames(spark, views)
    counts = ranking.brand_views(v)
    assert counts.agg(F.sum("count")).first()[0] == len(views)
    time = ranking.brand_time(dwell_ops.with_dwell(dwell_ops.view_columns(v), tail="zero"))
    per_session = time.groupBy("session_id").agg(F.sum("time").alias("t"))
    spans = v.groupBy("session_id").agg((F.max("ts_ms") - F.min("ts_ms")).alias("span"))
    got = {r["session_id"]: r["t"] for r in per_session.collect()}
    want = {r["session_id"]: r["span"] for r in spans.collect()}
    assert got == want
    ranked = top_brands_by_count(v, top_x).collect()
    brands = {}
    for r in v.select("session_id", "brand_name").distinct().collect():
        brands[r["session_id"]] = brands.get(r["session_id"], 0) + 1
    ranks = {}
    for r in ranked:
        ranks.setdefault(r["session_id"], []).append(r["rank"])
    assert {s: sorted(x) for s, x in ranks.items()} == {s: list(range(1, min(top_x, n) + 1)) for s, n in brands.items()}


@settings(max_examples=6, deadline=None)
@given(st.lists(VIEW, min_size=1, max_size=40), st.integers(min_value=1, max_value=9))
def test_partitioning_changes_nothing(spark, views, parts):
    v = frames(spark, views)
    a = sorted(map(tuple, top_brands_by_time(v, tail="as_of").collect()), key=repr)
    b = sorted(map(tuple, top_brands_by_time(v.repartition(parts), tail="as_of").collect()), key=repr)
    assert a == b


def test_dated_and_single_file_layouts(spark):
    root = tempfile.mkdtemp(prefix="viewrank-layouts-")
    rows = [("s1", "https://shop.test/A1", 5, "2024-01-01"), ("s2", None, None, "2024-01-02")]
    df = spark.createDataFrame(rows, "session_id string, url string, timestamp long, partition string")
    df = df.withColumn("partition", F.col("partition").cast("date"))
    for day in ("2024-01-01", "2024-01-02"):
        df.filter(F.col("partition") == day).coalesce(1).write.option("header", "true").csv(os.path.join(root, day))
    dated = files.read_logs(spark, root, layout="dated").collect()
    assert sorted(map(tuple, dated), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    single = files.read_logs(spark, os.path.join(root, "2024-01-01"), layout="file").collect()
    assert [tuple(r) for r in single] == [tuple(df.collect()[0])]
