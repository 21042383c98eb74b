"""Seeded generators: the sample data's laws, and the same rows at any parallelism."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from viewrank.functions import local_day
from viewrank.operators import synthetic

BRANDS = ["Nike", "Puma", "Adidas", "Ray", "Ab", "Ab ", "  ", "", "Pumas", "Café Noir"]


def brand_frame(spark):
    return spark.createDataFrame([(b,) for b in BRANDS], "brand_name string")


def test_dictionary_laws(spark):
    d = synthetic.generate_dictionary(brand_frame(spark), seed=3).collect()
    ids = [r["item_id"] for r in d]
    assert len(ids) == len(set(ids))
    per = {}
    for r in d:
        assert r["item_id"].startswith(r["brand_name"][:4])
        assert re.fullmatch(re.escape(r["brand_name"][:4]) + r"[1-5]", r["item_id"])
        per.setdefault(r["brand_name"], []).append(r["item_id"])
    for brand in ("Nike", "Adidas", "Ray", "Ab", "Café Noir"):
        assert 2 <= len(per[brand]) <= 5
    # "Puma" and "Pumas" share a prefix; the greater name keeps each shared id,
    # so "Puma" keeps only the numbers beyond those of "Pumas".
    pumas = len(per.get("Pumas", []))
    assert all(int(i[4:]) > pumas for i in per.get("Puma", []))


def test_sessions_format(spark):
    s = synthetic.generate_sessions(spark, 50, seed=3).collect()
    assert len({r["session_id"] for r in s}) == 50
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{2}", r["session_id"]) for r in s)


def _logs(spark, lanes=2):
    d = synthetic.generate_dictionary(brand_frame(spark), seed=5)
    s = synthetic.generate_sessions(spark, 7, seed=5)
    return synthetic.generate_logs(spark, d, s, seed=5, start_day=dt.date(2024, 1, 1), days=3, lanes=lanes), d


def test_log_laws(spark):
    logs, d = _logs(spark, lanes=1)
    rows = logs.withColumn("day_ok", local_day("timestamp") == F.col("partition"))
    assert rows.filter(~F.col("day_ok")).count() == 0
    items = {r["item_id"] for r in d.collect()}
    urls = {r["url"] for r in logs.select("url").distinct().collect()}
    assert {u[len("https://shop.test/") :] for u in urls} <= items
    w = Window.partitionBy("partition").orderBy("timestamp")
    gaps = logs.withColumn("gap", F.col("timestamp") - F.lag("timestamp").over(w)).filter("gap is not null")
    lo, hi = gaps.agg(F.min("gap"), F.max("gap")).first()
    assert 10_000 <= lo and hi < 70_000
    per_day = [r[1] for r in logs.groupBy("partition").count().collect()]
    assert all(1_900 <= n <= 2_400 for n in per_day)


def test_same_rows_at_any_parallelism(spark):
    first = sorted(tuple(r) for r in _logs(spark)[0].collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(tuple(r) for r in _logs(spark)[0].repartition(5).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
