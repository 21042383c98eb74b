"""Streams and day-by-day state end equal to the batch jobs over the same rows.

Rows are made up here and land as files in a temporary folder; each stream
runs over part of them, stops, and restarts from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import threading

import pytest
from pyspark.sql import functions as F
from compare import assert_same_rows

from viewrank.operators import enrich
from viewrank.operators.ranking import top_brands
from viewrank.plans.rankings import top_brands_by_count, top_brands_by_time
from viewrank.sources import files
from viewrank.streaming import streams

RAW = "session_id string, url string, timestamp string, partition string"
DAY = 86_400_000
T0 = 1704056400000  # 2024-01-01 00:00 at UTC+3


def made_up_views():
    rows = []
    for d in range(4):
        day = f"2024-01-0{d + 1}"
        for i in range(30):
            session = f"s{i % 5}"
            item = "AB"[i % 2] + str(i % 3 + 1)
            rows.append((session, f"https://shop.test/{item}", str(T0 + d * DAY + i * 97_000), day))
    rows.append(("s1", "https://shop.test/A1", str(T0 + 2 * DAY + 500), "2024-01-04"))  # a late view
    rows.append((None, "https://shop.test/B1", None, "2024-01-02"))
    rows.append(("s2", "https://shop.test/Z9", "oops", "2024-01-03"))
    return rows


def dictionary(spark):
    return spark.createDataFrame(
        [("Alder", "A1"), ("Alder", "A2"), ("Birch", "B1"), ("Birch", "B2"), ("Cedar", "A3"), ("Cedar", "B3")],
        "brand_name string, item_id string",
    )


def land(spark, rows, folder, days):
    df = spark.createDataFrame(rows, RAW)
    for day in days:
        df.filter(F.col("partition") == day).coalesce(1).write.mode("append").parquet(folder)


def run_two_parts(spark, start, rows, first_days, rest_days, tail_rows=()):
    root = tempfile.mkdtemp(prefix="viewrank-stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    land(spark, rows, landing, first_days)
    start(landing, out, ckpt).awaitTermination()
    land(spark, rows, landing, rest_days)
    if tail_rows:
        spark.createDataFrame(list(tail_rows), RAW).coalesce(1).write.mode("append").parquet(landing)
    start(landing, out, ckpt).awaitTermination()
    return out


DAYS = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]


def test_views_ranking_stream(spark):
    rows, dic = made_up_views(), dictionary(spark)
    out = run_two_parts(
        spark,
        lambda l, o, c: streams.start_ranked_views_stream(spark, l, dic, o, c),
        rows,
        ["2024-01-03", "2024-01-01"],
        ["2024-01-04", "2024-01-02"],
    )
    batch = top_brands_by_count(enrich.branded_views(spark.createDataFrame(rows, RAW), dic))
    assert_same_rows(streams.read_ranking(spark, out).toPandas(), batch.toPandas())


def test_a_replayed_batch_of_the_views_ranking_counts_once(spark):
    rows, dic = made_up_views(), dictionary(spark)
    root = tempfile.mkdtemp(prefix="viewrank-stream-")
    land(spark, rows, f"{root}/landing", DAYS)
    start = lambda: streams.start_ranked_views_stream(spark, f"{root}/landing", dic, f"{root}/out", f"{root}/ckpt", files_per_batch=2)
    start().awaitTermination()
    # The stop: the last batch was published but not yet recorded as done.
    for name in ("1", ".1.crc"):
        os.remove(f"{root}/ckpt/commits/{name}")
    start().awaitTermination()
    batch = top_brands_by_count(enrich.branded_views(spark.createDataFrame(rows, RAW), dic))
    assert_same_rows(streams.read_ranking(spark, f"{root}/out").toPandas(), batch.toPandas())
    # The counts lie in the standing table, not in the executors' memory too.
    assert not os.path.exists(f"{root}/ckpt/state")


def test_visits_are_put_together_before_the_shuffle(spark, capsys):
    root = tempfile.mkdtemp(prefix="viewrank-stream-")
    rows = [("s1", None, str(T0 + m * 60_000), DAYS[0]) for m in (0, 20, 40, 90)] + [("end-marker", None, str(T0 + 9 * DAY), None)]
    spark.createDataFrame(rows, RAW).repartition(3).write.parquet(f"{root}/landing")
    query = streams.start_visits_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt", files_per_batch=9)
    query.awaitTermination()
    found = spark.read.parquet(f"{root}/out/visits").collect()
    assert {tuple(r) for r in found} == {("s1", T0, T0 + 40 * 60_000, 3), ("s1", T0 + 90 * 60_000, T0 + 90 * 60_000, 1)}
    capsys.readouterr()
    query.explain()
    # Spark prints a plan from its last step to its first.
    assert "MergingSessions" in capsys.readouterr().out.split("Exchange", 1)[1]


def test_time_ranking_stream_out_of_order(spark):
    rows, dic = made_up_views(), dictionary(spark)
    out = run_two_parts(
        spark,
        lambda l, o, c: streams.start_ranked_time_stream(spark, l, dic, o, c),
        rows,
        ["2024-01-04", "2024-01-02"],
        ["2024-01-01", "2024-01-03"],
    )
    batch = top_brands_by_time(enrich.branded_views(spark.createDataFrame(rows, RAW), dic), tail="zero")
    got = streams.read_ranking(spark, out).select("session_id", "brand_name", "time", "rank")
    assert_same_rows(got.toPandas(), batch.toPandas())


def test_hourly_windows_close_behind_the_watermark(spark):
    rows, dic = made_up_views(), dictionary(spark)
    marker = [("end-marker", None, str(T0 + 9 * DAY), None)]  # made up to move the watermark
    out = run_two_parts(
        spark,
        lambda l, o, c: streams.start_hourly_brand_views_stream(spark, l, dic, o, c),
        rows,
        DAYS[:2],
        DAYS[2:],
        marker,
    )
    got = spark.read.parquet(f"{out}/hourly")
    views = enrich.branded_views(spark.createDataFrame(rows, RAW), dic).filter("ts_ms is not null")
    want = views.groupBy(
        ((F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000)))).alias("window_start"), "brand_name"
    ).agg(F.count(F.lit(1)).alias("views"))
    assert_same_rows(got.select("window_start", "brand_name", "views").toPandas(), want.toPandas())
