"""Revisits of an archive resolved by brute force, also where one response has most of them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from viewrank.llm import revisits

SCHEMA = "record_id string, url string, at long, status int, headers map<string,string>, body string"


def captures(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("captured_at", F.timestamp_seconds("at"))


def test_revisits_match_a_search_of_all_responses(spark):
    rnd = random.Random(4)
    rows = []  # made-up captures of a few URLs, many at the same second
    for i in range(600):
        tag = {"etag": f'"{rnd.randrange(2)}"'} if rnd.random() < 0.8 else rnd.choice([None, {}])
        full = rnd.random() < 0.3
        url = rnd.choice(["http://a.example/", "http://b.example/x", None])
        rows.append((f"r{i:03}", url, rnd.randrange(0, 20_000, 50), 200 if full else 304, tag, f"body {i}" if full else None))
    expected = {}
    for id, url, at, status, headers, _ in rows:
        if status == 304:
            earlier = [r for r in rows if r[3] == 200 and url and r[1] == url and r[2] < at]
            best = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            own, other = (h.get("etag") if h else None for h in (headers, best and best[4]))
            if best is None:
                expected[id] = ("missing", None, None)
            elif own and other and own != other:
                expected[id] = ("changed", None, None)
            else:
                expected[id] = ("resolved", best[0], best[5])
    got = revisits.resolve_revisits(captures(spark, rows)).collect()
    assert {r["record_id"]: (r["outcome"], r["response_id"], r["body"]) for r in got} == expected
    assert len(got) == len(expected)


def test_the_revisits_of_one_response_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(revisits, "REVISITS_A_TASK", 50)
    rows = [("full", "http://a.example/", 0, 200, None, "text"), ("other", "http://b.example/", 0, 200, None, "other")]
    rows += [(f"v{i}", "http://a.example/", 10 + i, 304, None, None) for i in range(4000)]
    rows += [(f"w{i}", "http://b.example/", 10 + i, 304, None, None) for i in range(20)]
    rows += [(f"n{i}", None, 10 + i, 304, None, None) for i in range(2000)]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = revisits.resolve_revisits(captures(spark, rows))
        got = found.groupBy(F.spark_partition_id().alias("task"), "body").count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    total = {body: sum(r["count"] for r in got if r["body"] == body) for body in ("text", "other", None)}
    assert total == {"text": 4000, "other": 20, None: 2000}
    assert max(r["count"] for r in got) < 4000 * 0.3
