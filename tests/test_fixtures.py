"""Hand-worked scenarios: one long session under every last-view rule, and edge cases.

The rows are made up for these tests.  Expected values were worked out by
hand from the rows; ``as_of`` is 2024-02-01T00:00:00Z throughout.
"""

from __future__ import annotations

import datetime as dt

import pytest

from viewrank.plans.rankings import top_brands_by_count, top_brands_by_time
from viewrank.operators import enrich

AS_OF = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
BASE = "https://shop.test/"
RAW = "session_id string, url string, timestamp string, partition string"

# One session, made up for these tests: each view's brand and the gap to the next view.
LONG_START = 1704100000000
LONG = "K 1000, L 50000, K 2000, M 7000, K 3000, L 40000, M 8000, K end"
LONG_EXPECTED = {
    "count": [("K", 4), ("L", 2), ("M", 2)],
    "legacy": [("L", 90000), ("M", 15000), ("K", -1702393359400)],
    "zero": [("L", 90000), ("M", 15000), ("K", 6000)],
    "as_of": [("K", 2645495000), ("L", 90000), ("M", 15000)],
}


def long_session(spark):
    rows, t = [], LONG_START
    for entry in LONG.split(", "):
        brand, gap = entry.split(" ")
        rows.append(("s0", f"{BASE}{brand}1", str(t), "2024-01-01"))
        if gap != "end":
            t += int(gap)
    views = spark.createDataFrame(rows, RAW)
    dictionary = spark.createDataFrame([(b, f"{b}1") for b in "KLM"], "brand_name string, item_id string")
    return enrich.branded_views(views, dictionary)


def ranked(views, metric: str, tail: str | None, top_x: int = 5):
    if metric == "count":
        df = top_brands_by_count(views, top_x)
    else:
        df = top_brands_by_time(views, top_x, tail, AS_OF)
    rows = df.orderBy("session_id", "rank").collect()
    out = {}
    for r in rows:
        out.setdefault(r["session_id"], []).append((r["brand_name"], r[metric]))
        assert r["rank"] == len(out[r["session_id"]])
    return out


@pytest.mark.parametrize("tail", ["count", "legacy", "zero", "as_of"])
def test_long_session(spark, tail):
    views = long_session(spark)
    got = ranked(views, "count", None) if tail == "count" else ranked(views, "time", tail)
    assert got == {"s0": LONG_EXPECTED[tail]}


def test_leaders_of_the_long_session(spark):
    views = long_session(spark)
    assert ranked(views, "count", None)["s0"][0][0] == "K"
    assert ranked(views, "time", "legacy")["s0"][0][0] == "L"


EDGE_DICTIONARY = [
    ("Alder", "A1"),
    ("Alder", "A2"),
    ("Birch", "B1"),
    ("Cedar", "C1"),
    ("Dune", "D1"),
    ("Elm", "D1"),
]
EDGE_START = 1704067200000
EDGE_VIEWS = {
    "s1": "A1@0 B1@10000 A2@70000 C1@75000 B1@95000",
    "s2": "A1@0",
    "s3": "Z9@0 A1?ref=x@4000 C1@9000",
    "s4": "D1@0 A1@3000",
    "s5": "A1@NULL B1@0 C1@2000",
    "s6": "A1@86399000 B1@86401000",
    "s7": "A1@0 B1@0 C1@1000",
}
EDGE_EXPECTED = {
    "count": {
        "s1": [("Alder", 2), ("Birch", 2), ("Cedar", 1)],
        "s2": [("Alder", 1)],
        "s3": [(None, 2), ("Cedar", 1)],
        "s4": [("Alder", 1), ("Dune", 1), ("Elm", 1)],
        "s5": [("Alder", 1), ("Birch", 1), ("Cedar", 1)],
        "s6": [("Alder", 1), ("Birch", 1)],
        "s7": [("Alder", 1), ("Birch", 1), ("Cedar", 1)],
    },
    "legacy": {
        "s1": [("Cedar", 20000), ("Alder", 15000), ("Birch", -1702360489400)],
        "s2": [("Alder", -1702360454400)],
        "s3": [(None, 9000), ("Cedar", -1702360463400)],
        "s4": [("Elm", 3000), ("Dune", 0), ("Alder", -1702360457400)],
        "s5": [("Birch", 2000), ("Cedar", -1702360456400), ("Alder", None)],
        "s6": [("Alder", 2000), ("Birch", -1702446855400)],
        "s7": [("Birch", 1000), ("Alder", 0), ("Cedar", -1702360455400)],
    },
    "zero": {
        "s1": [("Birch", 60000), ("Cedar", 20000), ("Alder", 15000)],
        "s2": [("Alder", 0)],
        "s3": [(None, 9000), ("Cedar", 0)],
        "s4": [("Elm", 3000), ("Alder", 0), ("Dune", 0)],
        "s5": [("Birch", 2000), ("Cedar", 0), ("Alder", None)],
        "s6": [("Alder", 2000), ("Birch", 0)],
        "s7": [("Birch", 1000), ("Alder", 0), ("Cedar", 0)],
    },
    "as_of": {
        "s1": [("Birch", 2678365000), ("Cedar", 20000), ("Alder", 15000)],
        "s2": [("Alder", 2678400000)],
        "s3": [("Cedar", 2678391000), (None, 9000)],
        "s4": [("Alder", 2678397000), ("Elm", 3000), ("Dune", 0)],
        "s5": [("Cedar", 2678398000), ("Birch", 2000), ("Alder", None)],
        "s6": [("Birch", 2591999000), ("Alder", 2000)],
        "s7": [("Cedar", 2678399000), ("Birch", 1000), ("Alder", 0)],
    },
}


def edge_tables(spark):
    rows = []
    for session, views in EDGE_VIEWS.items():
        for view in views.split(" "):
            path, offset = view.split("@")
            ts = None if offset == "NULL" else str(EDGE_START + int(offset))
            rows.append((session, BASE + path, ts, "2024-01-01"))
    views = spark.createDataFrame(rows, RAW)
    dictionary = spark.createDataFrame(EDGE_DICTIONARY, "brand_name string, item_id string")
    return enrich.branded_views(views, dictionary)


@pytest.mark.parametrize("tail", ["count", "legacy", "zero", "as_of"])
@pytest.mark.parametrize("top_x", [5, 2])
def test_edge_sessions(spark, tail, top_x):
    views = edge_tables(spark)
    if tail == "count":
        got = ranked(views, "count", None, top_x)
    else:
        got = ranked(views, "time", tail, top_x)
    expected = {s: cells[:top_x] for s, cells in EDGE_EXPECTED[tail].items()}
    assert got == expected


def test_cut_off_zero_gives_nothing(spark):
    assert top_brands_by_count(edge_tables(spark), 0).count() == 0
