"""Building blocks checked against brute-force versions on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from viewrank.functions import hour_of_day, item_key, local_day, millis, parse_day, time_bucket
from viewrank.operators import dwell, enrich, quality, ranking
from viewrank.operators.neighbors import with_neighbors
from viewrank.operators.ordering import falling, number_between_cuts, number_in_order, rising

ROW = st.tuples(
    st.sampled_from(["a", "b", "c", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=40)),
    st.sampled_from(["u1", "u2", None]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=0, max_size=60), st.integers(min_value=1, max_value=7))
def test_neighbors_match_one_window_per_group(spark, rows, width):
    data = [(i, s, t, u) for i, (s, t, u) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, session_id string, ts_ms long, url string")
    order = [F.asc_nulls_first("ts_ms"), F.asc_nulls_first("url")]
    got = with_neighbors(
        df,
        key=["session_id"],
        order=order,
        order_names=["ts_ms", "url"],
        bucket=time_bucket("ts_ms", width),
        carry=["id"],
        want_next=True,
        want_prev=True,
    )
    # The operator breaks ties on the remaining columns, here ``id``.
    w = Window.partitionBy("session_id").orderBy(*order, F.asc_nulls_first("id"))
    want = df.select(
        "id", F.lead("id").over(w).alias("next_id"), F.lag("id").over(w).alias("prev_id")
    )
    g = {r["id"]: (r["next_id"], r["prev_id"], r["has_next"], r["has_prev"]) for r in got.collect()}
    e = {
        r["id"]: (r["next_id"], r["prev_id"], r["next_id"] is not None, r["prev_id"] is not None)
        for r in want.collect()
    }
    assert g == e


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["x", "y", None])), max_size=80))
def test_numbering_is_consecutive_in_order(spark, rows):
    df = spark.createDataFrame(rows, "k long, v string").repartition(3)
    numbered = number_in_order(df, [F.desc("k"), F.asc_nulls_last("v")], "pos").collect()
    assert sorted(r["pos"] for r in numbered) == list(range(1, len(rows) + 1))
    by_pos = sorted(numbered, key=lambda r: r["pos"])
    keys = [(-r["k"], (r["v"] is None, r["v"] or "")) for r in by_pos]
    assert keys == sorted(keys)


def test_millis_accepts_only_trimmed_integers(spark):
    # Made-up log text covering the odd forms timestamps take.
    cases = {
        "1704067200000": 1704067200000,
        " 1704067200000": 1704067200000,
        "\t1704067200000 ": 1704067200000,
        "-5": -5,
        "1705613364": 1705613364,
        "1.7041e12": None,
        "1704067200000.0": None,
        "0x18CC2": None,
        "NaN": None,
        "": None,
        "-": None,
        "undefined": None,
        "2024-01-05 10:00:00": None,
        "99999999999999999999": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ms"] for r in df.select("t", millis("t").alias("ms")).collect()}
    assert got == cases


def test_days_and_hours_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ms = [0, 1704056400000 - 1, 1704056400000, 1706734799999, -1]
        df = spark.createDataFrame([(m,) for m in ms], "t long")
        rows = df.select("t", local_day("t").alias("d"), hour_of_day("t").alias("h")).collect()
        for r in rows:
            local = dt.datetime.fromtimestamp(r["t"] / 1000, dt.timezone(dt.timedelta(hours=3)))
            assert r["d"] == local.date() and r["h"] == local.hour
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_item_key_and_day_text(spark):
    df = spark.createDataFrame(
        [("https://shop.test/Ab12", "2024-01-02"), ("https://shop.test/", "2024-02-30"), (None, "x")],
        "url string, d string",
    )
    rows = df.select(item_key("url").alias("k"), parse_day("d").alias("day")).collect()
    assert [r["k"] for r in rows] == ["Ab12", "", None]
    assert [r["day"] for r in rows] == [dt.date(2024, 1, 2), None, None]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbering_keeps_every_row_with_columns_beyond_the_sort(spark, reuse):
    rows = spark.range(0, 200_000, 1, 8).selectExpr("id % 1000 as k", "uuid() as other")
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = number_in_order(rows, [F.asc("k")], "pos").agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert tuple(got) == (1, 200_000, 200_000)


def test_time_beyond_bigint_becomes_null_for_its_brand_alone(spark):
    # Made-up times in the wrong unit: brand A's two gaps of 5e18 add up to more than BIGINT holds.
    times = [(-9, "A"), (-4, "B"), (-3, "A"), (2, "B")]
    rows = [("s", f"u{b}", t * 10**18, b) for t, b in times]
    views = spark.createDataFrame(rows, "session_id string, url string, ts_ms long, brand_name string")
    assert {r["brand_name"]: r["time"] for r in dwell.pair_totals(views, tail="zero").collect()} == {"A": None, "B": 10**18}
    by_time = ranking.brand_time(dwell.with_dwell(views))
    assert {r["brand_name"]: r["time"] for r in by_time.collect()} == {"A": None, "B": 10**18}


def test_heavy_visitors_get_the_same_neighbours(spark):
    rows = [(s, t, f"u{t % 3}", "AB"[t % 2]) for s, n in (("heavy", 60), ("light", 5), (None, 30)) for t in range(n)]
    views = spark.createDataFrame(rows, "session_id string, ts_ms long, url string, brand_name string")
    assert dwell.heavy_buckets(views) is None
    assert dwell.heavy_buckets(views, 20).count() == 2
    plain = dwell.with_next_view(views, want_prev=True)
    cut = dwell.with_next_view(views, want_prev=True, slice_ms=7, heavy_views=20)
    assert sorted(map(repr, cut.select(plain.columns).collect())) == sorted(map(repr, plain.collect()))


def test_few_but_long_rows_are_not_broadcast(spark):
    lookup = spark.range(10).selectExpr("id", "repeat('x', 1000) as name", "array(id) as ids", "current_date() as day")
    assert enrich.fits_broadcast(lookup, 10) and not enrich.fits_broadcast(lookup, 9)
    assert enrich.fits_broadcast(lookup, 10, max_bytes=11_000)
    assert not enrich.fits_broadcast(lookup, 10, max_bytes=10_000)
    assert enrich.fits_broadcast(lookup.limit(0), 10)


def test_numbering_between_cuts_matches_a_sort(spark):
    # Most rows share one time or have none, so ranges must also be cut by the other column.
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else (-1) ** i * 2**62 + i, f"s{i * 37 % 500}" if i % 11 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "t long, s string").repartition(6)
    keys = [*falling(F.col("t")), *rising(F.col("s"))]
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] is None, r[1] or ""))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        for enabled in ("true", "false"):  # one range, and several
            spark.conf.set("spark.sql.adaptive.enabled", enabled)
            got = sorted(number_between_cuts(df, keys, "pos").collect(), key=lambda r: r["pos"])
            assert [r["pos"] for r in got] == list(range(1, 3001))
            assert [(r["t"], r["s"]) for r in got] == want
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert number_between_cuts(df.limit(0), keys).count() == 0


def test_a_longer_log_takes_more_tasks_to_count_copies(spark):
    rows = spark.range(1000).selectExpr(*[f"string(id % 900) {c}" for c in ("session_id", "url", "timestamp", "partition")])
    copies = quality.delivery_copies(rows, rows_per_task=20)
    assert copies.rdd.getNumPartitions() == 50
    assert {(r["copies"], r["count"]) for r in copies.groupBy("copies").count().collect()} == {(1, 800), (2, 100)}
