"""Visits, machine-speed sessions, checkout credit, retention and report changes, worked by hand.

All sessions, brands and URLs are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from viewrank.operators.changes import changes, rank_changes
from viewrank.plans import models
from viewrank.plans.analytics import co_view_pairs, weekly_retention
GOAL = "https://shop.test/checkout"


def test_retention_counts_visitors_once_a_week(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [
        ("a", "Ava", day(1)),
        ("a", "Ava", day(7)),
        ("a", "Ava", day(15)),
        ("b", "Ava", day(3)),
        ("c", "Ava", day(16)),
        ("c", "Ava", dt.date(2023, 12, 31)),
        ("c", "Ava", None),
        (None, "Ava", day(1)),
        ("c", None, day(1)),
    ]
    views = spark.createDataFrame(rows, "session_id string, brand_name string, day date")
    found = weekly_retention(views, "2024-01-01", "2024-01-21").collect()
    assert {tuple(r)[1:] for r in found} == {
        (day(1), 0, 2, 2, 1.0),
        (day(1), 1, 2, 0, 0.0),
        (day(1), 2, 2, 1, 0.5),
        (day(15), 0, 1, 1, 1.0),
    }


DAILY = [
    ("a", "2024-01-01", "Ava", 2),
    ("a", "2024-01-01", "Bo", 1),
    ("a", "2024-01-02", "Bo", 1),
    ("a", "2024-01-03", None, 5),
    (None, "2024-01-02", None, 1),
]


def test_changes_hold_only_what_moved():
    assert set(changes(sorted(DAILY, key=lambda r: (r[0] or "", r[1])), 2)) == {
        ("2024-01-01", "a", "Ava", None, 1),
        ("2024-01-01", "a", "Bo", None, 2),
        ("2024-01-03", "a", None, None, 1),
        ("2024-01-03", "a", "Ava", 1, 2),
        ("2024-01-03", "a", "Bo", 2, None),
        ("2024-01-02", None, None, None, 1),
    }


def test_changes_are_the_same_on_many_tasks(spark):
    rows = [(f"s{i}", *r[1:]) for i in range(50) for r in DAILY if r[0]]
    daily = spark.createDataFrame(rows, "session_id string, run_date string, brand_name string, count long")
    got = Counter(tuple(r) for r in rank_changes(daily.repartition(7), 2).collect())
    assert got == Counter(changes(sorted(rows, key=lambda r: r[:2]), 2))


def test_segment_affinity_adds_up_to_all_pairs(spark):
    rows = [(f"s{i}", b) for i in range(30) for b in (["Ava", "Bo"] if i % 2 else ["Bo", "Cy", "Di"])]
    rows += [("s0", None), ("unknown only", None), (None, "Ava")]
    views = spark.createDataFrame(rows, "session_id string, brand_name string")
    segments = models.segment_sessions(views).collect()
    assert {r.session_id for r in segments} == {r[0] for r in rows if r[0]}
    segments = models.segment_sessions(views.dropna())
    found = models.affinity_by_segment(views, segments).collect()
    assert len({r.segment for r in found}) >= 2
    total = Counter()
    for r in found:
        total[r.brand_a, r.brand_b] += r.sessions
        assert r.lift == r.sessions * r.segment_sessions / (r.sessions_a * r.sessions_b)
    pairs = co_view_pairs(views.dropna().distinct()).collect()
    assert total == {(r.brand_a, r.brand_b): r.sessions for r in pairs}
