"""Physical plans: broadcast lookups, top-k per group, pruned scans, no Python."""

from __future__ import annotations

import re

from viewrank.operators import quality
from viewrank.plans import analytics, rankings, roundtrips


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_by_views_plan(spark, sf001):
    plan = plan_of(rankings.ranked_brands_by_views(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    page_view_scan = [s for s in scans if "url" in s]
    assert page_view_scan and all("partition" not in s for s in page_view_scan)


def test_time_ranking_has_no_global_sort_or_python(spark, sf001):
    plan = plan_of(rankings.ranked_brands_by_time(spark, sf001))
    assert "rangepartitioning" not in plan
    assert "Python" not in plan
    assert "WindowGroupLimit" in plan


def test_day_range_reaches_the_scan(spark, sf001):
    plan = plan_of(rankings.ranked_brands_by_time_range(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(partition,2024-01-10\)", plan)


def test_co_views_join_only_deduplicated_pairs(spark, sf001):
    plan = plan_of(analytics.brand_co_view_pairs(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_copies_are_brought_together_before_they_are_counted(spark):
    log = spark.createDataFrame([("s", "u", "1", "2024-01-01")] * 2, "session_id string, url string, timestamp string, partition string")
    copies = quality.delivery_copies(log)
    assert copies._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 1
    assert [r.copies for r in copies.collect()] == [2]


def test_a_log_without_rejected_views_has_an_empty_quarantine(spark, tmp_path):
    log = spark.createDataFrame([("s", "https://shop.test/Ava1", "1", "2024-01-01")], "session_id string, url string, timestamp string, partition string")
    clean, quarantine = roundtrips.split_valid_views(log, f"{tmp_path}/views")
    assert [spark.read.parquet(p).count() for p in (clean, quarantine)] == [1, 0]
