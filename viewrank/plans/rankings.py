"""The brand rankings and the per-view steps behind them, over a table folder.

Every function takes a Spark session and the folder holding ``page_views``
and ``catalog_items`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.operators import dwell as dwell_ops
from viewrank.operators import enrich, ordering, ranking
from viewrank.sources import tables

# Reporting instant of the January 2024 log month: the end of its last local day
# is 2024-02-01T00:00:00Z in the reports' convention.  Pass another for other logs.
REPORT_AS_OF = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
TOP_X = 5
# Idle gaps longer than this stop counting as viewing time in the capped ranking.
IDLE_CAP_MS = 30 * 60 * 1000


def load_branded_views(spark: SparkSession, base: str) -> DataFrame:
    """Typed page views joined to the item dictionary (the shared first step)."""
    return enrich.branded_views(tables.page_views(spark, base), tables.catalog_items(spark, base))


def branded_views(spark: SparkSession, base: str) -> DataFrame:
    """Page views with item key and brand; unmatched views keep a null brand."""
    return load_branded_views(spark, base)


def brand_views(spark: SparkSession, base: str) -> DataFrame:
    """Views per session and brand over every pair, before any cut-off."""
    return ranking.brand_views(load_branded_views(spark, base))


def view_dwell(spark: SparkSession, base: str, tail: str = "zero") -> DataFrame:
    """Every branded view with the time until the session's next view."""
    views = dwell_ops.view_columns(load_branded_views(spark, base))
    return dwell_ops.with_dwell(views, tail=tail, as_of=REPORT_AS_OF).select(
        "session_id", "url", "brand_name", "ts_ms", "dwell"
    )


def brand_time(spark: SparkSession, base: str) -> DataFrame:
    """Viewing time per session and brand; a session's last view earns nothing."""
    views = dwell_ops.view_columns(load_branded_views(spark, base))
    return ranking.brand_time(dwell_ops.with_dwell(views, tail="zero"))


def newest_views(spark: SparkSession, base: str) -> DataFrame:
    """All branded views newest first, numbered 1, 2, ... in that order."""
    views = load_branded_views(spark, base).select("session_id", "url", "brand_name", "ts_ms")
    text = [key for c in ("session_id", "url", "brand_name") for key in ordering.rising(F.col(c))]
    numbered = ordering.number_between_cuts(views, [*ordering.falling(F.col("ts_ms")), *text])
    return numbered.select("position", "session_id", "url", "brand_name", "ts_ms")


def top_brands_by_count(views: DataFrame, top_x: int = TOP_X) -> DataFrame:
    """Each session's ``top_x`` most-viewed brands (the by-count report)."""
    return ranking.top_brands(ranking.brand_views(views), "count", top_x)


def top_brands_by_time(
    views: DataFrame,
    top_x: int = TOP_X,
    tail: str = "legacy",
    as_of: dt.datetime | int | None = REPORT_AS_OF,
    cap_ms: int | None = None,
) -> DataFrame:
    """Each session's ``top_x`` brands by viewing time (the by-time report)."""
    dwell = dwell_ops.with_dwell(dwell_ops.view_columns(views), tail=tail, as_of=as_of, cap_ms=cap_ms)
    return ranking.top_brands(ranking.brand_time(dwell), "time", top_x)


def ranked_brands_by_views(spark: SparkSession, base: str, top_x: int = TOP_X) -> DataFrame:
    """Each session's five most-viewed brands, ranked."""
    return top_brands_by_count(load_branded_views(spark, base), top_x)


def ranked_brands_by_time(
    spark: SparkSession, base: str, top_x: int = TOP_X, as_of=REPORT_AS_OF
) -> DataFrame:
    """Each session's five brands by time, with the legacy last-view charge."""
    return top_brands_by_time(load_branded_views(spark, base), top_x, "legacy", as_of)


def ranked_brands_by_time_zero(spark: SparkSession, base: str, top_x: int = TOP_X) -> DataFrame:
    """Each session's five brands by measured time; the last view earns nothing."""
    return top_brands_by_time(load_branded_views(spark, base), top_x, "zero")


def ranked_brands_by_time_as_of(
    spark: SparkSession, base: str, top_x: int = TOP_X, as_of=REPORT_AS_OF
) -> DataFrame:
    """Each session's five brands by time; the last view lasts until ``as_of`` (ms)."""
    return top_brands_by_time(load_branded_views(spark, base), top_x, "as_of", as_of)


def ranked_brands_by_time_capped(
    spark: SparkSession, base: str, top_x: int = TOP_X, cap_ms: int = IDLE_CAP_MS
) -> DataFrame:
    """Each session's five brands by time with idle gaps capped at 30 minutes."""
    return top_brands_by_time(load_branded_views(spark, base), top_x, "zero", cap_ms=cap_ms)


def ranked_brands_by_time_range(
    spark: SparkSession,
    base: str,
    first_day: str = "2024-01-10",
    last_day: str = "2024-01-16",
    top_x: int = TOP_X,
) -> DataFrame:
    """The zero-tail time ranking over a range of day folders only.

    The day filter is on the raw ``partition`` text, so it reaches the Parquet
    scan (and prunes folders of a partitioned layout); views outside the range
    neither count nor end a gap.
    """
    raw = tables.page_views(spark, base).filter(
        (F.col("partition") >= F.lit(first_day)) & (F.col("partition") <= F.lit(last_day))
    )
    views = enrich.branded_views(raw, tables.catalog_items(spark, base))
    return top_brands_by_time(views, top_x, "zero")


def leading_brand_per_session(spark: SparkSession, base: str) -> DataFrame:
    """Each session's single most-viewed brand and its view count."""
    top = top_brands_by_count(load_branded_views(spark, base), 1)
    return top.select("session_id", "brand_name", F.col("count").alias("views"))
