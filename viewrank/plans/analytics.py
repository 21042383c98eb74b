"""Brand and visitor analytics beyond the per-session rankings.

Site-wide standings, daily reach and trends, shares, co-viewing, transitions,
visits, machine-speed sessions and visitor profiles.  Each function takes
``(spark, base)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions import hour_of_day, local_day, millis
from viewrank.operators import dwell as dwell_ops
from viewrank.operators import changes, enrich, ranking, sessions
from viewrank.plans.rankings import TOP_X, load_branded_views
from viewrank.sources import tables

# Midpoint of the January 2024 log month (2024-01-16 12:00 at UTC+3, 09:00 UTC):
# views from here on belong to the second half.
SECOND_HALF_START_MS = 1_705_395_600_000
TOP_SESSIONS_PER_BRAND = 10
STRONG_AUDIENCE = 100
CHECKOUT_URL = "https://shop.test/checkout"


def _one_row_key(df: DataFrame) -> DataFrame:
    return df.withColumn("__one", F.lit(1))


def brand_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Site-wide views, distinct visitors and viewing time per brand, ranked by views.

    The ranking window has no partition, but it runs over one row per brand,
    a table that does not grow with the log.
    """
    dwell = dwell_ops.with_dwell(dwell_ops.view_columns(load_branded_views(spark, base)), tail="zero")
    per_brand = dwell.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct("session_id").alias("sessions"),
        F.try_sum("dwell").alias("time"),
    )
    w = Window.orderBy(F.desc("views"), F.asc_nulls_last("brand_name"))
    return per_brand.withColumn("view_rank", F.row_number().over(w))


def brand_reach_daily(spark: SparkSession, base: str) -> DataFrame:
    """Views and distinct visitors per local day and brand."""
    views = load_branded_views(spark, base).filter(F.col("ts_ms").isNotNull())
    return (
        views.withColumn("day", local_day("ts_ms"))
        .groupBy("day", "brand_name")
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("session_id").alias("sessions"))
    )


def session_brand_share(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor's share of view rows per brand; shares of a visitor sum to 1."""
    counts = ranking.brand_views(load_branded_views(spark, base)).withColumnRenamed("count", "views")
    w = Window.partitionBy("session_id")
    return counts.withColumn("share", F.col("views") / F.sum("views").over(w))


def _session_brands(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (session, brand) pairs with both known."""
    views = load_branded_views(spark, base)
    return (
        views.filter(F.col("session_id").isNotNull() & F.col("brand_name").isNotNull())
        .select("session_id", "brand_name")
        .distinct()
    )


def co_view_pairs(pairs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Visitors per brand pair from distinct (session, brand) rows.

    ``within`` names columns of the visitor to count separately by.

    A visitor's brands are brought together once, in one list, and paired
    there, so no join repeats them.  After de-duplication a visitor contributes
    at most (brands choose 2) pairs, however many views it has.
    """
    visitors = pairs.groupBy("session_id", *within).agg(F.sort_array(F.collect_list("brand_name")).alias("brands"))
    first = visitors.select(*within, "brands", F.posexplode("brands").alias("at", "brand_a"))
    others = F.slice("brands", F.col("at") + 2, F.size("brands"))
    both = first.select(*within, "brand_a", F.explode(others).alias("brand_b")).filter(F.col("brand_a") < F.col("brand_b"))
    return both.groupBy(*within, "brand_a", "brand_b").agg(F.count(F.lit(1)).alias("sessions"))


def brand_co_view_pairs(spark: SparkSession, base: str) -> DataFrame:
    """How many visitors viewed both brands of each pair."""
    return co_view_pairs(_session_brands(spark, base))


def brand_affinity_lift(spark: SparkSession, base: str) -> DataFrame:
    """Lift of each brand pair: co-viewing visitors against independent interest."""
    pairs = _session_brands(spark, base)
    co = co_view_pairs(pairs)
    reach = pairs.groupBy("brand_name").agg(F.count(F.lit(1)).alias("n"))
    total = _one_row_key(pairs.agg(F.countDistinct("session_id").alias("total")))
    ra = reach.select(F.col("brand_name").alias("brand_a"), F.col("n").alias("n_a"))
    rb = reach.select(F.col("brand_name").alias("brand_b"), F.col("n").alias("n_b"))
    out = _one_row_key(co.join(ra, "brand_a").join(rb, "brand_b")).join(F.broadcast(total), "__one")
    lift = F.col("sessions") * F.col("total") / (F.col("n_a") * F.col("n_b"))
    return out.select("brand_a", "brand_b", "sessions", lift.cast("double").alias("lift"))


def brand_transition_counts(views: DataFrame) -> DataFrame:
    """Consecutive views of a visitor that move to a different brand, counted."""
    linked = dwell_ops.with_next_view(dwell_ops.view_columns(views), carry=("brand_name",))
    moves = linked.filter(F.col("has_next") & ~F.col("brand_name").eqNullSafe(F.col("next_brand_name")))
    return moves.groupBy(
        F.col("brand_name").alias("from_brand"), F.col("next_brand_name").alias("to_brand")
    ).agg(F.count(F.lit(1)).alias("transitions"))


def brand_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Counts of visitors moving from one brand to a different one on their next view."""
    return brand_transition_counts(load_branded_views(spark, base))


def _timed_views(spark: SparkSession, base: str) -> DataFrame:
    return enrich.typed_views(tables.page_views(spark, base))


def session_visits(spark: SparkSession, base: str) -> DataFrame:
    """Visits split at 30 idle minutes, summarised per visitor."""
    summary = sessions.visit_summary(_timed_views(spark, base))
    return summary.select("session_id", "visits", "views", "first_ts", "last_ts", "longest_visit_ms")


def bot_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions browsing at machine speed: 100+ gaps, at least half under 3 s."""
    return sessions.bot_sessions(_timed_views(spark, base))


def ranked_brands_by_views_humans(spark: SparkSession, base: str, top_x: int = TOP_X) -> DataFrame:
    """The by-count ranking without machine-speed sessions or views lacking a session."""
    views = load_branded_views(spark, base).filter(F.col("session_id").isNotNull())
    bots = sessions.bot_sessions(_timed_views(spark, base)).select("session_id")
    counts = ranking.brand_views(views).join(bots, "session_id", "left_anti")
    return ranking.top_brands(counts, "count", top_x)


def daily_ranked_brands(spark: SparkSession, base: str, top_x: int = TOP_X) -> DataFrame:
    """Each session's five most-viewed brands within each delivered day folder."""
    views = load_branded_views(spark, base).withColumn("day", F.col("partition"))
    counts = views.groupBy("session_id", "day", "brand_name").agg(F.count(F.lit(1)).alias("count"))
    top = ranking.top_per_group(counts, ["session_id", "day"], "count", "brand_name", top_x)
    return top.select("session_id", "day", "brand_name", "count", "rank")


def brand_daily_trend(
    spark: SparkSession, base: str, first_day: str = "2024-01-01", last_day: str = "2024-01-31"
) -> DataFrame:
    """Daily views per brand on every day of a range, with a trailing 7-day mean.

    The brand-by-day grid comes from exploding the day sequence per brand, and
    the mean is a window over at most seven rows of one brand.
    """
    views = load_branded_views(spark, base).filter(
        F.col("brand_name").isNotNull() & F.col("ts_ms").isNotNull()
    )
    days = views.withColumn("day", local_day("ts_ms")).filter(
        F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    )
    counts = days.groupBy("brand_name", "day").agg(F.count(F.lit(1)).alias("views"))
    grid = (
        counts.select("brand_name")
        .distinct()
        .withColumn(
            "day",
            F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))),
        )
    )
    full = grid.join(counts, ["brand_name", "day"], "left").withColumn(
        "views", F.coalesce("views", F.lit(0).cast("bigint"))
    )
    w = Window.partitionBy("brand_name").orderBy("day").rowsBetween(-6, Window.currentRow)
    return full.withColumn("avg_7d", F.avg("views").over(w).cast("double"))


def _top_brand(counts: DataFrame, group: list[str], alias: str) -> DataFrame:
    top = ranking.top_per_group(counts, group, "views", "brand_name", 1)
    return top.select(*group, F.col("brand_name").alias(alias))


def brand_rank_shift(
    spark: SparkSession, base: str, split_ms: int = SECOND_HALF_START_MS
) -> DataFrame:
    """Each session's leading brand in the first and second half of the month."""
    views = load_branded_views(spark, base).filter(F.col("ts_ms").isNotNull())
    halves = views.withColumn("half", F.when(F.col("ts_ms") < F.lit(split_ms), 1).otherwise(2))
    counts = halves.groupBy("session_id", "half", "brand_name").agg(F.count(F.lit(1)).alias("views"))
    top = ranking.top_per_group(counts, ["session_id", "half"], "views", "brand_name", 1)
    both = top.groupBy("session_id").agg(
        F.max(F.when(F.col("half") == 1, F.struct("brand_name"))).alias("first"),
        F.max(F.when(F.col("half") == 2, F.struct("brand_name"))).alias("second"),
    )
    both = both.filter(F.col("first").isNotNull() & F.col("second").isNotNull())
    return both.select(
        "session_id",
        F.col("first.brand_name").alias("first_top"),
        F.col("second.brand_name").alias("second_top"),
        (~F.col("first.brand_name").eqNullSafe(F.col("second.brand_name"))).alias("changed"),
    )


def new_brand_discovery(spark: SparkSession, base: str) -> DataFrame:
    """Per local day, visitor-brand pairs seen for the first time, and all active pairs."""
    views = load_branded_views(spark, base).filter(
        F.col("brand_name").isNotNull() & F.col("session_id").isNotNull() & F.col("ts_ms").isNotNull()
    )
    daily = views.select("session_id", "brand_name", local_day("ts_ms").alias("day")).distinct()
    first = daily.groupBy("session_id", "brand_name").agg(F.min("day").alias("day"))
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_pairs"))
    active = daily.groupBy("day").agg(F.count(F.lit(1)).alias("active_pairs"))
    return active.join(new, "day", "left").select(
        "day", F.coalesce("new_pairs", F.lit(0).cast("bigint")).alias("new_pairs"), "active_pairs"
    )


def session_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """One profile row per visitor: volume, brands, unmatched rows, days, time span."""
    views = load_branded_views(spark, base)
    return views.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("view_rows"),
        F.countDistinct("brand_name").alias("brands"),
        F.count(F.when(F.col("brand_name").isNull(), True)).alias("unmatched"),
        F.countDistinct("partition").alias("active_days"),
        F.min("ts_ms").alias("first_ts"),
        F.max("ts_ms").alias("last_ts"),
    )


def top_sessions_per_brand(
    spark: SparkSession, base: str, top_k: int = TOP_SESSIONS_PER_BRAND
) -> DataFrame:
    """For each brand, the ten visitors who viewed it most."""
    views = load_branded_views(spark, base).filter(F.col("brand_name").isNotNull())
    counts = views.groupBy("brand_name", "session_id").agg(F.count(F.lit(1)).alias("views"))
    top = ranking.top_per_group(counts, ["brand_name"], "views", "session_id", top_k)
    return top.select("brand_name", "session_id", "views", "rank")


def session_entry_exit_brand(spark: SparkSession, base: str) -> DataFrame:
    """The brand of each visitor's first and last timed view, in dwell order.

    ``min``/``max`` of a struct ordered like the views are plain aggregates,
    combined map-side, so even a huge visitor costs one small state per task.
    """
    views = load_branded_views(spark, base).filter(F.col("ts_ms").isNotNull())
    key = F.struct("ts_ms", "url", "brand_name")
    ends = views.groupBy("session_id").agg(F.min(key).alias("first"), F.max(key).alias("last"))
    return ends.select(
        "session_id",
        F.col("first.brand_name").alias("first_brand"),
        F.col("last.brand_name").alias("last_brand"),
        F.col("first.ts_ms").alias("first_ts"),
        F.col("last.ts_ms").alias("last_ts"),
    )


def brand_views_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Views by delivered day and brand, with per-day, per-brand and grand totals."""
    views = load_branded_views(spark, base).withColumn("day", F.col("partition"))
    cube = views.cube("day", "brand_name").agg(
        F.count(F.lit(1)).alias("views"), F.grouping_id("day", "brand_name").alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "day_brand")
        .when(F.col("gid") == 1, "day")
        .when(F.col("gid") == 2, "brand")
        .otherwise("all")
    )
    return cube.select(level.alias("level"), "day", "brand_name", "views")


def hourly_view_profile(spark: SparkSession, base: str) -> DataFrame:
    """Views and visitors by local hour of day."""
    views = _timed_views(spark, base).filter(F.col("ts_ms").isNotNull())
    return (
        views.withColumn("hour", hour_of_day("ts_ms"))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("session_id").alias("sessions"))
    )


def count_vs_time_agreement(spark: SparkSession, base: str, top_x: int = TOP_X) -> DataFrame:
    """Whether each session's leader by views and by measured time agree.

    Both rankings come from one stored set of per-(session, brand) totals, so
    the log is scanned and walked once.
    """
    totals = tables.stored(dwell_ops.pair_totals(load_branded_views(spark, base), tail="zero"), "agreement")
    by_count = ranking.top_brands(totals.drop("time"), "count", top_x).select(
        "session_id", "brand_name", F.col("rank").alias("c_rank"), F.lit(None).cast("int").alias("t_rank")
    )
    by_time = ranking.top_brands(totals.drop("count"), "time", top_x).select(
        "session_id", "brand_name", F.lit(None).cast("int").alias("c_rank"), F.col("rank").alias("t_rank")
    )
    both = by_count.unionByName(by_time).groupBy("session_id", "brand_name").agg(
        F.min("c_rank").alias("c_rank"), F.min("t_rank").alias("t_rank")
    )
    per = both.groupBy("session_id").agg(
        F.max(F.when(F.col("c_rank") == 1, F.struct("brand_name"))).alias("c_top"),
        F.max(F.when(F.col("t_rank") == 1, F.struct("brand_name"))).alias("t_top"),
        F.count(F.when(F.col("c_rank").isNotNull() & F.col("t_rank").isNotNull(), True))
        .cast("int")
        .alias("shared"),
    )
    return per.select(
        "session_id",
        F.col("c_top.brand_name").alias("top_by_count"),
        F.col("t_top.brand_name").alias("top_by_time"),
        (
            F.col("c_top").isNotNull()
            & F.col("t_top").isNotNull()
            & F.col("c_top.brand_name").eqNullSafe(F.col("t_top.brand_name"))
        ).alias("same_top"),
        "shared",
    )



def brand_dwell_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Measured viewing time and views per brand and local hour of the view.

    Each view's dwell (time to the visitor's next view, nothing for the last)
    is credited to the hour the view started; views without a time are left
    out.
    """
    views = dwell_ops.view_columns(load_branded_views(spark, base))
    dwell = dwell_ops.with_dwell(views, tail="zero").filter(F.col("ts_ms").isNotNull())
    return dwell.groupBy(hour_of_day("ts_ms").alias("hour"), "brand_name").agg(
        F.count(F.lit(1)).alias("views"), F.try_sum("dwell").alias("time")
    )


def session_switch_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per visitor, how often the next view is of another brand.

    ``steps`` are views followed by another view of the visitor, ``switches``
    those whose next view has a different brand (a missing brand is a brand),
    ``switch_rate`` their ratio, null for a visitor with a single view.
    """
    linked = dwell_ops.with_next_view(dwell_ops.view_columns(load_branded_views(spark, base)), carry=("brand_name",))
    switched = F.col("has_next") & ~F.col("brand_name").eqNullSafe(F.col("next_brand_name"))
    per = linked.groupBy("session_id").agg(
        F.count(F.when(F.col("has_next"), True)).alias("steps"),
        F.count(F.when(switched, True)).alias("switches"),
    )
    rate = F.when(F.col("steps") > 0, F.col("switches") / F.col("steps"))
    return per.withColumn("switch_rate", rate.cast("double"))


def bot_traffic_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered day, the views and the share of views from machine-speed sessions.

    The bot list has one row per machine-speed session; adaptive execution
    turns the left join against it into a broadcast when the list is small.
    """
    raw = _timed_views(spark, base)
    bots = sessions.bot_sessions(raw).select("session_id", F.lit(True).alias("bot"))
    counts = raw.groupBy("session_id", F.col("partition").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    per = counts.join(bots, "session_id", "left").groupBy("day").agg(
        F.sum("n").alias("views"),
        F.coalesce(F.sum(F.when(F.col("bot"), F.col("n"))), F.lit(0)).alias("bot_views"),
    )
    return per.withColumn("bot_share", (F.col("bot_views") / F.col("views")).cast("double"))


def daily_report_changes(spark: SparkSession, base: str, top_x: int = TOP_X) -> DataFrame:
    """After each delivered day, what changed in visitors' most-viewed brands since the last report."""
    views = tables.page_views(spark, base).select("session_id", "url", F.col("partition").alias("run_date"))
    branded = enrich.attach_brands(views, tables.catalog_items(spark, base))
    daily = branded.groupBy("session_id", "run_date", "brand_name").agg(F.count(F.lit(1)).alias("count"))
    return changes.rank_changes(daily, top_x)


def weekly_retention(views: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Visitors who return to a brand, by the week they first viewed it and weeks since.

    ``views`` has ``session_id, brand_name, day``; days outside the range are
    ignored.  Weeks start on Monday.  Every cohort has a row for each week up
    to the range's last, also where nobody returned.
    """
    rows = views.filter(
        F.col("session_id").isNotNull()
        & F.col("brand_name").isNotNull()
        & F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    )
    monday = lambda day: F.trunc(day, "week")
    # One row per visitor and brand, with the few weeks of their views.
    visitors = rows.groupBy("brand_name", "session_id").agg(F.collect_set(monday("day")).alias("weeks"))
    returns = (
        visitors.select("brand_name", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("brand_name", "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("later"))
        .agg(F.count(F.lit(1)).alias("returned"))
    )
    cohorts = returns.groupBy("brand_name", "cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("later", "returned"))).alias("returned")
    )
    last = (F.date_diff(monday(F.lit(last_day).cast("date")), "cohort_week") / 7).cast("int")
    filled = cohorts.withColumn("weeks_later", F.explode(F.sequence(F.lit(0), last)))
    size = F.col("returned")[0]
    returned = F.coalesce(F.try_element_at("returned", F.col("weeks_later")), F.lit(0))
    return filled.select(
        "brand_name",
        "cohort_week",
        "weeks_later",
        size.alias("cohort_sessions"),
        returned.cast("bigint").alias("returned"),
        (returned / size).alias("retention"),
    )


def brand_weekly_retention(
    spark: SparkSession, base: str, first_day: str = "2024-01-01", last_day: str = "2024-01-31"
) -> DataFrame:
    """Per brand and week of discovery, how many visitors come back in later weeks of the log month."""
    views = load_branded_views(spark, base).withColumn("day", local_day("ts_ms"))
    return weekly_retention(views, first_day, last_day)


def checkout_brand_attribution(spark: SparkSession, base: str, checkout_url: str = CHECKOUT_URL) -> DataFrame:
    """Checkout views credited to the brand looked at last before them in the same visit."""
    views = tables.page_views(spark, base).select(
        "session_id",
        "url",
        millis("timestamp").alias("ts_ms"),
        F.struct("timestamp", "partition").alias("delivery"),
    )
    # Of an item's brands only the greatest can be credited, so each line stays one row.
    items = tables.catalog_items(spark, base).groupBy("item_id").agg(F.max("brand_name").alias("brand_name"))
    credited = sessions.credited_brands(enrich.attach_brands(views, items), checkout_url)
    return credited.groupBy("brand_name").agg(
        F.sum("goals").alias("checkouts"), F.count(F.lit(1)).alias("sessions")
    )
