"""Seeded synthetic dictionaries, visitor ids and clickstreams, built on Spark.

Every random choice is a hash of the seed and the row's own key (``draw``), so
the same seed gives the same rows however the work is partitioned, and any
size can be generated in parallel.  Timing follows the test-mode sample data:
per day (and lane) a clock starts at local midnight and steps by 10 to 70
seconds; each step before the next midnight is one view of a uniformly drawn
visitor and item.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions import BASE_URL, MS_PER_DAY, SITE_OFFSET_MS
from viewrank.operators.enrich import fits_broadcast
from viewrank.operators.ordering import number_in_order

MIN_ITEMS, MAX_ITEMS = 2, 5
MIN_GAP_MS, GAP_SPAN_MS = 10_000, 60_000
# A day holds at most this many steps of the smallest gap.
MAX_STEPS_PER_DAY = MS_PER_DAY // MIN_GAP_MS
MAX_BROADCAST_SESSIONS = 5_000_000


def draw(seed: int, tag: str, *keys: Column) -> Column:
    """A non-negative 60-bit pseudo-random BIGINT from the seed, a tag and row keys."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def clean_brands(brands: DataFrame) -> DataFrame:
    """Brand list lines trimmed, blank lines dropped, each name once."""
    trimmed = F.regexp_replace(F.col("brand_name"), r"^\s+|\s+$", "")
    names = brands.select(trimmed.alias("brand_name"))
    return names.filter(F.col("brand_name") != "").distinct()


def generate_dictionary(brands: DataFrame, seed: int) -> DataFrame:
    """Two to five items per brand; an id is up to four leading characters plus 1..n.

    When ids collide, the greatest brand name (code point order) keeps the id.
    """
    names = clean_brands(brands)
    n = F.lit(MIN_ITEMS) + F.pmod(draw(seed, "items", F.col("brand_name")), F.lit(MAX_ITEMS - MIN_ITEMS + 1))
    items = names.withColumn("n", F.explode(F.sequence(F.lit(1), n.cast("int"))))
    items = items.withColumn("item_id", F.concat(F.substring("brand_name", 1, 4), F.col("n").cast("string")))
    return items.groupBy("item_id").agg(F.max("brand_name").alias("brand_name")).select("brand_name", "item_id")


def generate_sessions(spark: SparkSession, n_sessions: int, seed: int) -> DataFrame:
    """``n_sessions`` visitor ids of 26 characters, hex groups 8-4-4-4-2, indexed 0..n-1."""
    ids = spark.range(n_sessions).withColumnRenamed("id", "session_index")
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("session"), F.col("session_index").cast("string")))
    parts = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 2))]
    return ids.select("session_index", F.concat_ws("-", *parts).alias("session_id"))


def generate_logs(
    spark: SparkSession,
    dictionary: DataFrame,
    sessions: DataFrame,
    seed: int,
    start_day: dt.date = dt.date(2024, 1, 1),
    days: int = 31,
    lanes: int = 1,
    base_url: str = BASE_URL,
    offset_ms: int = SITE_OFFSET_MS,
) -> DataFrame:
    """A clickstream of ``days`` local days with ``lanes`` independent clocks each.

    Returns ``session_id, url, timestamp`` (epoch ms) and ``partition`` (the
    local day as DATE).  ``sessions`` needs ``session_index`` 0..n-1 and
    ``session_id``.  The running clock is a window over one (day, lane) -- at
    most 8,640 steps -- so days and lanes are generated in parallel.
    """
    steps = spark.range(days * lanes * MAX_STEPS_PER_DAY)
    per_day = lanes * MAX_STEPS_PER_DAY
    grid = steps.select(
        F.floor(F.col("id") / F.lit(per_day)).alias("day_index"),
        F.floor(F.pmod(F.col("id"), F.lit(per_day)) / F.lit(MAX_STEPS_PER_DAY)).alias("lane"),
        F.pmod(F.col("id"), F.lit(MAX_STEPS_PER_DAY)).alias("step"),
    )
    gap = F.lit(MIN_GAP_MS) + F.pmod(
        draw(seed, "gap", F.col("day_index"), F.col("lane"), F.col("step")), F.lit(GAP_SPAN_MS)
    )
    w = Window.partitionBy("day_index", "lane").orderBy("step").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    clock = grid.withColumn("offset", F.sum(gap).over(w)).filter(F.col("offset") < F.lit(MS_PER_DAY))

    n_sessions = sessions.count()
    items = number_in_order(dictionary.select("item_id"), [F.asc("item_id")], "item_index")
    n_items = items.count()
    if n_sessions == 0 or n_items == 0:
        raise ValueError("need at least one session and one item")
    picks = clock.select(
        "day_index",
        "offset",
        F.pmod(draw(seed, "who", F.col("day_index"), F.col("lane"), F.col("step")), F.lit(n_sessions)).alias(
            "session_index"
        ),
        (F.pmod(draw(seed, "what", F.col("day_index"), F.col("lane"), F.col("step")), F.lit(n_items)) + 1).alias(
            "item_index"
        ),
    )
    items = F.broadcast(items) if fits_broadcast(items, MAX_BROADCAST_SESSIONS) else items
    who = sessions.select("session_index", "session_id")
    who = F.broadcast(who) if n_sessions <= MAX_BROADCAST_SESSIONS else who
    views = picks.join(who, "session_index").join(items, "item_index")
    start_ms = (start_day - dt.date(1970, 1, 1)).days * MS_PER_DAY - offset_ms
    return views.select(
        "session_id",
        F.concat(F.lit(base_url), F.col("item_id")).alias("url"),
        (F.lit(start_ms) + F.col("day_index") * F.lit(MS_PER_DAY) + F.col("offset")).alias("timestamp"),
        F.date_add(F.lit(start_day.isoformat()).cast("date"), F.col("day_index").cast("int")).alias("partition"),
    )
