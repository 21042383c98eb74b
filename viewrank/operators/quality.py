"""Data-quality checks on the raw log and the item dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.functions import BASE_URL, item_key, local_day, millis
from viewrank.operators.enrich import MAX_BROADCAST_ITEMS, fits_broadcast

RAW_COLUMNS = ["session_id", "url", "timestamp", "partition"]
# So many different raw rows take a few hundred megabytes of a task.
ROWS_PER_TASK = 500_000


def classify_views(page_views: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Every raw row with ``ts_ms`` and the first reason it is unusable, or null.

    Reasons, in order: ``no_session``, ``bad_timestamp``, ``bad_url`` (null, or
    not starting with the exact base URL).
    """
    ts = millis("timestamp")
    url_ok = F.col("url").isNotNull() & F.startswith(F.col("url"), F.lit(base_url))
    reason = (
        F.when(F.col("session_id").isNull(), "no_session")
        .when(ts.isNull(), "bad_timestamp")
        .when(~url_ok, "bad_url")
    )
    return page_views.select(*RAW_COLUMNS, ts.alias("ts_ms"), reason.alias("reason"))


def delivery_copies(page_views: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per distinct raw row with the number of times it was delivered.

    Few rows come twice, so counting before the shuffle would only hold all
    rows of a task in memory; equal rows are brought together first.  For the
    same reason a task's memory follows its rows: a log with over
    ``rows_per_task`` rows for each shuffle partition takes more tasks.
    """
    rows = page_views.select(*RAW_COLUMNS)
    tasks = -(-rows.count() // rows_per_task)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(tasks, *RAW_COLUMNS) if tasks > usual else rows.repartition(*RAW_COLUMNS)
    return dealt.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def known_items(dictionary: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Distinct item ids of the dictionary, broadcast when provably small."""
    ids = dictionary.select("item_id").distinct()
    if broadcast is None:
        broadcast = fits_broadcast(ids, MAX_BROADCAST_ITEMS)
    return F.broadcast(ids) if broadcast else ids


def with_match_flag(page_views: DataFrame, dictionary: DataFrame, prefix_len: int = 18) -> DataFrame:
    """Raw rows with ``item_key`` and ``matched`` (some item id equals the key).

    The lookup is on distinct ids, so a duplicated id never multiplies a view.
    """
    keyed = page_views.withColumn("item_key", item_key("url", prefix_len))
    ids = known_items(dictionary).withColumn("matched", F.lit(True))
    joined = keyed.join(ids, keyed["item_key"] == ids["item_id"], "left").drop("item_id")
    return joined.withColumn("matched", F.coalesce("matched", F.lit(False)))


def late_views(page_views: DataFrame) -> DataFrame:
    """Per delivered day: views, untimed views, views of earlier and later days."""
    t = millis("timestamp")
    rows = page_views.select(F.col("partition").try_cast("date").alias("partition"), t.alias("t"))
    rows = rows.withColumn("event_day", local_day("t"))
    days_late = F.datediff("partition", "event_day")
    return rows.groupBy("partition").agg(
        F.count(F.lit(1)).alias("views"),
        F.count(F.when(F.col("t").isNull(), True)).alias("no_time"),
        F.count(F.when(F.col("event_day") < F.col("partition"), True)).alias("late"),
        F.count(F.when(F.col("event_day") > F.col("partition"), True)).alias("early"),
        F.max(F.when(F.col("event_day") < F.col("partition"), days_late)).alias("max_days_late"),
    )


def dictionary_conflicts(dictionary: DataFrame) -> DataFrame:
    """Item ids mapped to two or more distinct brands, with all their rows counted."""
    per = dictionary.groupBy("item_id").agg(
        F.array_sort(F.collect_set("brand_name")).alias("brands"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.filter(F.size("brands") >= 2)
