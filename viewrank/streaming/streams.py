"""Structured Streaming versions of the rankings, hourly counts, visits and ingest.

Each ``start_*`` function opens a file stream over a landing folder, starts a
query with its own checkpoint folder and returns the ``StreamingQuery``; the
matching ``read_*`` gives the current result.  Restarting with the same
checkpoint resumes where the stream stopped: source files are tracked by the
checkpoint, and every per-batch write is keyed by the batch id, so a replayed
batch rewrites the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewrank.operators import enrich
from viewrank.operators.ranking import brand_views, top_brands
from viewrank.plans.rankings import TOP_X
from viewrank.sources import files, log_lines
from viewrank.streaming.incremental import DailyLog
from viewrank.streaming.state import LatestGroups, MergedTable, without_keys

RAW_VIEWS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("session_id", "url", "timestamp", "partition")]
)
RAW_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
# Views before this instant (2023-12-01T00:00:00Z) are not part of the live log.
LIVE_SINCE_MS = 1_701_388_800_000
WATERMARK = "3 days"
VISIT_IDLE = "1800000 milliseconds"
# Puts a task's views together into visits before they are shuffled.
MERGE_LOCALLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def _source(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------------ rankings


def start_ranked_views_stream(
    spark: SparkSession,
    landing: str,
    dictionary: DataFrame,
    out: str,
    checkpoint: str,
    top_x: int = TOP_X,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each session's top brands by views current as views stream in.

    Each micro-batch adds its own counts per (session, brand) to a standing
    table under ``out`` and ranks only the sessions among them anew.  The table
    is the stream's state: it lies in files, so it need not fit in memory, and
    a replayed batch replaces what it added before.  Nothing is dropped as late.
    """
    source = _source(spark, landing, RAW_VIEWS, files_per_batch)
    broadcast = enrich.fits_broadcast(dictionary.select("item_id", "brand_name"), enrich.MAX_BROADCAST_ITEMS)
    totals = MergedTable(spark, f"{out}/counts", ["session_id", "brand_name"], {"count": F.sum})
    ranking = LatestGroups(spark, f"{out}/ranking", "session_id")

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals.add(brand_views(enrich.branded_views(batch, dictionary, broadcast=broadcast)), batch_id)
        ranking.replace(top_brands(totals.changed_groups(batch_id, "session_id"), "count", top_x), batch_id)

    return _start(source.writeStream.foreachBatch(publish), checkpoint, available_now)


def start_ranked_time_stream(
    spark: SparkSession,
    landing: str,
    dictionary: DataFrame,
    out: str,
    checkpoint: str,
    top_x: int = TOP_X,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each session's top brands by measured time current, in any arrival order.

    A view may land between two earlier ones and split their gap.  Each
    micro-batch is put between the stored views as a delivered folder of
    ``DailyLog`` is, and only the sessions it touched are ranked anew.
    """
    source = _source(spark, landing, RAW_VIEWS, files_per_batch)
    log = DailyLog(spark, f"{out}/log", dictionary, top_x, tail="zero")
    ranking = LatestGroups(spark, f"{out}/ranking", "session_id")

    def publish(batch: DataFrame, batch_id: int) -> None:
        log.process(str(batch_id), batch)
        ranking.replace(top_brands(log.changed_totals(), "time", top_x), batch_id)

    writer = source.writeStream.foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def read_ranking(spark: SparkSession, out: str) -> DataFrame:
    """The current ranking a ranking stream published under ``out``."""
    table = LatestGroups(spark, f"{out}/ranking", "session_id").read()
    if table is None:
        raise FileNotFoundError(f"no ranking published under {out}")
    return table


# ------------------------------------------------------------------ event-time windows


def _live_views(spark: SparkSession, landing: str, dictionary: DataFrame | None, files_per_batch: int):
    raw = _source(spark, landing, RAW_VIEWS, files_per_batch)
    views = enrich.branded_views(raw, dictionary) if dictionary is not None else enrich.typed_views(raw)
    # Numbers beyond what a timestamp can hold are no time, and must not stop the stream.
    time = F.when(F.abs(F.try_divide("ts_ms", F.lit(1000))) < F.lit(2**63 // 10**6), F.timestamp_millis("ts_ms"))
    timed = views.withColumn("event_time", time).withWatermark("event_time", WATERMARK)
    return timed.filter(F.col("event_time").isNotNull() & (F.col("ts_ms") >= F.lit(LIVE_SINCE_MS)))


def start_hourly_brand_views_stream(
    spark: SparkSession,
    landing: str,
    dictionary: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Views per brand and UTC hour, each window appended once the watermark closes it.

    The watermark trails the newest view time by three days, so views
    delivered up to two days late still count.
    """
    views = _live_views(spark, landing, dictionary, files_per_batch)
    hourly = views.groupBy(F.window("event_time", "1 hour"), "brand_name").agg(
        F.count(F.lit(1)).alias("views")
    )
    rows = hourly.select(
        F.unix_millis(F.col("window.start")).alias("window_start"), "brand_name", "views"
    )
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", f"{out}/hourly")
    return _start(writer, checkpoint, available_now)


def start_visits_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Visits closed after 30 idle minutes, each appended once the watermark passes it.

    A session window grows while views are at most 30 minutes apart.  Each task
    first puts its own views together, so a visitor with a large share of all
    views reaches the next task as a few visits.
    """
    views = _live_views(spark, landing, None, files_per_batch).filter(F.col("session_id").isNotNull())
    visits = views.groupBy("session_id", F.session_window("event_time", VISIT_IDLE)).agg(
        F.min("ts_ms").alias("visit_start"),
        F.max("ts_ms").alias("visit_end"),
        F.count(F.lit(1)).alias("views"),
    )
    rows = visits.select("session_id", "visit_start", "visit_end", "views")
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", f"{out}/visits")
    before = spark.conf.get(MERGE_LOCALLY)
    # A stream keeps the settings it was started with.
    spark.conf.set(MERGE_LOCALLY, "true")
    try:
        return _start(writer, checkpoint, available_now)
    finally:
        spark.conf.set(MERGE_LOCALLY, before)


# ------------------------------------------------------------------ raw file ingest


def start_log_file_ingest_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest landed log files exactly once into the typed view table.

    Each landed file holds one log file's lines.  A micro-batch parses its
    files, leaves out lines already ingested (a file landing again), and writes
    views, quarantined lines and the list of files it ingested under its batch
    id; the checkpoint records which landed files were read.
    """
    source = _source(spark, landing, RAW_LINES, files_per_batch)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = log_lines.parse_log_lines(batch)
        good = log_lines.good_views(parsed).dropDuplicates(["file", "line_no"])
        if files.path_exists(spark, f"{out}/views"):
            # Only lines of the batch's few files can have been ingested before.
            names = F.broadcast(batch.select("file").distinct())
            before = spark.read.parquet(f"{out}/views").filter(F.col("batch") < batch_id).join(names, "file", "left_semi")
            good = without_keys(good, before, ["file", "line_no"])
        good.write.mode("overwrite").parquet(f"{out}/views/batch={batch_id}")
        bad = parsed.filter(F.col("status") == "quarantined").select("file", "line_no", "reason", "text")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        batch.select("file").distinct().write.mode("overwrite").parquet(f"{out}/files/batch={batch_id}")

    writer = source.writeStream.foreachBatch(ingest)
    return _start(writer, checkpoint, available_now)


def read_ingested_views(spark: SparkSession, out: str) -> DataFrame:
    """The typed view table an ingest stream built under ``out``."""
    return spark.read.parquet(f"{out}/views").drop("batch")
