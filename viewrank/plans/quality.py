"""Log-feed and catalog health reports, popularity and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions import item_key, local_day, millis
from viewrank.operators import dwell as dwell_ops
from viewrank.operators import enrich, names, quality
from viewrank.plans.rankings import TOP_X, load_branded_views, top_brands_by_count
from viewrank.sources import tables

POPULAR_ITEMS = 100
HEAVY_SHARE = 0.01
# Relative standard deviation of the distinct-visitor sketch (HyperLogLog++).
SKETCH_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def view_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every raw view with its first rejection reason, or null when usable."""
    return quality.classify_views(tables.page_views(spark, base))


def dedupe_views(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct delivered log row, with its number of copies."""
    return quality.delivery_copies(tables.page_views(spark, base))


def duplicate_delivery_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered day: rows, distinct rows and extra copies."""
    copies = quality.delivery_copies(tables.page_views(spark, base))
    per = copies.groupBy(F.col("partition").try_cast("date").alias("partition")).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per.withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))


def late_view_report(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered day: how many views belong to another local day, and how late."""
    return quality.late_views(tables.page_views(spark, base))


def view_local_day(spark: SparkSession, base: str) -> DataFrame:
    """Each view's local calendar day at UTC+3, compared with its folder day."""
    raw = tables.page_views(spark, base)
    rows = raw.select(
        "session_id",
        millis("timestamp").alias("ts_ms"),
        F.col("partition").try_cast("date").alias("partition"),
    ).withColumn("local_day", local_day("ts_ms"))
    return rows.select(
        "session_id",
        "ts_ms",
        "local_day",
        "partition",
        (F.col("local_day") == F.col("partition")).alias("same_day"),
    )


def unmatched_url_report(spark: SparkSession, base: str) -> DataFrame:
    """URL keys matching no dictionary item, with their views and visitors."""
    flagged = quality.with_match_flag(tables.page_views(spark, base), tables.catalog_items(spark, base))
    return (
        flagged.filter(~F.col("matched"))
        .groupBy("item_key")
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("session_id").alias("sessions"))
    )


def catalog_coverage_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered day, the share of views whose item the dictionary knows."""
    flagged = quality.with_match_flag(tables.page_views(spark, base), tables.catalog_items(spark, base))
    per = flagged.groupBy(F.col("partition").try_cast("date").alias("partition")).agg(
        F.count(F.lit(1)).alias("views"), F.count(F.when(F.col("matched"), True)).alias("matched")
    )
    return per.withColumn("coverage", (F.col("matched") / F.col("views")).cast("double"))


def dictionary_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Item ids that the dictionary maps to more than one brand."""
    return quality.dictionary_conflicts(tables.catalog_items(spark, base))


def item_popularity_top(spark: SparkSession, base: str, top_k: int = POPULAR_ITEMS) -> DataFrame:
    """The most viewed item keys with the brands the dictionary gives them.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``top_k``), and brands are attached to those keys only.
    """
    views = tables.page_views(spark, base).filter(F.col("url").isNotNull())
    counts = views.groupBy(item_key("url").alias("item_key")).agg(F.count(F.lit(1)).alias("views"))
    top = counts.orderBy(F.desc("views"), F.asc("item_key")).limit(top_k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("views"), F.asc("item_key"))))
    brands = (
        tables.catalog_items(spark, base)
        .groupBy(F.col("item_id").alias("item_key"))
        .agg(F.array_sort(F.collect_set("brand_name")).alias("brands"))
    )
    out = ranked.join(brands, "item_key", "left")
    return out.select(
        "item_key",
        "views",
        F.coalesce("brands", F.array().cast("array<string>")).alias("brands"),
        "rank",
    )


def heavy_hitter_items(spark: SparkSession, base: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Item keys taking at least ``share`` of all views with a URL, in one pass.

    Spark's frequent-items sketch tracks 20,000 keys per task, whatever the
    size of the log.  It never underestimates, so every key at ``share`` is
    reported, and overestimates by under 0.05% of all views.
    """
    views = tables.page_views(spark, base).filter(F.col("url").isNotNull()).select(item_key("url").alias("key"))
    most = int(2 / share)  # more keys than can reach the share
    sketch = views.agg(F.count("key").alias("n"), F.expr(f"approx_top_k(key, {most}, 20000)").alias("top"))
    hits = sketch.select("n", F.inline("top"))
    return hits.filter(F.col("count") >= F.lit(share) * F.col("n")).select(
        F.col("item").alias("item_key"), F.col("count").cast("double").alias("views_est")
    )


def approx_sessions_per_brand(spark: SparkSession, base: str, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct visitors per brand from a HyperLogLog++ sketch per brand."""
    views = load_branded_views(spark, base).filter(F.col("session_id").isNotNull())
    return views.groupBy("brand_name").agg(
        F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions_est")
    )


def approx_dwell_quantiles(
    spark: SparkSession, base: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of measured dwell per brand.

    ``percentile_approx`` keeps a mergeable quantile summary per brand and task,
    so a hot brand never gathers its values in one place; every returned value
    is an actual dwell.
    """
    linked = dwell_ops.with_next_view(dwell_ops.view_columns(load_branded_views(spark, base)))
    gaps = linked.filter(F.col("has_next")).withColumn("dwell", F.try_subtract("next_ts_ms", "ts_ms"))
    gaps = gaps.filter(F.col("dwell").isNotNull())
    q = F.percentile_approx("dwell", [0.5, 0.9, 0.99], accuracy)
    per = gaps.groupBy("brand_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select(
        "brand_name",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def brand_name_normalization(spark: SparkSession, base: str) -> DataFrame:
    """Every raw brand spelling of the brand list and dictionary with its canonical name."""
    return names.canonical_names(tables.brand_names(spark, base), tables.catalog_items(spark, base))


def ranked_brands_by_views_canonical(spark: SparkSession, base: str, top_x: int = TOP_X) -> DataFrame:
    """The by-count ranking after merging brand spellings into canonical names."""
    dictionary = tables.catalog_items(spark, base)
    mapping = names.canonical_names(tables.brand_names(spark, base), dictionary)
    canonical = names.canonical_dictionary(dictionary, mapping)
    views = enrich.branded_views(tables.page_views(spark, base), canonical)
    return top_brands_by_count(views, top_x)


def catalog_brand_spelling_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per canonical brand, dictionary rows spelled otherwise, to guide catalog clean-up.

    ``rows`` are the dictionary rows of the brand, ``drifted`` those whose raw
    name is not exactly the canonical one, ``spellings`` the distinct raw names.
    Null and blank names have no canonical brand and are left out.
    """
    dictionary = tables.catalog_items(spark, base)
    mapping = names.canonical_names(tables.brand_names(spark, base), dictionary)
    lookup = mapping.withColumnRenamed("raw", "brand_name")
    if enrich.fits_broadcast(lookup, names.MAX_BROADCAST_SPELLINGS):
        lookup = F.broadcast(lookup)
    rows = dictionary.join(lookup, "brand_name")
    return rows.groupBy(F.col("canonical").alias("brand_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("brand_name") != F.col("canonical"), True)).alias("drifted"),
        F.countDistinct(F.col("brand_name").alias("raw")).alias("spellings"),
    )
