"""Learned models over view counts: recommendations, next-brand prediction, segments."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewrank.operators import dwell as dwell_ops
from viewrank.operators import ranking
from viewrank.operators.ordering import number_in_order
from viewrank.plans.rankings import load_branded_views
from viewrank.plans.analytics import co_view_pairs
from viewrank.sources.tables import new_run_dir, shared_dir, stored

RECOMMENDATIONS = 5
SEGMENTS = 8
MODEL_SEED = 7


def _known(views: DataFrame) -> DataFrame:
    return views.filter(F.col("session_id").isNotNull() & F.col("brand_name").isNotNull())


def _indexed(values: DataFrame, col: str, index: str) -> DataFrame:
    """Distinct values of ``col`` numbered 0..n-1 with a distributed sort."""
    distinct = values.select(col).distinct()
    return number_in_order(distinct, [F.asc(col)], index).withColumn(index, (F.col(index) - 1).cast("int"))


# ------------------------------------------------------------------ recommendations


def recommend_brands(views: DataFrame, top_k: int = RECOMMENDATIONS, rank: int = 10, seed: int = MODEL_SEED) -> DataFrame:
    """Brands a visitor has not viewed yet, by implicit-feedback ALS on view counts.

    Returns ``session_id, brand_name, score, rank``.  Visitor and brand ids
    are numbered by distributed sorts, never collected on the driver.
    """
    shared_dir(views.sparkSession)
    counts = stored(ranking.brand_views(_known(views)), "brand-views")
    users = _indexed(counts, "session_id", "user")
    items = _indexed(counts, "brand_name", "item")
    ratings = counts.join(users, "session_id").join(items, "brand_name").select(
        "user", "item", F.log1p("count").alias("strength")
    )
    als = ALS(
        rank=rank,
        maxIter=10,
        regParam=0.05,
        alpha=10.0,
        implicitPrefs=True,
        userCol="user",
        itemCol="item",
        ratingCol="strength",
        coldStartStrategy="drop",
        seed=seed,
        checkpointInterval=5,
    )
    ratings = stored(ratings, "brand-ratings")
    top = _best_unseen(als.fit(ratings), ratings, top_k)
    return top.join(users, "user").join(items, "item").select("session_id", "brand_name", "score", "rank")


def _best_unseen(model: ALSModel, ratings: DataFrame, top_k: int) -> DataFrame:
    """Each visitor's ``top_k`` best brands by score among those not viewed: ``user, item, score, rank``.

    Visitors are taken together by how many brands they viewed, up to the next
    power of two: that many and ``top_k`` more are asked for, not all brands.
    Of brands with equal scores at that limit, any may be left out.  Viewed
    brands are taken out of a visitor's list before it is spread over rows.
    """
    power = F.ceil(F.log2(F.count(F.lit(1)))).cast("int")
    seen = ratings.groupBy("user").agg(power.alias("power"), F.collect_list("item").alias("seen"))
    seen = stored(seen, "brands-seen")
    powers = sorted(r["power"] for r in seen.select("power").distinct().collect())
    parts = [model.recommendForUserSubset(seen.filter(F.col("power") == p), (1 << p) + top_k) for p in powers]
    # Without any visitor there is nothing to put together.
    recs = reduce(DataFrame.unionByName, parts or [model.recommendForUserSubset(seen, top_k)])
    unseen = F.filter("recommendations", lambda r: ~F.array_contains("seen", r["item"]))
    # Ties go to the brand with the smaller number.
    order = F.transform(unseen, lambda r: F.struct((-r["rating"]).alias("falling"), r["item"].alias("item")))
    best = F.slice(F.sort_array(order), 1, top_k)
    top = recs.join(seen.select("user", "seen"), "user").select("user", F.posexplode(best).alias("at", "r"))
    return top.select("user", "r.item", (-F.col("r.falling")).alias("score"), (F.col("at") + 1).alias("rank"))


def brand_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Five brands per visitor they have not viewed, from learned visitor and brand factors."""
    return recommend_brands(load_branded_views(spark, base))


# ------------------------------------------------------------------ next brand


def brand_steps(views: DataFrame) -> DataFrame:
    """Each view followed by another view of the visitor: ``brand_name, next_brand_name, ts_ms``."""
    linked = dwell_ops.with_next_view(dwell_ops.view_columns(views), carry=("brand_name",))
    return linked.filter(
        F.col("has_next") & F.col("brand_name").isNotNull() & F.col("next_brand_name").isNotNull()
    ).select("brand_name", "next_brand_name", "ts_ms")


def fit_next_brand(steps: DataFrame, top_k: int = 3) -> DataFrame:
    """A first-order model of the next brand: ``brand_name, next_brand, probability, rank``.

    The probabilities are the maximum-likelihood estimate of a multinomial on
    the brand just viewed -- counts of moves normalised per brand -- so
    training is one aggregation, combined map-side.
    """
    moves = steps.groupBy("brand_name", F.col("next_brand_name").alias("next_brand")).agg(
        F.count(F.lit(1)).alias("moves")
    )
    total = moves.groupBy("brand_name").agg(F.sum("moves").alias("total"))
    prob = moves.join(total, "brand_name").withColumn("probability", F.col("moves") / F.col("total"))
    return ranking.top_per_group(prob, ["brand_name"], "probability", "next_brand", top_k).select(
        "brand_name", "next_brand", "probability", "rank"
    )


def next_brand_accuracy(model: DataFrame, steps: DataFrame) -> DataFrame:
    """Share of ``steps`` whose next brand is the model's first guess, against a baseline.

    The baseline always guesses the most frequent next brand.  Brands the
    model has not seen count as misses.
    """
    first = model.filter(F.col("rank") == 1).select("brand_name", F.col("next_brand").alias("guess"))
    scored = steps.join(first, "brand_name", "left")
    popular = steps.groupBy("next_brand_name").agg(F.count(F.lit(1)).alias("n"))
    top = popular.orderBy(F.desc("n"), F.asc("next_brand_name")).limit(1).select(
        F.col("next_brand_name").alias("popular"), F.lit(1).alias("__one")
    )
    scored = scored.withColumn("__one", F.lit(1)).join(F.broadcast(top), "__one", "left")
    return scored.agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg((F.col("guess") == F.col("next_brand_name")).cast("double")).alias("accuracy"),
        F.avg((F.col("popular") == F.col("next_brand_name")).cast("double")).alias("baseline"),
    )


def next_brand_model(spark: SparkSession, base: str) -> DataFrame:
    """The next-brand model trained on all views of the log."""
    return fit_next_brand(brand_steps(load_branded_views(spark, base)))


# ------------------------------------------------------------------ segments


def brand_share_vectors(views: DataFrame) -> DataFrame:
    """Per visitor, a sparse vector of view shares over all brands (``session_id, features``).

    A visitor views few of the brands, so vectors do not grow with their number.
    """
    return _share_vectors(stored(ranking.brand_views(views), "brand-views"))


def _share_vectors(counts: DataFrame) -> DataFrame:
    """``brand_share_vectors`` from the views per (session, brand)."""
    brands = _indexed(counts.filter(F.col("brand_name").isNotNull()), "brand_name", "item")
    n = brands.count()
    # Views of no known brand count in the total alone.
    viewed = F.when(F.col("item").isNotNull(), F.struct("item", "count"))
    visitors = counts.filter(F.col("session_id").isNotNull()).join(F.broadcast(brands), "brand_name", "left")
    visitors = visitors.groupBy("session_id").agg(
        F.sum("count").alias("total"), F.sort_array(F.collect_list(viewed)).alias("viewed")
    )
    # Written field by field as a sparse vector is stored, and read back as one: no row passes through Python.
    sparse = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(n).cast("int").alias("size"),
        F.col("viewed.item").alias("indices"),
        F.transform("viewed", lambda v: v["count"] / F.col("total")).alias("values"),
    )
    path = new_run_dir(counts.sparkSession, "brand-shares")
    visitors.select("session_id", sparse.alias("features")).write.parquet(path)
    schema = T.StructType([T.StructField("session_id", T.StringType()), T.StructField("features", VectorUDT())])
    return counts.sparkSession.read.schema(schema).parquet(path)


def segment_sessions(views: DataFrame, k: int = SEGMENTS, seed: int = MODEL_SEED) -> DataFrame:
    """``session_id, segment``: k-means clusters of visitors' brand-share profiles."""
    return _clustered(brand_share_vectors(views), k, seed)


def _clustered(vectors: DataFrame, k: int = SEGMENTS, seed: int = MODEL_SEED) -> DataFrame:
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(vectors)
    return model.transform(vectors).select("session_id", "segment")


def session_segments(spark: SparkSession, base: str) -> DataFrame:
    """Visitors clustered into eight segments by their brand shares."""
    return segment_sessions(load_branded_views(spark, base))


def affinity_by_segment(views: DataFrame, segments: DataFrame) -> DataFrame:
    """Lift of each brand pair among the visitors of each segment.

    ``segments`` gives each visitor one ``segment``.  A pair has a row in every
    segment where a visitor viewed both brands; the counts behind the lift are
    returned with it.
    """
    brands = _known(views).select("session_id", "brand_name").distinct()
    # Numbers in the order of the names: every task counts most pairs there are, and must hold them in memory.
    numbers = _indexed(brands, "brand_name", "item")
    brands = brands.join(F.broadcast(numbers), "brand_name").join(segments, "session_id")
    brands = stored(brands.select("session_id", "segment", F.col("item").alias("brand_name")), "segment-brands")
    sizes = brands.groupBy("segment").agg(F.countDistinct("session_id").alias("segment_sessions"))
    reach = brands.groupBy("segment", "brand_name").agg(F.count(F.lit(1)).alias("n"))
    reach = reach.withColumnRenamed("brand_name", "item").join(F.broadcast(numbers), "item")
    of_a, of_b = (
        reach.select("segment", F.col("item").alias(f"brand_{x}"), F.col("brand_name").alias(f"name_{x}"), F.col("n").alias(f"sessions_{x}"))
        for x in "ab"
    )
    pairs = co_view_pairs(brands, within=["segment"])
    pairs = pairs.join(of_a, ["segment", "brand_a"]).join(of_b, ["segment", "brand_b"]).join(sizes, "segment")
    lift = F.col("sessions") * F.col("segment_sessions") / (F.col("sessions_a") * F.col("sessions_b"))
    names = [F.col("name_a").alias("brand_a"), F.col("name_b").alias("brand_b")]
    return pairs.select("segment", *names, "sessions", "sessions_a", "sessions_b", "segment_sessions", lift.alias("lift"))


def brand_affinity_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Brand pairs that go together within each visitor segment, to target campaigns."""
    counts = stored(ranking.brand_views(_known(load_branded_views(spark, base))), "brand-views")
    return affinity_by_segment(counts, _clustered(_share_vectors(counts)))
