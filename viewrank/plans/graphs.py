"""Brand graphs: centrality in the visitor-transition graph, audience clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.operators import graph
from viewrank.plans.analytics import STRONG_AUDIENCE, _session_brands, brand_transition_counts, co_view_pairs
from viewrank.plans.rankings import load_branded_views


def brand_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of brands over visitors' moves from one brand to the next (damping 0.85)."""
    moves = brand_transition_counts(load_branded_views(spark, base)).filter(
        F.col("from_brand").isNotNull() & F.col("to_brand").isNotNull()
    )
    edges = moves.select(
        F.col("from_brand").alias("src"), F.col("to_brand").alias("dst"), F.col("transitions").alias("weight")
    )
    return graph.pagerank(edges).select(F.col("node").alias("brand_name"), "score")


def brand_communities(spark: SparkSession, base: str, min_sessions: int = STRONG_AUDIENCE) -> DataFrame:
    """Clusters of brands joined by at least ``min_sessions`` shared visitors."""
    pairs = _session_brands(spark, base)
    nodes = pairs.select(F.col("brand_name").alias("node")).distinct()
    strong = co_view_pairs(pairs).filter(F.col("sessions") >= F.lit(min_sessions))
    labels = graph.connected_components(nodes, strong.select(F.col("brand_a").alias("a"), F.col("brand_b").alias("b")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("brand_name"), "component", "size")
