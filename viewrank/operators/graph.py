"""Iterative graph algorithms on DataFrames: PageRank and connected components.

Every step is a join and an aggregation on Spark.  Lineage is cut through the
shared checkpoint folder, so plans stay a few steps deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.sources.tables import stored


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    steps_per_round: int = 10,
    max_iter: int = 5000,
) -> DataFrame:
    """PageRank scores ``(node, score)`` of a weighted directed graph ``(src, dst, weight)``.

    s(v) = (1 - d)/N + d * (sum over u->v of s(u) w(u,v)/W(u) + D/N), where
    W(u) is u's out-weight and D the score held by nodes without out-edges.
    The terms without u are the same for every node, so s is a multiple of the
    y that solves y(v) = 1/N + d * sum y(u) w(u,v)/W(u).  The steps iterate y,
    which needs no total over all nodes, in rounds of ``steps_per_round``
    lazily chained steps, until a whole round changes y by less than ``tol`` of
    its sum; the result is scaled to sum to 1.  Raises an error if that takes
    over ``max_iter`` steps.
    """
    edges = stored(edges, "pagerank")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = stored(nodes, "pagerank")
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("W"))
    step = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("W")).alias("p"))
    step = stored(step, "pagerank")

    def advance(scores: DataFrame) -> DataFrame:
        flow = (
            step.join(scores.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("flow"))
        )
        value = F.lit(1.0 / n) + F.lit(damping) * F.coalesce("flow", F.lit(0.0))
        return nodes.join(flow, "node", "left").select("node", value.alias("score"))

    scores = nodes.withColumn("score", F.lit(1.0 / n))
    done = 0
    while True:
        following = scores
        for _ in range(steps_per_round):
            following = advance(following)
        following = stored(following, "pagerank")
        done += steps_per_round
        moved = (
            following.join(scores.withColumnRenamed("score", "before"), "node")
            .agg(F.sum(F.abs(F.col("score") - F.col("before"))).alias("change"), F.sum("score").alias("total"))
            .first()
        )
        scores = following
        if moved["change"] < tol * moved["total"]:
            return scores.select("node", (F.col("score") / F.lit(moved["total"])).alias("score"))
        if done >= max_iter:
            raise RuntimeError(f"PageRank has not converged after {done} steps: the last round moved {moved['change']}")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: each node labelled with the smallest node of its component.

    Undirected ``edges`` are ``(a, b)``; edges with a null end are ignored and
    a node without edges is alone.  The edges are rewired, never the labels of
    all nodes: a large-star step links each node's larger neighbours to its
    smallest one, a small-star step links its smaller neighbours to the
    smallest.  Both keep components whole and turn each into a star around its
    smallest node; the rounds needed grow with the logarithm of the longest
    path.  It ends when every component is a star, with no limit on rounds.
    Each round's edges are written to the shared folder, so plans stay one
    round deep and a lost executor repeats one round at most.
    """
    links = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    links = stored(links.distinct(), "components")
    while not _all_stars(links):
        links = stored(_small_star(_large_star(links)), "components")
    return nodes.select("node").join(links.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    return (
        both.join(smallest, "a")
        .filter(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether each node links to one smaller node, and no such node links on."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("up"), F.lit(False).alias("centre")).union(
        links.select(F.col("b").alias("node"), F.lit(None).cast(links.schema["b"].dataType), F.lit(True))
    )
    per_node = ends.groupBy("node").agg(
        F.min("up").alias("low"), F.max("up").alias("high"), F.max("centre").alias("centre")
    )
    return per_node.filter((F.col("low") != F.col("high")) | (F.col("centre") & F.col("low").isNotNull())).isEmpty()
