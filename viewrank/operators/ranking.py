"""Per-visitor brand metrics and top-X ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def brand_views(views: DataFrame) -> DataFrame:
    """Views per (session, brand); every row counts, repeats and fan-out too."""
    return views.groupBy("session_id", "brand_name").agg(F.count(F.lit(1)).alias("count"))


def brand_time(dwell: DataFrame) -> DataFrame:
    """Sum of dwell per (session, brand); null when every dwell is null or the sum is beyond BIGINT."""
    return dwell.groupBy("session_id", "brand_name").agg(F.try_sum("dwell").alias("time"))


def top_per_group(
    scores: DataFrame,
    group: Sequence[str],
    metric: str,
    tiebreak: str,
    top_x: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..top_x inside each group, by metric descending.

    Ranks are never shared: ties go to the smaller ``tiebreak`` value (code
    point order), nulls last.  A group with fewer rows keeps them all.  The
    filter on a literal lets Catalyst plan a ``WindowGroupLimit``, which keeps
    only the top rows of each group before the final window.
    """
    w = Window.partitionBy(*group).orderBy(F.desc_nulls_last(metric), F.asc_nulls_last(tiebreak))
    ranked = scores.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter(F.col(rank_col) <= F.lit(int(top_x)))


def top_brands(scores: DataFrame, metric: str, top_x: int = 5) -> DataFrame:
    """Each session's ``top_x`` brands by ``metric``."""
    return top_per_group(scores, ["session_id"], metric, "brand_name", top_x).select(
        "session_id", "brand_name", metric, "rank"
    )
