"""Time spent per view: the gap until the visitor's next view.

A gap is credited to the earlier view.  Views of a visitor are ordered by time
(missing times first), then URL and brand (missing first), in code-point order.
What the last view of a visitor earns is the ``tail`` choice:

``"legacy"``
    The end is the ``as_of`` instant in *seconds* minus the view's
    milliseconds: the unit slip of the legacy by-time report, kept so its
    rankings can be reproduced.  The last-viewed brand sinks to the bottom of its visitor.
``"as_of"``
    The end is the ``as_of`` instant in milliseconds.
``"zero"``
    The last view earns nothing; time is measured gaps only.  Recommended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions import time_bucket
from viewrank.operators.neighbors import with_neighbors

TAILS = ("legacy", "as_of", "zero")
# Default slice of a visitor's time line for the neighbour windows: one minute.
# A visitor holding a third of a month of a 100 TB log still fills a slice
# with under a gigabyte; sparse visitors' slices hold one or two views, which
# all pass the small second window as slice edges.
SLICE_MS = 60_000
# A visitor with more views is sorted slice by slice, by many tasks.
HEAVY_VIEWS = 1_000_000
VISITOR_BUCKETS = 1 << 22


def as_of_millis(as_of: dt.datetime | int | None) -> int:
    """An instant as epoch milliseconds; ``None`` is now, read once here."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, int):
        return as_of
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return int(as_of.timestamp() * 1000)


def view_order(ts: str = "ts_ms") -> list[Column]:
    return [F.asc_nulls_first(ts), F.asc_nulls_first("url"), F.asc_nulls_first("brand_name")]


VIEW_KEY = ["session_id", "ts_ms", "url", "brand_name"]


def view_columns(views: DataFrame) -> DataFrame:
    """Only what orders a visitor's views; the neighbour windows then shuffle and sort less."""
    return views.select(*VIEW_KEY)


def view_slice(slice_ms: int = SLICE_MS) -> Column:
    """The slice of a view in its visitor's order: its minute, or its URL when untimed.

    Views without a time come first and are ordered by URL, so their URL keeps
    slices in view order; a visitor's untimed views then spread over slices too.
    """
    untimed_url = F.when(F.col("ts_ms").isNull(), F.coalesce(F.col("url"), F.lit(""))).otherwise(F.lit(""))
    return F.struct(time_bucket("ts_ms", slice_ms).alias("t"), untimed_url.alias("u"))


def heavy_buckets(views: DataFrame, heavy_views: int = HEAVY_VIEWS) -> DataFrame | None:
    """Hash buckets of visitors that hold over ``heavy_views`` rows; None if there are none.

    The counts are a sketch of fixed size, however many visitors there are.
    They never fall short of a visitor's rows, so none is missed; a light
    visitor may share a heavy one's bucket, which changes the plan alone.
    """
    counts = views.groupBy(visitor_bucket().alias("bucket")).count().filter(F.col("count") > heavy_views)
    found = [(r["bucket"],) for r in counts.collect()]
    return views.sparkSession.createDataFrame(found, "bucket int") if found else None


def visitor_bucket() -> Column:
    return F.pmod(F.xxhash64("session_id"), F.lit(VISITOR_BUCKETS)).cast("int")


def with_next_view(
    views: DataFrame,
    carry: tuple[str, ...] = ("ts_ms",),
    slice_ms: int = SLICE_MS,
    want_prev: bool = False,
    heavy_views: int = HEAVY_VIEWS,
    line: tuple[str, ...] = (),
) -> DataFrame:
    """Each view with the next (and optionally previous) view of its visitor.

    Visitors of up to ``heavy_views`` views pass one window; only heavier ones
    are cut into slices of ``slice_ms``, which takes a second window.

    Columns beyond the ordering keys are carried through the windows and,
    because the order must be total, break ties; project them away first
    (``view_columns``) when they are not needed.

    Views of a visitor that differ in the columns ``line`` are on time lines of their own.
    """

    def linked(rows: DataFrame, bucket: Column | None) -> DataFrame:
        if line and bucket is None:
            # All lines of a visitor in one task, so that sums by visitor need no further shuffle.
            rows = rows.repartition("session_id")
        return with_neighbors(
            rows,
            key=["session_id", *line],
            order=view_order(),
            order_names=["ts_ms", "url", "brand_name"],
            bucket=bucket,
            carry=list(carry),
            want_next=True,
            want_prev=want_prev,
        )

    heavy = heavy_buckets(views, heavy_views)
    if heavy is None:
        return linked(views, None)
    # A few rows for each of the fixed number of buckets, so their size has a bound.
    of = visitor_bucket() == F.col("bucket")
    light = views.join(F.broadcast(heavy), of, "left_anti")
    return linked(light, None).unionByName(linked(views.join(F.broadcast(heavy), of, "left_semi"), view_slice(slice_ms)))


def with_dwell(
    views: DataFrame,
    tail: str = "zero",
    as_of: dt.datetime | int | None = None,
    cap_ms: int | None = None,
    slice_ms: int = SLICE_MS,
    line: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``dwell``: next view's time minus this view's (null if either is null).

    ``cap_ms`` limits every measured gap, so overnight idling does not count.
    ``line`` as for ``with_next_view``.
    """
    if tail not in TAILS:
        raise ValueError(f"tail must be one of {TAILS}, not {tail!r}")
    linked = with_next_view(views, slice_ms=slice_ms, line=line)
    gap = F.try_subtract(F.col("next_ts_ms"), F.col("ts_ms"))
    if cap_ms is not None:
        gap = F.least(gap, F.lit(cap_ms))
    if tail == "zero":
        last = F.when(F.col("ts_ms").isNotNull(), F.lit(0).cast("bigint"))
    else:
        end_ms = as_of_millis(as_of)
        end = end_ms // 1000 if tail == "legacy" else end_ms
        last = F.try_subtract(F.lit(end).cast("bigint"), F.col("ts_ms"))
    dwell = F.when(F.col("has_next"), gap).otherwise(last)
    return linked.withColumn("dwell", dwell).drop("next_ts_ms", "has_next", "has_prev")


def pair_totals(
    views: DataFrame,
    tail: str = "legacy",
    as_of: dt.datetime | int | None = None,
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """Per (session, brand): view rows ``count`` and ``time`` with ``tail``, in one pass.

    The dwell step keeps one row per view, so counting its rows gives the
    by-count metric too: both reports need one scan and one neighbour pass.
    """
    dwell = with_dwell(view_columns(views), tail=tail, as_of=as_of, slice_ms=slice_ms)
    return dwell.groupBy("session_id", "brand_name").agg(
        F.count(F.lit(1)).alias("count"), F.try_sum("dwell").alias("time")
    )
