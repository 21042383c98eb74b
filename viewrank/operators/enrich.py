"""Typing raw page views and looking up their brands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from viewrank.functions import item_key, millis

# A dictionary with at most this many rows is broadcast to every task; a
# larger one takes a shuffle join, where adaptive execution splits hot items.
MAX_BROADCAST_ITEMS = 2_000_000
# The same goes for a table of few but long rows: every task would hold a copy.
MAX_BROADCAST_BYTES = 256 << 20


def typed_views(page_views: DataFrame) -> DataFrame:
    """Raw log rows with ``ts_ms`` (epoch ms or null) and ``partition`` as DATE."""
    return page_views.select(
        "session_id",
        "url",
        millis(F.col("timestamp").cast("string")).alias("ts_ms"),
        F.col("partition").try_cast("date").alias("partition"),
    )


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` provably has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap however
    large the table is.
    """
    varying = [f.name for f in df.schema.fields if not isinstance(f.dataType, (NumericType, BooleanType, DatetimeType))]
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in varying), F.lit(8 * len(df.columns)))
    seen = df.limit(max_rows + 1).select(size.cast("long").alias("size")).agg(F.count("*"), F.sum("size")).first()
    return seen[0] <= max_rows and (seen[1] or 0) <= max_bytes


def attach_brands(
    views: DataFrame,
    dictionary: DataFrame,
    prefix_len: int = 18,
    broadcast: bool | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Left-join views to the dictionary on the item id cut from the URL.

    The match is exact and case-sensitive.  Unmatched views keep a null brand;
    an item id listed k times yields k rows.  ``broadcast=None`` broadcasts the
    dictionary only after checking its size.
    """
    keyed = views.withColumn("item_id", item_key("url", prefix_len))
    lookup = dictionary.select("item_id", "brand_name")
    if broadcast is None:
        broadcast = fits_broadcast(lookup, max_broadcast_rows)
    if broadcast:
        lookup = F.broadcast(lookup)
    return keyed.join(lookup, "item_id", "left")


def branded_views(
    page_views: DataFrame,
    dictionary: DataFrame,
    prefix_len: int = 18,
    broadcast: bool | None = None,
) -> DataFrame:
    """Every view row after matching: session, url, item key, time, day, brand."""
    return attach_brands(typed_views(page_views), dictionary, prefix_len, broadcast).select(
        "session_id", "url", "item_id", "ts_ms", "partition", "brand_name"
    )
