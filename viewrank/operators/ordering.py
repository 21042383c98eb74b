"""Consecutive numbering over a global order, spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewrank.sources.tables import stored

_ROW_BITS = 33


def number_in_order(df: DataFrame, order: Sequence[Column], col: str = "position") -> DataFrame:
    """Add a 1-based ``col`` numbering rows in ``order`` over the whole table.

    ``row_number()`` over an unpartitioned window would run in one task.  Here
    the table is range-partitioned by the sort (a distributed sort), rows are
    numbered inside their partition, and each partition's offset is the running
    total of the row counts before it: a table of one row per partition, which
    is broadcast back.  The sorted rows are written to the shared folder once,
    so the counts and the rows cannot disagree about which partition a row is
    in.  Rows tied on every sort key are numbered in any order.
    """
    ordered = stored(df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id()), "numbering")
    tagged = ordered.withColumns(
        {
            "__part": F.shiftright("__mid", _ROW_BITS),
            "__row": F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    )
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "__part")
    return numbered.withColumn(col, F.col("__offset") + F.col("__row") + F.lit(1)).drop(
        "__mid", "__part", "__row", "__offset"
    )


def number_between_cuts(df: DataFrame, keys: Sequence[Column], col: str = "position") -> DataFrame:
    """Add a 1-based ``col`` numbering rows by rising ``keys``, without storing the sorted table.

    A first job deals the keys over ranges and keeps of each range its least
    key and its number of rows: one row per range, all that reaches the caller.
    These cut points are fixed in the plan, so a row's range and the rows
    before that range are the same however often a task is run again, as long
    as ``df`` yields the same rows.  Each range is then sorted and numbered on
    its own.

    Nulls come first in ``keys``; ``rising`` and ``falling`` put them last.
    Rows tied on every key are numbered in any order.
    """
    key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)])
    dealt = df.select(key.alias("key")).repartitionByRange("key").withColumn("part", F.spark_partition_id())
    ranges = dealt.groupBy("part").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
    found = sorted(ranges.collect(), key=lambda r: r["part"])
    if not found:
        return df.withColumn(col, F.lit(0).cast("long"))
    before = [0, *accumulate(r["n"] for r in found)]
    cuts = F.array(*[F.struct(*map(F.lit, r["first"])) for r in found]).cast(T.ArrayType(ranges.schema["first"].dataType))
    # Binary search for the last cut point that is not beyond the key.
    steps = F.array(*[F.lit(1 << b) for b in reversed(range((len(found) - 1).bit_length()))] or [F.lit(0)])
    at = F.reduce(steps, F.lit(0), lambda i, step: F.when(F.get(cuts, i + step) <= key, i + step).otherwise(i))
    inside = Window.partitionBy("__range").orderBy(*keys)
    rows_before = F.get(F.array(*[F.lit(n).cast("long") for n in before]), F.col("__range"))
    return df.withColumn("__range", at).withColumn(col, rows_before + F.row_number().over(inside)).drop("__range")


def falling(number: Column) -> tuple[Column, Column]:
    """Keys that order an integer from the largest to the smallest, then nulls."""
    return number.isNull(), F.bitwise_not(number)


def rising(value: Column) -> tuple[Column, Column]:
    """Keys that order a value from the smallest to the largest, then nulls."""
    return value.isNull(), value
