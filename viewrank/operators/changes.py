"""What changes in each visitor's top brands from one report to the next."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

CHANGES = "run_date string, session_id string, brand_name string, old_rank int, new_rank int"
_BATCH_ROWS = 10_000


def rank_changes(daily: DataFrame, top_x: int) -> DataFrame:
    """Rank changes after each day, from ``(session_id, run_date, brand_name, count)``.

    ``count`` is the day's views; each day's report ranks a visitor's brands by
    all views up to then, ties by brand, no brand last.  A rank is null where
    the brand is not in that report.  Visitors are spread over tasks and read
    in order of the day, so a task holds one visitor's totals at a time: one
    number per brand.
    """
    ordered = daily.select("session_id", "run_date", "brand_name", "count")
    ordered = ordered.repartition("session_id").sortWithinPartitions("session_id", "run_date")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = changes((row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))), top_x)
        kinds = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.int32()]
        names = ["run_date", "session_id", "brand_name", "old_rank", "new_rank"]
        while rows := list(islice(found, _BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return ordered.mapInArrow(run, CHANGES)


def changes(rows: Iterable[tuple], top_x: int) -> Iterator[tuple]:
    """Changes from rows sorted by visitor and day.

    Views only add up, so a brand enters the top only on a day it is viewed:
    the day's brands and the previous top are all that need ranking.
    """
    for session, visitor_rows in groupby(rows, key=itemgetter(0)):
        totals: dict = {}
        old: dict = {}
        for day, day_rows in groupby(visitor_rows, key=itemgetter(1)):
            candidates = set(old)
            for _, _, brand, count in day_rows:
                totals[brand] = totals.get(brand, 0) + count
                candidates.add(brand)
            top = heapq.nsmallest(top_x, candidates, key=lambda b: (-totals[b], b is None, b or ""))
            new = {brand: rank for rank, brand in enumerate(top, 1)}
            for brand in old.keys() | new.keys():
                if old.get(brand) != new.get(brand):
                    yield day, session, brand, old.get(brand), new.get(brand)
            old = new
