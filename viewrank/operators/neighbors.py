"""Previous and next row of an ordered group, without one task per group.

``lead``/``lag`` over ``Window.partitionBy(session)`` sorts a whole visitor in
one task, so a crawler holding a large share of all views becomes a straggler
(adaptive execution does not split windows).  Here each group is cut into
slices (``bucket``, a value that never decreases along the order, such as the
hour of the view).  Rows get their neighbours inside their slice; only the
first and last row of every slice go through a second, much smaller window
over the group, which links each slice to the one before and after it.  The
two parts are put back together with a union, so no join touches the big side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "__slice"
_RN = "__slice_rn"
_FIRST = "__slice_first"
_LAST = "__slice_last"


def _tiebreak(df: DataFrame, used: Sequence[str]) -> list[Column]:
    """Ascending order on every other orderable column, so the order is total.

    Both halves of the union sort the same rows separately; a total order makes
    them agree on which row is first and last even when rows tie on the keys.
    Rows equal in every column are interchangeable.
    """
    keep = []
    for field in df.schema.fields:
        if field.name in used or isinstance(field.dataType, T.MapType):
            continue
        keep.append(F.asc_nulls_first(field.name))
    return keep


def with_neighbors(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    order_names: Sequence[str],
    bucket: Column | None,
    carry: Sequence[str],
    want_next: bool = True,
    want_prev: bool = False,
) -> DataFrame:
    """Attach ``next_<c>``/``prev_<c>`` for each carried column, plus flags.

    ``has_next`` and ``has_prev`` tell whether the row has a neighbour in its
    group at all, since a neighbour's value may itself be null.  ``order`` must
    be consistent with ``bucket``: rows of a smaller bucket come first.  Without
    a bucket each group is one slice, for groups that fit a task.
    """
    full_order = list(order) + _tiebreak(df, list(key) + list(order_names))
    w_in = Window.partitionBy(*key, *([_BUCKET] if bucket is not None else [])).orderBy(*full_order)
    cols = []
    for c in carry:
        if want_next:
            cols.append(F.lead(c).over(w_in).alias(f"next_{c}"))
        if want_prev:
            cols.append(F.lag(c).over(w_in).alias(f"prev_{c}"))
    cols.append(F.lead(F.lit(True)).over(w_in).isNotNull().alias("has_next"))
    cols.append(F.lag(F.lit(True)).over(w_in).isNotNull().alias("has_prev"))
    if bucket is None:
        return df.select("*", *cols)
    ranked = df.withColumn(_BUCKET, bucket).select("*", F.row_number().over(w_in).alias(_RN), *cols)
    ranked = ranked.withColumn(_FIRST, ~F.col("has_prev")).withColumn(_LAST, ~F.col("has_next"))

    inner = ranked.filter(F.col("has_prev") & F.col("has_next"))
    edge = ranked.filter(F.col(_FIRST) | F.col(_LAST))
    w_edge = Window.partitionBy(*key).orderBy(_BUCKET, _RN)
    fixes = {}
    for c in carry:
        if want_next:
            fixes[f"next_{c}"] = F.when(F.col(_LAST), F.lead(c).over(w_edge)).otherwise(
                F.col(f"next_{c}")
            )
        if want_prev:
            fixes[f"prev_{c}"] = F.when(F.col(_FIRST), F.lag(c).over(w_edge)).otherwise(
                F.col(f"prev_{c}")
            )
    fixes["has_next"] = F.col("has_next") | F.lead(F.lit(True)).over(w_edge).isNotNull()
    fixes["has_prev"] = F.col("has_prev") | F.lag(F.lit(True)).over(w_edge).isNotNull()
    edge = edge.withColumns(fixes)
    drop = [_BUCKET, _RN, _FIRST, _LAST]
    return inner.drop(*drop).unionByName(edge.drop(*drop))
