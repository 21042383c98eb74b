"""Run a vectorised text function over a text column, in memory-bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

# Texts are handed over in groups of about this many bytes, so the arrays made
# for a group stay small; a longer text forms a group of its own.
GROUP_BYTES = 2 << 20

# Takes the bytes of a group, one list for each input column (null as empty),
# and returns one Arrow array or sequence per new column, in their order.
TextFunction = Callable[..., list]


def column(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def add_columns(
    df: DataFrame,
    inputs: str | tuple[str, ...],
    schema: str,
    make: Callable[[], TextFunction],
    keep: Iterable[str] | None = None,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """``df`` with the columns of ``schema`` computed from text (or binary) columns.

    ``make`` is called once per task and returns the function that does the
    work.  ``keep`` names the columns to return besides the new ones, all by
    default.  A column of ``df`` that has the name of a new one is replaced.
    Functions that need many times the memory of their texts take groups of
    fewer ``group_bytes``.
    """
    inputs = (inputs,) if isinstance(inputs, str) else inputs
    new = StructType.fromDDL(schema)
    taken = {name.lower() for name in new.names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    given = [
        (column(c) if df.schema[c].dataType == BinaryType() else column(c).cast("string").cast("binary")).alias(f"__{i}")
        for i, c in enumerate(inputs)
    ]
    source = df.select(*[column(c) for c in kept], *given)
    n = len(kept)
    out = StructType(source.schema.fields[:n] + new.fields)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for piece in groups(batch, n, group_bytes):
                values = [[v or b"" for v in piece.column(i).to_pylist()] for i in range(n, piece.num_columns)]
                made = [
                    (x if isinstance(x, pa.Array) else pa.array(x)).cast(arrow.field(n + i).type)
                    for i, x in enumerate(work(*values))
                ]
                old = [piece.column(i).cast(arrow.field(i).type) for i in range(n)]
                yield pa.RecordBatch.from_arrays(old + made, schema=arrow)

    return source.mapInArrow(run, out)


def groups(batch: pa.RecordBatch, at: int, limit: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` whose texts in column ``at`` hold about ``limit`` bytes."""
    lengths = pa.compute.binary_length(batch.column(at)).fill_null(0).to_pylist()
    start = size = 0
    for i, n in enumerate(lengths):
        if i > start and size + n > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield batch.slice(start)
