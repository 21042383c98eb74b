"""Parsing raw daily CSV log files, given as one row per physical line.

Files may name their columns in either order, start with a byte-order mark,
end lines with a carriage return, hold blank, truncated or over-long lines and
CSV-quoted URLs.  Parsing is plain Spark expressions: a line is good when it
matches a regular expression of exactly four CSV fields, and fields are bound
by the names in the file's own header line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions import millis, parse_day
from viewrank.operators.enrich import fits_broadcast
from viewrank.operators.neighbors import with_neighbors
from viewrank.sources.tables import stored

LOG_COLUMNS = ("session_id", "url", "timestamp", "partition")
BOM = "\ufeff"
# One CSV field: double-quoted (a doubled quote escapes a quote) or unquoted
# without commas and quotes.  Possessive, so that long fields need no stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
FOUR_FIELDS = rf"^({_FIELD}),({_FIELD}),({_FIELD}),({_FIELD})$"
MAX_BROADCAST_FILES = 1_000_000
# Lines per slice when each line is compared with the one before it.
LINES_PER_SLICE = 100_000


def _stripped(log_lines: DataFrame) -> DataFrame:
    """Add ``text`` (the line without one trailing carriage return) and ``has_cr``."""
    ends_cr = F.col("line").endswith("\r")
    text = F.when(ends_cr, F.col("line").substr(F.lit(1), F.length("line") - F.lit(1))).otherwise(
        F.col("line")
    )
    return log_lines.withColumns({"text": text, "has_cr": ends_cr})


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    value = F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(value != "", value)


def _fields(text: Column) -> list[Column]:
    return [_unquote(F.regexp_extract(text, FOUR_FIELDS, i)) for i in range(1, 5)]


def file_headers(log_lines: DataFrame) -> DataFrame:
    """One row per file: header text (no BOM), BOM flag, and column positions."""
    first = _stripped(log_lines).filter(F.col("line_no") == 1)
    header = F.when(F.col("text").startswith(BOM), F.col("text").substr(F.lit(2), F.length("text"))).otherwise(
        F.col("text")
    )
    heads = first.select(
        "file", header.alias("header"), F.col("text").startswith(BOM).alias("has_bom")
    ).withColumn("names", F.split("header", ",", -1))
    valid = (F.size("names") == 4) & F.array_sort("names").eqNullSafe(
        F.array_sort(F.array(*[F.lit(c) for c in LOG_COLUMNS]))
    )
    positions = {f"pos_{c}": F.array_position("names", c).cast("int") for c in LOG_COLUMNS}
    return heads.withColumn("header_ok", valid).withColumns(positions)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all log files below ``path`` as ``file, line_no, line``.

    Many tasks read one file, each a range of its bytes, and no task holds more
    than a line at a time.  Only where a range starts and how its lines follow
    each other is known while reading; numbers take the lines of all earlier
    ranges into account.  The lines are stored once, so that counts and lines
    cannot disagree about the ranges.  A file without any byte has no lines.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    ranges = stored(
        text.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line"),
        ),
        "log-lines",
    )
    sizes = ranges.groupBy("file", "start").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "file", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("offset")
    )
    if fits_broadcast(offsets, MAX_BROADCAST_FILES):
        offsets = F.broadcast(offsets)
    return ranges.join(offsets, ["file", "start"]).select("file", (F.col("row") + F.col("offset")).alias("line_no"), "line")


def parse_log_lines(log_lines: DataFrame) -> DataFrame:
    """Every line after the header, classified and, when good, typed.

    Columns: ``file, line_no, status`` (``good``, ``quarantined`` or
    ``blank``), ``reason`` (``bad_header`` or ``field_count`` when
    quarantined), the typed view columns, and the line's ``text``.
    """
    heads = file_headers(log_lines)
    if fits_broadcast(heads, MAX_BROADCAST_FILES):
        heads = F.broadcast(heads)
    body = _stripped(log_lines).filter(F.col("line_no") > 1)
    joined = body.join(heads.drop("has_bom"), "file", "left")
    fields = F.array(*_fields(F.col("text")))
    parses = F.col("text").rlike(FOUR_FIELDS)
    status = (
        F.when(F.col("text") == "", "blank")
        .when(F.coalesce(F.col("header_ok"), F.lit(False)) & parses, "good")
        .otherwise("quarantined")
    )
    header_ok = F.coalesce(F.col("header_ok"), F.lit(False))
    reason = F.when(status == "quarantined", F.when(header_ok, "field_count").otherwise("bad_header"))
    typed = joined.withColumns({"status": status, "reason": reason, "__f": fields})
    good = F.col("status") == "good"
    pick = {c: F.when(good, F.element_at("__f", F.col(f"pos_{c}"))) for c in LOG_COLUMNS}
    typed = typed.withColumns(pick)
    return typed.select(
        "file",
        "line_no",
        "status",
        "reason",
        "session_id",
        "url",
        millis("timestamp").alias("timestamp"),
        parse_day("partition").alias("partition"),
        "text",
    )


def good_views(parsed: DataFrame) -> DataFrame:
    """The typed view rows of good lines, keyed by file and line number."""
    return parsed.filter(F.col("status") == "good").select(
        "file", "line_no", *LOG_COLUMNS
    )


def file_counts(parsed: DataFrame) -> DataFrame:
    """Per file: good, quarantined and blank lines."""
    return parsed.groupBy("file").agg(
        *[F.count(F.when(F.col("status") == s, True)).alias(s) for s in ("good", "quarantined", "blank")]
    )


def audit_log_files(log_lines: DataFrame) -> DataFrame:
    """Per file: header form and counts of data, malformed, blank and repeated lines.

    A line is compared with the one before it through the sliced neighbour
    windows (slices of ``LINES_PER_SLICE`` lines), so a long file is spread over
    many tasks.
    """
    heads = file_headers(log_lines).select("file", "header", "has_bom")
    if fits_broadcast(heads, MAX_BROADCAST_FILES):
        heads = F.broadcast(heads)
    lines = _stripped(log_lines)
    # Line 1 is compared without its byte-order mark.
    lines = lines.withColumn(
        "text",
        F.when(
            (F.col("line_no") == 1) & F.col("text").startswith(BOM),
            F.col("text").substr(F.lit(2), F.length("text")),
        ).otherwise(F.col("text")),
    )
    linked = with_neighbors(
        lines.select("file", "line_no", "text", "has_cr"),
        key=["file"],
        order=[F.asc("line_no")],
        order_names=["line_no"],
        bucket=F.floor(F.col("line_no") / F.lit(LINES_PER_SLICE)),
        carry=["text"],
        want_next=False,
        want_prev=True,
    )
    after_header = F.col("line_no") > 1
    data = after_header & (F.col("text") != "")
    repeated = data & F.col("has_prev") & (F.col("prev_text") == F.col("text"))
    per = linked.groupBy("file").agg(
        F.max(F.col("has_cr").cast("int")).cast("boolean").alias("has_cr"),
        F.count(F.when(data, True)).alias("data_lines"),
        F.count(F.when(data & ~F.col("text").rlike(FOUR_FIELDS), True)).alias("malformed"),
        F.count(F.when(after_header & (F.col("text") == ""), True)).alias("blank"),
        F.count(F.when(repeated, True)).alias("repeated"),
    )
    return per.join(heads, "file", "left").select(
        "file", "header", "has_bom", "has_cr", "data_lines", "malformed", "blank", "repeated"
    )
