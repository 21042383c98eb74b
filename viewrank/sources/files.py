"""CSV and text scans and sinks of the log, the dictionary, the brand list and reports.

CSV here is RFC-style: comma separated, double-quote quoting and escaping, a
header line, values written exactly (no trimming), an empty field for null.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank import schemas
from viewrank.sources.tables import shared_dir

_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# What an empty string reads as until it is restored; no log or dictionary holds it.
_EMPTY = "\x01empty\x01"
_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    # A quoted empty value is an empty string, an unquoted one is null.
    "emptyValue": _EMPTY,
    "mode": "FAILFAST",
}

# Folders with these names are not read as part of a log.
_INCOMING, _REPLACED = "_incoming-", "_replaced-"

REPORT_HEADERS = {
    "byCount": ["session_id", "brand_name", "count", "rank"],
    "byTime": ["session_id", "brand_name", "time", "rank"],
}


# ---------------------------------------------------------------- file system


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder into place; atomic on HDFS and local file systems."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder and what is in it; for folders that the caller itself wrote in this run."""
    fs, p = _fs_path(spark, folder)
    fs.delete(p, True)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create ``<folder>/_SUCCESS`` (an empty file), the mark ``is_complete`` looks for."""
    fs, p = _fs_path(spark, f"{folder.rstrip('/')}/_SUCCESS")
    fs.create(p, True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """A folder written by Spark is complete once its job committed ``_SUCCESS``."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


# ---------------------------------------------------------------- view log


def write_logs(views: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the view log as one ``partition=yyyy-MM-dd`` folder of headed CSV per day.

    Rows are first shuffled by day, so each day folder gets few files; adaptive
    execution splits a large day over several tasks and files.  Readers prune
    folders by day.
    """
    out = views.select("session_id", "url", "timestamp", F.col("partition").cast("string").alias("partition"))
    out.hint("rebalance", "partition").write.mode(mode).options(**_CSV_WRITE).partitionBy("partition").csv(path)


def replace_log_days(views: DataFrame, path: str) -> list[str]:
    """Put each day that ``views`` holds in the place of that day's folder under ``path``; other days stay.

    The days are written under a hidden name first and moved once all are
    complete, so a stop while writing changes nothing.  After a stop while
    moving, ``finish_replacements`` (or the next replacement) moves the rest.
    The old folders stay beside the new ones under a hidden name.  Returns the
    folders that were replaced or added.
    """
    finish_replacements(views.sparkSession, path)
    write_logs(views, f"{path.rstrip('/')}/{_INCOMING}{uuid.uuid4().hex[:12]}")
    return finish_replacements(views.sparkSession, path)


def finish_replacements(spark: SparkSession, path: str) -> list[str]:
    """Move day folders into place that were completely written for it; returns their names."""
    root, moved = path.rstrip("/"), []
    for incoming in list_folders(spark, root):
        if not incoming.startswith(_INCOMING) or not is_complete(spark, f"{root}/{incoming}"):
            continue
        old = f"{root}/{_REPLACED}{incoming.removeprefix(_INCOMING)}"
        for day in list_folders(spark, f"{root}/{incoming}"):
            # Without an old folder the day is new, or the stop came between the two moves.
            if path_exists(spark, f"{root}/{day}"):
                rename(spark, f"{root}/{day}", f"{old}/{day}")
            rename(spark, f"{root}/{incoming}/{day}", f"{root}/{day}")
            moved.append(day)
    return moved


def _restored(df: DataFrame) -> DataFrame:
    """``df`` with empty strings where the file has quoted empty values."""
    texts = [name for name, kind in df.dtypes if kind == "string"]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def read_logs(spark: SparkSession, path: str, layout: str = "hive", line_breaks: bool = True) -> DataFrame:
    """Read a CSV view log typed as ``schemas.LOGS``.

    ``layout``: ``"hive"`` reads ``partition=...`` folders (the day comes from
    the folder name), ``"dated"`` reads every ``<yyyy-MM-dd>/`` folder below
    ``path`` whose files carry a ``partition`` column, ``"file"`` reads ``path``
    as it is.  Headers must match the schema's names, or the read fails.

    Values may hold line breaks, which only a task that reads the whole file can
    tell from the ends of rows.  With ``line_breaks=False`` many tasks read one
    file; the read fails if a value holds a line break after all.
    """
    reader = spark.read.options(**_CSV_READ).option("enforceSchema", "false").option("multiLine", line_breaks)
    if layout == "hive":
        df = reader.schema(schemas.LOG_FILE_NO_DAY).csv(path)
        return _restored(df).select("session_id", "url", "timestamp", F.col("partition").cast("date"))
    if layout == "dated":
        return _restored(reader.schema(schemas.LOGS).csv(f"{path.rstrip('/')}/*"))
    if layout == "file":
        return _restored(reader.schema(schemas.LOGS).csv(path))
    raise ValueError(f"unknown layout {layout!r}")


# ---------------------------------------------------------------- dictionary and brand list


def write_dictionary(dictionary: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the item dictionary as headed CSV ``brand_name,item_id``."""
    dictionary.select("brand_name", "item_id").write.mode(mode).options(**_CSV_WRITE).csv(path)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed dictionary CSV, binding columns by header name."""
    df = _restored(spark.read.options(**_CSV_READ).csv(path))
    return df.select(F.col("brand_name").cast("string"), F.col("item_id").cast("string"))


def write_brands(brands: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the brand list as plain text, one name per line, no header."""
    brands.select("brand_name").write.mode(mode).option("lineSep", "\n").text(path)


def read_brands(spark: SparkSession, path: str) -> DataFrame:
    """Read a brand list, one row per line; only ``\\n`` ends a line."""
    return spark.read.option("lineSep", "\n").text(path).toDF("brand_name")


# ---------------------------------------------------------------- dated reports


def report_folder(dest: str, kind: str, run_date: dt.date) -> str:
    return f"{dest.rstrip('/')}/{kind}/{run_date.isoformat()}"


def write_report(
    spark: SparkSession,
    ranked: DataFrame,
    dest: str,
    kind: str,
    run_date: dt.date,
    mode: str = "errorifexists",
    single_file: bool = True,
) -> str:
    """Write one ranking as headed CSV to ``<dest>/<kind>/<run_date>/``.

    The rows are sorted by ``(session_id, rank)`` with a distributed range
    sort.  For a ``single_file`` the sorted parts are kept in the checkpoint
    folder, and one writer only strings them together; otherwise every
    partition writes its own ordered part file.
    The folder is written under a hidden name beside its final place and moved
    there once Spark has committed it, so readers never see a partial report.

    ``mode``: ``"errorifexists"`` fails when the folder exists, ``"overwrite"``
    replaces it once the new one is complete (the old one stays beside it under
    a hidden name), ``"resume"`` keeps a complete folder (one with ``_SUCCESS``)
    and rewrites an incomplete one.
    """
    final = report_folder(dest, kind, run_date)
    exists = path_exists(spark, final)
    if exists:
        if mode == "errorifexists":
            raise FileExistsError(f"report folder {final} already exists")
        if mode == "resume" and is_complete(spark, final):
            return final
    columns = REPORT_HEADERS[kind]
    rows = ranked.select(*columns).orderBy(F.asc_nulls_first("session_id"), F.asc("rank"))
    if single_file:
        # Without the checkpoint the one writer would do all the sorting too.
        shared_dir(spark)
        rows = rows.checkpoint().coalesce(1)
    hidden = f"{dest.rstrip('/')}/{kind}/_{run_date.isoformat()}"
    staging = f"{hidden}.staging-{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").options(**_CSV_WRITE).csv(staging)
    if exists:
        rename(spark, final, f"{hidden}.replaced-{uuid.uuid4().hex[:12]}")
    rename(spark, staging, final)
    return final


def read_report(spark: SparkSession, dest: str, kind: str, run_date: dt.date) -> DataFrame:
    """Read a written report back, typed, binding columns by header name."""
    folder = report_folder(dest, kind, run_date)
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"no complete report at {folder}")
    schema = schemas.REPORTS[kind]
    return _restored(spark.read.options(**_CSV_READ).option("enforceSchema", "false").schema(schema).csv(folder))



def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())
