"""Ingesting raw daily CSV log files into the typed view table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.sources import files, log_lines, tables


def ingest_log_files(lines: DataFrame, dest: str) -> dict[str, str]:
    """Parse log lines once and write views, quarantine and per-file counts.

    ``<dest>/lines`` holds every classified line, partitioned by status, so
    ``status=good`` is the typed view table and ``status=quarantined`` the
    quarantine (file, line number, reason, text).  ``<dest>/file_counts`` has
    good, quarantined and blank lines per file, computed from what was written.
    """
    parsed = log_lines.parse_log_lines(lines)
    parsed.write.partitionBy("status").parquet(f"{dest}/lines")
    written = lines.sparkSession.read.parquet(f"{dest}/lines")
    log_lines.file_counts(written).write.parquet(f"{dest}/file_counts")
    return {
        "views": f"{dest}/lines/status=good",
        "quarantine": f"{dest}/lines/status=quarantined",
        "file_counts": f"{dest}/file_counts",
    }


def log_csv_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed view rows of every good line of the raw log files, read back."""
    out = ingest_log_files(tables.log_lines(spark, base), tables.new_run_dir(spark, "log_csv_ingest"))
    if not files.path_exists(spark, out["views"]):
        return log_lines.good_views(log_lines.parse_log_lines(tables.log_lines(spark, base)).limit(0))
    views = spark.read.parquet(out["views"])
    return views.select("file", "line_no", *log_lines.LOG_COLUMNS).withColumn(
        "timestamp", F.col("timestamp").cast("bigint")
    )


def log_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per log file: header form and counts of good, malformed, blank and repeated lines."""
    return log_lines.audit_log_files(tables.log_lines(spark, base))
