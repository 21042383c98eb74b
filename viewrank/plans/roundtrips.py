"""Jobs that write a table with the library's sinks and read it back.

Each writes under a fresh folder of the shared ``spark.checkpoint.dir`` and
returns what it reads back, so the result shows exactly what the files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.operators import enrich, quality, synthetic
from viewrank.plans.reports import SAMPLE_DAYS, SAMPLE_SEED, SAMPLE_SESSIONS, SAMPLE_START
from viewrank.sources import files, tables


def dictionary_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the item dictionary as headed CSV and read it back by header name."""
    path = f"{tables.new_run_dir(spark, 'dictionary_roundtrip')}/dictionary"
    files.write_dictionary(tables.catalog_items(spark, base), path)
    return files.read_dictionary(spark, path)


def brand_list_scan(spark: SparkSession, base: str) -> DataFrame:
    """Write the brand list as text, one name per line, and read it back."""
    path = f"{tables.new_run_dir(spark, 'brand_list_scan')}/brands"
    files.write_brands(tables.brand_names(spark, base), path)
    return files.read_brands(spark, path)


def logs_by_day_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the typed view log as one folder per day and read it back."""
    path = f"{tables.new_run_dir(spark, 'logs_by_day_roundtrip')}/logs"
    typed = enrich.typed_views(tables.page_views(spark, base)).select(
        "session_id", "url", F.col("ts_ms").alias("timestamp"), "partition"
    )
    files.write_logs(typed, path)
    return files.read_logs(spark, path, layout="hive")


def synthetic_dictionary(spark: SparkSession, base: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded item dictionary built from the brand list."""
    return synthetic.generate_dictionary(tables.brand_names(spark, base), seed)


def synthetic_logs(
    spark: SparkSession,
    base: str,
    seed: int = SAMPLE_SEED,
    n_sessions: int = SAMPLE_SESSIONS,
    lanes: int = 1,
) -> DataFrame:
    """A seeded clickstream over the synthetic dictionary, written per day and read back."""
    dictionary = synthetic.generate_dictionary(tables.brand_names(spark, base), seed)
    sessions = synthetic.generate_sessions(spark, n_sessions, seed)
    logs = synthetic.generate_logs(spark, dictionary, sessions, seed, SAMPLE_START, SAMPLE_DAYS, lanes)
    path = f"{tables.new_run_dir(spark, 'synthetic_logs')}/logs"
    files.write_logs(logs, path)
    return files.read_logs(spark, path, layout="hive")


def split_valid_views(page_views: DataFrame, dest: str) -> tuple[str, str]:
    """Write usable views to a clean table and rejected ones, with reason, to quarantine.

    ``<dest>/status=clean`` is the clean table and ``<dest>/status=quarantine``
    the quarantine.  Each is written by a pass of its own: one pass for both
    would have every task sort all its rows by status first.  Returns the two
    folders.
    """
    classified = quality.classify_views(page_views)
    classified.filter(F.col("reason").isNull()).write.parquet(f"{dest}/status=clean")
    classified.filter(F.col("reason").isNotNull()).write.parquet(f"{dest}/status=quarantine")
    return f"{dest}/status=clean", f"{dest}/status=quarantine"


def view_validation_split(spark: SparkSession, base: str) -> DataFrame:
    """Validate every view, write clean and quarantined rows, return both read back."""
    clean_path, quarantine_path = split_valid_views(
        tables.page_views(spark, base), f"{tables.new_run_dir(spark, 'view_validation')}/views"
    )
    parts = [
        spark.read.parquet(path)
        for path in (clean_path, quarantine_path)
        if files.path_exists(spark, path)
    ]
    # An empty log has neither part.
    out = quality.classify_views(tables.page_views(spark, base)).limit(0)
    for part in parts:
        out = out.unionByName(part)
    return out.select(*quality.RAW_COLUMNS, "ts_ms", "reason")
