"""Parquet tables of a warehouse folder, and the shared folder for job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The tables a warehouse folder holds, one Parquet dataset each.
PAGE_VIEWS = "page_views"
CATALOG_ITEMS = "catalog_items"
BRAND_NAMES = "brand_names"
LOG_LINES = "log_lines"


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under the warehouse folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base, name))


def page_views(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PAGE_VIEWS)


def catalog_items(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CATALOG_ITEMS)


def brand_names(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, BRAND_NAMES)


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LOG_LINES)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Every executor can read and write it, so it holds checkpoints and the
    output of jobs that write files and read them back.  It must be set.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        # A local session has one machine, so a folder of its own is shared.
        value = tempfile.mkdtemp(prefix="viewrank-checkpoints-")
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/viewrank-runs/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back.

    Cuts the lineage as ``checkpoint()`` does, but computes ``df`` once and
    survives the loss of any executor.  The files stay for as long as results
    may read them; clear the shared folder between applications.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
