"""Single odd rows must not stop a job, and stopped report runs must not harm finished reports.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from viewrank.functions import local_day
from viewrank.sources import files, log_lines

DAY = dt.date(2024, 2, 1)


def test_long_quoted_field_is_one_field(spark):
    field = '"' + 'a""b,' * 25_000 + '"'
    line = spark.createDataFrame([(f"s,{field},1,2024-01-01",)], "line string")
    parts = [F.length(F.regexp_extract("line", log_lines.FOUR_FIELDS, i)) for i in range(1, 5)]
    assert tuple(line.select(*parts).first()) == (1, len(field), 1, 10)


def test_day_of_any_number(spark):
    instants = [0, 1704067200000, 1704067200000000000, 2**63 - 1, -(2**63), None]
    rows = spark.createDataFrame([(i,) for i in instants], "t long")
    got = [r[0] for r in rows.select(local_day("t").cast("string")).collect()]
    assert got == ["1970-01-01", "2024-01-01", None, None, None, None]


def test_large_day_is_split_and_keeps_empty_strings(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="viewrank-logs-"), "logs")
    views = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, '', null) as session_id", "sha2(string(id), 512) as url", "string(id) as timestamp", "'2024-01-01' as partition"
    )
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        files.write_logs(views, path)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len([f for f in os.listdir(f"{path}/partition=2024-01-01") if f.endswith(".csv")]) > 1
    back = files.read_logs(spark, path)
    assert back.filter("session_id = ''").count() == back.filter("session_id is null").count() == 30_000
