"""Sinks and scans: exact round trips, report layout, reruns and resumes."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import tempfile

import pytest
from viewrank.sources import files

RUN_DATE = dt.date(2024, 2, 1)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="viewrank-files-")


def test_dictionary_round_trip_keeps_every_value(spark):
    # Made-up names with the characters CSV has to quote or keep.
    rows = [
        (" Zara ", "Zara1"),
        ("Mango, Inc", "Mang1 "),
        ('He said "hi"', "Hesa1"),
        ("Café", "Cafe1"),
        ("Café", "Cafe2"),
        (None, "Null1"),
        ("", "Empt1"),
        ("Zara", "Zara1"),
        ("Zara", "Zara1"),
    ]
    df = spark.createDataFrame(rows, "brand_name string, item_id string")
    path = os.path.join(scratch(), "dictionary")
    files.write_dictionary(df, path)
    back = files.read_dictionary(spark, path).collect()
    got = sorted(((r["brand_name"], r["item_id"]) for r in back), key=repr)
    want = sorted(rows, key=repr)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    header = open(glob.glob(os.path.join(path, "*.csv"))[0]).readline().strip()
    assert header == "brand_name,item_id"


def test_brand_list_round_trip_keeps_lines(spark):
    rows = [("Nike",), ("  Puma ",), ("",), ("   ",), ("Nike",), ("É&-x",)]
    df = spark.createDataFrame(rows, "brand_name string")
    path = os.path.join(scratch(), "brands")
    files.write_brands(df, path)
    assert sorted(r["brand_name"] for r in files.read_brands(spark, path).collect()) == sorted(r[0] for r in rows)


def test_day_folders(spark):
    rows = [("s1", " https://shop.test/A1", 1, dt.date(2024, 1, 1)), (None, None, None, dt.date(2024, 1, 2))]
    df = spark.createDataFrame(rows, "session_id string, url string, timestamp long, partition date")
    path = os.path.join(scratch(), "logs")
    files.write_logs(df, path)
    assert sorted(n for n in os.listdir(path) if not n.startswith(".")) == [
        "_SUCCESS",
        "partition=2024-01-01",
        "partition=2024-01-02",
    ]
    back = files.read_logs(spark, path, layout="hive").collect()
    assert sorted((tuple(r) for r in back), key=repr) == sorted(rows, key=repr)


def _views(spark, sf001):
    return spark.read.parquet(f"{sf001}/page_views.parquet"), spark.read.parquet(f"{sf001}/catalog_items.parquet")


def test_one_day_is_replaced_also_after_a_stop(spark, monkeypatch):
    schema = "session_id string, url string, timestamp long, partition date"
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    path = os.path.join(scratch(), "logs")
    files.write_logs(spark.createDataFrame([("old", "u", 1, d) for d in days], schema), path)

    def sessions():
        return sorted((r["partition"].day, r["session_id"]) for r in files.read_logs(spark, path).collect())

    # A made-up second delivery of the second day, and a new fourth day.
    again = spark.createDataFrame([("new", "u", 1, days[1]), ("new", "v", 1, dt.date(2024, 1, 4))], schema)
    assert files.replace_log_days(again, path) == ["partition=2024-01-02", "partition=2024-01-04"]
    assert sessions() == [(1, "old"), (2, "new"), (3, "old"), (4, "new")]

    real, calls = files.rename, []

    def stopped(spark, src, dst):
        calls.append(src)
        if len(calls) == 2:
            raise OSError("stopped")
        real(spark, src, dst)

    monkeypatch.setattr(files, "rename", stopped)
    with pytest.raises(OSError):
        files.replace_log_days(spark.createDataFrame([("third", "u", 1, d) for d in days[:2]], schema), path)
    monkeypatch.setattr(files, "rename", real)
    assert files.finish_replacements(spark, path) == ["partition=2024-01-01", "partition=2024-01-02"]
    assert sessions() == [(1, "third"), (2, "third"), (3, "old"), (4, "new")]
    assert files.finish_replacements(spark, path) == []
