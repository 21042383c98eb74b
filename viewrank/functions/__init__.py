"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from viewrank.functions.columns import (
    BASE_URL,
    MS_PER_DAY,
    MS_PER_HOUR,
    SITE_OFFSET_MS,
    floor_div,
    hour_of_day,
    item_key,
    local_day,
    millis,
    parse_day,
    time_bucket,
)

__all__ = [
    "BASE_URL",
    "MS_PER_DAY",
    "MS_PER_HOUR",
    "SITE_OFFSET_MS",
    "floor_div",
    "hour_of_day",
    "item_key",
    "local_day",
    "millis",
    "parse_day",
    "time_bucket",
]
