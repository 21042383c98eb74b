"""Scalar column expressions.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage codegen and never depends on the session time zone: days and
hours are computed with integer arithmetic on epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's base URL; the item id is whatever follows its 18 characters.
BASE_URL = "https://shop.test/"
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# The site's local day is UTC+3, a fixed offset.
SITE_OFFSET_MS = 3 * MS_PER_HOUR

# Log text that is an integer once white space is trimmed: optional minus, ASCII digits.
_INTEGER_TEXT = r"^\s*(-?[0-9]+)\s*$"
_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis(text: Column | str) -> Column:
    """Epoch milliseconds from log text, or null.

    The text is accepted when, trimmed of white space, it is an optional minus
    followed by ASCII digits that fit a BIGINT.  Anything else (empty, ``NaN``,
    decimals, hex, dates) becomes null rather than failing the job.
    """
    digits = F.regexp_extract(_col(text), _INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_day(text: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as DATE; null when it is anything else."""
    c = _col(text)
    return F.when(c.rlike(_DAY_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def item_key(url: Column | str, prefix_len: int = 18) -> Column:
    """The item id cut from a URL: up to 100 characters after the base URL."""
    return F.substring(_col(url), prefix_len + 1, 100)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division as BIGINT, correct for negative values too.

    The dividend is first rounded down to a multiple of the divisor, so the
    quotient is exact for any millisecond instant a log can hold.  Null where
    the rounding leaves the range of BIGINT.
    """
    return (F.try_subtract(value, F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def local_day(ts_ms: Column | str, offset_ms: int = SITE_OFFSET_MS) -> Column:
    """Calendar date of an epoch-millisecond instant at a fixed UTC offset.

    Null for numbers that are no date, such as an instant in nanoseconds.
    """
    shifted = F.try_add(_col(ts_ms), F.lit(offset_ms))
    return F.date_from_unix_date(floor_div(shifted, MS_PER_DAY).try_cast("int"))


def hour_of_day(ts_ms: Column | str, offset_ms: int = SITE_OFFSET_MS) -> Column:
    """Hour 0..23 of an epoch-millisecond instant at a fixed UTC offset."""
    shifted = F.try_add(_col(ts_ms), F.lit(offset_ms))
    return F.pmod(floor_div(shifted, MS_PER_HOUR), F.lit(24)).cast("int")


def time_bucket(ts_ms: Column | str, width_ms: int) -> Column:
    """Start-aligned bucket number of an instant; the smallest BIGINT for null.

    Used to split one visitor's time line into slices that sort like the time
    itself, with views lacking a time first.
    """
    c = _col(ts_ms)
    return F.coalesce(floor_div(c, width_ms), F.lit(-(2**63)).cast("bigint"))
