"""Resolve not-modified revisits of a web archive to the full responses they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.sources.tables import stored

# Headers that a not-modified response may update in the stored one.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
# Captures of a URL are searched slice by slice, so one busy URL is spread over many tasks.
SLICE_SECONDS = 3600
# The revisits of one response get its body from several tasks, about this many in each.
REVISITS_A_TASK = 4096
_BUCKETS = 1 << 16


def canonical_url(url: Column) -> Column:
    """The URL by which captures are matched.

    Without white space around it, scheme, fragment and default port; the host
    in lower case; a missing path becomes ``/``.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#[^\n]*$", ""), "^(?i)https?://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", "")
    rest = F.regexp_extract(bare, "^[^/?]*([\\s\\S]*)$", 1)
    return F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every not-modified revisit of ``records`` with the content it stands for.

    ``records`` has ``(record_id, url, captured_at timestamp, status int,
    headers map<string, string>, body)`` with header names in lower case.
    Status 304 is a revisit and 200 a full response; others take no part.

    A revisit stands for the latest full response of the same canonical URL
    captured before it (of several at one instant, the largest record id).
    ``outcome`` tells what was found:

    * ``resolved``: validators agree.  Entity tags are compared if both have
      one, without the mark of weak tags, else modification dates if both have
      one; without any common validator the revisit is taken at its word.
    * ``changed``: validators differ, so the archive lacks the content.
    * ``missing``: no earlier full response, or the URL or time is null.

    Returns ``(record_id, url, captured_at, outcome, response_id, headers,
    body)``.  Only for ``resolved`` are the last three filled; ``headers`` are
    the response's, updated by the permitted ones of the revisit.  Copies of a
    record (equal ids) count once, and other columns are ignored.
    """
    tag = F.regexp_replace(F.col("headers")["etag"], "^W/", "")
    captures = (
        records.filter(F.col("status").isin(200, 304))
        .select(
            "record_id",
            canonical_url(F.col("url")).alias("key"),
            F.unix_micros("captured_at").alias("at"),
            (F.col("status") == 200).alias("full"),
            F.struct(tag.alias("tag"), F.col("headers")["last-modified"].alias("date")).alias("validators"),
        )
        .withColumn("slice", F.floor(F.col("at") / (SLICE_SECONDS * 1_000_000)))
    )
    named = stored(_resolved(_latest_response(captures)), "revisits")
    revisits = records.filter(F.col("status") == 304).select("record_id", "url", "captured_at", F.col("headers").alias("own"))
    responses = records.filter(F.col("status") == 200).select(F.col("record_id").alias("response_id"), "headers", "body")
    found = revisits.dropDuplicates(["record_id"]).join(named, "record_id", "left")
    whole = _with_responses(found, responses, named)
    return whole.select(
        "record_id",
        "url",
        "captured_at",
        F.coalesce("outcome", F.lit("missing")).alias("outcome"),
        "response_id",
        F.when(F.col("response_id").isNotNull(), merged_headers(F.col("headers"), F.col("own"))).alias("headers"),
        "body",
    )


def _latest_response(captures: DataFrame) -> DataFrame:
    """``(record_id, validators, response)`` of each revisit with the latest response before it."""
    known = captures.filter(F.col("key").isNotNull() & F.col("at").isNotNull())
    response = F.when(F.col("full"), F.struct("at", "record_id", "validators"))
    # A response at the very instant of a revisit sorts after it.
    earlier = Window.partitionBy("key", "slice").orderBy("at", "full", "record_id")
    near = known.withColumn("response", F.last(response, ignorenulls=True).over(earlier)).filter(~F.col("full"))
    by_slice = known.groupBy("key", "slice").agg(F.max(response).alias("last"))
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_slice.select("key", "slice", F.last("last", ignorenulls=True).over(before).alias("carried"))
    return near.join(carried, ["key", "slice"]).select(
        "record_id", "validators", F.coalesce("response", "carried").alias("response")
    )


def _resolved(revisits: DataFrame) -> DataFrame:
    """``(record_id, outcome, response_id)`` after comparing validators."""
    own, other = F.col("validators"), F.col("response")["validators"]
    agree = F.coalesce(own["tag"] == other["tag"], own["date"] == other["date"], F.lit(True))
    outcome = F.when(F.col("response").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    return (
        revisits.withColumn("outcome", outcome)
        .select("record_id", "outcome", F.when(F.col("outcome") == "resolved", F.col("response")["record_id"]).alias("response_id"))
        .dropDuplicates(["record_id"])
    )


def _with_responses(found: DataFrame, responses: DataFrame, named: DataFrame) -> DataFrame:
    """``found`` revisits with their response's columns, however many share one.

    Responses are counted in a fixed number of buckets.  Those of a bucket with
    many revisits are joined in parts: each revisit belongs to one part, and
    every part has its own copy of the response.
    """
    bucket = F.pmod(F.xxhash64("response_id"), F.lit(_BUCKETS))
    counts = named.filter(F.col("response_id").isNotNull()).groupBy(bucket.alias("bucket")).count()
    many = counts.filter(F.col("count") > REVISITS_A_TASK).select("bucket", F.ceil(F.col("count") / REVISITS_A_TASK).alias("parts"))

    def with_parts(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(many), bucket == F.col("bucket"), "left").drop("bucket")

    # Revisits without a response find none in any part, so they need not stay together.
    parts = F.when(F.col("response_id").isNull(), _BUCKETS).otherwise(F.coalesce("parts", F.lit(1)))
    dealt = with_parts(found).withColumn("part", F.pmod(F.xxhash64("record_id"), parts)).drop("parts")
    copies = with_parts(responses).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)))
    # Repeated records go by the key of the join, so that bodies are shuffled once.
    return dealt.join(copies.drop("parts").dropDuplicates(["response_id", "part"]), ["response_id", "part"], "left")


def merged_headers(stored: Column, update: Column) -> Column:
    """``stored`` headers with those of ``update`` that a not-modified response may change."""
    none = F.create_map().cast("map<string,string>")
    new = F.map_filter(F.coalesce(update, none), lambda name, _: name.isin(*PERMITTED))
    old = F.map_filter(F.coalesce(stored, none), lambda name, _: ~F.array_contains(F.map_keys(new), name))
    return F.map_concat(old, new)
