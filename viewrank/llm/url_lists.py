"""Judge URLs by rules on host and path and by a list of single URLs, behind a blocked Bloom filter."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm.texts import column

# A block has four 64-bit words, and a listed key sets one bit in each.
WORDS = 4
# The filter has about one block for eight keys, and at most this many blocks
# (5 MB), which is what makes it safe to broadcast.  A fuller filter lets more
# keys through to the exact join, with the same result.
MAX_BLOCKS = 1 << 17
# Starts the key of a single listed URL; no host or path holds it.
_SINGLE = "?"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host, lower-cased in A-Z, and its path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def canonical(host: Column | str, path: Column | str) -> Column:
    """What spellings of one page's URL share: no ``www.``, no slash at the end, no query and no fragment."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    listed: DataFrame | None = None,
    id: str = "page_id",
    url: str = "url",
    default: str = "allow",
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` of every row of ``pages``.

    ``rules`` has ``(host, path, verdict)``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's.  The longest fitting
    rule decides, of equally long ones that with the longer host; of a rule
    listed with two verdicts the alphabetically last, so ``block`` before ``allow``.
    ``rule`` is its host and path, or null where none fits.  Then a URL is
    blocked if ``listed``, a table of blocked URLs in a column ``url``, has it in
    any spelling (``canonical``); else ``default`` holds.
    Rules with a null or an empty host are ignored.  A null URL has an
    empty host and path.  Repeated rows are judged alike, and other columns are
    ignored.

    Every URL could match a listed key for each parent domain and each listed
    path length.  The Bloom filter drops nearly all keys that are not listed,
    and a hash join with the list removes its false positives.  Each distinct
    host and path is looked up once.
    """
    prefixes = (
        rules.filter(F.col("host") != "")
        .groupBy(F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"))
        .agg(F.max("verdict").alias("verdict"), F.max(F.length(F.coalesce("path", F.lit("")))).alias("path_length"))
    )
    host, path = host_and_path(column(url).cast("string"))
    judged = pages.select(column(id).alias(id), host.alias("host"), path.alias("path"))
    lengths = sorted(row[0] for row in prefixes.select("path_length").distinct().collect())
    if listed is None:
        entries, wanted = prefixes, _keys(lengths)
    else:
        single = F.concat(F.lit(_SINGLE), canonical(*host_and_path(F.col("url").cast("string")))).alias("rule")
        single = listed.select(single).filter(F.col("rule") != _SINGLE).distinct()
        entries = prefixes.unionByName(single.select("rule", F.lit("block").alias("verdict"), F.lit(0).alias("path_length")))
        wanted = F.concat(_keys(lengths), F.array(F.concat(F.lit(_SINGLE), canonical("host", "path"))))
    # No rule fits without a host, and all such rows would meet in one task of the join.
    hosted, bare = judged.filter("host != ''"), judged.filter("host = ''")
    keys = hosted.select("host", "path").distinct().withColumn("rule", F.explode(wanted))
    # Any rule goes before the list of single URLs.
    is_rule = ~F.startswith("rule", F.lit(_SINGLE))
    length = F.length("rule").alias("length")
    order = F.struct(is_rule.alias("is_rule"), length, -F.col("path_length"), "rule", "verdict")
    best = _possible(keys, entries).join(entries, "rule").groupBy("host", "path").agg(F.max(order).alias("best"))
    rule = F.when(F.col("best.is_rule"), F.col("best.rule")).alias("rule")
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    found = hosted.join(best, ["host", "path"], "left").select(column(id), "host", "path", rule, verdict)
    nothing = [F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict")]
    return found.unionByName(bare.select(column(id), "host", "path", *nothing))


def _keys(lengths: list[int]) -> Column:
    """All parent domains of ``host`` joined to the beginnings of ``path`` that have a listed length."""
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = [F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]
    if not starts:
        return F.array().cast("array<string>")
    starts = F.array_compact(F.array(*starts))
    return F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))


def _bits(key: str) -> list[Column]:
    """The bit that a key sets in each word of its block."""
    hashed = F.xxhash64(F.lit(1), key)
    return [F.shiftright(hashed, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS)]


def _possible(keys: DataFrame, listed: DataFrame) -> DataFrame:
    """Those ``keys`` whose bits are all set in the blocked Bloom filter of ``listed``."""
    blocks = 1
    count = listed.count()
    while blocks * 8 < count and blocks < MAX_BLOCKS:
        blocks *= 2
    block = F.pmod(F.xxhash64("rule"), F.lit(blocks)).alias("block")
    names = [f"word{i}" for i in range(WORDS)]
    one = F.lit(1).cast("long")
    masks = [F.call_function("shiftleft", one, bit).alias(name) for name, bit in zip(names, _bits("rule"))]
    bloom = listed.select(block, *masks).groupBy("block").agg(*[F.bit_or(n).alias(n) for n in names])
    wanted = [F.call_function("shiftleft", one, bit) for bit in _bits("rule")]
    hit = F.lit(True)
    for name, bit in zip(names, wanted):
        hit = hit & (F.col(name).bitwiseAND(bit) != 0)
    return keys.withColumn("block", block).join(F.broadcast(bloom), "block").filter(hit).select("host", "path", "rule")
