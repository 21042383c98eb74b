"""Near-duplicate texts by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm.texts import add_columns, column
from viewrank.operators.graph import connected_components
from viewrank.sources.tables import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# A bucket of more fingerprints is compared in tiles of two chunks of this size.
CHUNK = 1 << 15
# Fingerprints whose comparisons are held in memory at a time, times 64.
_PAIRS = 1 << 16

_LOWER = bytes(range(256)).lower()
_ONES = np.uint64(2**64 - 1)


def with_fingerprint(df: DataFrame, text: str = "text", keep=None, words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with ``fingerprint``, the SimHash of each text as a long.

    Words are split at ASCII white space and lower-cased in A-Z.  Every run of
    ``words`` words, repeats included, votes with the 64 bits of its XXH64; a
    bit is set if over half the votes set it.  A shorter text votes as a whole,
    and one without words (or null) has the fingerprint 0.
    """
    return add_columns(df, text, "fingerprint long", lambda: lambda texts: [fingerprints(texts, words)], keep)


def fingerprints(texts: list[bytes], words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text, as signed 64-bit integers."""
    out = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(texts):
        parts = text.translate(_LOWER).split()
        if not parts:
            continue
        joined = b" ".join(parts)
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))[: max(1, len(parts) - words + 1)].tolist()
        ends = ends[min(words, len(parts)) - 1 :].tolist()
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=True)], np.uint64)
        out[i] = _majority(hashes)
    return out.view(np.int64)


def _majority(hashes: np.ndarray) -> np.uint64:
    """The bits set in over half the hashes."""
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0]


def near_duplicates(
    df: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row of ``df``.

    Rows are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links reach.  Rows without words
    share the fingerprint 0 and are linked like any other.  A repeated row
    yields repeated results, a row without an id is grouped but names no
    component (one of such rows alone gets null), an empty table gives an
    empty result, and other columns are ignored.

    Equal fingerprints are linked by grouping, so copies cost one comparison
    together.  Distinct ones are compared within buckets (see ``links``).
    """
    prints = with_fingerprint(df, text, [id], words).select(column(id).alias(id), "fingerprint")
    prints = stored(prints, "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(column(id)).alias("first_id"))
    distinct = stored(distinct, "fingerprints")
    groups = connected_components(
        distinct.select(F.col("fingerprint").alias("node")), links(distinct.select("fingerprint"), distance)
    ).withColumnRenamed("node", "fingerprint")
    named = groups.join(distinct, "fingerprint")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(column(id), "fingerprint", "component_id")


def links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` that connect all fingerprints differing in at most ``distance`` bits.

    The 64 bits are cut into ``distance + 2`` blocks.  Two fingerprints within
    the distance agree in two blocks at least, so each fingerprint goes to one
    bucket for every two blocks and is compared inside its buckets alone.  A
    bucket of over ``CHUNK`` fingerprints is cut into chunks, and every two
    chunks form a tile of their own, so no task gets a whole hot bucket.  Each
    tile returns a spanning forest of the links it finds, not all pairs.
    """
    cuts = [64 * i // (distance + 2) for i in range(distance + 3)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(cuts, cuts[1:])]
    keys = [
        F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(_signed(a | b))))
        for n, (a, b) in enumerate(combinations(masks, 2))
    ]
    buckets = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    large = buckets.groupBy("bucket").count().filter(F.col("count") > CHUNK)
    chunks = F.ceil(F.col("count") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), chunks).cast("int")
    tiles = (
        buckets.join(large, "bucket", "left")
        .withColumn("own", F.coalesce(own, F.lit(0)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(chunks, F.lit(1)) - 1)))
        .select(
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "fingerprint"
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, prints in _whole_tiles(batches):
            a, b = forest(tile, prints.view(np.uint64), distance)
            yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long").distinct()
    )


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows regrouped so that no tile is split between two pieces."""
    tile = prints = np.zeros(0, np.int64)
    for batch in batches:
        tile = np.concatenate((tile, batch.column(0).to_numpy()))
        prints = np.concatenate((prints, batch.column(1).to_numpy()))
        cut = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
        if cut:
            yield tile[:cut], prints[:cut]
            tile, prints = tile[cut:], prints[cut:]
    if len(tile):
        yield tile, prints


def forest(tile: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same tile, a spanning forest of all there are."""
    # Those alone in their tile have nothing to be compared with.
    same = np.concatenate(([False], tile[1:] == tile[:-1], [False]))
    several = same[1:] | same[:-1]
    tile, prints = tile[several], prints[several]
    n = len(prints)
    if not n:
        return prints, prints
    planes = bit_planes(prints)
    root = np.arange(n)
    first = np.searchsorted(tile, tile)
    # Each fingerprint is compared with the blocks of 64 from the start of its tile to itself.
    low = first // 64
    count = np.arange(n) // 64 - low + 1
    done = np.concatenate(([0], np.cumsum(count)))
    start = 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(done, done[start] + _PAIRS, "right")) - 1)
        each = count[start:stop]
        query = np.repeat(np.arange(start, stop), each)
        block = np.arange(len(query)) - np.repeat(np.cumsum(each) - each, each) + np.repeat(low[start:stop], each)
        # A block that is one group with the query already cannot add a link.
        lanes = np.minimum(block * 64, n - 1)
        whole = np.concatenate((root, np.full(-n % 64, root[-1]))).reshape(-1, 64)
        uniform = np.where((whole == whole[:, :1]).all(axis=1), whole[:, 0], -1)
        new = uniform[lanes // 64] != root[query]
        query, block = query[new], block[new]
        q, lane = within(planes, prints, query, block, distance)
        fits = (lane < q) & (lane >= first[q])
        _join(root, q[fits], lane[fits])
        start = stop
    moved = np.flatnonzero(root != np.arange(n))
    return prints[moved], prints[root[moved]]


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Fingerprints stored vertically: word b of plane i holds bit i of 64 fingerprints."""
    padded = np.concatenate((prints, np.zeros(-len(prints) % 64, np.uint64)))
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.reshape(-1, 64, 64).transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")[:, :, 0]


def within(
    planes: np.ndarray, prints: np.ndarray, query: np.ndarray, block: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """``(query, lane)`` of all fingerprints in the given blocks within ``distance`` of the query.

    One step takes one bit of 64 fingerprints: the differing ones are added to
    64 vertical counters with carries, as many bits wide as the distance
    needs.  A counter starts so that it overflows just beyond the distance,
    and a block is abandoned once every one of its counters has.
    """
    width = int(distance + 1).bit_length()
    offset = (1 << width) - 1 - distance
    counters = [np.full(len(query), _ONES if offset >> k & 1 else 0, np.uint64) for k in range(width)]
    beyond = np.zeros(len(query), np.uint64)
    value = prints[query]
    for i in range(64):
        wanted = -(value >> np.uint64(i) & np.uint64(1)).astype(np.int64)
        carry = planes[i][block] ^ wanted.view(np.uint64)
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        beyond |= carry
        if i % 8 == 7 and i > 8:
            live = beyond != _ONES
            if live.mean() < 0.7:
                query, block, value, beyond = query[live], block[live], value[live], beyond[live]
                counters = [c[live] for c in counters]
    close = np.flatnonzero(beyond != _ONES)
    bits = np.unpackbits((~beyond[close]).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, lane = np.nonzero(bits)
    return query[close][row], block[close][row] * 64 + lane


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of ``a[i]`` and ``b[i]``; ``root`` then names each group's first member."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up
