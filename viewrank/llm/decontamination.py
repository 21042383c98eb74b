"""Find test passages in training texts by spaced seeds, tolerating replaced words."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm.texts import column, groups
from viewrank.sources.tables import stored

# Two texts overlap if they share a stretch of this many words in which at
# most so many are replaced.
STRETCH = 13
REPLACED = 2
# Word positions that a seed compares; the others may hold any word.  However
# two words of a stretch are replaced, one of these seeds still fits in it.
MASKS = ((0, 1, 2, 4, 6, 7, 8), (0, 1, 3, 4, 7, 9, 10), (0, 2, 5, 6, 7, 10, 11))
SHORTEST = min(m[-1] for m in MASKS) + 1
# Words kept around a seed: all that a stretch containing it can reach.
_BEFORE = STRETCH - SHORTEST
_AROUND = _BEFORE + STRETCH

# The test seeds are sent to all tasks as a bit map of 2**24 bits (2 MB),
# however many there are; a fuller map only lets more training seeds pass.
_MAP_BITS = 24

# A seed that tests have in more surroundings than this is common, such as one in
# a passage that many of them quote.  Comparing each with each text would give
# all pairs, so its surroundings are looked up by hashes instead.
COMMON = 32

_MIX = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]
_BASE = 0x5851F42D4C957F2D
_PIECE = 1 << 21

# Words are runs of characters between white space, punctuation and symbols.  In
# scripts written without spaces each character, with its marks, is a word.
GAP, INNER, ALONE, MARK = range(4)
_UNSPACED = (
    (0x0E00, 0x0EFF),  # Thai, Lao
    (0x1000, 0x109F),  # Burmese
    (0x1780, 0x17FF),  # Khmer
    (0x1950, 0x1AAF),  # Tai scripts
    (0x3005, 0x3007),
    (0x3040, 0x30FF),  # Kana
    (0x31F0, 0x31FF),
    (0x3400, 0x4DBF),  # Chinese characters
    (0x4E00, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)

_SEED = "seed long, id {id}, position long, words binary, n_words long"


def contaminated(
    docs: DataFrame,
    tests: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    test_id: str = "item_id",
    test_text: str = "text",
) -> DataFrame:
    """One row for each of ``docs`` that overlaps one of ``tests``.

    A document overlaps a test if 13 consecutive words of both are equal but
    for two replaced ones at most; a shorter test must occur whole, be it a
    single word (``overlap_words`` tells how much was found).  In scripts without
    spaces each character is a word.  Case, punctuation and white space are
    ignored.  Columns: ``id``; ``item_id``, the test with the longest stretch
    in common (ties: the smallest); ``n_items``, how many tests overlap;
    ``overlap_words``, the best stretch's equal words; and ``first_word`` and
    ``last_word``, where the seeds of overlaps with that test begin.

    Of equal test passages the smallest test id stands for all, and so it does
    of over ``COMMON`` tests that differ only around a passage.  Null and
    empty texts overlap nothing, repeated rows of a document count as one, and
    other columns are ignored.

    Seeds of both sides are joined on their hash.  Training seeds first pass a
    bit map of the test seeds, so of a clean text hardly any is shuffled, and
    each carries the few words around it, so that hits are verified in place.
    """
    probes = (
        seeds(tests, test_id, test_text)
        .groupBy("seed", "words", "n_words")
        .agg(F.min("id").alias("item_id"))
        .withColumnRenamed("words", "test_words")
    )
    hits = seeds(docs, id, text, bit_map(probes)).select("seed", "id", "position", "words")
    # The seed of a shorter test is its whole text, so it has one surrounding.
    common = probes.filter(F.col("n_words") >= SHORTEST).groupBy("seed").count()
    common = common.filter(F.col("count") > COMMON).select("seed")
    if common.isEmpty():
        found = verified(hits.join(probes, "seed"))
    else:
        common, hits = stored(common, "common-seeds"), stored(hits, "seed-hits")
        rare = hits.join(common, "seed", "left_anti").join(probes, "seed")
        frequent = hits.join(common, "seed", "left_semi"), probes.join(common, "seed", "left_semi")
        found = verified(rare).unionByName(looked_up(*frequent))
    by_item = found.groupBy("id", "item_id").agg(
        F.max("equal").alias("overlap_words"), F.min("position").alias("first_word"), F.max("position").alias("last_word")
    )
    best = F.min(F.struct(-F.col("overlap_words"), "item_id", "overlap_words", "first_word", "last_word"))
    return (
        by_item.groupBy("id")
        .agg(best.alias("best"), F.count("*").alias("n_items"))
        .select(F.col("id").alias(id), "best.item_id", "n_items", "best.overlap_words", "best.first_word", "best.last_word")
    )


def seeds(df: DataFrame, id: str, text: str, tests: tuple[np.ndarray, list[int]] | None = None) -> DataFrame:
    """The spaced seeds of each text as ``(seed, id, position, words, n_words)``.

    ``words`` packs the 32-bit hashes of the words around the seed.  With
    ``tests``, from ``bit_map``, only seeds that the map knows are returned.
    """
    source = df.select(column(id).alias("id"), column(text).cast("string").alias("text"))
    shared = df.sparkSession.sparkContext.broadcast(tests) if tests is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value if shared is not None else None
        for batch in batches:
            for piece in groups(batch, 1):
                texts = [t or "" for t in piece.column(1).to_pylist()]
                hashes, text_of, counts = hashed_words(texts)
                seed, at, words = spaced_seeds(hashes, text_of, counts, known)
                first = np.cumsum(counts) - counts
                owner = text_of[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(seed.view(np.int64)),
                        piece.column(0).take(pa.array(owner)),
                        pa.array(at - first[owner]),
                        pa.array([w.tobytes() for w in words], pa.binary()),
                        pa.array(counts[owner]),
                    ],
                    names=["seed", "id", "position", "words", "n_words"],
                )

    return source.mapInArrow(run, _SEED.format(id=source.schema["id"].dataType.simpleString()))


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Whether each code point is a GAP, part of a word (INNER), a word of its own (ALONE) or its mark (MARK)."""
    out = np.full(0x110000, INNER, np.uint8)
    for first, last in _UNSPACED:
        out[first : last + 1] = ALONE
    for code in range(0x20000):
        category = unicodedata.category(chr(code))
        if category[0] in "PSZ" or category == "Cc" or code == 0x200B:
            out[code] = GAP
        elif category[0] == "M" and out[code] == ALONE:
            out[code] = MARK
    return out


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, the text of each word, and words per text."""
    plain = [t.lower() + " " for t in texts]
    code = np.frombuffer("".join(plain).encode("utf-32-le"), np.uint32)
    starts, ends = word_edges(character_kinds()[code])
    hashes = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + _PIECE, "right")))
        hashes[first:last] = _hash_words(code[begin : ends[last - 1]], starts[first:last] - begin, ends[first:last] - begin)
        first = last
    upto = np.searchsorted(ends, np.cumsum([len(t) for t in plain], dtype=np.int64), "left")
    each = np.diff(np.concatenate(([0], upto)))
    return hashes, np.repeat(np.arange(len(texts)), each), each


def word_edges(kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and where it has ended, in characters of these kinds."""
    before = np.concatenate(([GAP], kind))
    kind = np.concatenate((kind, [GAP]))
    alone = (kind == ALONE) | ((kind == INNER) & (before >= ALONE))
    starts = (kind != GAP) & ((before == GAP) | alone)
    ends = (before != GAP) & ((kind == GAP) | alone)
    return np.flatnonzero(starts), np.flatnonzero(ends)


def _hash_words(code: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word: a polynomial in its characters."""
    power = np.full(len(code) + 1, _BASE, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    inverse = np.full(len(code) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((code.astype(np.uint64) + np.uint64(1)) * power[:-1])))
    value = (total[ends] - total[starts]) * inverse[starts]
    value ^= value >> np.uint64(32)
    value *= _MIX[0]
    return value ^ (value >> np.uint64(29))


def spaced_seeds(
    hashes: np.ndarray, text_of: np.ndarray, counts: np.ndarray, known: tuple[np.ndarray, list[int]] | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and surrounding words of every seed that lies in one text.

    A test too short for the masks has one seed, all its words; other texts
    have such seeds of the lengths that are ``known``.
    """
    n = len(hashes)
    values, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    lengths = range(1, SHORTEST) if known is None else known[1]
    for number, mask in [*enumerate(MASKS), *((len(MASKS) + k, range(k)) for k in lengths)]:
        m = n - mask[-1]
        if m <= 0:
            continue
        short = number >= len(MASKS)
        fits = text_of[:m] == text_of[mask[-1] :]
        if short and known is None:
            fits &= counts[text_of[:m]] == len(mask)
            if not fits.any():
                continue
        seed = np.full(m, number, np.uint64)
        for offset in mask:
            seed = (seed ^ hashes[offset : offset + m]) * _MIX[1]
            seed ^= seed >> np.uint64(31)
        # The last two bits tell the mask.
        seed = (seed & ~np.uint64(3)) | np.uint64(min(number, len(MASKS)))
        if known is not None:
            place = seed >> np.uint64(64 - _MAP_BITS)
            fits &= (known[0][place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        at = np.flatnonzero(fits)
        if short:
            at = at[outermost(text_of[at], seed[at])]
        values.append(seed[at])
        starts.append(at)
    at = np.concatenate(starts)
    # A word beyond the ends of its text is packed as 0.
    around = at[:, None] + np.arange(-_BEFORE, _AROUND - _BEFORE)
    inside = np.clip(around, 0, max(n - 1, 0))
    if not len(at):
        return np.concatenate(values), at, np.zeros((0, _AROUND), np.uint32)
    words = (hashes[inside] | np.uint64(1)).astype(np.uint32)
    words[(around != inside) | (text_of[inside] != text_of[at][:, None])] = 0
    return np.concatenate(values), at, words


def outermost(text_of: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """The first and last place of each seed in each text: a common word has thousands, all alike."""
    order = np.lexsort((seed, text_of))
    differs = (np.diff(text_of[order]) != 0) | (seed[order][1:] != seed[order][:-1])
    edge = np.concatenate(([True], differs)) | np.concatenate((differs, [True])) if len(order) else order
    return np.sort(order[edge])


def bit_map(probes: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A map of 2**24 bits with the leading bits of every seed set, and the lengths of tests too short for the masks."""
    place = F.shiftrightunsigned("seed", 64 - _MAP_BITS)
    words = (
        probes.select(
            F.shiftright(place, 6).alias("word"),
            place.bitwiseAND(F.lit(63)).cast("int").alias("bit"),
            F.least("n_words", F.lit(SHORTEST)).cast("int").alias("n"),
        )
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.bit_or(F.expr("shiftleft(1L, n)")).alias("lengths"))
        .toPandas()
    )
    out = np.zeros(1 << (_MAP_BITS - 6), np.uint64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    lengths = int(np.bitwise_or.reduce(words["lengths"].to_numpy(np.int64)))
    return out, [n for n in range(1, SHORTEST) if lengths >> n & 1]


def verified(pairs: DataFrame) -> DataFrame:
    """Those seed hits around which both texts share a stretch, with its ``equal`` words."""
    schema = pairs.select("id", "item_id", "position", F.lit(0).cast("long").alias("equal")).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                mine, other = (
                    np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(-1, _AROUND) for i in (3, 4)
                )
                equal = common_stretch(mine, other, batch.column(5).to_numpy())
                keep = np.flatnonzero(equal)
                kept = [batch.column(i).take(pa.array(keep)) for i in range(3)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(equal[keep])], names=names)

    return pairs.select("id", "item_id", "position", "words", "test_words", "n_words").mapInArrow(run, schema)


def looked_up(hits: DataFrame, probes: DataFrame) -> DataFrame:
    """What ``verified`` finds, but for each hit only the smallest of the tests that equal it in the same words.

    Both sides hash every stretch around a seed, whole and without each choice
    of up to ``REPLACED`` of its words.  Tests with the same hash are one row
    before the join, so a hit meets a fixed number of rows however many they are.
    """
    tests = stretch_keys(probes.select("seed", "test_words", "n_words", "item_id"), whole_tests=True)
    tests = tests.groupBy("key").agg(F.min("item_id").alias("item_id"))
    wanted = stretch_keys(hits.select("seed", "words", F.lit(STRETCH).cast("long"), "id", "position"), whole_tests=False)
    return wanted.join(tests, "key").select("id", "item_id", "position", "equal")


def stretch_keys(windows: DataFrame, whole_tests: bool) -> DataFrame:
    """``(key, equal, ...)`` of all stretches in ``(seed, words, n_words, ...)``, with the further columns."""
    new = [F.lit(0).cast("long").alias(name) for name in ("key", "equal")]
    schema = windows.select(*new, *windows.columns[3:]).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                words = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, _AROUND)
                seed, n_words = batch.column(0).to_numpy().view(np.uint64), batch.column(2).to_numpy()
                row, key, equal = hashed_stretches(seed, words, n_words if whole_tests else None)
                rest = [batch.column(i).take(pa.array(row)) for i in range(3, batch.num_columns)]
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(equal), *rest], names=names)

    return windows.mapInArrow(run, schema)


def hashed_stretches(
    seed: np.ndarray, words: np.ndarray, n_words: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of words of each stretch around a seed, without every choice of replaced words.

    Tests of ``n_words`` that are shorter than a stretch count whole; texts,
    without ``n_words``, have stretches of all those lengths.
    """
    rows, keys, equals = [], [], []
    for number, mask in enumerate(MASKS):
        of_mask = (seed & np.uint64(3)) == number
        for length in range(SHORTEST, STRETCH + 1):
            chosen = of_mask if n_words is None else of_mask & (np.minimum(n_words, STRETCH) == length)
            for start in range(_BEFORE + 1):
                if length < STRETCH and start + length <= _BEFORE + mask[-1]:
                    continue
                part = words[:, start : start + length]
                row = np.flatnonzero(chosen & (part != 0).all(axis=1))
                place = np.arange(1, length + 1, dtype=np.uint64) << np.uint64(32)
                mixed = (part[row].astype(np.uint64) | place) * _MIX[0]
                mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[1]
                mixed ^= mixed >> np.uint64(32)
                total = mixed.sum(axis=1, dtype=np.uint64)
                free = [i for i in range(length) if start + i - _BEFORE not in mask]
                for n in range(REPLACED + 1 if length == STRETCH else 1):
                    for left_out in combinations(free, n):
                        # The count of choices so far tells this one from the others.
                        key = total - mixed[:, list(left_out)].sum(axis=1, dtype=np.uint64) + np.uint64(len(keys))
                        rows.append(row)
                        keys.append(key)
                        equals.append(np.full(len(row), length - n))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(equals)


def common_stretch(mine: np.ndarray, other: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Equal words of the best stretch around each hit; 0 where too many are replaced."""
    equal = ((mine == other) & (mine != 0)).astype(np.int64)
    missing = (mine == 0) | (other == 0)
    best = np.zeros(len(mine), np.int64)
    for start in range(_BEFORE + 1):
        part = slice(start, start + STRETCH)
        best = np.maximum(best, equal[:, part].sum(axis=1) * ~missing[:, part].any(axis=1))
    best[best < STRETCH - REPLACED] = 0
    short = n_words < STRETCH
    whole = equal.sum(axis=1)
    best[short] = np.where(whole[short] >= n_words[short], whole[short], 0)
    return best
