"""Group the spelling variants of words by their permuted rotations."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm.texts import column
from viewrank.operators.ordering import number_in_order
from viewrank.sources.tables import stored

MIN_LENGTH = 5
MIN_COUNT = 3
# A rarer word is taken for a variant of a near one that is this many times as frequent.
TIMES = 2

_END = "\0"  # marks the end of a word in its rotations
# Longer rotations are known by digests of their halves, so the rows of a word grow with its length, not its square.
_WHOLE_ROTATION = 64
# Rotations handed on at a time.
_ROWS = 1 << 15

# What a rotation lacks of its word: nothing, a character unlike the one before it, or one like it.
_NOTHING, _CHARACTER, _REPEAT = range(3)


def words_of(df: DataFrame, text: str = "text", keep=()) -> DataFrame:
    """One row with ``word`` for every run of Latin letters in the texts, A-Z lower-cased, and the columns ``keep``.

    A null or empty text has no words; a column named ``word`` is replaced.
    """
    lower = F.translate(column(text).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    kept = [column(c) for c in keep if c.lower() != "word"]
    return df.select(*kept, F.explode(F.split(lower, "[^a-zÀ-ÿ]+")).alias("word")).filter("word != ''")


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` for each ``word`` of at least ``min_length`` characters that occurs ``min_count`` times."""
    long = words.filter(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def group_variants(counts: DataFrame, times: int = TIMES) -> DataFrame:
    """Every word of ``counts`` (``word``, ``n``) with the form it is a variant of.

    Two words are near if one character inserted, deleted or replaced turns
    one into the other.  Columns: ``word``; ``form``, the most frequent word
    near it (ties: the first in code-point order) if that is at least ``times``
    as frequent, else null; ``root``, the end of the chain of forms, the word
    itself if it has none; ``n``; ``n_near``, how many words are near; and
    ``form_n``, how often the form occurs.

    Rows of the same word are added up, null words and counts are ignored, and
    an empty table gives an empty result.

    A word with an end mark is turned so that any one character comes last.
    Words that differ only there share all that comes before it, which is also
    what a word without that character looks like when turned.  Rotations are
    dealt out and sorted by that shared part; a group holds one word for each
    character at most, and every word takes one row on from it, not one for
    each neighbour.
    """
    words = counts.filter("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")).filter("n is not null")
    # Numbered in code-point order, so numbers stand for words, and the smaller one wins a tie.
    words = stored(number_in_order(words, [F.col("word")], "id"), "spelling")
    near = _nearest(rotations(words)).groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    form_n = -F.col("best.less")
    is_variant = form_n >= times * F.col("n")
    found = stored(
        words.join(near, "id", "left").select(
            "id",
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, F.col("best.id")).alias("form_id"),
            F.when(is_variant, form_n).alias("form_n"),
        ),
        "spelling",
    )
    named = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    roots = _roots(found.select("id", F.col("form_id").alias("root_id")).filter("root_id is not null"))
    roots = roots.join(words.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id").drop("root_id")
    return (
        found.join(named, "form_id", "left")
        .join(roots, "id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )


def rotations(words: DataFrame) -> DataFrame:
    """``(turned, lacks, id, n)``: each word's rotations, whole and without each of its characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned, lacks, ids, counts = rows = [[], [], [], []]
        for batch in batches:
            for id, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                turned += turn(word, 0) + turn(word, 1)
                lacks += [_NOTHING] * (len(word) + 1) + [_REPEAT if a == b else _CHARACTER for a, b in zip(word, [None, *word])]
                ids += [id] * (2 * len(word) + 1)
                counts += [n] * (2 * len(word) + 1)
                if len(ids) >= _ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names)
                    for r in rows:
                        r.clear()
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names)

    names = ["turned", "lacks", "id", "n"]
    return words.select("id", "word", "n").mapInArrow(run, "turned binary, lacks long, id long, n long")


def turn(word: str, skipped: int) -> list[bytes]:
    """The word turned at every place, less as many characters as are ``skipped`` there."""
    places = range(len(word) + 1 - skipped)
    if len(places) <= _WHOLE_ROTATION:
        # The place tells rotations apart even if the word itself holds the end mark.
        return [(word[i + skipped :] + _END + word[:i]).encode() + bytes([i]) for i in places]
    heads, tails = _digests(word), _digests(word[::-1])
    return [tails[len(word) - i - skipped] + heads[i] for i in places]


def _digests(word: str) -> list[bytes]:
    """128-bit digests of every beginning of ``word``."""
    digest = xxhash.xxh3_128()
    out = [digest.digest()]
    for character in word:
        digest.update(character.encode("utf-32-le"))
        out.append(digest.digest())
    return out


def _nearest(turned: DataFrame) -> DataFrame:
    """``(id, n_near, best)`` for each word and rotation that others share; ``best`` is the most frequent of these."""
    less = (-F.col("n")).alias("less")
    member = F.struct(less, "id")
    lacking = F.collect_list(F.when(F.col("lacks") != _NOTHING, F.struct(less, "id", "lacks")))
    groups = (
        turned.groupBy("turned")
        .agg(F.sort_array(lacking).alias("lacking"), F.max(F.when(F.col("lacks") == _NOTHING, member)).alias("whole"))
        .filter((F.size("lacking") > 1) | ((F.size("lacking") == 1) & F.col("whole").isNotNull()))
    )

    def plain(m: Column) -> Column:
        return F.struct(m["less"].alias("less"), m["id"].alias("id"))

    def near_whole(m: Column) -> Column:
        # A word with equal neighbouring characters is near the one with one less of them once, by the first of these.
        return F.col("whole").isNotNull() & (m["lacks"] == _CHARACTER)

    first, second = (plain(F.get("lacking", F.lit(i))) for i in (0, 1))
    of_lacking = F.transform(
        "lacking",
        lambda m: F.struct(
            m["id"].alias("id"),
            (F.size("lacking") - 1 + near_whole(m).cast("int")).cast("long").alias("n_near"),
            F.array_min(
                F.array(
                    F.when(first["id"] != m["id"], first).when(F.size("lacking") > 1, second),
                    F.when(near_whole(m), F.col("whole")),
                )
            ).alias("best"),
        ),
    )
    longer = F.filter("lacking", near_whole)
    of_whole = F.struct(
        F.col("whole.id").alias("id"), F.size(longer).cast("long").alias("n_near"), plain(F.get(longer, F.lit(0))).alias("best")
    )
    return (
        groups.select(F.explode(F.concat(of_lacking, F.array(of_whole))).alias("found"))
        .select("found.*")
        .filter("n_near > 0")
    )


def _roots(links: DataFrame) -> DataFrame:
    """``links`` (``id``, ``root_id``) followed to their ends; each step doubles how far a link reaches."""
    while True:
        on = links.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        moved = stored(links.join(on, "root_id", "left"), "spelling")
        links = moved.select("id", F.coalesce("next", "root_id").alias("root_id"))
        if moved.filter("next is not null").isEmpty():
            return links
