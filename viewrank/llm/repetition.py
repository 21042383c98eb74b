"""Quality rules on repetition inside one text, by suffix arrays over its words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm.texts import TextFunction, add_columns

# Repeats shorter than this many words are ordinary language.
WINDOW = 8
# A text is rejected if repeated substrings cover more than this share of its
# words, or if one of them is longer than this many words.
MAX_REPEATED_SHARE = 0.3
MAX_REPEAT_WORDS = 100
# A text with fewer words, or with a larger share of words in repeated
# windows, fails the base rules.
MIN_WORDS = 20
MAX_WINDOW_PERCENT = 30

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_covered long, longest_repeat long"
)


def apply_quality_rules(
    df: DataFrame,
    text: str = "text",
    keep=None,
    max_share: float = MAX_REPEATED_SHARE,
    max_repeat: int = MAX_REPEAT_WORDS,
) -> DataFrame:
    """``df`` with measures of each text's size and repetition, and ``kept``.

    Words are runs of characters other than the space and the ASCII control
    characters 9 to 13.  New columns:

    * ``n_words``; ``word_chars``, the characters in words; ``n_symbols``,
      characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that
      repeat an earlier line;
    * ``n_repeat_words``: words in windows of eight words found at least twice;
    * ``repeat_covered`` and ``longest_repeat``: the words that the text's
      maximal repeated substrings of eight words or more cover together, and
      the length of the longest in words;
    * ``base_failed``: under 20 words, or over 30% of them in repeated windows;
    * ``kept``: false if ``base_failed``, if repeats cover more than
      ``max_share`` of the words, or if one is over ``max_repeat`` words long.

    A null or empty text has no words, so it is rejected.  Rows are judged one
    by one: repeated rows get the same result, an empty table stays empty, and
    columns of the new names are replaced.
    """
    measured = add_columns(df, text, MEASURES, lambda: measure, keep)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_WINDOW_PERCENT * F.col("n_words")
    )
    fine = (F.col("repeat_covered") <= F.lit(max_share) * F.col("n_words")) & (
        F.col("longest_repeat") <= max_repeat
    )
    return measured.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & fine)


def measure(texts: list[bytes]) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for a group of texts."""
    words = [t.split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    flat = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    per_text = lambda hit: np.diff(np.concatenate(([0], np.concatenate(([0], np.cumsum(hit)))[ends])))
    word_chars = per_text(((flat & 0xC0) != 0x80) & ~_SPACE[flat])
    symbols = per_text(_SYMBOL[flat])
    repeated_lines = [_repeated_lines(t) for t in texts]

    text_of = np.repeat(np.arange(len(texts)), counts)
    windows, covered, longest = repeats([w for ws in words for w in ws], text_of)
    total = lambda hit: np.bincount(text_of[hit], minlength=len(texts))
    longest_of = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_of, text_of, longest)
    return [counts, word_chars, symbols, np.array(repeated_lines), total(windows), total(covered), longest_of]


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeats(words: list[bytes], text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: in a repeated window?  in a repeated substring?  longest repeat that starts here.

    Substrings of one text are compared, never of two.  Prefix doubling sorts
    the suffixes: a suffix's rank is where the suffixes that share its first
    h words begin in the sorted order, and only suffixes that share them go on
    to 2h words.  Neighbours in the final order share their longest common
    prefix, and the larger of a suffix's two is the longest repeat that starts
    there.  The union of those spans is what all maximal repeats cover.
    """
    n = len(words)
    none = np.zeros(n, bool), np.zeros(n, bool), np.zeros(n, np.int64)
    if n < WINDOW:
        return none
    # A mark after each text, found nowhere else, keeps substrings inside one text.
    at = np.arange(n) + text_of
    size = n + int(text_of[-1]) + 1
    word = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    symbol = n + np.arange(size)
    symbol[at] = pd.factorize(word + text_of * (word.max() + 1))[0]
    counts = np.bincount(symbol)
    rank = (np.cumsum(counts) - counts)[symbol]
    shared = np.flatnonzero(counts[symbol] > 1)
    levels, repeated, length = [(1, rank)], shared, 1
    while len(shared):
        rank, shared = _double(rank, length, shared)
        length *= 2
        levels.append((length, rank))
        if length == WINDOW:
            repeated = shared
    if length < WINDOW or not len(repeated):
        return none

    order = repeated[np.argsort(rank[repeated])]
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), np.int64)
    for h, r in reversed(levels):
        common += h * (r[a + common] == r[b + common])
    longest = np.zeros(size, np.int64)
    longest[order] = np.maximum(np.concatenate((common, [0])), np.concatenate(([0], common)))
    return (
        _cover(order, np.full(len(order), WINDOW), size)[at],
        _cover(order, longest[order], size)[at],
        longest[at],
    )


def _double(rank: np.ndarray, length: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks by twice ``length`` words, and the suffixes that still share them with another."""
    before = rank[shared]
    key = before * len(rank) + rank[shared + length]
    order = np.argsort(key)
    shared, before, key = shared[order], before[order], key[order]
    index = np.arange(len(shared))
    first = lambda values: np.concatenate(([True], values[1:] != values[:-1]))
    start = lambda values: np.maximum.accumulate(np.where(first(values), index, 0))
    group = start(key)
    out = rank.copy()
    out[shared] = before + group - start(before)
    return out, shared[np.bincount(group, minlength=len(group))[group] > 1]


def _cover(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which positions the spans cover."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)[: size + 1]
    return np.cumsum(change)[:size] > 0
