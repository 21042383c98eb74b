"""Byte-level BPE encoding and decoding, with pre-tokens found by a scan instead of a regular expression."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewrank.llm.pair_merging import Cache, PairMerger
from viewrank.llm.texts import add_columns

# A pre-token is a contraction, letters, digits or other characters after at
# most one space, or white space; what matches first counts:
#   's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
_SHORT, _LONG = "stmd", ("re", "ve", "ll")  # contractions, after the apostrophe

# Symbols that the automaton reads, one per character.
LETTER, DIGIT, OTHER, SHORT, LONG, SPACE, BLANK, INNER = range(8)
# SHORT, LONG: an apostrophe that can start a contraction of one or two letters.
# SPACE, BLANK: a space, or other white space, before a visible character.
# INNER: white space before more white space or the end.
FIRST = 8  # added to a text's first symbol

# States after a character: what the pre-token it belongs to still takes.
LETTERS, DIGITS, OTHERS, OPEN, BLANKS, CLOSED, ONE_MORE, TWO_MORE = range(8)

_STEP = np.array(
    # after:  letters   digits    others    open      blanks    closed    one more  two more
    [
        [LETTERS, LETTERS, LETTERS, LETTERS, LETTERS, LETTERS, CLOSED, ONE_MORE],  # LETTER
        [DIGITS] * 8,
        [OTHERS] * 8,
        [ONE_MORE, ONE_MORE, OTHERS, OTHERS, ONE_MORE, ONE_MORE, ONE_MORE, ONE_MORE],  # SHORT
        [TWO_MORE, TWO_MORE, OTHERS, OTHERS, TWO_MORE, TWO_MORE, TWO_MORE, TWO_MORE],  # LONG
        [OPEN] * 8,
        [CLOSED] * 8,
        [BLANKS] * 8,
    ],
    np.uint8,
)
_GOES_ON = np.zeros((8, 8), bool)  # by symbol and state before it
_GOES_ON[LETTER, [LETTERS, OPEN, ONE_MORE, TWO_MORE]] = True
_GOES_ON[DIGIT, [DIGITS, OPEN]] = True
for _symbol in (OTHER, SHORT, LONG):
    _GOES_ON[_symbol, [OTHERS, OPEN]] = True
_GOES_ON[INNER, BLANKS] = True

_WIDTH = 128

# Every pre-token of a group is an object of its own, some thirty times its bytes.
_GROUP = 1 << 19


def encode(df: DataFrame, ranks: str, text: str = "text", keep=None) -> DataFrame:
    """``df`` with each text's tokens by the rank file ``ranks``.

    New columns: ``n_tokens``; ``ids``, the token ids as little-endian
    unsigned 32-bit integers, the layout of token files; and ``offsets``,
    packed alike, the byte of the text at which each token starts.  No special
    tokens are added or recognised.  A null or empty text has none (``ids`` is
    empty, not null); rows are encoded one by one, and columns of the new
    names are replaced.
    """
    return add_columns(
        df, text, "n_tokens long, ids binary, offsets binary", lambda: lambda texts: codec(ranks).encode(texts), keep, _GROUP
    )


def decode(df: DataFrame, ranks: str, ids: str = "ids", offsets: str = "offsets", keep=None) -> DataFrame:
    """``df`` with ``decoded``, the bytes of packed token ``ids`` placed at their ``offsets``.

    Null or empty ``ids`` give empty bytes.  A column named ``decoded`` is replaced.
    """
    return add_columns(
        df, (ids, offsets), "decoded binary", lambda: lambda *packed: [pa.array(codec(ranks).decode(*packed), pa.binary())], keep
    )


def round_trip(df: DataFrame, ranks: str, text: str = "text", keep=None) -> DataFrame:
    """``df`` with ``n_tokens``, ``ids`` and ``decoded``, the bytes decoded from the ids again.

    The same as ``encode`` followed by ``decode``, but one Python worker does
    both, so tokens and offsets need not travel between two.
    """

    def both(texts: list[bytes]) -> list:
        counts, ids, offsets = codec(ranks).encode(texts)
        return [counts, ids, pa.array(codec(ranks).decode(ids, offsets), pa.binary())]

    return add_columns(df, text, "n_tokens long, ids binary, decoded binary", lambda: both, keep, _GROUP)


def encode_checked(df: DataFrame, ranks: str, text: str = "text", keep=None) -> DataFrame:
    """The same as ``encode``, with ``exact``: whether the ids decode to the text's bytes again."""

    def both(texts: list[bytes]) -> list:
        counts, ids, offsets = codec(ranks).encode(texts)
        exact = [a == b for a, b in zip(codec(ranks).decode(ids, offsets), texts, strict=True)]
        return [counts, ids, offsets, exact]

    return add_columns(df, text, "n_tokens long, ids binary, offsets binary, exact boolean", lambda: both, keep, _GROUP)


class Codec:
    """Encoder and decoder for one vocabulary of byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([i])] for i in range(256)])
        self.merged = Cache(self._merge)
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, i in ranks.items():
            tokens[i] = token
        self.length = np.array([len(t) for t in tokens])
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    # Decoding needs neither of these, so they are made when first used.

    @cached_property
    def merger(self) -> PairMerger:
        return PairMerger(self.ranks)

    @cached_property
    def classes(self) -> np.ndarray:
        return character_classes()

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each pre-token."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int64)
        first = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        split = whole < 0
        ids, counts = self.merger.merge(first[np.repeat(split, lengths)], lengths[split])
        packed, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        parts = iter([packed[a:b] for a, b in zip([0, *ends], ends)])
        return [next(parts) if w < 0 else w.to_bytes(4, "little") for w in whole.tolist()]

    def encode(self, texts: list[bytes]) -> list:
        """Token count, packed ids and packed offsets of each text."""
        data = b"".join(texts)
        ends = np.cumsum([len(t) for t in texts])
        cuts = pre_token_starts(data, ends - [len(t) for t in texts], self.classes)
        edges = [*cuts.tolist(), len(data)]
        merged = self.merged
        pieces = [data[a:b] for a, b in zip(edges, edges[1:])]
        merged.learn(pieces)
        packed = [merged[p] for p in pieces]
        tokens = np.concatenate(([0], np.cumsum(np.fromiter(map(len, packed), np.int64, len(packed)) // 4)))
        ids = b"".join(packed)
        length = self.length[np.frombuffer(ids, "<u4")]
        offsets = np.cumsum(length) - length
        upto = np.concatenate(([0], tokens[np.searchsorted(cuts, ends)]))
        begins = np.concatenate(([0], ends))
        spans = list(zip(upto.tolist(), upto[1:].tolist()))
        return [
            np.diff(upto),
            pa.array([ids[4 * a : 4 * b] for a, b in spans], pa.binary()),
            pa.array([(offsets[a:b] - begins[i]).astype("<u4").tobytes() for i, (a, b) in enumerate(spans)], pa.binary()),
        ]

    def decode(self, packed: Iterable, offsets: Iterable) -> Iterator[bytes]:
        """The bytes of each text, one after the other: every token's bytes are placed at its offset."""
        for ids, places in zip(packed, offsets, strict=True):
            token = np.frombuffer(_buffer(ids), "<u4")
            place = np.frombuffer(_buffer(places), "<u4").astype(np.int64)
            length = self.length[token]
            within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            text = np.zeros(len(within), np.uint8)
            text[np.repeat(place, length) + within] = self.bytes[np.repeat(self.start[token], length) + within]
            yield text.tobytes()


def _buffer(value: bytes | pa.BinaryScalar) -> bytes | pa.Buffer:
    return value.as_buffer() if isinstance(value, pa.Scalar) else value


def pre_token_starts(data: bytes, text_starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The bytes of ``data`` (texts end to end, in UTF-8) at which a pre-token starts."""
    raw = np.frombuffer(data, np.uint8)
    at = np.flatnonzero((raw & 0xC0) != 0x80)
    n = len(at)
    if not n:
        return at
    first = np.zeros(n + 1, bool)
    first[np.searchsorted(at, text_starts)] = True
    code = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    symbol = symbols(code, classes[code], first[:n])
    before = states(symbol + FIRST * first[:n].astype(np.uint8))
    return at[first[:n] | ~_GOES_ON[symbol, before]]


def symbols(code: np.ndarray, kind: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The symbol of each character: its class, refined by the characters that follow in its text."""
    out = kind.copy()
    n = len(code)
    blank = kind == INNER
    seen = np.zeros(n, bool)
    seen[:-1] = ~blank[1:] & ~first[1:]
    out[blank & seen] = BLANK
    out[(code == 0x20) & seen] = SPACE
    mark = np.flatnonzero(code == 0x27)
    mark = mark[mark + 1 < n]
    mark = mark[~first[mark + 1]]
    out[mark[np.isin(code[mark + 1], [ord(c) for c in _SHORT])]] = SHORT
    mark = mark[mark + 2 < n]
    mark = mark[~first[mark + 2]]
    for pair in _LONG:
        out[mark[(code[mark + 1] == ord(pair[0])) & (code[mark + 2] == ord(pair[1]))]] = LONG
    return out


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The automaton's transition functions closed under composition.

    Returns the function of each symbol, the number of ``f`` followed by ``g``
    at ``[f, g]``, and every function as a row of states.
    """
    known = {tuple(range(8)): 0}
    rows = [tuple(range(8))]

    def number(row) -> int:
        row = tuple(int(x) for x in row)
        if row not in known:
            known[row] = len(rows)
            rows.append(row)
        return known[row]

    steps = [*_STEP, *[np.full(8, s[CLOSED]) for s in _STEP]]  # a text's first symbol forgets the state
    of_symbol = [number(s) for s in steps]
    for f in rows:  # grows meanwhile
        for s in steps:
            number(s[list(f)])
    table = np.array(rows, np.uint8)
    then = np.array([[known[tuple(g[f].tolist())] for g in table] for f in table], np.uint8)
    return np.array(of_symbol, np.uint8), then, table


def states(symbol: np.ndarray) -> np.ndarray:
    """The automaton's state before each symbol.

    Transition functions compose associatively, so all chunks of the text are
    scanned side by side, then the chunks' totals, and both are put together.
    """
    of_symbol, then, table = _functions()
    n = len(symbol)
    chunks = -(-n // _WIDTH)
    step = np.zeros(chunks * _WIDTH, np.uint8)  # function 0 changes nothing
    step[1:n] = of_symbol[symbol[:-1]]
    scan = np.ascontiguousarray(step.reshape(chunks, _WIDTH).T)
    for i in range(1, _WIDTH):
        scan[i] = then[scan[i - 1], scan[i]]
    total = np.concatenate(([0], scan[-1, :-1])).astype(np.uint8)
    reach = 1
    while reach < chunks:
        total[reach:] = then[total[:-reach], total[reach:]]
        reach *= 2
    entry = table[total, CLOSED]
    return np.ascontiguousarray(table[scan, entry].T).reshape(-1)[:n]


@lru_cache(maxsize=4)
def codec(ranks: str) -> Codec:
    """The codec of a rank file (base64 token and rank on each line), loaded once in each Python process."""
    with open(os.fspath(ranks), "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return Codec({base64.b64decode(token): int(rank) for token, rank in pairs})


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: LETTER, DIGIT, INNER (white space) or OTHER.

    Unicode versions differ in what is a letter, so the classes are asked once
    of the tokenizer library's own engine: with a class as its split pattern
    and single bytes as its vocabulary, it returns the characters of the class.
    """
    import tiktoken

    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}
    out = np.full(0x110000, OTHER, np.uint8)
    for symbol, pattern in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (INNER, r"\s")):
        engine = tiktoken.Encoding(f"class{symbol}", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        members = bytes(engine.encode_ordinary(everything)).decode()
        out[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = symbol
    return out
