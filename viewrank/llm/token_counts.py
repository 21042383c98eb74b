"""Count a text's sentence-piece tokens with a finite-state transducer over chunks."""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from viewrank.llm.pair_merging import Cache, Neighbours, PairMerger
from viewrank.llm.sentence_pieces import load_pieces, ordinary_pieces
from viewrank.llm.texts import add_columns

# Characters in a chunk; a longer text is counted chunk by chunk.
CHUNK = 1 << 16

_SPACE = "▁"  # stands for a space in pieces


def with_token_count(df: DataFrame, model: str, text: str = "text", keep=None) -> DataFrame:
    """``df`` with ``n_tokens``, how many tokens each text has in the model file ``model``.

    ``model`` is a sentence-piece BPE model with byte fallback that leaves
    texts as they are (no normalisation).  Begin, end and other control tokens
    are not added, and their names inside a text count as ordinary text.  A
    null or empty text has no tokens.  Rows are counted one by one, and a
    column named ``n_tokens`` is replaced.
    """
    return add_columns(df, text, "n_tokens long", lambda: lambda texts: [transducer(model).count(texts)], keep)


class ChunkMap(NamedTuple):
    """What a chunk does to the transducer, whatever state it is entered in.

    The state is the open piece of text that the last tokens may still change.
    ``head`` continues the entry state; ``count`` tokens follow; ``tail`` is
    the state at the end.  Without ``tail`` the chunk closes nothing.
    """

    head: str
    count: int = 0
    tail: str | None = None


class Transducer:
    """The tokenizer as a deterministic transducer that emits token counts.

    If no vocabulary piece holds two characters side by side, no token spans
    them: reading the second then closes the open piece, and that transition
    is annotated with the number of tokens in it.  All other characters extend
    the open piece and emit nothing.  Transitions are compiled when first
    used, by merging the closed piece's characters as the model does.
    """

    def __init__(self, pieces: dict[str, int]):
        self.neighbours = Neighbours(pieces)
        self.merger = PairMerger(pieces)
        # A character outside the vocabulary falls back to a token for each of its bytes.
        self.character = np.full(0x110000, len(pieces), np.int64)
        for piece, rank in pieces.items():
            if len(piece) == 1:
                self.character[ord(piece)] = rank
        self.unknown = len(pieces)
        self.emitted = Cache(self._compile)

    def _compile(self, closed: list[str]) -> list[int]:
        """Tokens that the model makes of each closed piece."""
        lengths = np.array([len(c) for c in closed], np.int64)
        code = np.frombuffer("".join(closed).encode("utf-32-le"), np.uint32).astype(np.int64)
        first = self.character[code]
        in_bytes = np.where(first == self.unknown, (code > 0x7F).astype(int) + (code > 0x7FF) + (code > 0xFFFF), 0)
        more = np.concatenate(([0], np.cumsum(in_bytes)))[np.concatenate(([0], np.cumsum(lengths)))]
        filled = np.flatnonzero(lengths)
        counts = np.zeros(len(closed), np.int64)
        counts[filled] = self.merger.merge(first, lengths[filled])[1]
        return (counts + np.diff(more)).tolist()

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Tokens of each text."""
        plain = [_SPACE + t.decode().replace(" ", _SPACE) if t else "" for t in texts]
        whole = "".join(plain)
        ends = np.cumsum([len(t) for t in plain]).tolist()
        chunks = [range(end - len(t), end, CHUNK) for t, end in zip(plain, ends)]
        code = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        closes = self.neighbours.cuts(code)
        closes[[c.start for c in chunks if c]] = True
        begins = closes.copy()
        begins[[at for c in chunks for at in c]] = True
        edges = [*np.flatnonzero(begins).tolist(), len(code)]
        pieces = [whole[a:b] for a, b in zip(edges, edges[1:])]
        ends_closed = np.append(closes, True)[edges]
        closed = (ends_closed[:-1] & ends_closed[1:]).tolist()
        self.emitted.learn([p for p, c in zip(pieces, closed) if c])
        emitted = [self.emitted[p] if c else 0 for p, c in zip(pieces, closed)]
        upto = np.concatenate(([0], np.cumsum(emitted, dtype=np.int64))).tolist()

        def chunk_map(start: int, stop: int) -> ChunkMap:
            lo, hi = bisect_left(edges, start), bisect_left(edges, stop)
            head = "" if closes[start] else pieces[lo]
            lo += not closes[start]
            return ChunkMap(head, upto[hi - 1] - upto[lo], pieces[hi - 1]) if lo < hi else ChunkMap(head)

        out = np.zeros(len(texts), np.int64)
        for i, (c, end) in enumerate(zip(chunks, ends)):
            if c:
                total = self.combine([chunk_map(at, min(at + CHUNK, end)) for at in c])
                out[i] = self.emitted[total.head] + total.count + self.emitted[total.tail or ""]
        return out

    def then(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of chunk ``a`` followed by chunk ``b``; associative."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self.emitted[a.tail + b.head] + b.count, b.tail)

    def combine(self, maps: list[ChunkMap]) -> ChunkMap:
        """All maps in one, combined pairwise as in a parallel scan."""
        while len(maps) > 1:
            paired = [self.then(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = paired + maps[len(paired) * 2 :]
        return maps[0]


@lru_cache(maxsize=4)
def transducer(model: str) -> Transducer:
    """The transducer of a model file, compiled once in each Python process."""
    return Transducer(ordinary_pieces(load_pieces(model)))
