"""Byte-pair merging of many short pieces of text at once, with a cache for repeated pieces."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd

# The cache of merged pieces starts anew beyond so many entries, or so many characters in them, to bound memory.
CACHE_SIZE = 250_000
CACHE_LENGTH = 1 << 23

# Longer pieces are merged one by one: side by side, each merge would pass over the whole piece.
LONG_PIECE = 256

_NEVER = np.iinfo(np.int64).max


class Cache(dict):
    """Results by piece; ``compute`` takes a list of pieces and returns as many results."""

    def __init__(self, compute: Callable[[list], list]):
        self.compute = compute
        self.length = 0

    def learn(self, pieces: list) -> None:
        """Make the results of all ``pieces`` known."""
        if len(self) > CACHE_SIZE or self.length > CACHE_LENGTH:
            self.clear()
            self.length = 0
        new = list(set(pieces).difference(self))
        self.length += sum(map(len, new))
        self.update(zip(new, self.compute(new), strict=True))

    def __missing__(self, piece):
        self[piece] = self.compute([piece])[0]
        return self[piece]


class PairMerger:
    """Merges neighbouring tokens whose concatenation is a token: lowest rank first, then leftmost."""

    def __init__(self, ranks: dict):
        """``ranks`` maps tokens (strings or bytes) to their ranks, which also number them."""
        pairs = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.joins = pairs
        self.pairs = pd.Index(np.fromiter(pairs, np.int64, len(pairs)))
        self.joined = np.append(np.fromiter(pairs.values(), np.int64, len(pairs)), _NEVER)

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.joined[self.pairs.get_indexer(a << 32 | b)]

    def merge(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged tokens of all pieces end to end, and how many each piece has.

        ``tokens`` holds the pieces' first tokens end to end, ``lengths`` how
        many each has, one at least.
        """
        long = lengths > LONG_PIECE
        if not long.any():
            return self._merge_short(tokens, lengths)
        of_long = np.repeat(long, lengths)
        short, counts = self._merge_short(tokens[~of_long], lengths[~long])
        ends = np.cumsum(lengths)[long].tolist()
        merged = [self._merge_long(tokens[end - n : end]) for end, n in zip(ends, lengths[long].tolist())]
        out_counts = np.zeros(len(lengths), np.int64)
        out_counts[~long], out_counts[long] = counts, [len(m) for m in merged]
        out = np.zeros(out_counts.sum(), np.int64)
        of_long = np.repeat(long, out_counts)
        out[~of_long], out[of_long] = short, np.concatenate(merged)
        return out, out_counts

    def _merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Merged tokens of one piece: pairs wait in a heap, and a merge touches its neighbours alone."""
        n = len(tokens)
        ranks = self._rank(tokens[:-1].astype(np.int64), tokens[1:].astype(np.int64))
        at = np.flatnonzero(ranks != _NEVER)
        heap = list(zip(ranks[at].tolist(), at.tolist()))
        heapq.heapify(heap)
        token, before, after = tokens.tolist(), list(range(-1, n - 1)), list(range(1, n + 1))
        while heap:
            rank, left = heapq.heappop(heap)
            right = after[left]
            # A pair that was merged away or changed since leaves its old entry behind.
            if token[left] < 0 or right >= n or self.joins.get(token[left] << 32 | token[right]) != rank:
                continue
            token[left], token[right] = rank, -1
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < n and (joined := self.joins.get(token[a] << 32 | token[b])) is not None:
                    heapq.heappush(heap, (joined, a))
        return np.array([t for t in token if t >= 0], np.int64)

    def _merge_short(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces side by side: every step merges one pair in each that has any left."""
        piece = np.repeat(np.arange(len(lengths)), lengths)
        tokens = tokens.astype(np.int64)
        rank = np.full(len(tokens), _NEVER)
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        rank[inner] = self._rank(tokens[inner], tokens[inner + 1])
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
            sizes = np.diff(np.append(starts, len(tokens)))
            best = np.minimum.reduceat(rank, starts)
            over = np.repeat(best == _NEVER, sizes)
            if over.any():
                done.append((piece[over], tokens[over]))
                piece, tokens, rank = piece[~over], tokens[~over], rank[~over]
                sizes, best = sizes[best != _NEVER], best[best != _NEVER]
                if not len(tokens):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, sizes))
            hits = hits[np.concatenate(([True], piece[hits[1:]] != piece[hits[:-1]]))]
            tokens[hits] = rank[hits]
            rest = np.ones(len(tokens), bool)
            rest[hits + 1] = False
            at = (np.cumsum(rest) - 1)[hits]
            piece, tokens, rank = piece[rest], tokens[rest], rank[rest]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(tokens) - 1)
                inside = (piece[left] == piece[right]) & (right > left)
                rank[left] = _NEVER
                rank[left[inside]] = self._rank(tokens[left[inside]], tokens[right[inside]])
        pieces = np.concatenate([np.zeros(0, np.int64), *[p for p, _ in done]])
        merged = np.concatenate([np.zeros(0, np.int64), *[t for _, t in done]])
        return merged[np.argsort(pieces, kind="stable")], np.bincount(pieces, minlength=len(lengths))


class Neighbours:
    """Which characters stand side by side in any token; a text can be cut between all others."""

    def __init__(self, tokens: Iterable[str]):
        pairs = {pair for token in tokens for pair in zip(token, token[1:])}
        self.left, lefts = _numbered(a for a, _ in pairs)
        self.right, rights = _numbered(b for _, b in pairs)
        self.joined = np.zeros((len(lefts) + 1, len(rights) + 1), bool)
        for a, b in pairs:
            self.joined[lefts[a], rights[b]] = True

    def cuts(self, code: np.ndarray) -> np.ndarray:
        """Whether no token can span each code point and the one before it; so also at the first."""
        out = np.ones(len(code), bool)
        out[1:] = ~self.joined[self.left[code[:-1]], self.right[code[1:]]]
        return out


def _numbered(characters: Iterable[str]) -> tuple[np.ndarray, dict[str, int]]:
    """Numbers from 1 for the given characters, as a table by code point and as a dictionary."""
    numbers = {c: i for i, c in enumerate(sorted(set(characters)), 1)}
    table = np.zeros(0x110000, np.uint16)
    table[[ord(c) for c in numbers]] = list(numbers.values())
    return table, numbers
