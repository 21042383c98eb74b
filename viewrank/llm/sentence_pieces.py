"""Encode texts into sentence-pieces and back, exactly as the pieces' own merging would."""

from __future__ import annotations

import codecs
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from viewrank.llm.pair_merging import Cache, Neighbours
from viewrank.llm.texts import add_columns

_SPACE = "▁"  # stands for a space in pieces
# Remembered answers to whether two pieces may stand side by side.
_PAIRS = 1 << 18
# Every part of a text is an object of its own, some thirty times its bytes.
_GROUP = 1 << 19

codecs.register_error("replace-each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def encode(df: DataFrame, model: str, text: str = "text", keep=None) -> DataFrame:
    """``df`` with ``n_tokens`` and ``ids``, each text's tokens in the model file ``model``.

    ``model`` is a sentence-piece BPE model with byte fallback that leaves
    texts as they are (no normalisation).  ``ids`` are packed as little-endian
    unsigned 32-bit integers, begin and end tokens included, so a null or empty
    text has these two.  Names of control tokens inside a text are ordinary
    text.  Rows are encoded one by one; columns of the new names are replaced.
    """
    return add_columns(df, text, "n_tokens long, ids binary", lambda: lambda texts: codec(model).encode(texts), keep, _GROUP)


def decode(df: DataFrame, model: str, ids: str = "ids", keep=None) -> DataFrame:
    """``df`` with ``decoded``, the text of packed token ``ids``.

    Control tokens are dropped, as is the space that encoding puts before a
    text; bytes that form no character become U+FFFD.  Null or empty ``ids``
    give an empty text.  A column named ``decoded`` is replaced.
    """
    return add_columns(df, ids, "decoded string", lambda: lambda packed: [codec(model).decode(packed)], keep)


def round_trip(df: DataFrame, model: str, text: str = "text", keep=None) -> DataFrame:
    """The same as ``encode`` followed by ``decode``, in one Python worker."""

    def both(texts: list[bytes]) -> list:
        counts, ids = codec(model).encode(texts)
        return [counts, ids, codec(model).decode(ids)]

    return add_columns(df, text, "n_tokens long, ids binary, decoded string", lambda: both, keep, _GROUP)


class Codec:
    """Encoder and decoder for one model.

    Merging pairs by rank gives the one sequence of tokens in which every two
    neighbours, merged anew on their own, stay as they are.  So the encoder
    need not merge a text: it goes from left to right, takes the longest piece
    that fits its neighbour, and backs out where none does.
    """

    def __init__(self, model: SentencePieceProcessor):
        self.ranks = ordinary_pieces(model)
        # A piece that its own characters do not merge into never occurs in a text.
        pieces = [p for p in self.ranks if self.merged(p) == [p]]
        known = set(pieces)
        self.shorter = {
            p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in known), p[0] if len(p) > 1 else None)
            for p in pieces
        }
        # Scanned backwards, the automaton reports pieces at the character where they start.
        self.backwards = ahocorasick.Automaton()
        for p in pieces:
            self.backwards.add_word(p[::-1], p)
        self.backwards.make_automaton()
        self.fits = lru_cache(maxsize=_PAIRS)(lambda a, b: self.merged(a + b) == [a, b])
        self.neighbours = Neighbours(pieces)
        self.encoded = Cache(lambda parts: [self._pack(self.split(p)) for p in parts])

        self.id = {p: model.piece_to_id(p) for p in pieces}
        self.byte_id = [model.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        self.begin, self.end = (np.uint32(i).tobytes() for i in (model.bos_id(), model.eos_id()))
        self.surface = [surface(model, i) for i in range(model.get_piece_size())]
        self.control = np.array([model.is_control(i) for i in range(model.get_piece_size())])
        self.spaced = [model.id_to_piece(i).startswith(_SPACE) for i in range(model.get_piece_size())]

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: lowest rank first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def split(self, text: str) -> list[str]:
        """The pieces of a text, which also holds characters outside the vocabulary as they are."""
        n = len(text)
        longest = list(text)
        seen = n
        for end, piece in self.backwards.iter(text[::-1]):
            if n - 1 - end < seen:  # the longest of each place comes first
                seen = n - 1 - end
                longest[seen] = piece
        out, at = [], 0
        failed = bytearray(n + 1)  # places from which the rest cannot be split
        piece = longest[0] if n else None
        while at < n:
            while piece and (failed[at + len(piece)] or (out and not self.fits(out[-1], piece))):
                piece = self.shorter.get(piece)
            if piece:
                out.append(piece)
                at += len(piece)
                piece = longest[at] if at < n else None
            else:
                failed[at] = 1
                piece = out.pop()
                at -= len(piece)
        return out

    def _pack(self, pieces: list[str]) -> bytes:
        ids = []
        for p in pieces:
            if p in self.id:
                ids.append(self.id[p])
            else:
                ids.extend(self.byte_id[b] for b in p.encode())
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> list:
        """Token count and packed ids of each text."""
        plain = [_SPACE + t.decode().replace(" ", _SPACE) if t else "" for t in texts]
        whole = "".join(plain)
        ends = np.cumsum([len(t) for t in plain])
        cuts = self.neighbours.cuts(np.frombuffer(whole.encode("utf-32-le"), np.uint32))
        cuts[[end - len(t) for t, end in zip(plain, ends.tolist()) if t]] = True
        edges = [*np.flatnonzero(cuts).tolist(), len(whole)]
        parts = [whole[a:b] for a, b in zip(edges, edges[1:])]
        self.encoded.learn(parts)
        upto = [0, *np.searchsorted(edges, ends).tolist()]
        ids = [b"".join([self.begin, *map(self.encoded.__getitem__, parts[a:b]), self.end]) for a, b in zip(upto, upto[1:])]
        return [[len(i) // 4 for i in ids], pa.array(ids, pa.binary())]

    def decode(self, packed) -> list[str]:
        """The text of each sequence of packed ids (an Arrow array or a list of bytes)."""
        out = []
        for ids in packed:
            ids = np.frombuffer(ids.as_buffer() if isinstance(ids, pa.Scalar) else ids, "<u4")
            shown = ids[~self.control[ids]].tolist()
            text = b"".join(map(self.surface.__getitem__, shown))
            out.append(text[bool(shown) and self.spaced[shown[0]] :].decode(errors="replace-each-byte"))
        return out


def surface(model: SentencePieceProcessor, i: int) -> bytes:
    """The bytes that token ``i`` stands for."""
    piece = model.id_to_piece(i)
    if model.is_byte(i):
        return bytes([int(piece[1:-1], 16)])
    if model.is_unknown(i):
        return model.decode([i]).encode()
    return piece.replace(_SPACE, " ").encode()


def load_pieces(model: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=os.fspath(model))


def ordinary_pieces(model: SentencePieceProcessor) -> dict[str, int]:
    """Pieces that texts are made of, numbered by rank: the lower, the earlier they are merged."""
    ordinary = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    ordinary.sort(key=model.get_score, reverse=True)
    return {model.id_to_piece(i): rank for rank, i in enumerate(ordinary)}


@lru_cache(maxsize=4)
def codec(model: str) -> Codec:
    """The codec of a model file, made once in each Python process."""
    return Codec(load_pieces(model))
