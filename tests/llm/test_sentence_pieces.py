"""Sentence-piece encoding and decoding against the tokenizer's own library.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from viewrank.llm import byte_bpe, pair_merging, queries, sentence_pieces, token_counts

ODD = [None, "", " ", "  two  spaces ", "<s> </s> <unk>", "▁▁a▁", "\x00\t\r\n", "日本語 😀 ½é", "a" * 3000, "same", "same"]


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=model_file())


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_random_texts_are_encoded_and_decoded_as_by_the_library(library):
    rnd = random.Random(5)
    texts = ["".join(rnd.choices("aeinrst  ▁hlxé日\n\t\x00<>s/0½😀", k=rnd.randint(1, 60))) for _ in range(3000)]
    counts, ids = sentence_pieces.codec(model_file()).encode([t.encode() for t in texts])
    expected = library.encode(texts, add_bos=True, add_eos=True)
    assert ids.to_pylist() == [packed(e) for e in expected]
    assert counts == [len(e) for e in expected]
    assert sentence_pieces.codec(model_file()).decode(ids) == library.decode(expected)


def test_any_ids_are_decoded_as_by_the_library(library):
    rnd = random.Random(6)
    rows = [[rnd.choice([rnd.randrange(300), rnd.randrange(32_000)]) for _ in range(rnd.randint(0, 8))] for _ in range(3000)]
    assert sentence_pieces.codec(model_file()).decode([packed(r) for r in rows]) == [library.decode(r) for r in rows]


def test_odd_rows(spark, library):
    rows = [(i, t, "mine") for i, t in enumerate(ODD)] + [(None, "no id", "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sentence_pieces.round_trip(docs, model_file())
    assert got.columns == ["doc_id", "text", "n_tokens", "ids", "decoded"]
    for row in got.collect():
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert (row["n_tokens"], bytes(row["ids"]), row["decoded"]) == (len(ids), packed(ids), library.decode(ids))
    steps = sentence_pieces.decode(sentence_pieces.encode(docs, model_file()), model_file(), keep=["doc_id"])
    assert sorted(map(repr, steps.collect())) == sorted(map(repr, got.select("doc_id", "decoded").collect()))
    assert sentence_pieces.round_trip(docs.limit(0), model_file()).count() == 0


def test_query_over_a_table(spark, sf0001, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = queries.piece_round_trip(spark, sf0001).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row["doc_id"]], add_bos=True, add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(packed(ids)).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_long_words_merge_alike_one_by_one_and_side_by_side(monkeypatch):
    rnd = random.Random(7)
    words = ["".join(rnd.choices("etaoin", k=rnd.randint(1, 90))).encode() for _ in range(300)]
    ranks = byte_bpe.codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    together = ranks._merge(words)
    monkeypatch.setattr(pair_merging, "LONG_PIECE", 20)
    assert ranks._merge(words) == together


def test_a_word_of_a_million_letters_is_counted(library):
    word = "".join(random.Random(8).choices("etaoinshr", k=1_000_000))
    assert token_counts.transducer(model_file()).count([word.encode()])[0] == len(library.encode(word))
    assert sentence_pieces.codec(model_file()).encode([word.encode()])[0] == [len(library.encode(word)) + 2]
