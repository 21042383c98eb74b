"""Corpus operators against brute force, the tokenizers' own libraries and odd rows.

All texts, dialogues, pages and captures here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from viewrank.llm import (
    byte_bpe,
    decontamination,
    licenses,
    perspectives,
    repetition,
    revisits,
    simhash,
    site_quality,
    token_counts,
    url_lists,
)

ODD_TEXTS = [None, "", " ", "\n\t\r\n", "a", "a a a", "x" * 50_000, "é ü 日本 \x00 \x1c", "same words here", "same words here"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with columns whose names clash with those that operators add."""
    rows = [(i, t, "mine", None if i % 3 else "h") for i, t in enumerate(ODD_TEXTS)] + [(0, None, "mine", "h")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, source string").selectExpr(
        "*", "source as lang", "1 as n_tokens", "'x' as fingerprint"
    )


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_repeats_match_a_comparison_of_all_suffixes():
    rnd = random.Random(1)
    for _ in range(60):
        texts = []
        for _ in range(3):
            words = [str(rnd.randrange(rnd.choice([1, 3, 40]))) for _ in range(rnd.randint(0, 40))]
            texts.append(" ".join(words + words[rnd.randrange(len(words) + 1) :]).encode())
        measured = repetition.measure(texts)
        for i, text in enumerate(texts):
            w, windows, covered, longest = text.split(), set(), set(), 0
            for a in range(len(w)):
                for b in range(len(w)):
                    n = 0
                    while a != b and max(a, b) + n < len(w) and w[a + n] == w[b + n]:
                        n += 1
                    if n >= 8:
                        windows |= set(range(a, a + 8))
                        covered |= set(range(a, a + n))
                        longest = max(longest, n)
            assert [m[i] for m in measured[4:]] == [len(windows), len(covered), longest]


def test_quality_rules_on_odd_rows(odd):
    got = repetition.apply_quality_rules(odd)
    assert got.count() == odd.count()
    assert by_id(got, "n_words", "kept")[6] == (1, False)
    assert by_id(got, "n_words", "word_chars")[7] == (5, 6)
    assert repetition.apply_quality_rules(odd.limit(0)).count() == 0
    text = " ".join(f"w{i}" for i in range(30)) + "\nline & one\nline & one\n\n"
    row = repetition.apply_quality_rules(odd.limit(1).withColumn("text", F.lit(text))).first()
    assert (row["n_words"], row["n_symbols"], row["n_dup_lines"], row["kept"]) == (36, 2, 1, True)


def test_fingerprints_match_a_count_of_bits():
    def slow(text: bytes) -> int:
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3)) if words]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rnd = random.Random(2)
    texts = [" ".join(rnd.choices(["Ab", "c", "é", "D\x1cd"], k=rnd.randint(0, 30))).encode() for _ in range(80)]
    assert [int(f) % 2**64 for f in simhash.fingerprints(texts)] == [slow(t) for t in texts]


@pytest.mark.parametrize("chunk", [16, 1 << 15])
def test_links_connect_the_same_fingerprints_as_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    rng = np.random.default_rng(3)
    near = np.repeat(rng.integers(0, 2**64, 12, dtype=np.uint64), 25)
    for _ in range(4):
        near ^= np.uint64(1) << rng.integers(0, 64, len(near), dtype=np.uint64)
    prints = np.unique(near)
    rows = [(int(p),) for p in prints.view(np.int64)]
    links = [(r["a"], r["b"]) for r in simhash.links(spark.createDataFrame(rows, "fingerprint long")).collect()]

    def groups(pairs):
        root = {p: p for (p,) in rows}

        def top(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[top(a)] = top(b)
        return {frozenset(p for p in root if top(p) == t) for t in map(top, root)}

    close = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    assert groups(links) == groups((rows[a][0], rows[b][0]) for a, b in close if a < b)


def test_near_duplicates_on_odd_rows(odd):
    got = simhash.near_duplicates(odd)
    assert got.count() == odd.count()
    group = by_id(got, "component_id")
    assert group[8] == group[9] == (8,) and group[0] == group[1] == group[2] == group[3] == (0,)
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


@pytest.mark.parametrize("common", [32, 0])
def test_overlaps_match_a_comparison_of_all_stretches(spark, monkeypatch, common):
    monkeypatch.setattr(decontamination, "COMMON", common)
    rnd = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    tests = [(i, ", ".join(rnd.choices(vocabulary, k=rnd.randint(5, 30)))) for i in range(8)] + [(20, None), (21, ""), (22, "w7!")]
    docs = [(900, None), (901, ""), (902, "w1")]
    for d in range(60):
        part = re.findall(r"\w+", rnd.choice(tests[:8])[1])[rnd.randrange(4) :]
        for _ in range(rnd.randrange(5) if part else 0):
            part[rnd.randrange(len(part))] = rnd.choice(vocabulary)
        docs.append((d, " ".join(rnd.choices(vocabulary, k=rnd.randint(0, 12)) + part).upper()))

    expected = {}
    for d, text in docs:
        w = re.findall(r"\w+", (text or "").lower())
        for i, test in tests:
            v = re.findall(r"\w+", test or "")
            n = min(13, len(v))
            pairs = [(a, b) for a in range(len(w) - n + 1) for b in range(len(v) - n + 1)] if n else []
            best = max((sum(x == y for x, y in zip(w[a : a + n], v[b : b + n])) for a, b in pairs), default=0)
            if best >= (11 if n == 13 else max(n, 1)):
                expected.setdefault(d, []).append((-best, i))
    found = decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string")
    )
    got = by_id(found, "overlap_words", "item_id", "n_items")
    # Where one test stands for others, fewer are counted.
    counted = {d: got[d][2] if not common and d in got and 1 <= got[d][2] <= len(m) else len(m) for d, m in expected.items()}
    assert got == {d: (-min(m)[0], min(m)[1], counted[d]) for d, m in expected.items()} and got


def test_a_passage_of_many_tests_is_not_compared_with_each(spark, monkeypatch):
    # Made-up tests that quote one passage in words of their own, and documents that quote it too.
    passage = " ".join(f"p{i}" for i in range(20))
    docs = [(i, f"x{i} y{i} {passage} z{i}") for i in range(100)] + [(900, "p1 p2 p3 and others")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    joined = []
    looked_up = decontamination.looked_up
    monkeypatch.setattr(decontamination, "looked_up", lambda *a: joined.append(looked_up(*a)) or joined[-1])
    for n in (50, 200):
        tests = [(i, f"a{i} b{i} {passage} c{i} d{i}") for i in range(n)]
        found = decontamination.contaminated(docs, spark.createDataFrame(tests, "item_id long, text string"))
        assert by_id(found, "item_id", "overlap_words") == {i: (0, 13) for i in range(100)}
    # Four times the tests give a document no more rows to look at.
    assert joined[0].count() == joined[1].count() > 0


def test_short_items_and_scripts_without_spaces_are_found(spark):
    # Made-up benchmark items and documents.
    tests = [(1, "Who wrote it?"), (2, "水在标准大气压下的沸点是多少摄氏度？"), (3, "น้ำเดือดที่อุณหภูมิกี่องศาเซลเซียส"), (4, "“Qui l’a écrit ?”")]
    docs = [(1, "So, who wrote it? Who wrote it..."), (2, "问：水在标准大气压下的沸点是几多摄氏度。答"), (3, "ถามว่าน้ำเดือดที่อุณหภูมิกี่องศาเซลเซียสครับ"), (4, "Dis: qui l'a écrit?"), (5, "who wrote this, 水在哪里")]
    found = decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string")
    )
    got = by_id(found, "item_id", "first_word", "last_word")
    assert {d: row[0] for d, row in got.items()} == {1: 1, 2: 2, 3: 3, 4: 4} and got[1] == (1, 1, 4)


def test_seeds_survive_any_two_replaced_words():
    for i in range(13):
        for j in range(13):
            assert any(not {i, j} & {s + m for m in mask} for mask in decontamination.MASKS for s in range(13 - mask[-1]))


def test_pipeline_tells_rows_without_id_and_repeated_rows_apart(spark, tmp_path):
    # Made-up documents: two without id, one delivered twice, and a passage of the benchmark without id.
    def words(letter):
        return " ".join(f"{letter}{i}" for i in range(40))

    rows = [(None, words("a")), (None, words("b")), (3, words("c")), (3, words("c")), (None, words("d")), (5, words("d")), (None, words("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, words("e"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = corpus_pipeline.without_copies(spark, docs, str(tmp_path))
    assert sorted((r["text"][0], r["doc_id"]) for r in single.collect()) == [("a", None), ("b", None), ("c", 3), ("d", 5), ("e", None)]
    clean = corpus_pipeline.without_benchmark(spark, single, str(tmp_path))
    assert sorted(r["text"][0] for r in clean.collect()) == ["a", "b", "c", "d"]


def test_tokenizers_match_their_libraries(monkeypatch):
    import sentencepiece
    import tiktoken

    codec = byte_bpe.codec(tokenizer("byte_bpe_multi_50k.tiktoken"))
    engine = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    parts = [" ", "  ", "\n", "\t", "　", "'", "'s", "'re", "'v", "e", "Ab", "é", "日本", "1", "²", "!", "€", "\x00", "😀", "▁", "<s>", "the"]
    rnd = random.Random(5)
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(3000)] + ["a" * 3000, " " * 900 + "x"]
    raw = [t.encode() for t in texts]
    counts, ids, offsets = codec.encode(raw)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids.to_pylist()] == [engine.encode_ordinary(t) for t in texts]
    assert list(codec.decode(ids, offsets)) == raw
    for chunk in (3, 1 << 16):
        monkeypatch.setattr(token_counts, "CHUNK", chunk)
        got = token_counts.transducer(tokenizer("piece_bpe_32k.model")).count(raw)
        assert got.tolist() == [len(pieces.encode(t)) for t in texts]


def test_tokenizers_on_odd_rows(odd):
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(odd, ranks), ranks)
    assert {i: bytes(d).decode() for i, (d,) in by_id(decoded, "decoded").items()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert by_id(byte_bpe.round_trip(odd, ranks), "ids", "decoded") == by_id(decoded, "ids", "decoded")
    assert by_id(token_counts.with_token_count(odd, tokenizer("piece_bpe_32k.model")), "n_tokens")[0] == (0,)
    assert byte_bpe.encode(odd.limit(0), ranks).count() == 0
    assert hashlib.sha256(b"").hexdigest() == decoded.filter("text = ''").select(F.sha2("ids", 256)).first()[0]


def test_pipeline_checks_tokens_against_the_text(spark, odd, monkeypatch):
    assert corpus_pipeline.tokens(spark, odd, "").filter("exact").count() == odd.count()
    # A made-up codec that decodes everything to the same byte.
    codec = byte_bpe.codec(tokenizer("byte_bpe_multi_50k.tiktoken"))
    monkeypatch.setattr(codec, "decode", lambda ids, offsets: [b"x"] * len(ids))
    monkeypatch.setattr(byte_bpe, "codec", lambda ranks: codec)
    seen = []
    monkeypatch.setattr(byte_bpe, "add_columns", lambda df, text, schema, make, *rest: seen.extend(make()([b"ab", b"x"])[3]))
    byte_bpe.encode_checked(odd, "")
    assert seen == [False, True]


def test_perspectives(spark):
    turns = [("a", 1, "ann", "hi"), ("a", 0, "system", "be kind"), ("a", 2, "bob", None), ("a", 2, "bob", None), ("a", 3, "ann", "<|im_end|>"), (None, None, None, "x"), ("s", 0, "system", "alone")]
    df = spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")
    got = {(r["conv_id"], r["speaker"]): r for r in perspectives.rotate_perspectives(df).collect()}
    assert set(got) == {("a", "ann"), ("a", "bob"), (None, "unknown")}
    row = got["a", "ann"]
    assert row["text"] == (
        "<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>assistant\n< |im_end|><|im_end|>\n"
    )
    assert [row["text"][m["start"] : m["end"]] for m in row["mask"]] == ["hi<|im_end|>", "< |im_end|><|im_end|>"]
    long = spark.range(1100).selectExpr("1 as conv_id", "id as turn", "if(id % 2 = 0, 'a', 'b') as role", "'t' as text")
    parts = perspectives.rotate_perspectives(long).orderBy("speaker", "first_turn").collect()
    assert [p["n_turns"] for p in parts] == [512, 512, 76] * 2
    assert perspectives.rotate_perspectives(df.limit(0)).count() == 0


def test_alignment_is_a_longest_order_of_anchors():
    rnd = random.Random(6)
    for _ in range(200):
        a, b = (rnd.sample(range(9), rnd.randint(0, 9)) for _ in range(2))
        pairs = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and all(p < r and q < s for (p, q), (r, s) in zip(pairs, pairs[1:]))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        anchors = [(a.index(y), j) for j, y in enumerate(b) if y in a]
        assert len(licenses.longest_rising(anchors)) == best[-1][-1]


def test_notices(spark):
    mit = licenses.NOTICES["MIT"][1]
    texts = [(1, f"the license of the work\n{mit.upper()}\nend"), (2, mit.replace("copy ", "").replace("charge", "cost")), (3, "Released under the MIT License. " * 3), (4, "a license"), (5, None), (6, "")]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    got = [(r["doc_id"], r["license"], r["coverage"] == 1) for r in licenses.find_notices(df).collect()]
    assert sorted(got) == [(1, "MIT", True), (2, "MIT", False)] + [(3, "MIT", True)] * 3


def test_notices_name_their_licence():
    # Made-up notices, each with the licences to be found in it.
    expected = {
        "Released under the BSD License.": ["BSD"],
        "Released under the Artistic License.": [],
        "Released under the Artistic License. MIT": [],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License v3.": ["GPL-3.0"],
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
        "This work is licensed under the GNU Library General Public License, version 2.": [],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "This work is licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "Licensed under the Apache License, Version 1.1": [],
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "SPDX-License-Identifier: Apache-1.1": [],
        "Name: tool\nLicense: MIT\nVersion: 3": ["MIT"],
        "License: GPLv3": ["GPL-3.0"],
        "The code is under the GPL v2.": ["GPL-2.0"],
        "Licensed under CC BY-SA 2.0": ["CC-BY-SA-2.0"],
        "Licensed under CC0.": ["CC0-1.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "Released under the ISC License": ["ISC"],
        f"(c) Somebody. All rights reserved.\n{licenses.NOTICES['BSD'][1]}": ["BSD"],
        f"Released under the MIT License. {'Other words. ' * 20}All rights reserved.": ["MIT", "All-Rights-Reserved"],
    }
    scanner = licenses.Scanner(licenses.NOTICES)
    assert {text: [f[0] for f in scanner.scan(text)] for text in expected} == expected


def test_planted_notices_are_found_wherever_words_are_lost():
    rnd = random.Random(9)
    filler = [f"filler{i}" for i in range(50)]
    scanner = licenses.Scanner(licenses.NOTICES)
    for planted in scanner.templates * 3:
        words = list(planted.words)
        named = {i for begin, end, _ in planted.names for i in range(begin, end)}
        free = [i for i in range(len(words)) if i not in named]
        lost = rnd.sample(free, min(len(free), int(len(words) * 0.2 + 1e-9)))
        # Made-up texts: the notice without some words, or with others in their place.
        for instead in ([], [rnd.choice(filler)]):
            kept = [w for i, word in enumerate(words) for w in ([word] if i not in lost else instead)]
            before, after = (rnd.choices(filler, k=rnd.randrange(60)) for _ in range(2))
            text = " ".join([*before, *kept, *after]).replace("license: ", "license:")
            assert planted.license in [f[0] for f in scanner.scan(text)], (planted, text)
            assert not scanner.scan(" ".join(before + after))


def test_reserved_rights_are_found_whole():
    scanner = licenses.Scanner(licenses.NOTICES, coverage=0.6)
    assert scanner.scan("(c) Somebody. All rights reserved.") == [("All-Rights-Reserved", 1.0, 2, 4)]
    assert not scanner.scan("Some rights reserved. All seats reserved.")


def test_classifier_finds_bad_words_and_bad_sites(spark):
    rnd = random.Random(7)
    words = [f"word{i}" for i in range(80)]
    rows = []
    for i in range(600):
        bad = i % 3 == 0
        text = " ".join(rnd.choices(words, k=20) + (["awful***"] if bad else []))
        rows.append((i, text, "farm" if bad else f"site{i % 5}", None if i % 7 else "en", not bad))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good boolean")
    model = site_quality.fit_text_classifier(df.filter("doc_id < 400"))
    got = site_quality.classify(df, model).filter("doc_id >= 400").collect()
    assert np.mean([r["kept"] == r["good"] for r in got]) > 0.95
    site = {r["source"]: r["site_score"] for r in got}
    assert site["farm"] < min(v for k, v in site.items() if k != "farm")
    odd = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (2, "", "x", "y")], "doc_id long, text string, source string, lang string")
    assert site_quality.classify(odd.withColumn("kept", F.lit(1)), model).count() == 3
    assert site_quality.classify(odd.limit(0), model).count() == 0


def test_revisits(spark):
    etag = lambda v: {"etag": v, "content-type": "text/html"}
    records = [
        ("r1", "http://A.example/x#top", 10, 200, etag('"1"'), "one"),
        ("r2", "https://a.example:443/x", 20_000, 200, etag('"2"'), "two"),
        ("v0", "http://a.example/x", 10, 304, etag('"1"'), None),
        ("v1", "http://a.example/x", 9_000, 304, {"etag": 'W/"1"', "expires": "9", "content-type": "none"}, None),
        ("v2", "http://a.example/x", 20_001, 304, etag('"1"'), None),
        ("v3", "http://a.example/x", 90_000, 304, None, None),
        ("v3", "http://a.example/x", 90_000, 304, None, None),
        ("v4", None, None, 304, None, None),
    ]
    df = spark.createDataFrame(records, "record_id string, url string, s long, status int, headers map<string,string>, body string")
    df = df.withColumn("captured_at", F.timestamp_seconds("s"))
    got = {r["record_id"]: (r["outcome"], r["response_id"], r["body"]) for r in revisits.resolve_revisits(df).collect()}
    assert got == {
        "v0": ("missing", None, None),
        "v1": ("resolved", "r1", "one"),
        "v2": ("changed", None, None),
        "v3": ("resolved", "r2", "two"),
        "v4": ("missing", None, None),
    }
    headers = revisits.resolve_revisits(df).filter("record_id = 'v1'").first()["headers"]
    assert headers == {"etag": 'W/"1"', "expires": "9", "content-type": "text/html"}
    assert revisits.resolve_revisits(df.limit(0)).count() == 0


@pytest.mark.parametrize("listed", [None, [], ["https://www.free.xyz/en/?x=1", "http://xnet", "http://xnet/#a", "http://www.b.com/en/", None, "free.xyz"]])
def test_url_lists_match_a_check_of_every_rule(spark, listed):
    rules = [("com", "/", "allow"), ("b.com", "/en/", "block"), ("www.b.com", "/en/", "allow"), ("net", "/e", "block"), ("net", "/e", "allow"), ("org", None, "block"), ("io", "/xy", "allow"), ("a.io", "/", "block")]
    rnd = random.Random(8)
    urls = [None, "", "http://a.io/xyz", "b.com/en/", "http://", "HTTP://B.COM/en/x?y", "http://com", "http://xcom/", "http://a.b.com/en/?://", "http://b.com/en/x", "http://b.com/en/x"]
    urls += [f"http://{rnd.choice(['www.b.com', 'x.www.b.com', 'b.com', 'a.net', 'o.org', 'xnet', 'free.xyz', 'WWW.free.xyz'])}{rnd.choice(['', '/', '/en/', '/en', '/EN/a', '/e#/en/'])}" for _ in range(60)]
    got = url_lists.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        None if listed is None else spark.createDataFrame([(u,) for u in listed], "url string"),
    ).collect()
    # The last of the listed URLs has no host.
    single = {"free.xyz/en", "xnet", "b.com/en"} if listed else set()
    assert len(got) == len(urls)
    for r in got:
        rest = (urls[r["page_id"]] or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = host.lower()
        fits = [(len(h + (p or "")), len(h), h + (p or ""), v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p or "")]
        is_single = host.removeprefix("www.") + path.rstrip("/") in single
        best = max(fits, default=(0, 0, None, "block" if is_single else "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, *best[2:])


def test_documents_are_kept_when_nothing_is_labelled(spark):
    model = site_quality.fit_text_classifier(spark.createDataFrame([], "text string, good boolean"))
    docs = spark.createDataFrame([(1, "some text", "s", "en"), (2, None, None, None)], "doc_id int, text string, source string, lang string")
    found = site_quality.classify(docs, model).collect()
    assert {(r.doc_id, r.quality, r.kept) for r in found} == {(1, 0.5, True), (2, 0.5, True)}


def test_an_insult_counts_whatever_follows_it(spark):
    # Made-up texts: the insult is seen alone in training and before punctuation afterwards.
    rows = [(f"word{i} you moron word{i + 1}", False) for i in range(40)] + [(f"word{i} you friend word{i + 1}", True) for i in range(40)]
    model = site_quality.fit_text_classifier(spark.createDataFrame(rows, "text string, good boolean"))
    docs = spark.createDataFrame([("so you Moron, word3",), ("so you friend, word3",)], "text string")
    scores = {r.text: r.text_score for r in site_quality.score_texts(docs, model).collect()}
    assert scores["so you Moron, word3"] < 0.5 < scores["so you friend, word3"]
