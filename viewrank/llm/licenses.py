"""Find licence notices in texts by patience alignment with notice templates."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from viewrank.llm.texts import column, groups

RESERVED = "All-Rights-Reserved"
# Common wordings of licence notices.  Words in square brackets tell a licence
# from others: they must all be there, next to each other.
NOTICES = {
    "MIT": (
        "Released under the [MIT] License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to [deal in] the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    "Apache-2.0": (
        "Licensed under the [Apache License, Version 2].0.",
        "Licensed under the [Apache 2].0 License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "BSD": (
        "Released under the [BSD] License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "MPL-2.0": (
        "Licensed under the [Mozilla Public License, version 2].0.",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2].0.",
    ),
    "BSL-1.0": ("Distributed under the [Boost Software License, Version 1].0.",),
    "ISC": (
        "Released under the [ISC] License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "CC0-1.0": (
        "Licensed under [CC0].",
        "To the extent possible under law, the author has [waived all copyright] and related or neighboring rights "
        "to this work.",
    ),
    RESERVED: ("[All rights reserved].",),
}
for _name, _kind, _version in (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
):
    NOTICES[_name] = (
        f"This work is licensed under the [GNU {_kind} Public License, version {_version}].",
        f"This work is licensed under [the {_kind} Public License, version {_version}].",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the [GNU {_kind} "
        f"Public License] as published by the Free Software Foundation, either [version {_version}] of the License, or "
        "(at your option) any later version.",
        *(f"[under {the}{_name.partition('-')[0]}{space}v{_version}]" for the in ("", "the ") for space in ("", " ")),
        f"[License: {_name.partition('-')[0]}v{_version}]",
    )
for _name, _kind in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _number in (("2.0", "2.0]"), ("2.5", "2.5]"), ("3.0", "3].0"), ("4.0", "4].0")):
        NOTICES[f"CC-{_name}-{_version}"] = (
            f"Licensed under [CC {_name} {_number}.",
            f"This work is licensed under a Creative Commons [{_kind} {_number} International License.",
        )
# Source files and package descriptions name a licence by its identifier alone.
for _name in NOTICES.keys() - {RESERVED}:
    NOTICES[_name] += (f"[SPDX-License-Identifier: {_name}]", f"[License: {_name}]")
# A grant this many words from "All rights reserved" or nearer stands against it.
GRANT_WITHIN = 20
# Share of a notice's words that must be found in order.
COVERAGE = 0.8

# "License:" before an identifier is a word of its own, unlike the end of a sentence there.
_WORD = re.compile(r"\blicense:(?=\s*(?:mit|apache|bsd|bsl|isc|mpl|[al]?gpl(?:v\d)?|cc0?)\b)|[^\W_]+")


def find_notices(
    df: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    notices: Mapping[str, tuple[str, ...]] = NOTICES,
    coverage: float = COVERAGE,
) -> DataFrame:
    """One row for each licence notice found: ``(id, license, coverage, first_word, last_word)``.

    A notice is found where at least ``coverage`` of a template's words stand
    in the template's order within a stretch of its length, give or take the
    words that may be missing.  Words that a template has in square brackets
    may not be missing: they name the licence.  How they are split into words
    is ignored there ("Non-Commercial"), and "version" may be "v" or left out.
    Words are runs of letters and digits, and case is ignored; positions count
    words from 0.  Of overlapping finds the best covered one is returned, then
    the longest, then the first; those of two licences that are both named,
    in different places, are both returned, but reserved rights only where no
    licence is granted close by.  Texts without notices, null ones
    included, have no rows; repeated rows are searched alike, and other
    columns are ignored.
    """
    source = df.select(column(id).alias("id"), column(text).cast("string").alias("text"))
    schema = f"`id` {source.schema['id'].dataType.simpleString()}, license string, coverage double, first_word long, last_word long"
    names = ["id", "license", "coverage", "first_word", "last_word"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices, coverage)
        for batch in batches:
            for piece in groups(batch, 1):
                found = [(i, *f) for i, t in enumerate(piece.column(1).to_pylist()) if t for f in scanner.scan(t)]
                if found:
                    rows, *rest = zip(*found)
                    ids = piece.column(0).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, rest)], names=names)

    return source.mapInArrow(run, schema).withColumnRenamed("id", id)


class Template(NamedTuple):
    """The words of a notice, and the stretches of them that must be found whole."""

    license: str
    words: list[str]
    names: list[tuple[int, int, set[str]]]  # first word, word after the last, spellings without spaces


class Find(NamedTuple):
    license: str
    coverage: float
    n_words: int
    first: int
    last: int
    named: tuple[int, int]  # first and last word of what names the licence

    def excludes(self, other: Find) -> bool:
        """Whether both claim the same words of a text."""
        (a, b), (c, d) = (self.named, other.named) if self.license != other.license else (self[3:5], other[3:5])
        return a <= d and c <= b

    def beside(self, other: Find) -> bool:
        """Whether at most ``GRANT_WITHIN`` words lie between both."""
        return max(self.first - other.last, other.first - self.last) <= GRANT_WITHIN + 1


def template(license: str, notice: str) -> Template:
    """The template of a notice with its naming words in square brackets."""
    words: list[str] = []
    names = []
    for i, part in enumerate(re.split(r"[\[\]]", notice.lower())):
        new = _WORD.findall(part)
        if i % 2 and new:
            spellings = {"".join(new)}
            for at, word in enumerate(new):
                if at and word in ("version", "v"):
                    spellings |= {"".join([*new[:at], v, *new[at + 1 :]]) for v in ("version", "v", "")}
            names.append((len(words), len(words) + len(new), spellings))
        words += new
    return Template(license, words, names)


class Scanner:
    """Searches texts for the notices of several licences."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]], coverage: float = COVERAGE):
        self.templates = [template(name, t) for name, texts in notices.items() for t in texts]
        self.vocabulary = {w for t in self.templates for w in t.words}
        self.coverage = coverage

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(license, coverage, first word, last word)`` of every notice in ``text``."""
        words = _WORD.findall(text.lower())
        known = self.vocabulary.intersection(words)
        possible = [t for t in self.templates if sum(w in known for w in t.words) >= self.coverage * len(t.words)]
        if not possible:
            return []
        places: dict[str, list[int]] = {}
        for i, word in enumerate(words):
            if word in known:
                places.setdefault(word, []).append(i)
        found = [find for t in possible for find in self._search(words, t, places)]
        kept: list[Find] = []
        near: dict[int, list[Find]] = {}  # kept finds by the stretches of text they touch
        for find in sorted(found, key=lambda f: (-f.coverage, -f.n_words, f.first, -f.last, f.license)):
            blocks = range(find.first >> 6, (find.last >> 6) + 1)
            if not any(find.excludes(other) for block in blocks for other in near.get(block, ())):
                kept.append(find)
                for block in blocks:
                    near.setdefault(block, []).append(find)
        grants = [f for f in kept if f.license != RESERVED]
        stands = [f for f in kept if f.license == RESERVED and not any(f.beside(g) for g in grants)]
        return sorted(((f.license, f.coverage, f.first, f.last) for f in grants + stands), key=lambda f: (f[2], f[0]))

    def _search(self, words: list[str], template: Template, places: dict[str, list[int]]) -> Iterator[Find]:
        """Align the template wherever one of its rarest words stands in the text.

        A notice may lack a few words, so one more than that are tried: it
        must contain one of them.
        """
        size = len(template.words)
        spare = int(size * (1 - self.coverage) + 1e-9)
        at = {}
        for i, word in enumerate(template.words):
            at.setdefault(word, []).append(i)
        missing = sum(len(i) for word, i in at.items() if word not in places)
        rarest = sorted((w for w in at if w in places), key=lambda w: (len(places[w]), w))[: spare - missing + 1]
        windows = {max(0, p - i - spare) for word in rarest for p in places[word] for i in at[word]}
        done = -1
        for start in sorted(windows):
            if start < done:
                continue
            stretch = words[start : start + size + 2 * spare]
            pairs = align(stretch, template.words)
            if len(pairs) < self.coverage * size:
                continue
            named = [name_place(stretch, pairs, name) for name in template.names]
            if None in named:
                continue
            ends = [pairs[0][0], pairs[-1][0], *(i for place in named for i in place)]
            first, last = start + min(ends), start + max(ends)
            if len(pairs) == size:
                done = last - spare
            own = (start + min(ends[2:]), start + max(ends[2:])) if named else (first, last)
            yield Find(template.license, len(pairs) / size, len(pairs), first, last, own)


def name_place(
    words: list[str], pairs: list[tuple[int, int]], name: tuple[int, int, set[str]]
) -> tuple[int, int] | None:
    """First and last of the ``words`` that spell ``name`` between the aligned words around it."""
    begin, end, spellings = name
    low = max((i + 1 for i, j in pairs if j < begin), default=0)
    high = min((i for i, j in pairs if j >= end), default=len(words))
    longest = max(map(len, spellings))
    for first in range(low, high):
        spelt = ""
        for last in range(first, high):
            spelt += words[last]
            if spelt in spellings:
                return first, last
            if len(spelt) >= longest:
                break
    return None


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Patience alignment: pairs ``(i, j)`` with ``a[i] == b[j]``, rising in both.

    Equal beginnings and ends are paired first.  Words that occur once in both
    lists then anchor the alignment: the longest subsequence of them in the
    same order stands, and the gaps between anchors are aligned the same way.
    """
    out: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            out.append((i_end, j_end))
        once_a, once_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {a[x]: x for x in range(i, i_end) if once_a[a[x]] == 1}
        anchors = longest_rising([(place[b[y]], y) for y in range(j, j_end) if once_b[b[y]] == 1 and b[y] in place])
        if anchors:
            out += anchors
            edges = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            todo += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if p + 1 < r and q + 1 < s]
    return sorted(out)


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose first members rise, by patience sorting."""
    tops: list[int] = []
    last: list[int] = []  # the pair on top of each pile
    before: list[int] = []
    for n, (x, _) in enumerate(pairs):
        pile = bisect_left(tops, x)
        before.append(last[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(x)
            last.append(n)
        else:
            tops[pile], last[pile] = x, n
    out = []
    n = last[-1] if last else -1
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]
