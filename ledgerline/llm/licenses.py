"""License scans: finding license notices in texts by patience alignment.

Notices are reworded, wrapped and cut, so a text is aligned with each notice
word by word. Anchors are the words that occur once in both. The longest
run of anchors in the same order is kept, and the gaps between them are aligned
in the same way until no anchor is left. Coverage is the share of the notice's
words that the alignment finds in the text.

A long text can hold a notice several times, and common words are everywhere
in it. So alignment looks at the surroundings of cue words: words that occur
once in a notice and are rare elsewhere. Only texts with a cue word leave
Spark's own functions.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {names} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" """
# License texts up to their disclaimers, which are often cut.
TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
     rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
     permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
     notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", _BSD.format(names="")),
    ("BSD-3-Clause", _BSD.format(names="""Neither the name of the copyright holder nor the names of its contributors may be
     used to endorse or promote products derived from this software without specific prior written permission.""")),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
]
# The GNU licenses' short notices, file headers and titles.
for _name, _kind, _version, _date in [
        ("GPL-2.0", "", "2", "June 1991"), ("GPL-3.0", "", "3", "29 June 2007"),
        ("LGPL-2.1", "Lesser ", "2.1", "February 1999"), ("LGPL-3.0", "Lesser ", "3", "29 June 2007"),
        ("AGPL-3.0", "Affero ", "3", "19 November 2007")]:
    TEXTS += [
        (_name, f"Licensed under the GNU {_kind}General Public License, version {_version}"),
        (_name, f"""is free software; you can redistribute it and/or modify it under the terms of the GNU {_kind}General
         Public License as published by the Free Software Foundation; either version {_version} of the License, or (at
         your option) any later version"""),
        (_name, f"GNU {_kind}General Public License Version {_version}, {_date}")]
# Words that tell a license from its relatives: a match holds those of its notice and no others.
TELLING = frozenset(["affero", "lesser", "endorse"])
# The cues of notices with more than 20 words, whose other words are found in many texts.
LONG_CUES = frozenset("hereby sublicense obtaining redistribution redistributions retain endorse redistribute gnu".split())
# Words that say little about where a notice begins.
COMMON = frozenset("a an and as at by code domain file for general in is it of on or public released source "
                   "style subject terms that the this to under use v version was with work 0 1 2 3 4".split())
LEAST_COVERAGE = 0.8
WORD = re.compile(r"\w+")


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Places ``(in text, in notice)`` of the words that patience alignment matches, in order."""
    found, waiting = [], [(0, len(text), 0, len(notice))]
    while waiting:
        a, b, c, d = waiting.pop()
        while a < b and c < d and text[a] == notice[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        ours, theirs = Counter(text[a:b]), Counter(notice[c:d])
        places = {w: i for i, w in enumerate(notice[c:d], c) if theirs[w] == 1}
        anchors = [(i, places[w]) for i, w in enumerate(text[a:b], a) if ours[w] == 1 and w in places]
        for i, j in (kept := _longest_rise(anchors)):
            waiting.append((a, i, c, j))
            a, c = i + 1, j + 1
        found += kept
        if kept:
            waiting.append((a, b, c, d))
    return sorted(found)


def _longest_rise(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of anchors whose places in the notice rise too, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int | None] = []
    for number, (_, place) in enumerate(anchors):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else None)
        tops[pile:pile + 1] = [place]
        piles[pile:pile + 1] = [number]
    kept, number = [], piles[-1] if piles else None
    while number is not None:
        kept.append(anchors[number])
        number = before[number]
    return kept[::-1]


class Notice:
    """A notice's words and its cues: the words found once in it that aren't common."""

    def __init__(self, name: str, text: str):
        self.name, self.words = name, WORD.findall(text.lower())
        once = {w for w, n in Counter(self.words).items() if n == 1}
        cues = once & LONG_CUES if len(self.words) > 20 else once - COMMON
        self.cues = {w: i for i, w in enumerate(self.words) if w in cues}
        self.slack = max(2, len(self.words) // 10)
        self.telling = TELLING.intersection(self.words)
        self.version = {w for w in self.words[self.words.index("version"):][:3] if w.isdigit()} if (
            "gnu" in self.words and "version" in self.words) else set()
        if not self.cues:
            raise ValueError(f"the notice {name} has no word of its own")

    def fits(self, words: list[str], matched: list[tuple[int, int]]) -> bool:
        """Whether matched words are this license's and not a relative's or another version's."""
        held = TELLING.intersection(words[matched[0][0]:matched[-1][0] + 1])
        return held == self.telling and self.version <= {words[i] for i, _ in matched}

    def spans(self, words: list[str], places: dict[str, list[int]]) -> Iterator[tuple[int, int]]:
        """Parts of a text that may hold the notice once: around cues that lie close and don't repeat."""
        hits = sorted((i, w) for w in self.cues for i in places.get(w, ()))
        group: list[tuple[int, str]] = []
        for hit in [*hits, None]:
            if group and (hit is None or hit[0] - group[-1][0] > len(self.words) or hit[1] in {w for _, w in group}):
                (first, cue), (last, end) = group[0], group[-1]
                yield (max(first - self.cues[cue] - self.slack, 0),
                       min(last + len(self.words) - self.cues[end] + self.slack, len(words)))
                group = []
            if hit:
                group.append(hit)


def find_notices(text: str, notices: list[Notice], least: float = LEAST_COVERAGE) -> list[tuple[str, float, int, int]]:
    """``(license, coverage, first word, words)`` of each notice in a text.

    Where several notices match the same words, the one that covers most counts.
    """
    words = WORD.findall(text.lower())
    wanted, places = {w for n in notices for w in n.cues}, {}
    for i, word in enumerate(words):
        if word in wanted:
            places.setdefault(word, []).append(i)
    found = []
    for notice in notices:
        for start, end in notice.spans(words, places):
            matched = align(words[start:end], notice.words)
            coverage = len(matched) / len(notice.words)
            if matched and coverage >= least and notice.fits(words[start:end], matched):
                first, last = start + matched[0][0], start + matched[-1][0]
                found.append((coverage, len(matched), notice.name, first, last - first + 1))
    kept: list[tuple[str, float, int, int]] = []
    for coverage, _, name, first, n in sorted(found, key=lambda f: (-f[0], -f[1], f[3], f[2])):
        if all(first + n <= a or a + m <= first for _, _, a, m in kept):
            kept.append((name, coverage, first, n))
    return sorted(kept, key=lambda f: f[2])


def known_notices() -> list[Notice]:
    """All short notices and license texts."""
    return [Notice(name, text) for name, text in [*NOTICES.items(), *TEXTS]]


def scan(docs: DataFrame, notices: dict[str, str] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """``(doc_id, license, coverage, first_word, n_words)`` for each notice in ``docs(doc_id, text)``.

    Null and empty texts have none. A notice that repeats is listed each time.
    """
    known = [Notice(name, text) for name, text in notices.items()] if notices else known_notices()
    cues = "|".join(sorted({re.escape(w) for n in known for w in n.cues}))
    schema = "doc_id long, license string, coverage double, first_word long, n_words long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i.as_py(), *f) for i, t in zip(batch.column(0), batch.column(1), strict=True)
                    for f in find_notices(t.as_py(), known, least)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "license", "coverage", "first_word", "n_words"), r, strict=True)) for r in rows],
                pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                           ("first_word", pa.int64()), ("n_words", pa.int64())]))

    return (docs.where(F.col("text").rlike(rf"(?iU)\b(?:{cues})\b"))
            .select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema))
