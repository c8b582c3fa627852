"""Find licence notices in documents by patience alignment with known texts.

Words that occur once in both texts are anchors.  The longest run of anchors in
the same order splits both texts into gaps, which are aligned in the same way;
a gap without anchors is matched word by word from both ends.  The share of the
template that is matched decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from tessera.llm.words import annotate, find_words, separators

GAPS = separators(bytes(c for c in range(128) if not chr(c).isalnum()))

#: GNU licences: what their header calls the work, the licence's name, and its versions.
_GNU = {
    "GPL": ("program", "General Public License", ["1", "2", "3"]),
    "LGPL": ("library", "Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("program", "Affero General Public License", ["3"]),
}
#: Creative Commons elements as they are spelled in the licences' names.
_ELEMENTS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "SA": ["ShareAlike", "Share Alike"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
}


def _gnu_notices() -> dict[str, list[str]]:
    out = {}
    for short, (work, name, versions) in _GNU.items():
        grant = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the"
        for v in versions:
            out[f"{short}-{v}" if "." in v else f"{short}-{v}.0"] = [
                f"This work is licensed under the [GNU] {name}, [version {v}]",
                f"This work is licensed under the [GNU] {name} [v{v}]",
                f"This work is licensed under [version {v}] of the [GNU] {name}",
                f"Licensed under the [{short}v{v}]",
                f"Licensed under the [{short} v{v}]",
                f"{grant} [GNU] {name} as published by the Free Software Foundation, either [version {v}] of the License, "
                "or (at your option) any later version",
                f"{grant} [GNU] {name} as published by the Free Software Foundation, [version {v}] of the License",
                f"{grant} [GNU] {name} [version {v}] as published by the Free Software Foundation",
            ]
        out[short] = [f"Licensed under the [GNU] {name}", f"Licensed under the [{short}]"]
    return out


def _creative_commons_notices() -> dict[str, list[str]]:
    out = {}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        names = ["-".join(f"[{p}]" for p in parts) for parts in product(*(_ELEMENTS[e] for e in kind.split("-")))]
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            area = "International" if v == "4.0" else "Unported"
            out[f"CC-{kind}-{v}"] = [f"Licensed under [CC] [{kind}] [{v}]"] + [
                f"Licensed under a [Creative] Commons {name} [{v}] {area} License" for name in names]
    return out


#: Wordings of notices by the identifier of their licence.  What stands in square
#: brackets tells the licence or its version from others, and has to be in a text.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the [Apache] License, Version [2.0]", "Licensed under the [Apache] License [2.0]",
                   "Licensed under the [Apache] [2.0] License"],
    "MIT": ["Released under the [MIT] [License]", "Licensed under the [MIT] [License]", "Distributed under the [MIT] [License]"],
    "BSD": ["Released under the [BSD] [License]", "Licensed under the [BSD] [License]",
            "Use of this source code is governed by a [BSD]-style license that can be found in the LICENSE file"],
    **_gnu_notices(),
    "GFDL": ["Permission is granted to copy, distribute and/or modify this document under the terms of the "
             "[GNU] Free Documentation License",
             "Licensed under the [GNU] Free Documentation License"],
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]",
    "MPL-1.1": "The contents of this file are subject to the [Mozilla] Public License Version [1.1]",
    "EPL-2.0": ["made available under the terms of the [Eclipse] Public License [2.0]",
                "made available under the terms of the [Eclipse] Public License v. [2.0]"],
    "BSL-1.0": "Distributed under the [Boost] Software License, Version [1.0]",
    **_creative_commons_notices(),
    "CC0-1.0": ["Licensed under [CC0] [1.0]", "Licensed under a [Creative] Commons [CC0] [1.0] Universal License",
                "To the extent possible under law, the author has [waived] all copyright and related or neighboring rights to this work"],
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the Software), to deal in the Software without restriction",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "Zlib-text": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
                 "be held liable for any damages arising from the use of this software",
    "All-rights-reserved": "[All rights reserved]",
}


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by the first number, in which the second grows too."""
    tails: list[int] = []
    piles: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(tails, b)
        before[k] = piles[pile - 1] if pile else -1
        tails[pile:pile + 1], piles[pile:pile + 1] = [b], [k]
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Matched positions of two word lists, in order."""
    matched: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        if a0 >= a1 or b0 >= b1:
            continue
        counts_a, counts_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: j for j, w in enumerate(b[b0:b1], b0) if counts_b[w] == 1}
        anchors = _longest_increasing([(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if counts_a[w] == 1 and w in place])
        if anchors:
            matched += anchors
            ends = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:])]
            continue
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
    return sorted(matched)


@dataclass
class Template:
    """Word hashes of one wording, with the ranges of words that have to be in a text as they are."""

    license: str
    words: list[int]
    names: list[tuple[int, int]]
    missing: int

    def match(self, text: list[int], at: int) -> list[tuple[int, int]]:
        """Aligned positions in ``text``, where the first name is at ``at``; empty if too few align."""
        if len(set(self.words).difference(text)) > self.missing:
            return []
        first, end = self.names[0] if self.names else (0, 0)
        after = at + end - first
        pairs = [*align(text[:at], self.words[:first]), *zip(range(at, after), range(first, end)),
                 *((after + i, end + j) for i, j in align(text[after:], self.words[end:]))]
        place = {j: i for i, j in pairs}
        whole = all(j in place and place[j] - place.get(a, -1) == j - a for a, b in self.names for j in range(a, b))
        return pairs if whole and len(pairs) >= len(self.words) - self.missing else []


class Scanner:
    """Aligns templates with the places of a text where they may be."""

    def __init__(self, templates: dict[str, str | list[str]], coverage: float) -> None:
        self.templates: list[Template] = []
        pivots: dict[int, list[tuple[int, int]]] = {}
        wordings = [(name, text) for name, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
        for number, (name, text) in enumerate(wordings):
            parts = find_words(pa.array(re.split(r"[\[\]]", text)), GAPS, fold=True)
            hashes, bounds = parts.hashes().tolist(), parts.bounds.tolist()
            names = [(a, b) for a, b in zip(bounds[1::2], bounds[2::2]) if a < b]
            missing = len(hashes) - int(np.ceil(coverage * len(hashes)))
            self.templates.append(Template(name, hashes, names, missing))
            # A match has the whole first name.  Without one it lacks fewer words than there are pivots, so it has
            # at least one.  Long words are rare ones.
            longest = sorted(range(len(hashes)), key=lambda i: parts.start[i] - parts.end[i])[:missing + 1]
            for i in [names[0][0]] if names else longest:
                pivots.setdefault(hashes[i], []).append((number, i))
        self.pivots = pivots
        self.known = np.array(sorted(pivots), np.uint64)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of pivots."""
        if not len(self.known):
            return np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.flatnonzero(self.known[place] == hashes)

    def scan(self, hashes: np.ndarray, at: np.ndarray) -> list[tuple[str, int, int, float]]:
        """(licence, first word, end, coverage) of notices that do not overlap, best matches first in a conflict."""
        regions = set()
        for p in at.tolist():
            for number, i in self.pivots[int(hashes[p])]:
                template = self.templates[number]
                size = len(template.words)
                if template.names:
                    end = template.names[0][1]
                    if hashes[p:p + end - i].tolist() != template.words[i:end]:
                        continue
                # The wide window has room for inserted words, the narrow one keeps neighbouring notices apart.
                for slack in (size // 4, size):
                    low = max(0, p - i - slack)
                    regions.add((number, low, p if template.names else low, min(len(hashes), p - i + size + slack)))
        found = []
        for number, low, name_at, high in regions:
            template = self.templates[number]
            pairs = template.match(hashes[low:high].tolist(), name_at - low)
            if pairs:
                first, end = low + pairs[0][0], low + pairs[-1][0] + 1
                skipped = end - first - len(pairs)
                found.append((skipped - len(pairs), -len(pairs) / len(template.words), first, template.license, end))
        out: list[tuple[str, int, int, float]] = []
        taken: set[int] = set()
        for _, share, low, name, high in sorted(found):
            if taken.isdisjoint(range(low, high)):
                taken.update(range(low, high))
                out.append((name, low, high, -share))
        return sorted(out, key=lambda m: m[1])


def scan_licenses(docs: DataFrame, text: str = "text", templates: dict[str, str | list[str]] | None = None,
                  coverage: float = 0.8, carry: list[str] | None = None) -> DataFrame:
    """Add ``notices``: for each licence notice its ``license``, first and end word, and ``coverage``.

    Words are runs of ASCII letters (in any case), digits and non-ASCII
    characters.  A notice is found where at least ``coverage`` of a template's
    words align, among them all that stand in square brackets, as they are.
    There may be other words in between, up to twice the template's length.
    Notices do not overlap: the one with more matched and fewer skipped words
    wins, then the one that is matched more completely.  Texts without one have
    an empty list.
    """
    scanner = Scanner(TEMPLATES if templates is None else templates, coverage)
    notice = StructType([StructField("license", StringType()), StructField("first_word", LongType()),
                         StructField("end_word", LongType()), StructField("coverage", DoubleType())])
    kind = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()),
                               ("coverage", pa.float64())]))

    def prepare() -> Callable[[pa.Array], list[pa.Array]]:
        def work(texts: pa.Array) -> list[pa.Array]:
            words = find_words(texts, GAPS, fold=True)
            hashes = words.hashes()
            at = scanner.candidates(hashes)
            cuts = np.searchsorted(at, words.bounds)
            found: list[list[dict]] = []
            for a, b, low, high in zip(words.bounds, words.bounds[1:], cuts, cuts[1:]):
                some = scanner.scan(hashes[a:b], at[low:high] - a) if high > low else []
                found.append([{"license": n, "first_word": int(i), "end_word": int(j), "coverage": c} for n, i, j, c in some])
            return [pa.array(found, kind)]

        return work

    return annotate(docs, text, [StructField("notices", ArrayType(notice))], prepare, carry)
