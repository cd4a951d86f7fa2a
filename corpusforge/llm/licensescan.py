"""Licenses in text, by patience alignment with full license texts and notices.

Words that occur once in both a stretch of text and a template anchor the
alignment; the longest increasing run of anchors is kept and the gaps between
them are aligned in the same way. The share of the template's words that align
is its coverage. Versions and variants of a license share most of their words,
so the phrases that tell them apart must align without a gap.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame

from corpusforge.llm.common import PLAIN, map_rows, texts, utf8

#: Folder of full license texts, each named by its SPDX identifier.
LICENSES = os.path.join(os.path.dirname(os.path.abspath(__file__)), "licenses")

#: Phrases that tell a full text from its other versions and variants.
TELLING = {
    "0BSD": ["hereby granted. The software is provided"],
    "BSD-2-Clause": ["with the distribution. This software is provided"],
    "BSD-3-Clause": ["endorse or promote products derived from this software"],
    "BSD-4-Clause": ["All advertising materials mentioning features",
                     "endorse or promote products derived from this software"],
    "CC-BY-SA-4.0": ["Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License - v 1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0"],
    "GFDL-1.2": ["Version 1.2, November 2002"],
    "GFDL-1.3": ["Version 1.3, 3 November 2008"],
    "GPL-1.0": ["GNU General Public License Version 1, February 1989"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "ISC": ["provided that the above copyright notice and this permission notice appear"],
    "LGPL-2.0": ["Library General Public License Version 2, June 1991"],
    "LGPL-2.1": ["Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["Lesser General Public License Version 3, 29 June 2007"],
    "MIT": ["this permission notice shall be included"],
    "MIT-0": ["to do so. The software is provided"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
}

_GNU = [("GPL", "GNU General Public License", ("1", "2", "3")),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
        ("LGPL", "GNU Library General Public License", ("2",)),
        ("AGPL", "GNU Affero General Public License", ("3",))]
_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Notices as projects print them: SPDX identifier, text, phrases that must align without a gap.
#: The opening sentence of the BSD licenses is common to all of them, so it names only the family.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without "
            "modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "v. 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0", "License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0", "License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0", "License v. 2.0"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007", "Affero", "Version 3"),
]
for _id, _name, _versions in _GNU:
    for _v in _versions:
        _spdx = f"{_id}-{_v}" if "." in _v else f"{_id}-{_v}.0"
        NOTICES += [
            (_spdx, f"This work is licensed under the {_name}, version {_v}.", _name, f"version {_v}"),
            (_spdx, "This program is free software: you can redistribute it and/or modify it under the "
                    f"terms of the {_name} as published by the Free Software "
                    f"Foundation, either version {_v} of the License", _name, f"version {_v} of"),
            (_spdx, "This program is free software; you can redistribute it and/or modify it under the "
                    f"terms of the {_name} version {_v} as published by the Free Software Foundation",
             _name, f"version {_v} as"),
        ]
for _id, _name in _CREATIVE.items():
    for _v, _where in (("3.0", "Unported"), ("4.0", "International")):
        NOTICES += [
            (f"CC-{_id}-{_v}", f"Licensed under CC {_id} {_v}", f"CC {_id} {_v}"),
            (f"CC-{_id}-{_v}", f"licensed under a Creative Commons {_name} {_v} {_where} License", f"Commons {_name} {_v}"),
            (f"CC-{_id}-{_v}", f"Creative Commons {_name} {_v} {_where} Public License", f"Commons {_name} {_v}"),
        ]


def plain_words(text: str) -> list[bytes]:
    """Words without case and punctuation."""
    return text.encode().translate(PLAIN).split()


def template(name: str, text: str, *phrases: str) -> tuple[str, list[bytes], list[range]]:
    """(license, words, places of the phrases that must align without a gap)."""
    words, places = plain_words(text), []
    for phrase in map(plain_words, phrases):
        at = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        places.append(range(at, at + len(phrase)))
    return name, words, places


def full_texts() -> list[tuple[str, ...]]:
    """The license texts of ``LICENSES``, in the form of ``NOTICES``."""
    out = []
    for file in sorted(os.listdir(LICENSES)):
        name = file.removesuffix(".txt")
        with open(os.path.join(LICENSES, file), encoding="utf-8") as f:
            out.append((name, f.read(), *TELLING.get(name, [])))
    return out


def rising(values: list[int]) -> list[int]:
    """Indices of a longest strictly increasing subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    before = []
    for i, v in enumerate(values):
        k = bisect_left(tails, v)
        before.append(ends[k - 1] if k else -1)
        tails[k:k + 1], ends[k:k + 1] = [v], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """Aligned (place in a, place in b) pairs of equal words, rising in both."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        while i < j and k < m and a[i] == b[k]:
            out.append((i, k))
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            j, m = j - 1, m - 1
            out.append((j, m))
        once: dict[bytes, int] = {}
        for x in range(i, j):
            once[a[x]] = -1 if a[x] in once else x
        theirs: dict[bytes, int] = {}
        for y in range(k, m):
            theirs[b[y]] = -1 if b[y] in theirs else y
        anchors = [(once[w], y) for w, y in theirs.items() if y >= 0 and once.get(w, -1) >= 0]
        anchors.sort(key=lambda p: p[1])
        kept = [anchors[x] for x in rising([p[0] for p in anchors])]
        out += kept
        if kept:
            for (s, t), (u, v) in zip([(i - 1, k - 1), *kept], [*kept, (j, m)]):
                todo.append((s + 1, u, t + 1, v))
    return sorted(out)


def find(words: list[bytes], templates: list[tuple[str, list[bytes], list[range]]],
         least: float) -> list[tuple[str, float, int, int]]:
    """(license, coverage, first word, words) of each license text or notice in a text.

    Of those that overlap, the one with the most aligned words stays.
    """
    have, found = set(words), []
    for name, template, places in templates:
        need = math.ceil(least * len(template))
        # Words missing from the whole text cannot align.
        if len(words) < need or any(template[y] not in have for place in places for y in place) \
                or sum(w in have for w in template) < need:
            continue
        own = set(template)
        hits = [i for i, w in enumerate(words) if w in own]
        reach, past = len(template) * 3 // 2, -1
        for i in range(len(hits) - need + 1):
            start = hits[i]
            if start <= past or hits[i + need - 1] - start >= reach:
                continue
            pairs = align(words[start:start + 2 * len(template)], template)
            if len(pairs) < need:
                # Each word further on aligns one more word at most.
                past = start + need - len(pairs) - 1
                continue
            at = {y: x for x, y in pairs}
            if any(at.get(y, -1) != at.get(place[0], -len(words)) + y - place[0] for place in places for y in place):
                # Another version; the next text may begin right behind it.
                past = start + len(template) // 16
                continue
            first, last = start + pairs[0][0], start + pairs[-1][0]
            found.append((len(pairs), (name, len(pairs) / len(template), first, last - first + 1)))
            past = last
    kept: list[tuple[str, float, int, int]] = []
    for _, hit in sorted(found, key=lambda f: (-f[0], -f[1][1], f[1])):
        if all(hit[2] + hit[3] <= k[2] or k[2] + k[3] <= hit[2] for k in kept):
            kept.append(hit)
    return sorted(kept, key=lambda h: h[2])


def find_licenses(docs: DataFrame, notices: list[tuple[str, ...]] | None = None,
                  least: float = 0.85) -> DataFrame:
    """(doc_id, license, coverage, first_word, n_words): every license in every whole text.

    ``notices`` are all full texts and ``NOTICES`` unless given. Words are
    compared without case and punctuation. ``least`` is the smallest share of a
    template's words that must align. Null and empty texts hold none. A
    repeated row is searched each time.
    """
    templates = [template(*n) for n in (full_texts() + NOTICES if notices is None else notices)]
    names = ("doc_id", "license", "coverage", "first_word", "n_words")

    def rows(batch: pa.RecordBatch) -> dict:
        out = [(key, *hit) for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)))
               for hit in find(text.translate(PLAIN).split(), templates, least)]
        return dict(zip(names, map(list, zip(*out)))) if out else dict.fromkeys(names, [])

    return map_rows(texts(docs), "doc_id long, license string, coverage double, first_word long, "
                    "n_words long", rows)
