"""License notices in documents, found by their standard wording.

Licenses of one family share most of their words, so a notice counts only where no
other one explains the same place better. Every run of five words is looked up
exactly; nothing is sampled. A notice of fewer than five words, such as "MIT License", counts
where it has a line for itself.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import map_batches
from orderlake.llm.passages import CONTAINED, shingle_hashes

# Stands for words that differ from case to case, such as the owner's name.
GAP = "<...>"
# Notices with fewer shingles must be there whole: in a short one a single word names another license.
WHOLE_BELOW = 10
# A notice may be spread over this many times its length, and this many words more.
SPREAD, SPREAD_WORDS = 1.25, 20
# In lower-case UTF-8: what a word consists of, and what stands between words of one line.
_WORD, _SIGN = re.compile(rb"[a-z0-9\x80-\xff]+"), rb"[^a-z0-9\x80-\xff\n]"

_DEAL = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
         "documentation files (the \"Software\"), to deal in the Software without restriction")
_RIGHTS = (", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
           "sell copies of the Software, and to permit persons to whom the Software is furnished to do so")
_AS_IS = "The software is provided \"as is\", without warranty of any kind, express or implied"
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_COPIES = ", provided that the above copyright notice and this permission notice appear in all copies."
_AUTHOR = "The software is provided \"as is\" and the author disclaims all warranties with regard to this software"
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:")
_BSD_TERMS = (f"{_BSD} {GAP} Redistributions of source code must retain the above copyright notice, this list of conditions and "
              f"the following disclaimer. {GAP} Redistributions in binary form must reproduce the above copyright notice, this list "
              "of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = (f"{GAP} names of its contributors may be used to endorse or promote products derived from this software without "
              "specific prior written permission.")

# Standard texts by SPDX identifier. The opening sentence that all BSD licenses share is "BSD" where nothing else tells which.
TEXTS = [
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_TERMS),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_NAMES}"),
    ("BSD-4-Clause", f"{_BSD_TERMS} {GAP} All advertising materials mentioning features or use of this software must display the "
                     f"following acknowledgement: This product includes software developed by {GAP} {_BSD_NAMES}"),
    ("0BSD", f"{_ISC}. {_AUTHOR}"),
    ("ISC", f"{_ISC}{_ISC_COPIES}"),
    ("ISC", f"{_ISC}{_ISC_COPIES} {_AUTHOR}"),
    ("MIT", _DEAL),
    ("MIT", f"{_DEAL}{_RIGHTS}, subject to the following conditions: The above copyright notice and this permission notice shall "
            f"be included in all copies or substantial portions of the Software. {_AS_IS}"),
    ("MIT-0", f"{_DEAL}{_RIGHTS}. {_AS_IS}"),
    ("NCSA", f"{_DEAL.replace('deal in', 'deal with')}{_RIGHTS}, subject to the following conditions: {GAP} Redistributions of "
             "source code must retain the above copyright notice, this list of conditions and the following disclaimers."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
                "execute, and transmit the Software"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
                  "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "under CC0 1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER"),
    ("EPL-2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER"),
]
_GNU = [
    ("GPL-1.0", "General Public License", "1", "February 1989"), ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"), ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
]
_VERSIONED = [("Apache-2.0", "Apache License", "2.0"), ("MPL-1.1", "Mozilla Public License", "1.1"),
              ("MPL-2.0", "Mozilla Public License", "2.0"), ("EPL-1.0", "Eclipse Public License", "1.0"),
              ("EPL-2.0", "Eclipse Public License", "2.0"), ("OFL-1.1", "SIL Open Font License", "1.1"),
              ("Artistic-2.0", "Artistic License", "2.0"), ("GFDL-1.2", "GNU Free Documentation License", "1.2"),
              ("GFDL-1.3", "GNU Free Documentation License", "1.3"), *((name, f"GNU {full}", v) for name, full, v, _ in _GNU)]
_NAMED = [("MIT", "MIT License"), ("ISC", "ISC License"), ("Unlicense", "Unlicense license"), ("Zlib", "zlib License"),
          ("BSL-1.0", "Boost Software License"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"),
          ("BSD-2-Clause", "2-Clause BSD"), ("BSD-3-Clause", "3-Clause BSD"), ("CC0-1.0", "CC0 1.0")]
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _notices() -> list[tuple[str, str]]:
    """The standard texts, and the usual sentences that name a license."""
    out = list(TEXTS)
    for name, full, version, date in _GNU:
        out.append((name, f"GNU {full} Version {version}, {date}"))
        terms = f"is free software: you can redistribute it and/or modify it under the terms of the GNU {full}"
        out.append((name, f"{terms} as published by the Free Software Foundation, either version {version} of the License, or "
                          "(at your option) any later version."))
        out.append((name, f"{terms} as published by the Free Software Foundation, version {version} of the License."))
        out.append((name, f"{terms} version {version} as published by the Free Software Foundation."))
    for name, full, version in _VERSIONED:
        out += [(name, f"{before} the {full}{mark}{version}") for before in ("under", "terms of", "subject to")
                for mark in (" ", " v", " v. ", " version ")]
    out += [(name, f"{verb} under the {full}") for name, full in _NAMED for verb in (
        "licensed", "released", "distributed", "available", "provided", "published", "offered", "shared", "issued")]
    for kind, full in _COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name = f"CC-{kind}-{version}"
            out += [(name, f"Creative Commons {full} {version}"), (name, f"under CC {kind} {version}"),
                    (name, f"CC {kind} {version} license")]
    out += [(name, heading) for name, full in _NAMED for heading in (
        full if full.lower().endswith("license") else f"{full} License",)]
    out += [("MIT", "The MIT License"), ("MIT", "The MIT License (MIT)"), ("MIT", "MIT License (MIT)")]
    names = dict.fromkeys(name for name, _ in out if name != "BSD")
    return out + [(name, f"SPDX-License-Identifier: {name}") for name in names]


NOTICES = _notices()


class NoticeIndex:
    """Finds notices in texts by all their shingles."""

    def __init__(self, notices: list[str]):
        own = [np.unique(np.concatenate([shingle_hashes(part.encode()) for part in n.split(GAP)])) for n in notices]
        self.sizes = np.array([len(s) for s in own], np.int64)
        keys = np.concatenate([np.zeros(0, np.uint64), *own])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], np.repeat(np.arange(len(own)), self.sizes)[order]
        # Most shingles are in no notice; a small table rules those out.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys >> np.uint64(44)] = True
        self.short: dict[tuple[bytes, ...], int] = {}
        for k in np.flatnonzero(self.sizes == 0).tolist():
            if words := tuple(_WORD.findall(notices[k].lower().encode())):
                self.short.setdefault(words, k)
        forms = b"|".join((_SIGN + b"++").join(words) for words in self.short)
        self.line = re.compile(b"^%b*+(?:%b)%b*+$" % (_SIGN, forms, _SIGN), re.MULTILINE) if forms else None

    def _lines(self, text: bytes | None) -> set[int]:
        """The short notices that have a line for themselves; signs around them, as in a comment, don't count."""
        if not text or not self.line:
            return set()
        return {self.short[tuple(_WORD.findall(m[0]))] for m in self.line.finditer(text.lower())}

    def _places(self, notice: int, at: np.ndarray, hashes: np.ndarray):
        """(score, share, places) wherever enough of the notice stands together, or else in the whole text."""
        size = int(self.sizes[notice])
        least = size if size < WHOLE_BELOW else math.ceil(CONTAINED * size)
        order = np.lexsort((at, hashes))
        before = np.full(len(at), -1)
        again = hashes[order][1:] == hashes[order][:-1]
        before[order[1:][again]] = order[:-1][again]
        if int((before < 0).sum()) < least:
            return
        ends = np.searchsorted(at, at + int(SPREAD * size) + SPREAD_WORDS)
        together = False
        for k, end in enumerate(ends.tolist()):
            if end - k >= least:
                new = k + np.flatnonzero(before[k:end] < k)
                if len(new) >= least:
                    together = True
                    yield 2 * len(new) - size, len(new) / size, at[new]
        if not together and size >= WHOLE_BELOW:
            new = np.flatnonzero(before < 0)
            yield 2 * len(new) - size, len(new) / size, at[new]

    def search(self, text: bytes | None) -> list[tuple[int, float]]:
        """The notices in a text, with the share of their shingles found.

        Of those at one place the one with the most shingles found, less those missing, stays:
        among equally long ones the one with the highest share, and a whole text rather than a part of it.
        """
        short = [(notice, 1.0) for notice in sorted(self._lines(text))]
        hashes = shingle_hashes(text)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        first = np.searchsorted(self.keys, hashes[at])
        n = np.searchsorted(self.keys, hashes[at], side="right") - first
        if not n.any():
            return short
        pairs = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        at, owners = np.repeat(at, n), self.owners[pairs]
        near = [(score, share, -notice, places) for notice in np.unique(owners).tolist()
                for score, share, places in self._places(notice, at[owners == notice], hashes[at[owners == notice]])]
        taken, found = np.zeros(len(hashes), bool), {}
        for _, share, notice, places in sorted(near, key=lambda p: p[:3], reverse=True):
            if 2 * int(taken[places].sum()) <= len(places):
                taken[places[0]:places[-1] + 1] = True
                found[-notice] = max(share, found.get(-notice, 0))
        return sorted([*short, *found.items()])


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id, license, notice, containment`` for every notice that a document contains.

    ``notice`` is the notice's place in ``notices``. Where several match the same place, only
    the best one is returned. Null texts match nothing; a notice of fewer than five words
    matches only a whole line. An empty list of notices gives an empty result.
    """
    notices = NOTICES if notices is None else notices
    names = [name for name, _ in notices]

    def make():
        index = NoticeIndex([text for _, text in notices])

        def step(batch: dict) -> dict:
            hits = [(doc, names[k], k, share) for doc, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for k, share in index.search(text)]
            return {c: [h[k] for h in hits] for k, c in enumerate(("doc_id", "license", "notice", "containment"))}
        return step
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return map_batches(rows, make, "doc_id long, license string, notice int, containment double")
