"""Licence notices in text: fingerprints find candidates, alignment measures them.

Each template is cut into overlapping word triples, and the smallest hash of every few triples
is a fingerprint. The templates' fingerprints form an inverted index small enough for every
task. A text's own fingerprints look templates up, and around each place where they meet the
template is aligned with the text in a band, so changed, missing and added words cost coverage
but don't hide a notice. Templates too short to share a fingerprint with every text that holds
them are looked up at every word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countstar.llm.words import WORDS, Block, blocks, find_words, shingles

#: Words of a triple, triples per window, words the alignment may shift, and least coverage.
GRAM, WINDOW, BAND, LEAST_COVERAGE = 3, 3, 6, 0.8

#: Names under which licences are cited, by SPDX identifier or the family where that leaves it open.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache License 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GPL v3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL version 2.1", "LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL version 3", "LGPL v3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL version 3", "AGPL v3", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
}
#: Creative Commons licences: the short name's terms and the words for them.
COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _terms, _words in COMMONS.items():
    for _version in ("2.0", "3.0", "4.0"):
        NAMES[f"CC-{_terms}-{_version}"] = [f"CC {_terms} {_version}", f"CC-{_terms}-{_version}", f"Creative Commons {_words} {_version}"]

#: How a notice begins before the licence's name.
OPENINGS = ("Licensed under", "Licensed under the", "Released under", "Released under the", "Distributed under the", "Available under the",
            "This work is licensed under", "This work is licensed under the", "This work is licensed under a")

#: Public licence notices in their own words.
TEXTS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."],
    "GPL-2.0-or-later": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."],
    "GPL-3.0-or-later": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "LGPL-3.0-or-later": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "AGPL-3.0-or-later": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "All-rights-reserved": ["All rights reserved."],
}
NOTICES = {name: [*TEXTS.get(name, []), *(f"{opening} {cited}." for opening in OPENINGS for cited in NAMES.get(name, []))] for name in [*TEXTS, *(n for n in NAMES if n not in TEXTS)]}

#: Words that tell sibling licences apart: versions, and the terms that a name adds. A notice must have those of its template.
TELLING = re.compile(r"v?[0-9][0-9.]*|[0-9]-clause|(?:gnu|[al]?gpl(?:v[0-9.]+)?|mit|isc|bsd|apache|mozilla|eclipse|lesser|affero|simplified|new|zero|cc0)|cc-by.*|by(?:-(?:nc|sa|nd))*|attribution.*", re.I)

PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
_MARKS = np.zeros(256, bool)
_MARKS[[*map(ord, PUNCTUATION)]] = True


def bare_hashes(block: Block) -> np.ndarray:
    """Hashes of lower-cased words without punctuation at their ends."""
    starts, ends = block.starts.copy(), block.ends.copy()
    for _ in range(4):
        ends -= (ends - starts > 1) & _MARKS[block.data[ends - 1]]
        starts += (ends - starts > 1) & _MARKS[block.data[np.minimum(starts, len(block.data) - 1)]]
    return Block(block.row, block.data, block.offsets, starts, ends, block.first).hashes(lower=True)


def fingerprints(grams: np.ndarray) -> np.ndarray:
    """Places of the smallest hash in every window of neighbouring hashes."""
    if len(grams) <= WINDOW:
        return np.array([int(grams.argmin())]) if len(grams) else np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


class NoticeIndex:
    """Inverted indexes from hashes to (template, place).

    ``lists`` has the fingerprints of templates that fill a window. ``short`` has every run of
    words of the others, by the words of a run.
    """

    def __init__(self, notices: dict[str, list[str]]):
        texts = [(name, text) for name, own in notices.items() for text in own]
        self.names = [name for name, _ in texts]
        self.telling: list[set[int]] = []
        self.words: list[np.ndarray] = []
        self.lists: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.short: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for number, (_, text) in enumerate(texts):
            data = np.frombuffer(text.encode(), np.uint8)
            words = bare_hashes(find_words(0, data, np.array([0, len(data)]), WORDS))
            self.words.append(words)
            self.telling.append({w for w, own in zip(words.tolist(), text.split()) if TELLING.fullmatch(own.strip(PUNCTUATION))})
            grams = shingles(words, GRAM)
            filled = len(grams) >= WINDOW
            lists = self.lists if filled else self.short[min(GRAM, len(words))]
            for place in fingerprints(grams) if filled else range(len(grams)):
                lists[int(grams[place])].append((number, int(place)))
        self.known = {size: np.sort(np.fromiter(lists, np.uint64, len(lists))) for size, lists in ((0, self.lists), *self.short.items())}

    def places(self, size: int, grams: np.ndarray) -> np.ndarray:
        """Places whose hash is in the index of short templates of a size, or for 0 in the one of fingerprints."""
        known = self.known[size]
        if not len(known):
            return np.zeros(0, np.int64)
        return np.flatnonzero(known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] == grams)

    def candidates(self, words: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """Places shared with templates, and where the template would begin, by template."""
        shared: dict[int, list[tuple[int, int]]] = defaultdict(list)
        grams = shingles(words, GRAM)
        hits = self.places(0, grams)
        if len(hits):
            hits = np.intersect1d(hits, fingerprints(grams), assume_unique=True)
        found = [(self.lists, grams, hits)]
        for size, lists in self.short.items():
            runs = grams if size == GRAM else shingles(words, size)
            found.append((lists, runs, self.places(size, runs)))
        for lists, runs, hits in found:
            for place in hits:
                for number, at in lists[int(runs[place])]:
                    shared[number].append((int(place), int(place) - at))
        return shared


def align(template: np.ndarray, words: np.ndarray, shift: int, first: int, last: int) -> tuple[int, int, int]:
    """Most template words matched in order near a diagonal, and where the match begins and ends.

    ``shift`` is the text place of the template's first word; the alignment may leave it by
    ``BAND`` words either way, within the words from ``first`` to before ``last``. Returns
    (matched, first word, word after the last).
    """
    low, width = shift - BAND, 2 * BAND + 1
    empty = (0, 0, 0)
    row = [empty] * width
    for i, word in enumerate(template):
        left, new = empty, []
        for k in range(width):
            j = low + i + k
            best = max(row[k + 1] if k + 1 < width else empty, left)
            if first <= j < last and words[j] == word:
                before = row[k]
                # among equals the latest begin wins, then the earliest end, which is kept negative
                best = max(best, (before[0] + 1, before[1] if before[0] else j, -(j + 1)))
            new.append(best)
            left = best
        row = new
    matched, start, end = max(row)
    return matched, start, -end


def copies(template: np.ndarray, words: np.ndarray, shift: int, first: int, last: int, least: float) -> list[tuple[int, int, int]]:
    """Alignments near a diagonal that match enough of the template, apart and in order."""
    found: list[tuple[int, int, int]] = []
    while last - first >= least * len(template):
        matched, start, end = align(template, words, shift, first, last)
        if not matched or matched < least * len(template):
            break
        found.insert(0, (matched, start, end))
        last = start
    return found


def notices_in(index: NoticeIndex, words: np.ndarray, least: float) -> list[tuple[int, float, int, int]]:
    """Notices in a text: (template, coverage, first word, word after the last), none over another.

    A notice has all telling words of its template. Of notices in the same place the one with most
    words matched is given, then the one that leaves fewest of its template's and the text's out.
    """
    found = []
    candidates = index.candidates(words)
    said = set(words.tolist()) if candidates else set()
    for number, shared in candidates.items():
        if not said.issuperset(index.telling[number]):
            continue
        template = index.words[number]
        done, tried = 0, set()
        for place, shift in sorted(shared):
            if place < done or shift in tried:
                continue
            tried.add(shift)
            for matched, start, end in copies(template, words, shift, done, len(words), least):
                if index.telling[number].issubset(words[start:end].tolist()):
                    found.append((number, matched, start, end))
                done, tried = end, set()
    found.sort(key=lambda n: (-n[1], len(index.words[n[0]]), n[3] - n[2], n[2], n[0]))
    taken: list[tuple[int, int]] = []
    best = []
    for number, matched, start, end in found:
        at = bisect_left(taken, (start, end))
        if (at == 0 or taken[at - 1][1] <= start) and (at == len(taken) or end <= taken[at][0]):
            taken.insert(at, (start, end))
            best.append((number, matched / len(index.words[number]), start, end))
    return sorted(best, key=lambda n: n[2])


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """Every licence notice in every row's whole text.

    ``notices`` maps names to their template texts and must fit each task's memory; ``NOTICES`` is
    used without it. Returns one row per notice found: ``doc_id``, ``license``, ``coverage`` (share
    of the template's words matched in order), and ``start`` and ``end`` in code points. Texts
    without notices, null and empty texts give no row; a repeated row repeats its findings.
    """
    index = NoticeIndex(NOTICES if notices is None else notices)

    def run(batches):
        for batch in batches:
            rows: list[tuple] = []
            for block in blocks(batch.column(1)):
                words = bare_hashes(block)
                for k in range(len(block)):
                    own = words[block.first[k] : block.first[k + 1]]
                    letters = None
                    for number, coverage, start, end in notices_in(index, own, least):
                        if letters is None:
                            letters = np.cumsum((block.data[block.offsets[k] : block.offsets[k + 1]] & 0xC0) != 0x80)
                        a = block.starts[block.first[k] + start] - block.offsets[k]
                        b = block.ends[block.first[k] + end - 1] - block.offsets[k]
                        rows.append((batch.column(0)[block.row + k].as_py(), index.names[number], coverage, int(letters[a]) - 1, int(letters[b - 1])))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()))], ["doc_id", "license", "coverage", "start", "end"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, license string, coverage double, start long, end long")
