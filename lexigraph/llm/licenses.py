"""Licence notices in documents.

Lines, paragraphs and passages within them are compared with licence templates by the Dice
coefficient over their word bigrams. A line or paragraph can only reach the required
similarity if its number of bigrams is near the template's. Other passages are compared
only where they hold a bigram that no similar passage can do without.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.tables import read

SIMILARITY = 0.8

#: Notices by which texts state their licence, as the licences or their authors word them.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "BSD-3-Clause": ["BSD 3-Clause License", "Licensed under the BSD 3-Clause License."],
    "BSD-2-Clause": [
        "BSD 2-Clause License", "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "EPL-2.0": ["Eclipse Public License 2.0", "Licensed under the Eclipse Public License, Version 2.0."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC0-1.0": ["Released under CC0 1.0.", "Dedicated to the public domain under CC0 1.0 Universal."],
    "All rights reserved": ["All rights reserved."],
}

for _terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for _version in ("3.0", "4.0"):
        TEMPLATES.setdefault(f"CC-{_terms}-{_version}", []).append(f"Licensed under CC {_terms} {_version}.")
for _name, _texts in TEMPLATES.items():
    if _name != "All rights reserved":
        _texts.append(f"SPDX-License-Identifier: {_name}")

#: Licences that begin with the words of another one, and the words further on that tell them apart.
LONGER = {"BSD-2-Clause": ("BSD-3-Clause", "neither the name of")}

_WORDS = re.compile(r"[^\W_]+")
_PARAGRAPHS = re.compile(r"\n[ \t\r]*\n")


def words_of(text: str) -> list[str]:
    return [w.lower() for w in _WORDS.findall(text)]


def bigrams(words: list[str]) -> Counter:
    """Pairs of neighbouring words; the ends of the passage count as words."""
    words = ["", *words, ""]
    return Counter(zip(words, words[1:], strict=False))


def dice(one: Counter, other: Counter) -> float:
    return 2 * (one & other).total() / (one.total() + other.total())


class Templates:
    """Licence templates by their number of bigrams."""

    def __init__(self, templates: dict[str, list[str]], similarity: float):
        self.similarity = similarity
        #: Templates that a passage with so many bigrams can be similar enough to.
        self.by_size: dict[int, list[tuple[str, Counter]]] = {}
        #: Template words, and by bigram the templates it leads to and its place in them.
        self.texts: list[tuple[str, int, Counter]] = []
        self.anchors: dict[tuple[str, str], list[tuple[int, int]]] = {}
        for name, texts in templates.items():
            for words in map(words_of, texts):
                self._anchor(name, words)
            for grams in (bigrams(words_of(t)) for t in texts):
                own = grams.total()
                for size in range(1, int(own * (2 - similarity) / similarity) + 2):
                    if 2 * min(size, own) >= similarity * (size + own):
                        self.by_size.setdefault(size, []).append((name, grams))

    def _anchor(self, name: str, words: list[str]) -> None:
        """Note the template's longest bigrams, one more than a similar passage can lack."""
        lacking = int((len(words) + 1) * (2 - 2 * self.similarity) / (2 - self.similarity))
        inner = sorted(enumerate(zip(words, words[1:], strict=False)), key=lambda g: -min(map(len, g[1])))
        for place, gram in inner[: lacking + 1]:
            self.anchors.setdefault(gram, []).append((len(self.texts), place))
        self.texts.append((name, len(words), bigrams(words)))

    def _passages(self, text: str, words: list[str], taken: list[tuple]) -> Iterator[tuple]:
        """Notices within longer lines or across lines, outside the word ranges of ``taken``, the most similar first."""
        starts = {
            (template, max(i - place, 0))
            for i, gram in enumerate(zip(words, words[1:], strict=False)) if gram in self.anchors
            for template, place in self.anchors[gram]
        }
        near = []
        for template, start in starts:
            name, n, grams = self.texts[template]
            end = min(start + n, len(words))
            if all(end <= t[0] or start >= t[1] for t in taken):
                alike = dice(bigrams(words[start:end]), grams)
                if alike >= self.similarity:
                    near.append((-alike, -n, name, start, end))
        spans = [m.span() for m in _WORDS.finditer(text)] if near else []
        used: list[tuple[int, int]] = []
        for alike, _, name, start, end in sorted(near):
            if all(end <= u[0] or start >= u[1] for u in used):
                used.append((start, end))
                yield start, end, name, -alike, text[spans[start][0] : spans[end - 1][1]]

    def match(self, words: list[str]) -> tuple[str, float] | None:
        """The most similar licence, the first by name among equals."""
        candidates = self.by_size.get(len(words) + 1)
        if not candidates or not words:
            return None
        grams = bigrams(words)
        near = [(-dice(grams, t), name) for name, t in candidates]
        best = min(near, default=None)
        return (best[1], -best[0]) if best and -best[0] >= self.similarity else None

    def scan(self, text: str) -> list[tuple[str, float, str]]:
        """Licence, similarity and wording of every notice in ``text``, in text order."""
        found, seen = [], []
        for paragraph in _PARAGRAPHS.split(text):
            lines = [(line, words_of(line)) for line in paragraph.split("\n")]
            first = len(seen)
            whole = [w for _, words in lines for w in words]
            seen += whole
            if match := self.match(whole):
                found.append((first, len(seen), *match, paragraph.strip()))
                continue
            for line, words in lines if len(lines) > 1 else []:
                if match := self.match(words):
                    found.append((first, first + len(words), *match, line.strip()))
                first += len(words)
        found += self._passages(text, seen, found)
        return [(self._longer(name, wording, seen[end:]), alike, wording) for _, end, name, alike, wording in sorted(found)]

    @staticmethod
    def _longer(name: str, wording: str, after: list[str]) -> str:
        """The licence that a notice stands for, given the words after it; a notice that names its licence is right."""
        longer, words = LONGER.get(name, (name, ""))
        return longer if words and "clause" not in wording.lower() and words in " ".join(after) else name


def scanned(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Find the licence notices of every document.

    Returns ``doc_id``, ``license`` (of the most similar notice; null if there is none),
    ``similarity`` and ``notices``, all that were found with their wording. Null and empty
    texts have none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(TEMPLATES, similarity)
        notice = pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("wording", pa.string())])
        for batch in batches:
            found = [templates.scan(t.as_py() or "") for t in batch.column(1)]
            best = [max(f, key=lambda n: n[1], default=(None, None)) for f in found]
            listed = [[dict(zip(("license", "similarity", "wording"), n, strict=True)) for n in f] for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([b[0] for b in best], pa.string()),
                    pa.array([b[1] for b in best], pa.float64()), pa.array(listed, pa.list_(notice)),
                ],
                ["doc_id", "license", "similarity", "notices"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan,
        "doc_id long, license string, similarity double, "
        "notices array<struct<license: string, similarity: double, wording: string>>",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document of the ``documents`` table."""
    return scanned(read(spark, folder, "documents"))
