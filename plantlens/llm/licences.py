"""Find licence notices and licence texts in documents by the Dice coefficient over word bigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.tokens import find_words, text_blocks, window_hashes

#: Full licence texts, one file per SPDX identifier.
TEXTS = Path(__file__).with_name("licence_texts")


def _free_software(kind: str, name: str, mark: str, version: str) -> str:
    """The notice that the GNU licences ask for at the start of each file."""
    return (f"This {kind} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} as published "
            f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


#: Common public licence notices and short licence texts, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
            "notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "ISC": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "Released under the 2-Clause BSD License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Released under the 3-Clause BSD License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                _free_software("program", "General Public License", ";", "2"),
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License version 2 as published by the Free Software Foundation."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                _free_software("program", "General Public License", ":", "3")],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.",
                 _free_software("library", "Lesser General Public License", ";", "2.1")],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 _free_software("library", "Lesser General Public License", ":", "3"),
                 _free_software("program", "Lesser General Public License", ":", "3")],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 _free_software("program", "Affero General Public License", ":", "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}

LEAST_DICE = 0.85


def standard_templates() -> dict[str, list[str]]:
    """Notices and full texts by SPDX identifier."""
    full = {path.stem: [path.read_text(encoding="utf-8")] for path in sorted(TEXTS.glob("*.txt"))}
    return {name: NOTICES.get(name, []) + full.get(name, []) for name in {**NOTICES, **full}}


@dataclass
class Templates:
    """Word bigrams of all templates, and which templates hold each bigram.

    ``lengths`` counts a template's bigrams with repeats.  The templates that hold
    ``vocabulary[i]`` are ``holders[first[i]:first[i + 1]]``.
    """

    names: list[str]
    bigrams: list[np.ndarray]
    lengths: list[int]
    vocabulary: np.ndarray
    first: np.ndarray
    holders: np.ndarray

    @staticmethod
    def build(templates: dict[str, list[str]]) -> Templates:
        names, bigrams, lengths = [], [], []
        for name, text in ((name, text) for name, texts in templates.items() for text in texts):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            pairs = window_hashes(find_words(data, np.array([0, len(data)]), fold_case=True, punctuation=False).hash, 2)
            if len(pairs):
                names.append(name)
                bigrams.append(np.unique(pairs))
                lengths.append(len(pairs))
        everything = np.concatenate([np.zeros(0, dtype=np.uint64), *bigrams])
        owner = np.repeat(np.arange(len(names)), [len(b) for b in bigrams])
        order = np.argsort(everything, kind="stable")
        vocabulary, first = np.unique(everything[order], return_index=True)
        return Templates(names, bigrams, lengths, vocabulary, np.append(first, len(order)), owner[order])

    def hits(self, pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """``(template, positions of its bigrams)`` for every template with any."""
        if not len(self.vocabulary):
            return
        term = np.minimum(np.searchsorted(self.vocabulary, pairs), len(self.vocabulary) - 1)
        at = np.flatnonzero(self.vocabulary[term] == pairs)
        low = self.first[term[at]]
        times = self.first[term[at] + 1] - low
        holder = self.holders[np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
        order = np.argsort(holder, kind="stable")
        place, bounds = np.repeat(at, times)[order], np.searchsorted(holder[order], np.arange(len(self.names) + 1))
        yield from ((t, place[a:b]) for t, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a)


def _passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges to compare: every line, every paragraph between empty lines, and every whole text."""
    breaks = np.flatnonzero(data == 10)
    cuts = np.unique(np.concatenate([offsets, breaks + 1]))
    empty = breaks[1:][np.diff(breaks) == 1] + 1
    larger = np.unique(np.concatenate([offsets, empty]))
    ranges = np.concatenate([np.stack([c[:-1], c[1:]], axis=1) for c in (cuts, larger, offsets)])
    ranges = np.unique(ranges[ranges[:, 1] > ranges[:, 0]], axis=0)
    return ranges[:, 0], ranges[:, 1]


def window_dice(pairs: np.ndarray, template: np.ndarray, length: int) -> np.ndarray:
    """Dice coefficient of the template with every ``length`` consecutive bigrams, both as sets."""
    n = len(pairs)
    order = np.argsort(pairs, kind="stable")
    before = np.full(n, -1)
    repeated = np.flatnonzero(pairs[order[1:]] == pairs[order[:-1]])
    before[order[repeated + 1]] = order[repeated]
    # A bigram adds to the windows that begin after its last occurrence, up to its own place.
    place = np.arange(n)
    begin = np.maximum(before + 1, place - length + 1).clip(0)
    known = np.isin(pairs, template)
    distinct = lambda at: np.cumsum(np.bincount(begin[at], minlength=n + 1) - np.bincount(place[at] + 1, minlength=n + 1))[:n - length + 1]
    return 2 * distinct(known) / (distinct(slice(None)) + len(template))


def _window_finds(pairs: np.ndarray, template: np.ndarray, length: int, least_dice: float) -> Iterator[tuple[int, int, float]]:
    """``(first bigram, end, dice)`` of the best windows, of the template's length or longer by words put in between."""
    longest = length * (2 - least_dice) / least_dice
    for size in sorted({int(length + (longest - length) * part / 4) for part in range(5)}):
        if size <= len(pairs):
            dice = window_dice(pairs, template, size)
            cuts = np.arange(0, len(dice), max(1, size // 2))
            for a in cuts[np.maximum.reduceat(dice, cuts) >= least_dice]:
                best = a + int(dice[a:a + max(1, size // 2)].argmax())
                yield best, best + size, float(dice[best])


def _best_of_each_passage(found: list[tuple[int, int, float, str]]) -> Iterator[tuple[int, float, str]]:
    """Drop finds where another licence fits mostly the same words better; yields ``(first word, dice, licence)``."""
    found = sorted(set(found))
    beaten = [False] * len(found)
    for i, (start, end, dice, name) in enumerate(found):
        for j in range(i + 1, len(found)):
            other, to, better, licence = found[j]
            if other >= (start + end) / 2:
                break
            if licence != name and min(end, to) - other > max(end - start, to - other) / 2 and dice != better:
                beaten[i if better > dice else j] = True
    yield from ((start, dice, name) for (start, _, dice, name), lost in zip(found, beaten) if not lost)


def find_licences(docs: DataFrame, templates: dict[str, list[str]] | None = None, least_dice: float = LEAST_DICE) -> DataFrame:
    """Licences named or quoted in documents: ``doc_id, licence, dice``.

    Passages are compared with every template as sets of word bigrams, without ASCII
    punctuation and upper case.  ``dice`` is twice the common bigrams over the sum of
    both sets.  Passages are all lines, paragraphs and whole texts, and, whatever the
    line breaks, all runs of words of a template's length or up to a third longer.
    Runs are tried only where enough of the template's bigrams stand close together
    to reach ``least_dice``.

    Licences with similar wording fit the same words; there the best one counts.  One
    row per document and licence, with the best value; documents without a notice
    have no row.

    Null and empty texts, and templates of fewer than two words, match nothing.
    Rows repeating a ``doc_id`` are one document.
    """
    known = Templates.build(standard_templates() if templates is None else templates)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, licence string, dice double"

    def search(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, float, str]]:
        words = find_words(data, offsets, fold_case=True, punctuation=False)
        pairs = window_hashes(words.hash, 2)
        starts, ends = _passages(data, offsets)
        first, last = np.searchsorted(words.start, starts), np.searchsorted(words.start, ends) - 1
        first, last = first[last > first], last[last > first]
        own: dict[int, np.ndarray] = {}
        found = []
        for t, at in known.hits(pairs):
            template, length = known.bigrams[t], known.lengths[t]
            # Of sets that reach the least Dice, neither is larger than the other by more than this factor.
            factor = (2 - least_dice) / least_dice
            needed = max(1, int(np.ceil(len(template) / factor - 1e-9)))
            if len(at) < needed:
                continue
            for p in np.flatnonzero(np.searchsorted(at, last) - np.searchsorted(at, first) >= needed).tolist():
                if p not in own:
                    own[p] = np.unique(pairs[first[p]:last[p]])
                if len(own[p]) <= len(template) * factor:
                    dice = 2 * len(np.intersect1d(own[p], template, True)) / (len(own[p]) + len(template))
                    if dice >= least_dice:
                        found.append((int(first[p]), int(last[p]), float(dice), known.names[t]))
            reach = int(length * factor) + 1
            dense = np.flatnonzero(at[needed - 1:] - at[:len(at) - needed + 1] < reach)
            text = np.searchsorted(words.first, at[dense], side="right") - 1
            begin = np.maximum(words.first[text], at[dense + needed - 1] - reach)
            end = np.minimum(words.first[text + 1] - 1, at[dense] + reach)
            apart = np.flatnonzero(np.append(True, (begin[1:] > end[:-1]) | (text[1:] != text[:-1]))) if len(dense) else dense
            for a, b in zip(begin[apart], end[np.append(apart[1:], len(dense)) - 1] if len(dense) else end):
                found += [(int(a) + i, int(a) + j, dice, known.names[t])
                          for i, j, dice in _window_finds(pairs[a:b], template, length, least_dice)]
        for word, dice, name in _best_of_each_passage(found):
            yield int(np.searchsorted(words.first, word, side="right")) - 1, dice, name

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(at + text, name, dice) for at, _, data, offsets in text_blocks(batch.column("text"))
                     for text, dice, name in search(data, offsets)]
            taken, names, values = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(taken, pa.int64())), pa.array(names, pa.string()),
                                              pa.array(values, pa.float64())], names=["doc_id", "licence", "dice"])

    return docs.select("doc_id", "text").mapInArrow(compare, schema).groupBy("doc_id", "licence").agg(F.max("dice").alias("dice"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents under ``root``."""
    return find_licences(spark.read.parquet(f"{root}/documents.parquet"))
