"""Find the licence of every file of a source tree.

Licence notices in headers and licence files are compared with templates by the
cosine of their sparse TF-IDF vectors: whole lines, paragraphs, and every run of
words as long as the template, since notices stand among other words. A file without a notice of its own takes
the licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.llm.tables import text_slices, written

#: Least cosine at which a passage counts as a template's notice.
SIMILARITY = 0.7

#: Words of a text that are compared at once.
BLOCK_WORDS = 8192

#: Names of licence files.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"


def gnu_header(kind: str, version: str) -> str:
    """The notice that the licences of the GNU family ask to put at the start of each source file."""
    return (f"is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published "
            f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


#: Common notices and the opening words of licence texts.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "GNU General Public License Version 3, 29 June 2007", gnu_header("General", "3")],
    "GPL-2.0": ["This program is licensed under the GNU General Public License, version 2",
                "GNU General Public License Version 2, June 1991", gnu_header("General", "2")],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999", gnu_header("Lesser General", "2.1")],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3",
                 "GNU Lesser General Public License Version 3, 29 June 2007", gnu_header("Lesser General", "3")],
    "AGPL-3.0": ["This program is licensed under the GNU Affero General Public License, version 3",
                 "GNU Affero General Public License Version 3, 19 November 2007", gnu_header("Affero General", "3")],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["Released under CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"],
}

WORD = re.compile(r"[^\W_]+(?:\.\d+)*")

FOUND = T.StructType([T.StructField("license", T.StringType()), T.StructField("similarity", T.DoubleType())])


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def vocabulary() -> set[str]:
    return {w for notices in TEMPLATES.values() for n in notices for w in words_of(n)}


def word_weights(texts: DataFrame) -> tuple[dict[str, float], float]:
    """Inverse document frequency of each template word over all ``texts``, and that of a word in no text."""
    terms = vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = Counter(), 0
        for batch in batches:
            for part in text_slices(batch.column(0)):
                for text in part.to_pylist():
                    seen.update(terms.intersection(words_of(text)))
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array(["", *seen]), pa.array([n, *seen.values()], pa.int64())], ["word", "n"])

    rows = texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    n = {r.word: r.n for r in rows}
    total = n.pop("", 0)
    return {w: math.log((total + 1) / (n.get(w, 0) + 1)) + 1 for w in sorted(terms)}, math.log(total + 1) + 1


class Matcher:
    """Compares passages with the templates."""

    def __init__(self, weights: dict[str, float], rare: float):
        self.weights, self.rare = weights, rare
        self.templates = [(name, self.vector(words_of(n))) for name, notices in TEMPLATES.items() for n in notices]
        self.by_word = defaultdict(list)
        telling = set()
        for i, (_, vector) in enumerate(self.templates):
            left = 1.0
            for word, x in sorted(vector.items(), key=lambda p: (-p[1], p[0])):
                self.by_word[word].append((i, x))
                # What shares only the lighter words with a template has a cosine of at most their norm.
                if math.sqrt(max(left, 0)) >= SIMILARITY:
                    telling.add(word)
                left -= x * x
        self.telling = re.compile("|".join(map(re.escape, sorted(telling))))
        self.lengths = [len(words_of(n)) for notices in TEMPLATES.values() for n in notices]
        # What each word adds to a run's product with each template, and to the square of the run's length; the last row is for other words.
        self.place = {w: i for i, w in enumerate(weights)}
        self.adds = np.zeros((len(weights) + 1, len(self.templates)))
        self.shares = np.zeros((len(weights), len(self.templates)))
        self.squares = np.array([*weights.values(), rare]) ** 2
        for i, (_, vector) in enumerate(self.templates):
            for word, x in vector.items():
                self.adds[self.place[word], i] = weights[word] * x
                self.shares[self.place[word], i] = x * x

    def vector(self, words: list[str]) -> dict[str, float]:
        raw = {w: n * self.weights.get(w, self.rare) for w, n in Counter(words).items()}
        norm = math.sqrt(sum(x * x for x in raw.values())) or 1.0
        return {w: x / norm for w, x in raw.items()}

    def best(self, passage: str) -> tuple[float, str]:
        """The largest cosine with a template and its licence, ties to the later name."""
        sums: dict[int, float] = defaultdict(float)
        for word, x in self.vector(words_of(passage)).items():
            for i, y in self.by_word.get(word, ()):
                sums[i] += x * y
        return max(((round(s, 12), self.templates[i][0]) for i, s in sums.items()), default=(0.0, ""))

    def best_run(self, text: str) -> tuple[float, str]:
        """The largest cosine of a template with as many words in a row, if it reaches :data:`SIMILARITY`."""
        words, best = words_of(text), (0.0, "")
        # A run's cosine is at most the length of the part of the template that the whole text has words of.
        present = [self.place[w] for w in self.place.keys() & set(words)]
        likely = np.flatnonzero(self.shares[present].sum(0) >= SIMILARITY**2 - 1e-9)
        if not len(likely):
            return best
        adds, longest = self.adds[:, likely], max(self.lengths[i] for i in likely)
        for start in range(0, len(words), BLOCK_WORDS):
            block = words[start:start + BLOCK_WORDS + longest - 1]
            at = np.array([self.place.get(w, -1) for w in block])
            products = np.vstack([np.zeros(len(likely)), np.cumsum(adds[at], axis=0)])
            squares = np.r_[0, np.cumsum(self.squares[at])]
            codes, norms = None, {}
            for column, i in enumerate(likely):
                length = self.lengths[i]
                if length > len(block):
                    continue
                product = products[length:, column] - products[:-length, column]
                square = squares[length:] - squares[:-length]
                # Words that repeat within a run only make it longer, so this is the most that its cosine can be.
                if (product < SIMILARITY * np.sqrt(square) - 1e-9).all():
                    continue
                if length not in norms:
                    if codes is None:
                        known: dict[str, int] = {}
                        codes = np.array([known.setdefault(w, len(known)) for w in block])
                    for lag in range(1, length):
                        twice = np.r_[0, np.cumsum(np.where(codes[lag:] == codes[:-lag], 2 * self.squares[at[lag:]], 0.0))]
                        square = square + twice[length - lag:] - twice[:lag - length]
                    norms[length] = np.sqrt(square)
                cosine = round(float((product / norms[length]).max()), 9)
                if cosine >= SIMILARITY:
                    best = max(best, (cosine, self.templates[i][0]))
        return best

    def find(self, text: str) -> dict | None:
        """The best match of any line or run of words, or of any paragraph for notices that run over several lines."""
        low, best, at = text.lower(), (0.0, ""), 0
        while hit := self.telling.search(low, at):
            start = low.rfind("\n", 0, hit.start()) + 1
            end = low.find("\n", hit.end())
            at = len(low) if end < 0 else end
            best = max(best, self.best(low[start:at]))
        if at and best[0] < 1:
            best = max(best, self.best_run(low))
        if at and best[0] < SIMILARITY:
            paragraphs = (p for p in re.split(r"\n\s*\n", low) if "\n" in p and self.telling.search(p))
            best = max([best, *map(self.best, paragraphs)])
        return {"license": best[1], "similarity": best[0]} if best[0] >= SIMILARITY else None


def notice(text: Column | str, weights: dict[str, float], rare: float) -> Column:
    """The licence whose notice stands in each text, with its similarity, or null."""

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(weights, rare)
        for texts in batches:
            yield pa.array([matcher.find(t) for part in text_slices(texts) for t in part.to_pylist()],
                           pa.struct([("license", pa.string()), ("similarity", pa.float64())]))

    return find(text)


def scan(files: DataFrame) -> DataFrame:
    """Each row of ``files`` (``path``, ``text`` and others) without its text, with ``license``, ``similarity`` and ``inherited_from``.

    ``inherited_from`` names the directory whose licence file gave the licence,
    and is null for a file with a notice of its own. Of several licence files in
    a directory the most similar one counts, then the first licence by name.
    Files without either have a null licence, as have null and empty texts
    outside licensed directories; a file without a path inherits nothing.
    Columns named like the added ones are replaced.
    """
    kept = [c for c in files.columns if c not in ("text", "license", "similarity", "inherited_from")]
    weights, rare = word_weights(files)
    parts = F.split("path", "/")
    own = written(files.select(*kept, notice("text", weights, rare).alias("_found"),
                               F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/").alias("_folder")), "notices")
    name = F.element_at(F.split("path", "/"), -1)
    # Both joins below work on directories, each of which is one row, before any file is joined.
    licensed = own.filter(name.rlike(LICENSE_FILE) & F.col("_found").isNotNull()).groupBy(F.col("_folder").alias("above")) \
        .agg(F.min_by("_found", F.struct(-F.col("_found.similarity"), F.col("_found.license"))).alias("given"))
    folders = own.filter("_folder is not null").select("_folder").distinct()
    steps = F.split("_folder", "/")
    above = folders.select("_folder", F.explode(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))).alias("above")).distinct()
    nearest = above.join(licensed, "above").groupBy("_folder").agg(
        F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest"))
    found = F.coalesce("_found", "nearest.given")
    return own.join(nearest, "_folder", "left").select(
        *kept, found["license"].alias("license"), found["similarity"].alias("similarity"),
        F.when(F.col("_found").isNull(), F.col("nearest.above")).alias("inherited_from"))
