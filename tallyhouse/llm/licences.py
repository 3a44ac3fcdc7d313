"""Finding the licence of files from notices and licence files, and passing it down the folder tree.

The words of a text are weighted by how rare they are among the licence templates
(TF-IDF), and a text has the licence of the template whose weighted words point the
same way.  Whole texts are compared with the full text of each licence, lines and
paragraphs with the short notices that name one.  A notice without the words that tell
the best two licences apart, such as the version, names neither.  A file without a
notice of its own has the licence of the licence file in the nearest folder above it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][^/]*)?$"

# Usual notices of common licences, by SPDX identifier.
NOTICES: dict[str, Sequence[str]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License",),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "GPL-2.0": (
        "Licensed under the GNU General Public License, version 2",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    ),
    "GPL-3.0": (
        "Licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ),
    "LGPL-2.1": ("Licensed under the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3",),
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "MPL-1.1": ("Licensed under the Mozilla Public License, version 1.1",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
}


def licence_texts() -> dict[str, Sequence[str]]:
    """The full licence texts that come with the library, by SPDX identifier."""
    files = (resources.files(__package__) / "licence_texts").iterdir()
    return {f.name.removesuffix(".txt"): (f.read_text("utf-8"),) for f in sorted(files, key=lambda f: f.name) if f.name.endswith(".txt")}


class Matcher:
    """Sparse TF-IDF vectors of the templates and the cosine of a text with each."""

    word = regex.compile(r"[\p{L}\p{N}]+(?:\.[0-9]+)*")

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        counts = [(name, Counter(self.word.findall(text.lower()))) for name, texts in templates.items() for text in texts]
        seen = Counter(w for _, c in counts for w in c)
        self.rarest = math.log(1 + len(counts))
        self.weight = {w: math.log((1 + len(counts)) / n) for w, n in seen.items()}
        self.names, self.words, self.postings = [name for name, _ in counts], [c.keys() for _, c in counts], defaultdict(list)
        for i, (_, c) in enumerate(counts):
            length = math.sqrt(sum((n * self.weight[w]) ** 2 for w, n in c.items()))
            for w, n in c.items():
                self.postings[w].append((i, n * self.weight[w] / length))

    def best(self, words: Counter) -> tuple[float, str | None]:
        """Highest cosine and its licence; no licence when the text lacks all words that set the best template apart from the next licence's.

        Words that no template has count as the rarest.
        """
        dots: defaultdict[int, float] = defaultdict(float)
        for w in words.keys() & self.postings.keys():
            for i, x in self.postings[w]:
                dots[i] += words[w] * self.weight[w] * x
        if not dots:
            return 0.0, None
        i = max(dots, key=lambda i: (dots[i], -i))
        length = math.sqrt(sum((n * self.weight.get(w, self.rarest)) ** 2 for w, n in words.items()))
        rival = max((k for k in dots if self.names[k] != self.names[i]), key=lambda k: (dots[k], -k), default=None)
        telling = self.words[i] - self.words[rival] if rival is not None else set()
        return (0.0, None) if telling and telling.isdisjoint(words) else (dots[i] / length, self.names[i])


def find_licence(text: str | None, notices: Matcher, full: Matcher, whole: float) -> tuple[float, str | None]:
    """The licence whose full text this is, at a cosine of ``whole`` or more; else the best notice in it, the first on a tie."""
    best: tuple[float, str | None] = (0.0, None)
    everything: Counter = Counter()
    for paragraph in (text or "").lower().split("\n\n"):
        lines = [Counter(Matcher.word.findall(line)) for line in paragraph.split("\n")]
        joined = lines[0]
        if len(lines) > 1:
            joined = Counter()
            for c in lines:
                joined.update(c)
        everything.update(joined)
        best = max(best, *map(notices.best, lines), notices.best(joined), key=lambda x: x[0])
    stated = full.best(everything)
    return stated if stated[0] >= whole else max(best, notices.best(everything), key=lambda x: x[0])


def match_notices(files: DataFrame, threshold: float, whole: float, notices: Mapping[str, Sequence[str]]) -> DataFrame:
    """``files`` with ``_found``, the licence that its text states and the cosine; null below the threshold."""
    texts_of_licences = licence_texts()

    @F.pandas_udf("licence string, similarity double")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        short, full = Matcher(notices), Matcher(texts_of_licences)
        for texts in batches:
            found = pd.DataFrame([find_licence(t, short, full, whole) for t in texts], columns=["similarity", "licence"])
            yield found[["licence", "similarity"]].astype({"licence": object})

    return files.withColumn("_match", match("text")).withColumn("_found", F.when(F.col("_match.similarity") >= threshold, F.col("_match"))).drop("_match")


def scan_licences(
    files: DataFrame, threshold: float = 0.7, whole: float = 0.9, notices: Mapping[str, Sequence[str]] = NOTICES
) -> DataFrame:
    """``files`` (``path``, ``text``) with ``licence``, ``similarity`` and ``licence_from``; such columns are replaced.

    ``licence_from`` is the file's own path when its text states the licence, else that of the licence file in the
    nearest folder above; all three are null when there is neither.  Of several licence files in a folder the best
    match counts, then the first path.  A null path has no folder; repeated rows get the same answer.  A text whose
    cosine with a full licence text is at least ``whole`` is that licence; notices need ``threshold``.
    """
    rows = files.drop("licence", "similarity", "licence_from")
    matched = match_notices(rows, threshold, whole, notices).withColumn("_folder", F.regexp_extract("path", r"^(.*/)?[^/]*$", 1))
    stated = matched.where("_found is not null").where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
    best = F.min(F.struct((-F.col("_found.similarity")).alias("order"), "path", "_found"))
    by_folder = stated.groupBy(F.col("_folder").alias("above")).agg(best.alias("b")).select("above", F.struct("b._found", "b.path").alias("given"))

    folders = rows.select(F.regexp_extract("path", r"^(.*/)?[^/]*$", 1).alias("_of")).where("_of is not null").distinct()
    steps = F.split("_of", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, F.lit(1), n), "/"), F.lit("/"))))
    nearest = (
        folders.select("_of", F.explode(above).alias("above")).join(by_folder, "above").groupBy("_of").agg(F.max_by("given", F.length("above")).alias("_given"))
    )
    own = F.when(F.col("_found").isNotNull(), F.struct("_found", "path"))
    return (
        matched.join(nearest, F.col("_folder") == F.col("_of"), "left")
        .withColumn("_all", F.coalesce(own, "_given"))
        .withColumn("licence", F.col("_all._found.licence"))
        .withColumn("similarity", F.col("_all._found.similarity"))
        .withColumn("licence_from", F.col("_all.path"))
        .drop("_found", "_folder", "_of", "_given", "_all")
    )
