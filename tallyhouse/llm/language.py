"""Language identification with high-dimensional random vectors.

Every letter has a random vector of ones and minus ones.  A run of three letters is
the product of its letters' vectors, each rotated by its place in the run; a text is
the sum over its runs, and a language the sum over its texts.  Vectors of unrelated
runs are nearly orthogonal, so the cosine between a text and a language measures how
alike their letter runs are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_SPACE = 32
_BITS = 21  # a code point fits


class LetterSpace:
    """Random letter vectors and the vectors of letter runs, equal in every process."""

    def __init__(self, dimensions: int, seed: int = 11, limit: int = 30_000):
        self.dimensions, self.seed, self.limit = dimensions, seed, limit
        self.is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
        self.letters: dict[int, np.ndarray] = {}
        self.place: dict[int, int] = {}
        self.vectors = np.empty((limit, dimensions), np.float32)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            if len(self.letters) >= self.limit:
                self.letters.clear()
            bits = np.random.default_rng([self.seed, code]).integers(0, 2, self.dimensions, dtype=np.int8)
            self.letters[code] = 2 * bits - 1
        return self.letters[code]

    def run_vector(self, run: int) -> np.ndarray:
        mask = (1 << _BITS) - 1
        codes = [run >> 2 * _BITS, run >> _BITS & mask, run & mask]
        return np.prod([np.roll(self.letter(c), 2 - i) for i, c in enumerate(codes)], axis=0)

    def runs(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct three-letter runs of a text and their counts; white space and signs count as one space."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32).astype(np.int64)
        codes = np.where(self.is_letter[codes], codes, _SPACE)
        if not (codes != _SPACE).any():
            return codes[:0], codes[:0]
        codes = np.concatenate([[_SPACE], codes, [_SPACE]])
        codes = codes[np.concatenate([[True], (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)])]
        return np.unique((codes[:-2] << 2 * _BITS) | (codes[1:-1] << _BITS) | codes[2:], return_counts=True)

    def bundle(self, runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum of the runs' vectors, each as often as counted, in pieces that fit the table of vectors."""
        total = np.zeros(self.dimensions, np.float32)
        for i in range(0, len(runs), self.limit // 2):
            part = runs[i : i + self.limit // 2].tolist()
            if len(self.place) + len(part) > self.limit:
                self.place.clear()
            for run in part:
                if run not in self.place:
                    self.place[run] = len(self.place)
                    self.vectors[self.place[run]] = self.run_vector(run)
            total += counts[i : i + self.limit // 2].astype(np.float32) @ self.vectors[[self.place[r] for r in part]]
        return total


def learn_languages(labelled: DataFrame, dimensions: int = 1024) -> dict[str, np.ndarray]:
    """A unit vector for each ``lang``, bundled from all its texts; rows without a language or a letter add nothing.

    Each task sums its texts per language, and the sums are added up on the executors: the result, one vector per
    language, is all that reaches the Spark driver.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        space, total = LetterSpace(dimensions), {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for text in texts:
                    vector = space.bundle(*space.runs(text))
                    length = float(np.linalg.norm(vector))
                    if length:
                        total[lang] = total.get(lang, 0) + vector / length
        if total:
            yield pd.DataFrame({"lang": list(total), "vector": [v.astype("float64") for v in total.values()]})

    parts = labelled.where("lang is not null and text is not null").select("lang", "text").mapInPandas(sums, "lang string, vector array<double>")
    rows = parts.select("lang", F.posexplode("vector").alias("i", "v")).groupBy("lang", "i").agg(F.sum("v").alias("v")).toPandas()
    learned = {lang: g.sort_values("i")["v"].to_numpy() for lang, g in rows.groupby("lang")}
    return {lang: v / (np.linalg.norm(v) or 1) for lang, v in learned.items()}


def identify_languages(docs: DataFrame, learned: dict[str, np.ndarray], dimensions: int = 1024) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language from 0 to 1; such columns are replaced.

    The most similar language wins, the first in alphabetical order on a tie.  A text that is null or has no letter,
    and every text when no language was learned, is ``und`` with score 0.
    """
    names = sorted(learned)
    prototypes = np.array([learned[n] for n in names], np.float32).reshape(len(names), dimensions)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        space = LetterSpace(dimensions)
        for texts in batches:
            found = []
            for text in texts:
                vector = space.bundle(*space.runs(text))
                length = float(np.linalg.norm(vector))
                cosines = prototypes @ vector / length if length and names else np.zeros(0)
                best = int(np.argmax(cosines)) if len(cosines) else -1
                found.append((names[best], min(1.0, max(0.0, float(cosines[best])))) if best >= 0 else (UNKNOWN, 0.0))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return docs.withColumn("_found", predict("text")).withColumn("lang_pred", F.col("_found.lang")).withColumn("score", F.col("_found.score")).drop("_found")
