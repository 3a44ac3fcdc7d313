"""Words, lines and hashes of texts, as column expressions and as NumPy arrays.

A word is a run of characters other than the ASCII space and the control
characters tab to carriage return.  Both forms below follow that rule exactly;
the NumPy form works on the UTF-8 bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE = " \t\n\x0b\x0c\r"

_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier of the splitmix64 generator
_BASE = 0x5851F42D4C957F2D  # odd base of the polynomial hash
_CHUNK_BYTES = 1 << 18


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_array(text: Column) -> Column:
    """The words of a text; no words for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)  # in place: new arrays cost more than the arithmetic
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64; kept for the next call."""
    if len(_known_powers.get(base, ())) < max(n, 1):
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        _known_powers[base] = np.cumprod(out, dtype=np.uint64)
    return _known_powers[base][:n]


class _Bytes:
    """Tables over byte values: lower-cased ASCII letters, white space, random weights."""

    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    white = np.isin(np.arange(256), [ord(c) for c in WHITE])
    weight = mix(np.arange(1, 257, dtype=np.uint64) * _MIX)[lower]


def chunks(texts: pd.Series, limit: int = _CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about ``limit`` bytes, one row at least.

    Yields (first row, row after the last, joined UTF-8 bytes, byte offset of each row and the end).
    Null texts count as empty.
    """
    yield from arrow_chunks(pa.array(texts, pa.large_string(), from_pandas=True), limit)


def arrow_chunks(texts: pa.Array, limit: int = _CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """What :func:`chunks` yields, for an Arrow column, whose bytes are joined already."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1] if len(texts) else None
    data, first = np.frombuffer(data or b"", np.uint8), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words (A-Z lower-cased) of joined texts, and the index of each text's first word.

    Every word's polynomial hash is a difference of prefix sums, so the work is a few passes over the bytes.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_Bytes.white[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate([inside[1:], [False]])
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_Bytes.weight[data] * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(data))
    hashes = mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` items inside each text, and the index of each text's first run.

    A text with fewer items, but at least one, has its whole sequence as its only run.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    at = np.repeat(first[:-1] - starts[:-1], runs) + np.arange(starts[-1])
    end = np.repeat(first[1:], runs)
    out = np.zeros(starts[-1], np.uint64)
    for i in range(size):
        inside = at + i < end
        item = hashes[np.minimum(at + i, len(hashes) - 1)] if len(hashes) else out
        out = np.where(inside, mix(out * _MIX + item + np.uint64(1)), out)
    return out, starts


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different hashes in order; for the few hundred of a line several times as fast as ``np.unique``."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def signatures(hashes: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash signatures: for each text with items, the minimum of its items under each of the hash functions.

    Returns one row of 32-bit values per text; rows of texts without items are zero.
    """
    out = np.zeros((len(starts) - 1, coordinates), np.uint32)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        # The hashes are random already, so an odd factor each is enough to order them anew.
        short, scrambled = hashes.astype(np.uint32), np.empty(len(hashes), np.uint32)
        factors = np.random.default_rng(20).integers(0, 1 << 32, coordinates, dtype=np.uint32) | np.uint32(1)
        for k, factor in enumerate(factors):
            np.multiply(short, factor, out=scrambled)
            out[full, k] = np.minimum.reduceat(scrambled, starts[full])
    return out


class Lines:
    """The lines of joined texts, and hashes of parts of them (A-Z lower-cased).

    ``starts`` and ``ends`` are byte offsets without the line break, ``text`` and ``number`` say which text a line
    belongs to and where it stands there, and ``full`` tells lines that are more than white space.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
        self.data, self.starts = data, starts[starts < len(data)]
        self.text = np.searchsorted(offsets, self.starts, side="right") - 1
        self.number = np.arange(len(self.starts)) - np.searchsorted(self.starts, offsets[self.text])
        ends = np.append(self.starts[1:], len(data))[: len(self.starts)]
        self.ends = ends - (data[ends - 1] == 10)
        self.full = np.maximum.reduceat(data, self.starts) > 32 if len(data) else np.empty(0, bool)
        for k in np.flatnonzero(~self.full):  # few: blank lines, and those of control characters that are not white space
            self.full[k] = not _Bytes.white[data[self.starts[k] : self.ends[k]]].all()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        weights = _Bytes.weight.take(data)
        weights *= _powers(_BASE, len(data))
        np.cumsum(weights, out=self.sums[1:])
        self.back = _powers(pow(_BASE, -1, 1 << 64), len(data))

    def whole(self) -> np.ndarray:
        """A hash of each line, before scrambling."""
        return (self.sums[self.ends] - self.sums[self.starts]) * self.back[self.starts]

    def ids(self) -> np.ndarray:
        """A 64-bit number for each line, the same for equal lines."""
        return mix(self.whole() + (self.ends - self.starts).astype(np.uint64)).view(np.int64)

    def shingles(self, size: int, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` characters inside each line, and the index of each line's first run (and the end).

        A line with fewer characters is one run; a line of white space only has none, nor has one that the mask
        ``chosen`` leaves out.
        """
        full = self.full if chosen is None else self.full & chosen
        letters = np.flatnonzero((self.data & 0xC0) != 0x80)  # where characters begin
        first, last = np.searchsorted(letters, self.starts), np.searchsorted(letters, self.ends)
        runs = np.where(full, np.maximum(last - first - size + 1, 1), 0)
        # Runs are hashed from every character on, also across line breaks, and those inside a line are picked.
        sums, hashes = np.append(self.sums[letters], self.sums[-1]), self.back[letters]
        hashes[: max(len(sums) - size, 0)] *= sums[size:] - sums[:-size]
        short = full & (last - first < size)
        hashes[first[short]] = self.whole()[short]
        others = np.diff(first, append=len(letters)) - runs
        inside = np.repeat(np.arange(2 * len(runs)) % 2 == 0, np.column_stack([runs, others]).reshape(-1))
        return mix(hashes[inside]), np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
