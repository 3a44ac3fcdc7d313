"""Counting the tokens of a byte-level byte-pair encoding.

Only the number of tokens is wanted, so no token identifiers are looked up.  A
piece of text starts as one symbol per byte; the adjacent pair with the lowest
merge rank is merged again and again, and the count is the number of initial
symbols less the number of merges.  Symbols form a linked list and the pairs that
can still merge wait in a heap, so a piece of n bytes takes O(n log n) time.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The pieces that merges never cross: contractions, letters, digits, other characters, white space.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible characters of Latin-1 stand for themselves; the other bytes take the code points from 256 on.
    """
    visible = {b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()}
    hidden = iter(range(256, 512))
    return {b: chr(b if b in visible else next(hidden)) for b in range(256)}


class PieceLengths(dict):
    """Number of tokens per piece, computed when a piece is first seen; emptied when it holds ``limit`` pieces."""

    def __init__(self, ranks: dict[tuple[str, str], int], limit: int = 300_000):
        super().__init__()
        self.ranks, self.limit, self.alphabet = ranks, limit, byte_alphabet()

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        symbols = piece.encode("utf-8").decode("latin-1").translate(self.alphabet)
        self[piece] = n = merged_length(symbols, self.ranks)
        return n


def merged_length(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left after all merges."""
    n = left = len(symbols)
    part: list[str | None] = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if part[i] is None or j >= n or ranks.get((part[i], part[j])) != rank:
            continue  # one of the two has been merged since
        part[i] += part[j]
        part[j] = None
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        left -= 1
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (part[a], part[b]) in ranks:
                heapq.heappush(heap, (ranks[part[a], part[b]], a))
    return left


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of a text under the byte-level encoding stored in ``tokenizer_file`` (JSON).

    No begin or end token is added.  A special token spelled out inside a text counts as one token, as the
    encoding's own library has it.  A null text has no tokens.  The file is read here, once; its merges travel to
    the executors with the function.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        stored = json.load(f)
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in stored["model"]["merges"]]
    special = [t["content"] for t in stored.get("added_tokens", [])]

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = PieceLengths({m: i for i, m in enumerate(merges)})
        pieces = regex.compile(PIECE)
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

        def tokens(t: str | None) -> int:
            if not t:
                return 0
            parts = cut.split(t) if cut else [t]
            return len(parts) - 1 + sum(sum(map(lengths.__getitem__, pieces.findall(p))) for p in parts)

        for texts in batches:
            yield texts.map(tokens).astype("int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Columns of these names are replaced; every other column and row stays, repeated rows included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return (
        docs.withColumn("n_tokens", token_count(F.col("text"), tokenizer_file))
        .withColumn("n_bytes", F.octet_length(text).cast("long"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
