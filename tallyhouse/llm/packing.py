"""Packing documents into training sequences of several lengths.

A document longer than the longest window fills whole windows first.  What is left is routed to the shortest window
that holds it, and each window's gap is filled with the longest pieces that fit, which come from shorter windows; the
last of them is cut where the window ends.  As a window is opened only when enough tokens are left for it, every
sequence is full and nothing is padded.

Sequences of one length with about the same attention cost (the sum of their pieces' squared lengths) then form the
groups of one training step each, so that workers that share a step finish together.

Each task packs its own documents in blocks of a few megabytes: the text is read once and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyhouse.llm.encodings import byte_encoding, read_file
from tallyhouse.llm.words import chunks

SHORTEST = 256
BLOCK_BYTES = 4 << 20
PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_length long, step long"

Piece = tuple[int, int, int]  # document, its first token here, number of tokens


def pack(lengths: list[int], longest: int, shortest: int = SHORTEST) -> list[list[Piece]]:
    """Full sequences, each a list of pieces, that hold every token of documents of the given ``lengths`` once.

    Sequences have ``longest`` tokens or a smaller power of two; those below ``shortest`` come last and hold the rest.
    """
    sequences = [[(d, start, longest)] for d, n in enumerate(lengths) for start in range(0, n - longest + 1, longest)]
    waiting: dict[int, list[tuple[int, int]]] = {}
    sizes = 0  # bit n is set while pieces of n tokens wait, so the longest that fits is found at once

    def put(document: int, start: int, n: int) -> None:
        nonlocal sizes
        if n:
            waiting.setdefault(n, []).append((document, start))
            sizes |= 1 << n

    for d, n in enumerate(lengths):
        put(d, n - n % longest, n % longest)
    left = sum(n % longest for n in lengths)
    while left:
        tier = max(shortest, 1 << (sizes.bit_length() - 2).bit_length())
        gap = min(tier, 1 << (left.bit_length() - 1))
        left -= gap
        sequence: list[Piece] = []
        while gap:
            n = (sizes & ((2 << gap) - 1)).bit_length() - 1
            if n < 1:  # every waiting piece is longer than the gap: cut the longest, whose rest is the most useful
                n = sizes.bit_length() - 1
            document, start = waiting[n].pop()
            if not waiting[n]:
                sizes ^= 1 << n
            used = min(n, gap)
            put(document, start + used, n - used)
            sequence.append((document, start, used))
            gap -= used
        sequences.append(sequence)
    return sequences


def balanced_steps(sequences: list[list[Piece]], step_tokens: int) -> Iterator[tuple[int, int, list[Piece]]]:
    """Sequences with their length and step: a step has one length, similar costs and at most ``step_tokens`` tokens."""
    sized = [(sum(n for _, _, n in s), sum(n * n for _, _, n in s), s) for s in sequences]
    step, last, room = -1, None, 0
    for length, _, sequence in sorted(sized, key=lambda x: x[:2], reverse=True):
        if length != last or room < length:
            step, last, room = step + 1, length, max(step_tokens, length)
        room -= length
        yield step, length, sequence


def pack_documents(docs: DataFrame, tokenizer_file: str, longest: int = 2048, end_token: int = 1, step_tokens: int = 1 << 15) -> DataFrame:
    """The pieces of ``docs`` in full sequences of ``longest`` tokens or a smaller power of two.

    Every document's tokens are followed by ``end_token``; a null or empty text is that token alone.  Special tokens
    spelled out in a text count as such.  One row per piece: ``doc_id``, ``start`` and ``length`` in the document's
    tokens, a checksum of its ids (unsigned, 32 bits, little-endian), the document's number of tokens, its sequence,
    its ``offset`` there, the sequence's length, and the training step.  Repeated rows are packed each for itself.

    A task that runs again numbers its sequences as before, because the numbers follow from its place in the scan.
    """
    if longest & (longest - 1) or longest < SHORTEST:
        raise ValueError(f"the longest sequence must be a power of two from {SHORTEST} on")
    stored = read_file(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(stored, special=True)
        number = step_base = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pandas()
            for first, last, _, _ in chunks(texts, BLOCK_BYTES):
                tokens = [np.append(encoding.ids(t or ""), np.uint32(end_token)).astype("<u4") for t in texts.iloc[first:last]]
                rows, documents = [], []
                for step, length, sequence in balanced_steps(pack(list(map(len, tokens)), longest), step_tokens):
                    offset = 0
                    for d, start, n in sequence:
                        documents.append(first + d)
                        rows.append((start, n, crc32(tokens[d][start : start + n]), len(tokens[d]), number, offset, length, step_base + step))
                        offset += n
                    number += 1
                step_base += step + 1
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(documents)), *columns], names=["doc_id", *(c.split()[0] for c in PIECES.split(", "))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {PIECES}")
