"""Aligning the tokens of two encodings of the same text.

Both encodings cut a text's bytes into tokens.  Where both end a token at the same byte they agree, and those places
cut the tokens into groups that cover equal bytes.  They are found by a galloping intersection of the two lists of
token ends: every end of the shorter list starts from a guess in the longer one, doubles its steps until it has passed
its value, and closes in by binary search.  The ranks found that way also tell which tokens overlap: between two ends
of one list lie the tokens of the other that share its bytes.

How often two token ids are linked in the whole corpus says how well they correspond.  Documents are therefore read in
blocks: a block keeps its distinct id pairs once, its documents refer to them by place, and only those distinct pairs
are counted over the corpus and brought back to the block.  Within a block texts are aligned in small parts, because
the lists of tokens and links at work take many times the memory of their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.encodings import byte_encoding, piece_encoding, read_file
from tallyhouse.llm.words import arrow_chunks, chunks
from tallyhouse.operators.materialize import materialize

BLOCK_BYTES = 4 << 20
PART_BYTES = 1 << 18
STORED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, block long, links array<int>, pairs array<long>, uses array<int>"
COUNTED = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def gallop(values: np.ndarray, longer: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For each value the first place in the sorted ``longer`` that is not below it; its last item must not be."""
    low, high = guess.copy(), guess.copy()
    far, step = np.flatnonzero((low > 0) & (longer[low - 1] >= values)), 1
    while len(far):
        low[far] = np.maximum(low[far] - step, 0)
        far, step = far[(low[far] > 0) & (longer[low[far] - 1] >= values[far])], 2 * step
    far, step = np.flatnonzero(longer[high] < values), 1
    while len(far):
        high[far] = np.minimum(high[far] + step, len(longer) - 1)
        far, step = far[longer[high[far]] < values[far]], 2 * step
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = longer[middle] < values[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
        open_ = open_[low[open_] < high[open_]]
    return low


def overlaps(shorter: np.ndarray, longer: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups and links of two lists of token ends over the same bytes.

    Returns the last token of each group in either list, and the tokens of every overlapping pair in either list.
    """
    rank = gallop(shorter, longer, guess)
    common = longer[rank] == shorter
    first = np.concatenate([[0], (rank + common)[:-1]])  # a token starts where the one before it ends
    n = rank - first + 1
    own = np.repeat(np.arange(len(shorter)), n)
    other = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
    return np.flatnonzero(common), rank[common], own, other


class Names:
    """The decimal ids of a vocabulary, each followed by a separator: one between tokens, another after a group."""

    def __init__(self, size: int, after_group: str):
        self.size = size
        self.text = np.array([f"{i}{mark}" for mark in (",", after_group) for i in range(size)], object)

    def of(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        kind = np.zeros(len(ids), np.int64)
        kind[last] = self.size
        return self.text[ids + kind]


def align(texts: list[str | None], a, b, names_a: Names, names_b: Names) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
    """Per text (n_a, n_b, n_groups, n_links, digest), and for all texts together: the distinct id pairs, how often
    each is linked, and for every link the place of its pair."""
    rows, pairs, uses, places = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
    for first, last, _, _ in chunks(texts, PART_BYTES):
        found = align_part(texts[first:last], a, b, names_a, names_b)
        rows += found[0]
        pairs.append(found[1])
        uses.append(found[2])
        places.append(found[3].astype(np.int32))
    ends = np.cumsum(list(map(len, pairs)))
    pairs, merged = np.unique(np.concatenate(pairs), return_inverse=True)
    uses = np.bincount(merged, np.concatenate(uses), len(pairs)).astype(np.int64)
    merged = merged.astype(np.int32)
    return rows, pairs, uses, np.concatenate([merged[:0], *(merged[end:][place] for end, place in zip(ends, places))])


def align_part(texts: list[str | None], a, b, names_a: Names, names_b: Names) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`align` returns, for a few texts at once."""
    filled = [i for i, text in enumerate(texts) if text]
    pieces = dict(zip(filled, b.ids([texts[i] for i in filled])))
    # bytes always restore their text, pieces only where the model leaves it as it is
    kept = [i for i, ids in pieces.items() if b"".join(map(b.texts.__getitem__, ids.tolist())) == (" " + texts[i]).encode()]
    ids_a, ids_b = [a.ids(" " + texts[i]) for i in kept], [pieces[i] for i in kept]
    rows = [(0, 0, 0, 0, "")] * len(texts)
    if not kept:
        return rows, np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    n_a, n_b = (np.array(list(map(len, x))) for x in (ids_a, ids_b))
    all_a, all_b = (np.concatenate(x).astype(np.int64) for x in (ids_a, ids_b))
    ends_a, ends_b = np.cumsum(a.lengths[all_a]), np.cumsum(b.lengths[all_b])
    swap = len(ends_a) > len(ends_b)
    (short, n_short), (long, n_long) = ((ends_b, n_b), (ends_a, n_a)) if swap else ((ends_a, n_a), (ends_b, n_b))
    # within a document both lists advance at about a steady pace
    start_short, start_long = np.cumsum(n_short) - n_short, np.cumsum(n_long) - n_long
    pace = np.repeat(n_long / n_short, n_short)
    guess = np.repeat(start_long, n_short) + ((np.arange(len(short)) - np.repeat(start_short, n_short)) * pace).astype(np.int64)
    last_short, last_long, own, other = overlaps(short, long, guess)
    (last_a, last_b), (link_a, link_b) = ((last_long, last_short), (other, own)) if swap else ((last_short, last_long), (own, other))

    # a group's tokens of the first encoding stand before those of the second
    text = np.empty(len(all_a) + len(all_b), object)
    group_a, group_b = np.searchsorted(last_a, np.arange(len(all_a))), np.searchsorted(last_b, np.arange(len(all_b)))
    text[np.arange(len(all_a)) + np.concatenate([[0], last_b + 1])[group_a]] = names_a.of(all_a, last_a)
    text[np.arange(len(all_b)) + last_a[group_b] + 1] = names_b.of(all_b, last_b)

    ends = np.cumsum(n_a + n_b)
    groups = np.diff(np.searchsorted(last_a, np.concatenate([[0], np.cumsum(n_a)])))
    links = np.diff(np.searchsorted(link_a, np.concatenate([[0], np.cumsum(n_a)])))
    for k, i in enumerate(kept):
        digest = hashlib.sha256("".join(text[ends[k] - n_a[k] - n_b[k] : ends[k]])[:-1].encode()).hexdigest()
        rows[i] = (int(n_a[k]), int(n_b[k]), int(groups[k]), int(links[k]), digest)
    pairs, place, uses = np.unique(all_a[link_a] << 32 | all_b[link_b], return_inverse=True, return_counts=True)
    return rows, pairs, uses, place


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """For every row of ``docs``: how the tokens of two encodings of its text correspond.

    A is the byte-level encoding in ``byte_file``, given a space before the text; B the pieces in ``piece_file``,
    which add that space themselves.  Special tokens spelled out in a text are plain text.  Returns ``doc_id``, the
    tokens ``n_a`` and ``n_b``, the groups between places where both end a token, the links (overlapping tokens of A
    and B), ``n_best`` (links whose id pair no other pair of that B id exceeds in the corpus), ``count_sum`` (the
    corpus-wide uses of each link's pair, added up) and a digest of the grouped ids.

    A text that is null, empty, or not restored by the pieces has no tokens: zeros and an empty digest.
    Repeated rows count each for itself.
    """
    stored_a, stored_b = read_file(byte_file), read_file(piece_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_encoding(stored_a, special=False), piece_encoding(stored_b)
        names_a, names_b = Names(len(a.texts), "|"), Names(len(b.texts), ";")
        long, short = pa.int64(), pa.int32()
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.columns
            for first, last, _, _ in arrow_chunks(texts, BLOCK_BYTES):
                rows, pairs, uses, place = align(texts[first:last].to_pylist(), a, b, names_a, names_b)
                columns = list(zip(*rows))
                ends = np.concatenate([[0], np.cumsum(columns[3])]).astype(np.int32)
                numbers, digests = [pa.array(c, long) for c in columns[:4]], pa.array(columns[4], pa.string())
                n, links = last - first, pa.ListArray.from_arrays(ends, place)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, n), *numbers, digests, pa.array([block] * n, long), links, pa.nulls(n, pa.list_(long)), pa.nulls(n, pa.list_(short))], names
                )
                # the block's own row: its pairs, and how often each is linked
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, ids.type), *[pa.nulls(1, long)] * 4, pa.nulls(1, pa.string()), pa.array([block], long), pa.nulls(1, pa.list_(short)),
                     pa.array([pairs], pa.list_(long)), pa.array([uses.astype(np.int32)], pa.list_(short))], names
                )
                block += 1

    names = ["doc_id", *(c.split()[0] for c in STORED.split(", "))]
    kind = docs.schema["doc_id"].dataType.simpleString()
    stored = materialize(docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {STORED}"))

    used = stored.where("pairs is not null").select(F.col("block").alias("home"), F.posexplode(F.arrays_zip("pairs", "uses")).alias("place", "p"))
    used = used.select("home", "place", "p.*")
    counts = used.groupBy("pairs").agg(F.sum("uses").alias("count"))
    other = F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1))
    counts = materialize(counts.withColumn("b", other))
    # one row per id of B, so never more than its vocabulary has
    best = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("best")))
    judged = counts.join(best, "b").select("pairs", "count", (F.col("count") == F.col("best")).alias("is_best"))
    known = used.join(judged, "pairs").select("home", "place", "count", "is_best")

    def add_up(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        place = pairs["place"].to_numpy()
        count[place], best[place] = pairs["count"].to_numpy(), pairs["is_best"].to_numpy()
        links = documents["links"].combine_chunks()
        ends = np.concatenate([[0], np.cumsum(documents["n_links"].to_numpy())])
        sums = [np.concatenate([[0], np.cumsum(x[links.flatten().to_numpy()])]) for x in (best, count)]
        found = documents.drop_columns(["block", "links"])
        for name, s in zip(("n_best", "count_sum"), sums):
            found = found.append_column(name, pa.array(s[ends[1:]] - s[ends[:-1]], pa.int64()))
        return found.select(["doc_id", *(c.split()[0] for c in COUNTED.split(", "))])

    documents = stored.where("pairs is null").drop("pairs", "uses")
    return documents.groupBy("block").cogroup(known.groupBy("home")).applyInArrow(add_up, f"doc_id {kind}, {COUNTED}")
