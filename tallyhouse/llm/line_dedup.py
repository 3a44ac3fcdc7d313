"""Removing lines that repeat, exactly or nearly, across documents.

A line is the set of its runs of five characters, A-Z lower-cased; a shorter line is
one run.  MinHash signatures of 96 values in bands of 6 bring similar lines together:
of pairs at Jaccard similarity 0.8 a band agrees in 99.2 of 100 cases, at 0.9
practically always, while unlike lines hardly ever meet.  Candidates are confirmed on their full
sets, and one line of each group of linked lines stays: the first by document and place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.llm.components import components
from tallyhouse.llm.linking import confirmed_links, possible_members
from tallyhouse.llm.words import WORD, Lines, arrow_chunks, chunks, distinct, mix, signatures
from tallyhouse.operators.materialize import Scratch, materialize

SHINGLE = 5
BANDS, ROWS = 16, 6


def line_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (``key``, ``id``): the band keys of every line that is not blank.

    Equal lines of one batch are posted once, so that a very common line weighs little more than a rare one.
    """
    for batch in batches:
        posted: set[int] = set()
        for _, _, data, offsets in arrow_chunks(batch.column(0), 1 << 16):  # signatures take half the time if this fits the CPU's cache
            found = Lines(data, offsets)
            ids, lines = np.unique(found.ids(), return_index=True)
            new = found.full[lines] & np.array([i not in posted for i in ids.tolist()], bool)
            ids, lines = ids[new], lines[new]
            posted.update(ids.tolist())
            chosen = np.zeros(len(found.full), bool)
            chosen[lines] = True
            values = signatures(*found.shingles(SHINGLE, chosen), BANDS * ROWS)[lines].astype(np.uint64).reshape(-1, BANDS, ROWS)
            keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(values), 0)
            for row in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, row])
            columns = [pa.array(keys.reshape(-1).view(np.int64)), pa.array(np.repeat(ids, BANDS))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "id"])


def line_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (``doc_id``, ``line``, ``id``) for every line that is not blank."""
    for batch in batches:
        keys = batch.column(0)
        for first, _, data, offsets in arrow_chunks(batch.column(1)):
            found = Lines(data, offsets)
            places = [keys.take(pa.array(found.text[found.full] + first)), pa.array(found.number[found.full].astype(np.int32)), pa.array(found.ids()[found.full])]
            yield pa.RecordBatch.from_arrays(places, names=["doc_id", "line", "id"])


def line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (``id``, ``text``) for the lines that are not blank, once for each chunk of texts that has them."""
    for batch in batches:
        for _, _, data, offsets in arrow_chunks(batch.column(0)):
            found = Lines(data, offsets)
            ids, at = np.unique(found.ids(), return_index=True)
            full = found.full[at]
            # Lines and the breaks after them, in turn, are strings that share the bytes of the texts.
            edges = np.column_stack([found.starts, found.ends]).reshape(-1).astype(np.int32)
            parts = pa.StringArray.from_buffers(max(len(edges) - 1, 0), pa.py_buffer(edges), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays([pa.array(ids[full]), parts.take(pa.array(2 * at[full]))], names=["id", "text"])


def line_sets(lines: pd.Series) -> Iterator[np.ndarray]:
    """The distinct shingles of each line."""
    for first, last, data, offsets in chunks(lines):
        found = Lines(data, offsets)
        hashes, starts = found.shingles(SHINGLE)
        sets = {t: distinct(hashes[a:b]) for t, a, b in zip(found.text, starts[:-1], starts[1:])}
        for i in range(last - first):
            yield sets.get(i, hashes[:0])


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``lines``, the numbers (from 0) of lines that repeat an earlier document's or line's text."""
    named = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    kind = dict(docs.dtypes)["doc_id"]
    with Scratch(docs.sparkSession) as scratch:
        postings = named.select("text").mapInArrow(line_postings, "key long, id long")
        hub = F.min("id").over(Window.partitionBy("key"))
        pairs = scratch.materialize(postings.select("id", hub.alias("hub")).where("id != hub").distinct())

        wanted = scratch.materialize(pairs.select(F.explode(F.array("hub", "id")).alias("id")).distinct())
        lines = possible_members(named.select("text").mapInArrow(line_texts, "id long, text string"), wanted)
        texts = scratch.materialize(lines.join(wanted, "id", "left_semi").dropDuplicates(["id"]))
        groups = components(confirmed_links(pairs, texts, line_sets, percent))

    places = named.mapInArrow(line_places, f"doc_id {kind}, line int, id long")
    grouped = materialize(places.join(groups, "id", "left").select("doc_id", "line", F.coalesce("component", "id").alias("group")))
    first = grouped.groupBy("group").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = grouped.join(first, "group").where(F.struct("doc_id", "line") != F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


@F.pandas_udf(StringType())
def without_lines(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, numbers in batches:
        out = []
        for text, drop in zip(texts, numbers):
            gone = set(drop) if drop is not None else ()
            out.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone else text)
        yield pd.Series(out, dtype=object)


def dedup_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, their numbers in ``removed`` and how many in ``n_removed``.

    Of each group of lines linked by similarity ``percent`` / 100 or more, the first by ``doc_id`` and place stays.
    Blank lines carry structure rather than content and always stay.
    A null text stays null, and so does everything in a row without ``doc_id``.  Rows with one ``doc_id`` are one
    document and lose the same lines.  Columns named ``removed`` and ``n_removed`` are replaced.
    """
    lines = repeated_lines(docs, percent).select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))
    joined = docs.join(lines, F.col("doc_id") == F.col("_id"), "left")
    return (
        joined.withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(without_lines("text", "_lines")))
        .withColumn("removed", F.coalesce(F.sort_array("_lines"), F.array().cast("array<int>")))
        .withColumn("n_removed", F.size("removed"))
        .drop("_id", "_lines")
    )


def drop_repeated_lines(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` without repeated lines, other columns unchanged.

    A document that lost lines and has only blank ones left is dropped: all it said stands elsewhere.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(F.lit(None).alias("_"), *others).alias("_row"))
    left = dedup_lines(rows, **settings).where((F.col("n_removed") == 0) | F.col("text").rlike(WORD))
    return left.select(*[F.col("_row")[c].alias(c) if c in others else F.col(c) for c in docs.columns])
