"""Near-duplicate documents by an inverted index over MinHash signature coordinates.

Two documents whose shingle sets have Jaccard similarity s agree in each of the
signature's coordinates with probability s, so similar documents agree in many of
them.  Every document is posted under its (coordinate, value) pairs.  Documents
that agree in at least T of k coordinates share one of the k - T + 1 rarest pairs
of either, so only those are merged and the frequent ones, which common passages
fill, are skipped.  Pairs found that way are confirmed on their full shingle sets.

With 64 coordinates and T = 36, a pair at similarity 0.8 is missed once in about a
million times; more similar pairs practically never.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.components import components
from tallyhouse.llm.linking import confirmed_links, hub_pairs
from tallyhouse.llm.words import chunks, mix, shingle_hashes, signatures, word_hashes
from tallyhouse.operators.materialize import materialize

BROADCAST_IDS = 2_000_000  # at most about 80 MB; more ids are joined by a shuffle of the texts


def shingle_sets(texts: pd.Series, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text."""
    for _, _, data, offsets in chunks(texts):
        hashes, starts = shingle_hashes(*word_hashes(data, offsets), size)
        for a, b in zip(starts[:-1], starts[1:]):
            yield np.unique(hashes[a:b])


def signature_column(size: int, coordinates: int):
    """Per text: number of distinct shingles, two 64-bit digests of the set, signature pairs packed into longs."""

    @F.pandas_udf("n long, d1 long, d2 long, tokens array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coordinate = np.arange(coordinates, dtype=np.int64) << 32
        for texts in batches:
            rows = []
            for _, _, data, offsets in chunks(texts):
                hashes, starts = shingle_hashes(*word_hashes(data, offsets), size)
                values = signatures(hashes, starts, coordinates).astype(np.int64) | coordinate
                for a, b, tokens in zip(starts[:-1], starts[1:], values):
                    own = np.unique(hashes[a:b])
                    digests = np.array([own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)], np.uint64).view(np.int64)
                    rows.append((len(own), *digests.tolist(), tokens))
            yield pd.DataFrame(rows, columns=["n", "d1", "d2", "tokens"])

    return sign


def rare_postings(signed: DataFrame, coordinates: int, matches: int) -> DataFrame:
    """Rows (``key``, ``id``, ``rank``) for the signature pairs under which a document has to be looked up.

    ``signed`` has each ``id`` with its ``tokens``.  A document's pairs are ranked by the number of documents that
    have them; pairs of one document only lead nowhere but count among its rarest.
    """
    postings = signed.select("id", F.explode("tokens").alias("key"))
    shared = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = Window.partitionBy("id")
    return (
        postings.join(shared, "key")
        .withColumn("shared", F.count(F.lit(1)).over(own))
        .withColumn("place", F.row_number().over(own.orderBy("n", "key")))
        .where(F.col("place") + coordinates - F.col("shared") <= coordinates - matches + 1)
        .select("key", "id", (-F.col("shared")).alias("rank"))
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, coordinates: int = 64, matches: int = 36) -> DataFrame:
    """``docs`` with ``n_shingles``, ``component_id`` and ``kept``; columns of these names are replaced.

    Documents are linked when their sets of ``size``-word shingles have Jaccard similarity ``percent`` / 100 or more.
    A text of fewer words is one shingle; a text without words, or null, is linked with nothing.  ``component_id`` is
    the smallest ``doc_id`` that links reach, and the document with that id is kept.  Rows with one ``doc_id`` are one
    document.  Documents with equal sets are searched once.
    """
    signed = materialize(
        docs.select(F.col("doc_id").alias("id"), signature_column(size, coordinates)("text").alias("s")).select("id", "s.*")
    )
    filled = signed.where("n > 0 and id is not null")
    distinct = materialize(filled.groupBy("d1", "d2").agg(F.min(F.struct("id", "tokens")).alias("s")).select("d1", "d2", "s.*"))
    copies = filled.select("id", "d1", "d2").join(distinct.select("d1", "d2", F.col("id").alias("first")), ["d1", "d2"]).where("id != first")
    pairs = materialize(hub_pairs(materialize(rare_postings(distinct.select("id", "tokens"), coordinates, matches))))
    wanted = materialize(pairs.select(F.explode(F.array("hub", "id")).alias("id")).distinct())
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = materialize(docs.select(F.col("doc_id").alias("id"), "text").join(wanted, "id", "left_semi"))
    similar = confirmed_links(pairs, texts, lambda t: shingle_sets(t, size), percent)
    links = similar.unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b")))
    found = components(links).withColumnRenamed("id", "doc_id")
    sizes = signed.groupBy(F.col("id").alias("doc_id")).agg(F.max("n").alias("n_shingles"))
    known = sizes.join(found, "doc_id", "left").select(F.col("doc_id").alias("_id"), "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    rest = docs.drop("n_shingles", "component_id", "kept")
    return (
        rest.join(known, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One document of each group of near-duplicates, with the columns of ``docs`` unchanged."""
    judged = near_duplicates(docs.select("doc_id", "text"), **settings).where("not kept").select("doc_id").distinct()
    return docs.join(judged, "doc_id", "left_anti")
