"""Joins that do not shuffle a large table.

The status dimension has one row per measure column of the staged table, so
its size is bounded by the width of the schema, not by the data: it is always
safe to broadcast, and the join never shuffles the long table.

A table of keys grows with the data, so it is never broadcast.  Where most rows of a large table match no key, a bitmap
of the keys' hashes, whose size is fixed, picks the rows that may match; only these are shuffled to the exact join.  There
each task holds its share of the keys and lets the rows pass: sorting wide rows would take much more memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap has 2^24 bits, held in at most 2^18 rows of 64 bits.
BITMAP_BITS = 1 << 24


def join_status(long: DataFrame, statuses: DataFrame, on: str = "status_detail") -> DataFrame:
    """Inner, case-sensitive equi-join of ``long`` to the status dimension, adding ``case_id`` and ``status_name``.

    Rows whose ``on`` value is not a status are dropped.
    """
    return long.join(F.broadcast(statuses.select(on, F.col("id").cast("int").alias("case_id"), "status_name")), on, "inner")


def split_by_keys(rows: DataFrame, keys: DataFrame, *by: str) -> tuple[DataFrame, DataFrame]:
    """(rows that may agree with a row of ``keys`` in the SQL expressions ``by``, rows that surely do not).

    ``by`` is evaluated on both sides and must have the same types there.  Few distinct values keep the first part
    small, so pass what many keys share, for example the month instead of the day.
    """
    bit = F.pmod(F.xxhash64(*map(F.expr, by)), F.lit(BITMAP_BITS)).cast("int")
    marked = keys.select(bit.alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word"))
    bitmap = F.broadcast(marked.agg(F.expr("bit_or(shiftleft(1L, _bit & 63))").alias("_bits")))
    placed = rows.withColumn("_bit", bit).withColumn("_word", F.shiftright("_bit", 6)).join(bitmap, "_word", "left")
    found = F.coalesce(F.getbit("_bits", F.col("_bit").bitwiseAND(63)), F.lit(0)) == 1
    return placed.where(found).select(*rows.columns), placed.where(~found).select(*rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame, on: list[str], *by: str) -> DataFrame:
    """``rows`` whose ``on`` columns equal no row of ``keys``; ``by`` as in :func:`split_by_keys`, derived from ``on``."""
    possible, others = split_by_keys(rows, keys, *by)
    return others.unionByName(possible.join(keys.hint("shuffle_hash"), on, "left_anti").select(*rows.columns))


def with_keys(rows: DataFrame, keys: DataFrame, on: list[str], *by: str) -> DataFrame:
    """``rows`` whose ``on`` columns equal a row of ``keys``; ``by`` as in :func:`split_by_keys`, derived from ``on``."""
    possible, _ = split_by_keys(rows, keys, *by)
    return possible.join(keys.hint("shuffle_hash"), on, "left_semi").select(*rows.columns)
