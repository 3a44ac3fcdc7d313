"""Gapless numbering of rows that are grouped by an integer key.

Rows are numbered inside their group, and each group is shifted by the number of
rows in the groups before it.  A running sum over all groups in one task would grow
with the number of groups, so it is taken in two steps: over blocks of 65,536 keys,
of which 32-bit keys have 65,536 at most, and over the keys inside each block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_before(counts: DataFrame, key: str, rows: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``rows`` over all smaller keys, 0 for the smallest.

    ``counts`` has one row per 32-bit integer ``key``; rows with a null key are dropped.
    """
    placed = counts.where(F.col(key).isNotNull()).withColumn("_block", F.shiftright(F.col(key).cast("int"), 16))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_keys = Window.partitionBy("_block").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("_block").agg(F.sum(rows).alias("_rows"))
    shifts = blocks.select("_block", F.coalesce(F.sum("_rows").over(earlier_blocks), F.lit(0)).alias("_shift"))
    return (
        placed.withColumn("_inside", F.coalesce(F.sum(rows).over(earlier_keys), F.lit(0)))
        .join(shifts, "_block")
        .withColumn(out, F.col("_shift") + F.col("_inside"))
        .drop("_block", "_shift", "_inside")
    )
