"""Spreading CPU-heavy row work over the cluster.

A scan yields one partition per file split; a table stored as a few large row
groups can come out as fewer partitions than the cluster has cores.  Parsing
JSON bodies is CPU-bound, so such an input is hash-partitioned on a key first.
When the scan already has enough partitions (the normal case for a large
table), or the input is a stream, nothing is added to the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default: the cluster's parallelism)."""
    if df.isStreaming:
        return df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want, key)
