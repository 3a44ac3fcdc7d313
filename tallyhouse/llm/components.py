"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.materialize import Scratch


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest member) for every node of the undirected links (``a``, ``b``).

    Distributed union-find by alternating star steps: every node hands its larger neighbours, then its smaller ones,
    to the smallest node it knows, until the links form stars around the components' smallest nodes.  Each step joins
    the links with one minimum per node, so no task holds a component, and writes its links to the shared folder.
    """
    scratch = Scratch(links.sparkSession)
    links = scratch.materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        with scratch:  # one step's links are deleted once the next step's are stored
            scratch = Scratch(links.sparkSession)
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
            large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
            low = large.groupBy("a").agg(F.min("b").alias("low"))
            small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            links = scratch.materialize(small.where("a != b").distinct())
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if found == state:
            break
        state = found
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
