"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  Its documents stand in one fixed
order, each adds the source's rate (target over size) to a running sum, and a
document is emitted once for every integer that the sum, shifted by one random
offset per source, crosses at it.  The order follows document size, so short and
long documents are taken alike and the words taken come close to the target.

The running sum needs no task that sees a whole source: documents are counted in
blocks of similar size, the block counts are summed up per source, and documents
are numbered inside their block only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.words import word_count
from tallyhouse.operators.materialize import materialize

CLASSES_PER_E = 8  # size classes for each factor of e, so sizes in a class differ by an eighth at most


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_rate: float) -> DataFrame:
    """Add ``_target`` to one row per source with its ``source_size`` in words.

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share`` of all words by weight.
    No target exceeds ``max_rate`` times the source; what is above is divided among the others by weight.  The
    level at which targets stop growing is the largest over all prefixes of sources taken as full, in the order
    in which they fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), "_place")
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    level = (share * F.sum("source_size").over(everything) - F.col("_full")) / F.col("_open")
    return (
        sources.withColumn("_place", F.row_number().over(by_name))
        .withColumn("_weight", F.get(cycle, (F.col("_place") - 1) % len(weights)))
        .withColumn("_cap", max_rate * F.col("source_size"))
        .withColumn("_full", F.sum("_cap").over(filling) - F.col("_cap"))
        .withColumn("_open", F.sum("_weight").over(everything) - F.sum("_weight").over(filling) + F.col("_weight"))
        .withColumn("_level", F.max(level).over(everything))
        .withColumn("_target", F.least("_cap", F.col("_weight") * F.col("_level")))
        .select("source", "source_size", "_target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_rate: float = 2.0,
    seed: int = 7,
    blocks_per_class: int = 16,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies`` (how often the mix takes a document).

    Columns of these names are replaced.  A null source is a source of its own, a null or empty text has size 0,
    repeated rows are documents of their own, and no document is taken more than ``max_rate`` times, rounded up.
    Reruns over the same documents agree.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    block = F.concat_ws(
        "/",
        F.when(F.col("size") > 0, F.floor(F.log("size") * CLASSES_PER_E)).otherwise(-1),
        F.pmod(order, F.lit(blocks_per_class)),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null")),
    )
    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn("_order", order).withColumn("_block", block)
    blocks = materialize(
        sized.groupBy("_block").agg(
            F.min("source").alias("source"), F.min("size").alias("_least"), F.sum("size").alias("_words"), F.count(F.lit(1)).alias("_rows")
        )
    )
    totals = blocks.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(totals, weights, share, max_rate).withColumnRenamed("source", "_of")
    earlier = Window.partitionBy("source").orderBy("_least", "_block").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("_of")))
        .select("_block", "_before", F.col("source_size").alias("_source_size"), "_target")
    )
    rate = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    number = F.col("_before") + F.row_number().over(Window.partitionBy("_block").orderBy("size", "_order", "doc_id"))
    return (
        sized.join(placed, "_block")
        .withColumn("_number", number)
        .withColumn("copies", F.floor(F.col("_number") * rate + offset) - F.floor((F.col("_number") - 1) * rate + offset))
        .withColumn("source_size", F.col("_source_size"))
        .withColumn("target", F.col("_target"))
        .drop("_block", "_order", "_number", "_before", "_source_size", "_target")
    )


def mixture(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs`` unchanged."""
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_row"))
    taken = mix_sources(rows, **settings).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
