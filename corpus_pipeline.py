"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the stage before it kept and returns documents
with the same columns.  The last one repeats documents as the mix wants them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.mixing import mixture
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality import keep_good
from tallyhouse.operators.materialize import materialize
from tallyhouse.sources.tables import open_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones."""
    return drop_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with mostly equal runs of four words."""
    return drop_near_duplicates(docs, size=4)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, open_table(spark, sf_dir, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the sources' target weights ask for."""
    return mixture(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", fresh_lines),
    ("near-duplicates", distinct_documents),
    ("decontamination", unseen_by_benchmarks),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table; every stage's result is stored and read back."""
    docs = open_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
