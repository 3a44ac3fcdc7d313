"""Materialising intermediate results.

Some results are read twice by the plan that follows (for example the aggregated
facts: once to number the rows inside each group, once to count the groups).
Column pruning makes the two reads differ, so Spark cannot reuse the exchange
and would compute the input twice.  The result is therefore written once as a
Parquet table under the shared checkpoint folder and read back: that cuts the
lineage, costs a single job (a reliable RDD checkpoint would compute the plan
again to write it), and survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tallyhouse.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now, store it in the shared folder and return a DataFrame reading the stored copy."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tallyhouse-materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Materialised intermediates of one job, removed when the job is done with them.

    Use as a context manager around a job whose result is read from its own
    written output: every folder created through :meth:`materialize` is
    deleted on exit, and nothing else is touched.
    """

    def __init__(self, spark):
        self.spark = spark
        self._paths: list[str] = []

    def materialize(self, df: DataFrame) -> DataFrame:
        path = f"{shared_dir(self.spark)}/tallyhouse-materialized/{uuid.uuid4().hex}"
        self._paths.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self._paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self._paths.clear()
