"""Database tables over JDBC.

A whole-table read is split into ``num_partitions`` range scans on a numeric
column so that executors read in parallel instead of one connection pulling
every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read a database table; with ``partition_column`` the bounds are looked up first and the scan is split."""
    props = dict(properties or {})
    if partition_column is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    quoted = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(partition_column)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) bounds", properties=props
    ).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=quoted,
        lowerBound=int(bounds[0]),
        upperBound=int(bounds[1]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
