"""Database tables over JDBC: replace, append, create-if-absent and insert-ignore.

Spark's JDBC writer sends batched inserts from every partition in parallel (one
connection per task), so the number of partitions bounds the load on the
database; ``max_connections`` deals the finished rows out to that many writers,
while everything before the write keeps its own parallelism.
Values are bound as typed parameters, never pasted into SQL text, so names
with quotes or apostrophes and null values load unchanged.

Commits happen per partition, so a failed load can leave part of its rows in
the table: validate before loading (as the warehouse refresh does) and use
``replace`` for loads that must be repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.materialize import materialize
from tallyhouse.operators.merge import new_rows
from tallyhouse.sources.jdbc import read_jdbc


def _writer(df: DataFrame, max_connections: int | None, batch_size: int):
    out = df.repartition(max_connections) if max_connections else df
    return out.write.option("batchsize", str(batch_size))


def replace_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column_types: str | None = None,
    max_connections: int | None = 8,
    batch_size: int = 10000,
) -> None:
    """Drop and recreate ``table`` from ``df``; ``column_types`` declares column types (``"name VARCHAR(255)"``)."""
    writer = _writer(df, max_connections, batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def append_rows(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
    max_connections: int | None = 8, batch_size: int = 10000,
) -> None:
    """Append rows by column name with no duplicate check."""
    _writer(df, max_connections, batch_size).jdbc(url, table, mode="append", properties=dict(properties or {}))


def create_if_absent(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Create ``table`` with ``df``'s rows unless it exists; an existing table is left untouched."""
    df.write.jdbc(url, table, mode="ignore", properties=dict(properties or {}))


def insert_ignore(
    df: DataFrame,
    url: str,
    table: str,
    key: Sequence[str],
    properties: dict[str, str] | None = None,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Append only rows whose key is absent from ``table`` (first row per key in ``order`` wins); returns them.

    The target's keys are read in parallel and anti-joined on the executors, so
    the database only receives new rows.  Like any read-then-write load it
    assumes no other writer adds the same keys meanwhile.
    """
    spark = df.sparkSession
    target = read_jdbc(spark, url, table, properties)
    rows = materialize(new_rows(target, df, key, order))
    append_rows(rows, url, table, properties)
    return rows
