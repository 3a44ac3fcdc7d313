"""Locating and scanning the input tables.

Every table lives at ``<source_dir>/<name>.parquet`` (a file or a folder of part
files).  Scans are declarative so that Catalyst prunes columns and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import PAYLOAD_SCHEMA, RECAP_SCHEMA


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def open_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of ``source_dir`` with the schema stored in its files."""
    return spark.read.parquet(table_path(source_dir, name))


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Scan a staged wide table with its declared 20-column schema; no inference."""
    return spark.read.schema(RECAP_SCHEMA).parquet(path)


def read_recap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan the staged table with the columns its files have, so that a new status reaches every table built from it."""
    return open_table(spark, source_dir, "recap_daily")


def read_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan the stored feed responses with their declared schema."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(table_path(source_dir, "recap_payloads"))
