"""CSV sources.

CSV is read with a declared schema: inference reads ``2020-08`` as a timestamp
and ``2020`` as an integer, which would change the warehouse's text labels.
Inference is available on request for files whose layout is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sinks.files import CSV_READ_OPTIONS
from tallyhouse.sinks.files import read_csv as read_csv_with_schema


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header row; without a schema the column types are inferred."""
    if schema is not None:
        return read_csv_with_schema(spark, path, schema)
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)
