"""CSV hand-off files.

Whitespace is kept on write and read (Spark trims it by default when writing
CSV), quotes are escaped by doubling, and records may span lines, so names with
commas, quotes, apostrophes, no-break or edge spaces come back unchanged.

A hand-off replaces the one before without deleting it: every write makes a new
version folder below the path, and readers take the newest that is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Records may span lines, so a file is read by one task, whatever its size: about 20 MB of staged rows each.
ROWS_PER_FILE = 250_000

CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def csv_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete hand-offs below ``path``, oldest first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def write_csv(df: DataFrame, path: str) -> None:
    """Make ``df`` the newest hand-off at ``path``: CSV part files with a header row."""
    last = csv_versions(df.sparkSession, path)
    number = int(last[-1].rsplit("version-", 1)[1][:9]) + 1 if last else 1
    df.write.options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(f"{path}/version-{number:09d}-{uuid.uuid4().hex[:12]}")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with a header row and a declared schema: the newest hand-off at ``path``, or plain files there."""
    path = (csv_versions(spark, path) or [path])[-1]
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).option("enforceSchema", "false").csv(path)
