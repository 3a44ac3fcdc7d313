"""tallyhouse: a Spark engine that turns daily case recaps into a star-schema warehouse.

Feed responses are parsed into a staged wide table of per-district daily counts;
place and status dimensions and five fact tables (status totals by place and
day, month or year) are derived from it with the DataFrame API, validated, and
loaded into Parquet or JDBC tables.
"""

__all__ = ["schema"]
