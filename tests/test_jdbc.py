"""JDBC reads and writes against an in-memory Derby database inside the test's own JVM."""

from __future__ import annotations

import uuid

import pytest

from tallyhouse.sinks import jdbc
from tallyhouse.sources.jdbc import read_jdbc

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture()
def url():
    return f"jdbc:derby:memory:tally{uuid.uuid4().hex[:8]};create=true"


def test_replace_append_and_partitioned_read(spark, url):
    df = spark.createDataFrame([(i, f"name {i}") for i in range(1, 101)], "district_id int, district_name string")
    jdbc.replace_table(df, url, "DISTRICT_TABLE", DRIVER, column_types="district_name VARCHAR(255)")
    jdbc.append_rows(spark.createDataFrame([(101, "O'Dell")], df.schema), url, "DISTRICT_TABLE", DRIVER)
    back = read_jdbc(spark, url, "DISTRICT_TABLE", DRIVER, partition_column="district_id", num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert back.count() == 101
    assert back.where("district_id = 101").first()[1] == "O'Dell"


def test_insert_ignore_keeps_existing_rows(spark, url):
    jdbc.replace_table(spark.createDataFrame([(1, "old")], "k int, name string"), url, "T", DRIVER)
    incoming = spark.createDataFrame([(1, "new"), (2, "b"), (2, "a")], "k int, name string")
    added = jdbc.insert_ignore(incoming, url, "T", ["k"], DRIVER, order=["name"])
    assert sorted(tuple(r) for r in added.collect()) == [(2, "a")]
    assert sorted(tuple(r) for r in read_jdbc(spark, url, "T", DRIVER).collect()) == [(1, "old"), (2, "a")]


def test_create_if_absent_leaves_an_existing_table(spark, url):
    jdbc.create_if_absent(spark.createDataFrame([(1,)], "k int"), url, "S", DRIVER)
    jdbc.create_if_absent(spark.createDataFrame([(2,), (3,)], "k int"), url, "S", DRIVER)
    assert [r.K if hasattr(r, "K") else r[0] for r in read_jdbc(spark, url, "S", DRIVER).collect()] == [1]
