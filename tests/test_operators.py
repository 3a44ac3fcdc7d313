"""Small operators: status join, melt, rows before a key, string helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhouse.functions.strings import concat_strings, split_once
from tallyhouse.operators.joins import join_status, split_by_keys, with_keys, without_keys
from tallyhouse.operators.keys import rows_before
from tallyhouse.operators.reshape import conform, melt


def test_status_join_is_case_sensitive(spark):
    long = spark.createDataFrame([("Suspect_meninggal", 1), ("suspect_meninggal", 2)], "status_detail string, total long")
    dim = spark.createDataFrame([(9, "suspect", "suspect_meninggal")], "id int, status_name string, status_detail string")
    assert [r.total for r in join_status(long, dim).collect()] == [2]


def test_rows_before_counts_smaller_keys_inside_and_across_blocks(spark):
    keys = [-(2**31), -70000, -1, 0, 5, 65535, 65536, 65540, 2**31 - 1]
    df = spark.createDataFrame([(k, i + 1) for i, k in enumerate(keys)] + [(None, 50)], "place int, n long").repartition(3)
    got = {r.place: r.before for r in rows_before(df, "place", "n", "before").collect()}
    assert got == {k: sum(range(1, i + 1)) for i, k in enumerate(keys)}


def test_split_once_and_concat(spark):
    df = spark.createDataFrame([("closecontact_dikarantina",), ("suspect_a_b",), ("CONFIRMATION",), (None,)], "c string")
    head, tail = split_once("c")
    rows = df.select(head.alias("h"), tail.alias("t"), concat_strings(head, tail).alias("back")).collect()
    assert [tuple(r) for r in rows] == [
        ("closecontact", "dikarantina", "closecontact_dikarantina"),
        ("suspect", "a_b", "suspect_a_b"),
        ("CONFIRMATION", None, None),
        (None, None, None),
    ]


def test_conform_binds_by_name_and_casts(spark):
    df = spark.createDataFrame([("2020-08-05", 32, 7)], "tanggal string, kode_prov long, total long")
    out = conform(df, {"province_id": "kode_prov", "date": "tanggal"}, "province_id int, date date, total bigint")
    assert out.dtypes == [("province_id", "int"), ("date", "date"), ("total", "bigint")]
    assert out.first().date.isoformat() == "2020-08-05"


def test_rows_with_and_without_keys_are_exact_and_few_rows_reach_the_join(spark):
    rows = spark.range(20000).select(F.when(F.col("id") % 1000 != 7, F.col("id")).alias("place"), (F.col("id") % 3).alias("day"))
    keys = spark.createDataFrame([(5, 2), (5, 2), (6, 1), (None, 1), (70000, 0)], "place long, day long")
    assert [tuple(r) for r in with_keys(rows, keys, ["place", "day"], "place").collect()] == [(5, 2)]
    left = without_keys(rows, keys, ["place", "day"], "place")
    assert left.count() == 19999
    assert left.where("place = 5").count() == 0
    assert left.where("place is null").count() == 20
    possible, others = split_by_keys(rows, keys, "place")
    assert possible.count() < 100
    assert possible.count() + others.count() == 20000


def test_rows_are_not_sorted_or_grouped_to_take_out_keys(spark):
    rows = spark.range(1000).select(F.col("id").alias("place"), F.lit("2020-08-05").alias("day"))
    for join in (with_keys, without_keys):
        plan = join(rows, rows.where("place < 9"), ["place", "day"], "place")._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Sort" not in plan.replace("SortAggregate", "")
