"""The five facts and three dimensions on a hand-computed fixture and on edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import facts
from tests.conftest import golden_rows, recap_rows

EXPECTED = {
    "daily_province": (45, {1: 15, 2: 7, 4: 3, 33: 1, 35: 2, 37: 4, 45: 1}),
    "monthly_province": (36, {1: 22, 3: 3, 25: 1, 26: 2, 28: 4, 36: 1}),
    "yearly_province": (27, {1: 22, 2: 3, 17: 3, 19: 4, 27: 1}),
    "monthly_district": (45, {2: 3, 17: 2, 19: 17, 27: 1, 28: 5, 37: 4, 45: 1}),
    "yearly_district": (45, {2: 3, 17: 2, 19: 17, 27: 1, 28: 5, 37: 4, 45: 1}),
}


def _ids_and_totals(df):
    rows = df.select("id", "total").collect()
    return len(rows), {r.id: r.total for r in rows if r.total != 0}, sorted(r.id for r in rows)


@pytest.mark.parametrize("name", list(EXPECTED))
def test_golden_fact(golden, name):
    n, nonzero, ids = _ids_and_totals(facts.fact_table(golden, facts.GRAINS[name]))
    assert (n, nonzero) == EXPECTED[name]
    assert ids == list(range(1, n + 1))


def test_golden_facts_from_one_scan_equal_single_facts(golden):
    shared = facts.facts_from_one_scan(golden)
    for name in EXPECTED:
        single = facts.fact_table(golden, facts.GRAINS[name])
        assert sorted(shared[name].collect()) == sorted(single.collect())


def test_null_district_counts_for_province_only(spark):
    rows = golden_rows()
    rows[1] = {**rows[1], "kode_kab": None}
    recap = recap_rows(spark, rows)
    prov = facts.fact_table(recap, facts.MONTHLY_PROVINCE).agg(F.sum("total")).first()[0]
    dist = facts.fact_table(recap, facts.MONTHLY_DISTRICT).agg(F.sum("total")).first()[0]
    assert (prov, dist) == (33, 28)


def test_null_day_in_no_fact(spark):
    rows = golden_rows()
    rows[0] = {**rows[0], "tanggal": None}
    recap = recap_rows(spark, rows)
    for g in facts.GRAINS.values():
        assert facts.fact_table(recap, g).agg(F.sum("total")).first()[0] == 22


@pytest.mark.parametrize("bad", ["2020-13-01", "2022-04-31", "31/10/2022", "2022-10-5", "", "N/A"])
def test_invalid_day_fails_the_job(spark, bad):
    rows = golden_rows()
    rows[3] = {**rows[3], "tanggal": bad, "kode_prov": None, "kode_kab": None}
    recap = recap_rows(spark, rows)
    with pytest.raises(Exception, match="invalid report day"):
        facts.fact_table(recap, facts.MONTHLY_PROVINCE).collect()


def test_totals_beyond_32_bits_stay_exact(spark):
    big = 3_000_000_000
    recap = recap_rows(spark, [{**golden_rows()[0], "closecontact_dikarantina": big}, golden_rows()[0]])
    assert facts.fact_table(recap, facts.YEARLY_PROVINCE).where("id = 1").first().total == big + 10


def test_all_null_group_sums_to_zero_and_negative_values_subtract(spark):
    recap = recap_rows(spark, [
        {**golden_rows()[0], "suspect_meninggal": None},
        {**golden_rows()[0], "suspect_meninggal": None, "closecontact_dikarantina": -4},
    ])
    rows = {r.case_id: r.total for r in facts.fact_table(recap, facts.DAILY_PROVINCE).collect()}
    assert rows[9] == 0 and rows[1] == 6


def test_results_do_not_depend_on_partitioning(golden):
    one = facts.fact_table(golden.coalesce(1), facts.MONTHLY_DISTRICT).collect()
    many = facts.fact_table(golden.repartition(7), facts.MONTHLY_DISTRICT).collect()
    assert sorted(one) == sorted(many)


def test_every_grain_sums_to_the_same_grand_total(golden):
    totals = facts.all_grains(golden).groupBy("grain").agg(F.sum("total").alias("t")).collect()
    assert {r.t for r in totals} == {33} and len(totals) == 5
