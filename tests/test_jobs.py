"""Jobs over the sample tables: loads agree with the computed tables and with each other."""

from __future__ import annotations

import pytest

from tallyhouse import jobs
from tallyhouse.plans import facts, feed_reports
from tallyhouse.sources import feed
from tallyhouse.sources.tables import open_table, read_payloads, read_recap


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _rows(df):
    return sorted(map(str, df.collect()))


def test_fact_loads_report_rows_and_equal_grand_totals(spark, folder):
    prov = {r.table_name: (r.row_count, r.grand_total) for r in jobs.province_facts(spark, folder).collect()}
    dist = {r.table_name: (r.row_count, r.grand_total) for r in jobs.district_facts(spark, folder).collect()}
    assert len({t for _, t in prov.values()}) == 1 and len({t for _, t in dist.values()}) == 1
    recap = read_recap(spark, folder)
    assert prov["monthly_province"][0] == facts.monthly_province(recap).count()
    assert dist["yearly_district"][0] == facts.yearly_district(recap).count()


def test_insert_ignore_provinces_keeps_target_names(spark, folder):
    loaded = open_table(spark, folder, "province_loaded")
    after = jobs.insert_ignore_provinces(spark, folder)
    assert _rows(after.join(loaded.select("province_id"), "province_id", "left_semi")) == _rows(loaded)


def test_append_status_rows_three_times(spark, folder):
    rows = jobs.append_status_rows(spark, folder).groupBy(*["id", "status_name", "status_detail"]).count().collect()
    assert len(rows) == 9 and {r["count"] for r in rows} == {3}


def test_quarantine_and_clean_records_partition_all_records(spark, folder):
    clean, quarantined = feed_reports.split_records(read_payloads(spark, folder))
    assert clean.count() + quarantined.count() == feed.json_records(read_payloads(spark, folder)).count()


def test_touched_months_refresh_equals_full_rebuild(spark, folder):
    recap = read_recap(spark, folder)
    usable, _ = feed_reports.split_valid_days(feed.staged_records(read_payloads(spark, folder)))
    incremental = jobs.refresh_touched_months(spark, folder)
    full = facts.monthly_district(feed_reports.upsert_staged(recap, usable))
    assert _rows(incremental) == _rows(full)


def test_resumable_refresh_matches_plain_refresh(spark, folder):
    assert _rows(jobs.resume_refresh(spark, folder)) == _rows(jobs.refresh_warehouse(spark, folder))


def test_staging_tables_from_the_sample(spark, folder):
    got = {r.table_name: r.row_count for r in jobs.create_staging_tables(spark, folder).collect()}
    recap = read_recap(spark, folder)
    assert got == {"case_table": 0, "province_table": recap.select("kode_prov", "nama_prov").distinct().count(),
                   "district_table": recap.select("kode_kab", "kode_prov", "nama_kab").distinct().count()}
