"""Refreshing facts after a merge, and filling in place codes, on built rows."""

from __future__ import annotations

from tallyhouse.plans import facts, incremental
from tallyhouse.plans.feed_reports import upsert_staged
from tallyhouse.plans.place_codes import repair_place_codes
from tallyhouse.sinks.store import TableStore
from tests.conftest import recap_rows

DELIVERED = [
    {"tanggal": "2020-08-05", "kode_prov": 32, "kode_kab": 3204, "suspect_meninggal": 8},
    {"tanggal": "2020-08-05", "kode_prov": 32, "kode_kab": None, "suspect_meninggal": 100},
    {"tanggal": "2020-09-01", "kode_prov": 32, "kode_kab": 3204, "suspect_meninggal": 3},
]


def test_a_refresh_writes_touched_months_only_and_equals_a_full_rebuild(spark, golden, tmp_path):
    store = TableStore(spark, str(tmp_path))
    incremental.store_by_month(store, golden)
    before = store.live_segments(incremental.MONTHLY_TOTALS)
    records = recap_rows(spark, DELIVERED)
    incremental.refresh_touched_months(store, records)

    segments = store.live_segments(incremental.MONTHLY_TOTALS)
    assert segments[:-1] == before
    assert {r.month for r in spark.read.parquet(segments[-1].path).collect()} == {"2020-08", "2020-09"}
    rebuilt = facts.monthly_district(upsert_staged(golden, records))
    assert sorted(map(tuple, incremental.monthly_district(store).collect())) == sorted(map(tuple, rebuilt.collect()))


def test_only_files_of_touched_months_are_read(spark, golden, tmp_path):
    store = TableStore(spark, str(tmp_path))
    incremental.store_by_month(store, golden)
    touched = incremental.staged_months(store, ["2020-08", "2021-02"])
    assert touched.columns == golden.columns and touched.count() == 3
    scan = next(x for x in touched._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in x)
    assert "PartitionFilters: [month" in scan and "2020-08" in scan and "DataFilters: []" in scan


def test_fact_changes_list_inserts_updates_and_deletes(spark):
    before = recap_rows(spark, [{"tanggal": "2021-01-01", "kode_prov": 32, "kode_kab": 1, "suspect_meninggal": 5},
                                {"tanggal": "2021-01-02", "kode_prov": 32, "kode_kab": 2}])
    after = recap_rows(spark, [{"tanggal": "2021-01-01", "kode_prov": 32, "kode_kab": 1, "suspect_meninggal": 6},
                               {"tanggal": "2021-01-02", "kode_prov": 32, "kode_kab": 3}])
    got = incremental.fact_changes(before, after)
    updates = {(r.table_name, r.place_id, r.period, r.old_total, r.new_total) for r in got.where("change = 'update'").collect()}
    assert updates == {("daily_province", 32, "2021-01-01", 5, 6), ("monthly_province", 32, "2021-01", 5, 6), ("yearly_province", 32, "2021", 5, 6),
                       ("monthly_district", 1, "2021-01", 5, 6), ("yearly_district", 1, "2021", 5, 6)}
    assert got.where("change = 'insert' and place_id = 3 and old_total is null").count() == 18
    assert got.where("change = 'delete' and place_id = 2 and new_total is null").count() == 18
    assert got.count() == 41
    assert incremental.fact_changes(before, before).count() == 0


def test_place_codes_are_filled_only_where_other_rows_agree(spark):
    # Names are made up; two spell the same letter as one character and as two.
    places = [
        (32, 1, "Kabupaten Caf\u00e9"), (32, None, "KAB.\u00a0 Cafe\u0301 "), (33, None, "Kabupaten Caf\u00e9"),
        (32, 2, "Twin"), (32, 3, "twin"), (32, None, "Twin"), (32, None, " "), (32, 4, " "), (32, None, None),
        (None, 1, "x"), (None, 9, "y"), (34, 2, "z"), (None, 2, "Twin"), (None, None, "Twin"),
    ]
    df = recap_rows(spark, [{"kode_prov": p, "kode_kab": k, "nama_kab": n, "SUSPECT": i} for i, (p, k, n) in enumerate(places)])
    out = {r.SUSPECT: (r.kode_prov, r.kode_kab, r.nama_kab) for r in repair_place_codes(df).collect()}
    expected = dict(enumerate(places))
    expected[1] = (32, 1, places[1][2])
    expected[9] = (32, 1, "x")
    assert out == expected
