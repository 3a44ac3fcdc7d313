"""Writes: atomic tables, insert-ignore, CSV hand-off, staging tables, validated and resumable refresh."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tallyhouse.plans import warehouse
from tallyhouse.schema import PAYLOAD_SCHEMA, RECAP_SCHEMA, WAREHOUSE_SPECS
from tallyhouse.sinks.files import read_csv, write_csv
from tallyhouse.sinks.store import OvertakenRun, TableStore
from tests.conftest import golden_rows, recap_rows


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="tallyhouse-store-"))


def test_replace_append_and_create_if_absent(spark, store):
    assert not store.exists("t")
    store.append("t", spark.range(3))
    store.append("t", spark.range(2))
    assert store.read("t").count() == 5
    store.replace("t", spark.range(10))
    assert store.read("t").count() == 10
    assert store.create_if_absent("t", spark.range(1)) is False
    assert store.read("t").count() == 10


def test_failed_write_leaves_the_table_as_it_was(spark, store):
    store.replace("t", spark.range(4))
    failing = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.replace("t", failing)
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3]


def test_insert_ignore_keeps_existing_rows(spark, store):
    store.replace("d", spark.createDataFrame([(1, "old")], "k bigint, name string"))
    incoming = spark.createDataFrame([(1, "new"), (2, "two"), (2, "second"), (None, "x")], "k bigint, name string")
    got = warehouse.insert_ignore_dimension(store, "d", incoming, "k")
    assert sorted(tuple(r) for r in got.collect()) == [(1, "old"), (2, "second")]


def test_csv_round_trip_keeps_awkward_names(spark):
    # Names below are made up for the test.
    names = ['O\'Dell, "East"', " Kab. Birch ", "  two  spaces", "Café", "x" * 300, None]
    rows = [{**golden_rows()[0], "nama_kab": n} for n in names]
    df = recap_rows(spark, rows)
    path = tempfile.mkdtemp(prefix="tallyhouse-csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, RECAP_SCHEMA)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_staging_tables_are_created_once(spark, store, golden):
    first = {r.table_name: r.row_count for r in warehouse.create_staging_tables(golden, store).collect()}
    assert first == {"case_table": 0, "province_table": 2, "district_table": 4}
    changed = golden.union(golden.withColumn("kode_kab", F.lit(9999).cast("bigint")))
    second = {r.table_name: r.row_count for r in warehouse.create_staging_tables(changed, store).collect()}
    assert second == first


def test_append_status_rows_has_no_duplicate_check(spark, store, golden):
    assert warehouse.append_status_rows(golden, store, runs=3).count() == 27


def _payload_rows(spark, records_per_url):
    rows = []
    for i, (url, records) in enumerate(records_per_url.items(), start=1):
        body = json.dumps({"data": {"content": records}})
        rows.append((i, 10, url, datetime(2022, 10, 1, 12), 200, body, None))
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def _record(**kw):
    base = {"kode_kab": 3201, "kode_prov": 32, "nama_kab": "Alder", "nama_prov": "North", "tanggal": "2020-08-05",
            "closecontact_dikarantina": 1}
    base.update(kw)
    return base


def test_refresh_fails_and_writes_nothing_when_a_name_is_too_long(spark, store):
    payloads = _payload_rows(spark, {"u1": [_record(nama_kab="A" * 256)]})
    with pytest.raises(warehouse.ValidationError):
        warehouse.refresh_warehouse(payloads, store)
    assert not any(store.exists(n) for n in ["case_table", "district_table", warehouse.STAGED_RECAP])


def test_refresh_sets_invalid_days_aside_and_reruns_unchanged(spark, store):
    payloads = _payload_rows(spark, {"u1": [_record(), _record(tanggal="2022-04-31")], "u2": [_record(kode_kab=3202)]})
    counts = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(payloads, store).collect()}
    assert counts["district_table"] == 2 and counts["monthly_district"] == 18 and counts["daily_province"] == 9
    assert store.read(warehouse.REJECTED_RECORDS).count() == 1
    before = {n: sorted(map(str, store.read(n).collect())) for n in ["monthly_district", "district_table"]}
    warehouse.refresh_warehouse(payloads, store)
    assert before == {n: sorted(map(str, store.read(n).collect())) for n in before}


def test_resumed_refresh_finishes_like_one_run(spark, store, monkeypatch):
    payloads = _payload_rows(spark, {"u1": [_record()], "u2": [_record(kode_kab=3202, tanggal="2021-01-01")]})
    real_replace = TableStore.replace
    calls = {"n": 0}

    def crash_after_four(self, name, df):
        calls["n"] += 1
        if calls["n"] == 5:
            raise RuntimeError("stopped")
        return real_replace(self, name, df)

    monkeypatch.setattr(TableStore, "replace", crash_after_four)
    with pytest.raises(RuntimeError):
        warehouse.refresh_warehouse(payloads, store, run_id="r1")
    monkeypatch.setattr(TableStore, "replace", real_replace)
    resumed = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(payloads, store, run_id="r1").collect()}
    other = TableStore(spark, tempfile.mkdtemp(prefix="tallyhouse-store-"))
    straight = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(payloads, other).collect()}
    assert resumed == straight
    for name in resumed:
        assert sorted(map(str, store.read(name).collect())) == sorted(map(str, other.read(name).collect()))
    for seg in store.segments("case_table"):
        assert seg.base
    assert len(store.segments(warehouse.STAGED_RECAP)) == 1


def test_readers_never_see_tables_of_two_runs(spark, store, monkeypatch):
    names = [warehouse.STAGED_RECAP, warehouse.REJECTED_RECORDS, *[s.name for s in WAREHOUSE_SPECS]]

    def seen():
        return {n: sorted(map(str, store.read(n).collect())) for n in names}

    old = _payload_rows(spark, {"u1": [_record()]})
    new = _payload_rows(spark, {"u1": [_record(closecontact_dikarantina=5)], "u2": [_record(kode_kab=3202, kode_prov=33)]})
    newest = _payload_rows(spark, {"u3": [_record(kode_kab=3203)]})
    warehouse.refresh_warehouse(old, store)
    before, real_replace = seen(), TableStore.replace
    for stop in names[1], names[0], "province_table", "yearly_district":

        def crash(self, name, df, stop=stop):
            if name == stop:
                raise RuntimeError("stopped")
            return real_replace(self, name, df)

        monkeypatch.setattr(TableStore, "replace", crash)
        with pytest.raises(RuntimeError):
            warehouse.refresh_warehouse(new, store, run_id="second")
        assert seen() == before
    monkeypatch.setattr(TableStore, "replace", real_replace)
    warehouse.refresh_warehouse(newest, store, run_id="second")  # responses that came after the run had staged its rows
    other = TableStore(spark, tempfile.mkdtemp(prefix="tallyhouse-store-"))
    warehouse.refresh_warehouse(new, other)
    assert seen() == {n: sorted(map(str, other.read(n).collect())) for n in names}


def test_a_run_overtaken_by_another_is_not_released(spark, store):
    run = store.for_run("slow")
    run.replace("t", spark.range(2))
    store.replace("t", spark.range(3))
    with pytest.raises(OvertakenRun):
        run.release(["t"])
    assert store.read("t").count() == 3


@pytest.mark.parametrize("ids,good", [([1, 2, 3], True), ([], True), ([1, 1, 3], False), ([1, 2, 4], False), ([1, 2, None], False), ([0, 1, 2], False), ([1, 2, 2, 3], False)])
def test_facts_with_repeated_or_missing_ids_are_refused(spark, ids, good):
    fact = spark.createDataFrame([(i, 1, 1, "2020", 0) for i in ids], "id long, province_id int, case_id int, year string, total long")
    assert warehouse.without_gapless_ids({"yearly_province": fact}) == ([] if good else ["yearly_province"])
    if not good:
        with pytest.raises(warehouse.ValidationError):
            warehouse.check({"yearly_province": fact, "case_table": spark.createDataFrame([(1, "a", "b")], "id int, status_name string, status_detail string")})


def test_merge_rerun_changes_nothing(spark, store, golden):
    store.replace(warehouse.STAGED_RECAP, golden)
    payloads = _payload_rows(spark, {"u1": [_record(), _record(kode_kab=None)]})
    first = sorted(map(str, warehouse.merge_latest_feed(payloads, store).collect()))
    second = sorted(map(str, warehouse.merge_latest_feed(payloads, store).collect()))
    assert first == second and len(first) == 6 + 2


def test_first_merge_starts_from_the_initial_table(spark, store, golden):
    payloads = _payload_rows(spark, {"u1": [_record(kode_kab=3204, tanggal="2020-08-05", closecontact_dikarantina=99)]})
    first = sorted(map(str, warehouse.merge_latest_feed(payloads, store, initial=golden).collect()))
    again = sorted(map(str, warehouse.merge_latest_feed(payloads, store).collect()))
    assert first == again and len(first) == 6
    assert any("closecontact_dikarantina=99" in r for r in first)


def test_refresh_removes_its_own_intermediates(spark, store):
    import os

    from tallyhouse.session import shared_dir

    folder = shared_dir(spark).replace("file:", "") + "/tallyhouse-materialized"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    warehouse.refresh_warehouse(_payload_rows(spark, {"u1": [_record()]}), store)
    after = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert after == before


def test_merging_in_two_runs_equals_merging_once(spark, store, golden):
    urls = {"u1": [_record(), _record(kode_kab=None)], "u2": [_record(closecontact_dikarantina=7)]}
    warehouse.merge_latest_feed(_payload_rows(spark, {"u1": urls["u1"]}), store, initial=golden)
    twice = warehouse.merge_latest_feed(_payload_rows(spark, urls), store)
    other = TableStore(spark, tempfile.mkdtemp(prefix="tallyhouse-store-"))
    once = warehouse.merge_latest_feed(_payload_rows(spark, urls), other, initial=golden)
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))


def test_stopped_merge_is_put_right_by_the_next(spark, store, golden, monkeypatch):
    payloads = _payload_rows(spark, {"u1": [_record(), _record(kode_kab=None), _record(tanggal="2022-04-31")]})
    real_replace = TableStore.replace
    for stop in (warehouse.UNMERGED_RECAP, warehouse.REJECTED_RECORDS, warehouse.STAGED_RECAP):

        def crash(self, name, df, stop=stop):
            if name == stop:
                raise RuntimeError("stopped")
            return real_replace(self, name, df)

        monkeypatch.setattr(TableStore, "replace", crash)
        with pytest.raises(RuntimeError):
            warehouse.merge_latest_feed(payloads, store, initial=golden)
    monkeypatch.setattr(TableStore, "replace", real_replace)
    assert warehouse.merge_latest_feed(payloads, store, initial=golden).count() == 6 + 2
    assert store.read(warehouse.REJECTED_RECORDS).count() == 1


def test_replacement_is_committed_by_one_file(spark, store):
    import os

    store.replace("t", spark.range(4))
    path = store.replace("t", spark.range(3)).replace("file:", "")
    os.rename(f"{path}/_SUCCESS", f"{path}/_later")
    assert store.read("t").count() == 4
    os.rename(f"{path}/_later", f"{path}/_SUCCESS")
    assert store.read("t").count() == 3


def test_facts_can_be_built_from_the_refreshed_staging_table(spark, store):
    from tallyhouse.plans import facts

    warehouse.refresh_warehouse(_payload_rows(spark, {"u1": [_record(), _record(tanggal="2022-04-31")]}), store)
    assert facts.daily_province(store.read(warehouse.STAGED_RECAP)).count() == 9


def test_second_hand_off_is_what_readers_get(spark, store, golden):
    folder = tempfile.mkdtemp(prefix="tallyhouse-csv-")
    warehouse.build_dimensions(golden, store, folder)
    warehouse.build_dimensions(golden.where("kode_prov = 32"), store, folder)
    assert read_csv(spark, f"{folder}/province_table.csv", "kode_prov int, nama_prov string").count() == 1
    assert store.read("province_table").count() == 1


def test_a_new_status_column_reaches_the_dimension_and_the_facts(spark, golden):
    from tallyhouse import jobs

    folder = tempfile.mkdtemp(prefix="tallyhouse-recap-")
    golden.withColumn("suspect_dirujuk", F.lit(1).cast("bigint")).write.parquet(f"{folder}/recap_daily.parquet")
    assert jobs.case_table(spark, folder).count() == 10
    assert jobs.yearly_province(spark, folder).select("case_id").distinct().count() == 10


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.sinks.files.ROWS_PER_FILE", 2)
    path = str(tmp_path / "handoff")
    write_csv(spark.range(5).coalesce(1), path)
    assert len(list((tmp_path / "handoff").glob("version-*/*.csv"))) == 3
    assert sorted(r.id for r in read_csv(spark, path, "id long").collect()) == [0, 1, 2, 3, 4]
