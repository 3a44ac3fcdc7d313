"""Streams over stored responses: out-of-order arrival in many micro-batches, restarts, retractions."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import feed_reports
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources import feed
from tallyhouse.sources.tables import read_payloads, read_recap
from tallyhouse.streaming import jobs as streams
from tallyhouse.streaming.feed_state import FeedState


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def shuffled_files(spark, data_root):
    """The sf0.001 responses written as several Parquet files in a shuffled arrival order."""
    payloads = read_payloads(spark, f"{data_root}/sf0.001")
    rows = payloads.collect()
    random.Random(7).shuffle(rows)
    folder = tempfile.mkdtemp(prefix="tallyhouse-arrivals-")
    chunk = (len(rows) + 4) // 5
    for i in range(5):
        part = rows[i * chunk:(i + 1) * chunk]
        spark.createDataFrame(part, payloads.schema).coalesce(1).write.parquet(f"{folder}/part-{i}")
    return folder, payloads


def _source(spark, folder, files_per_batch=1):
    return streams.stream_source(spark, folder + "/*", max_files_per_trigger=files_per_batch)


def test_stream_staging_equals_batch_staging(spark, shuffled_files):
    folder, payloads = shuffled_files
    root = tempfile.mkdtemp(prefix="tallyhouse-stream-")
    store = TableStore(spark, root)
    state = FeedState(spark, root, buckets=4)
    streams.state_with_totals(_source(spark, folder), state, store, root + "/ck", grains=("monthly_district", "daily_province"))
    assert _rows(state.records()) == _rows(feed.staged_records(payloads))
    batch_monthly = (
        feed.staged_records(payloads)
        .where(F.col("kode_kab").isNotNull() & feed_reports.is_valid_day("tanggal"))
        .groupBy(F.col("kode_kab").alias("district_id"), F.substring("tanggal", 1, 7).alias("month"))
        .agg(F.sum(F.coalesce("closecontact_dikarantina", F.lit(0))).alias("total"))
    )
    streamed = streams.totals_result(store, "monthly_district").where("case_id = 1").drop("case_id")
    assert _rows(streamed.select("district_id", "month", "total")) == _rows(batch_monthly)


def test_restart_neither_loses_nor_doubles_records(spark, shuffled_files):
    folder, payloads = shuffled_files
    root = tempfile.mkdtemp(prefix="tallyhouse-restart-")
    landing = root + "/landing"
    files = sorted(os.listdir(folder))
    for name in files[:2]:
        spark.read.parquet(f"{folder}/{name}").write.parquet(f"{landing}/{name}")
    streams.records_to_sink(streams.stream_source(spark, landing + "/*"), root + "/out", root + "/ck")
    for name in files[2:]:
        spark.read.parquet(f"{folder}/{name}").write.parquet(f"{landing}/{name}")
    streams.records_to_sink(streams.stream_source(spark, landing + "/*"), root + "/out", root + "/ck")
    streams.records_to_sink(streams.stream_source(spark, landing + "/*"), root + "/out", root + "/ck")
    got = streams.records_result(spark, root + "/out")
    assert got.count() == got.select("payload_id", "record_index").distinct().count()
    assert _rows(got.select(*feed.json_records(payloads).columns)) == _rows(feed.json_records(payloads))


def test_replayed_batch_changes_nothing(spark, shuffled_files):
    folder, payloads = shuffled_files
    root = tempfile.mkdtemp(prefix="tallyhouse-replay-")
    state = FeedState(spark, root, buckets=4)
    store = TableStore(spark, root)
    batch = spark.createDataFrame(payloads.orderBy("payload_id").take(60), payloads.schema)

    def log(removed, added, batch_id):
        name = f"deltas/batch-{batch_id:09d}"
        if not store.exists(name):
            store.replace(name, streams.grain_deltas(removed, added, ("daily_province",)))

    for _ in range(2):
        state.apply(batch, 0, on_change=log)
    assert _rows(state.records()) == _rows(feed.staged_records(batch))
    assert len(store.tables_under("deltas")) == 1


def test_batch_writes_only_responses_that_became_the_latest(spark, shuffled_files):
    _, payloads = shuffled_files
    root = tempfile.mkdtemp(prefix="tallyhouse-small-batch-")
    state, store = FeedState(spark, root, buckets=4), TableStore(spark, root)
    latest = feed.latest_counted(payloads).select("payload_id").orderBy("payload_id").limit(3)
    few = payloads.join(latest, "payload_id", "left_semi")
    state.apply(payloads.join(latest, "payload_id", "left_anti"), 0)
    state.apply(few, 1)
    state.apply(payloads, 2)
    assert store.read("state/batch-000000001").select("payload_id").distinct().count() == 3
    assert store.read("state/batch-000000002").count() == 0
    assert _rows(state.records()) == _rows(feed.staged_records(payloads))


def test_stream_upsert_equals_batch_upsert(spark, data_root, shuffled_files):
    folder, payloads = shuffled_files
    root = tempfile.mkdtemp(prefix="tallyhouse-upsert-")
    store = TableStore(spark, root)
    recap = read_recap(spark, f"{data_root}/sf0.001")
    streams.start_staged_copy(recap, root + "/base")
    streams.upsert_stream(_source(spark, folder, 2), FeedState(spark, root, 4), root + "/base", store, root + "/ck")
    merged, rejected = feed_reports.merged_recap(recap, payloads)
    assert _rows(streams.staged_copy_result(spark, root + "/base", store)) == _rows(merged)
    assert _rows(streams.rejected_result(FeedState(spark, root, 4))) == _rows(rejected)
    assert streams.compact_overrides(store) is not None
    assert _rows(streams.staged_copy_result(spark, root + "/base", store)) == _rows(merged)


def test_stream_upsert_empties_a_month_whose_only_rows_were_replaced(spark):
    import json
    from datetime import datetime

    from tallyhouse.schema import PAYLOAD_SCHEMA
    from tests.conftest import recap_rows

    root = tempfile.mkdtemp(prefix="tallyhouse-upsert-empty-")
    store = TableStore(spark, root)
    recap = recap_rows(spark, [{"kode_kab": 3201, "kode_prov": 32, "tanggal": "2020-08-05", "closecontact_dikarantina": 1}])
    streams.start_staged_copy(recap, root + "/base")
    # Two made-up responses of one URL: the first adds a row without a district in 2021-02,
    # the later one is empty and must remove it again.
    first = json.dumps({"data": {"content": [{"kode_prov": 32, "tanggal": "2021-02-01", "closecontact_dikarantina": 5}]}})
    later = json.dumps({"data": {"content": []}})
    arrivals = root + "/arrivals"
    for i, (pid, day, body) in enumerate([(1, 1, first), (2, 2, later)]):
        spark.createDataFrame([(pid, 10, "u1", datetime(2022, 10, day), 200, body, None)], PAYLOAD_SCHEMA).write.parquet(
            f"{arrivals}/part-{i}"
        )
    streams.upsert_stream(_source(spark, arrivals, 1), FeedState(spark, root, 4), root + "/base", store, root + "/ck")
    assert _rows(streams.staged_copy_result(spark, root + "/base", store)) == _rows(recap)
    streams.compact_overrides(store)
    assert _rows(streams.staged_copy_result(spark, root + "/base", store)) == _rows(recap)


def test_stream_upsert_writes_only_changed_district_days(spark):
    import json
    from datetime import datetime

    from tallyhouse.schema import PAYLOAD_SCHEMA
    from tests.conftest import recap_rows

    root = tempfile.mkdtemp(prefix="tallyhouse-upsert-small-")
    store, days = TableStore(spark, root), [f"2022-10-{d:02d}" for d in range(1, 31)]
    recap = recap_rows(spark, [{"kode_kab": k, "kode_prov": 32, "tanggal": d} for k in range(3201, 3221) for d in days])
    streams.start_staged_copy(recap, root + "/base")
    # Made-up responses: one district's month, then the same month with one day revised and one withdrawn.
    records = [{"kode_kab": 3201, "kode_prov": 32, "tanggal": d, "suspect_meninggal": 1} for d in days]
    revised = [{**records[0], "suspect_meninggal": 2}, *records[1:-1]]
    for i, content in enumerate((records, revised)):
        body = json.dumps({"data": {"content": content}})
        row = (i, 10, "u1", datetime(2022, 11, 1 + i), 200, body, None)
        spark.createDataFrame([row], PAYLOAD_SCHEMA).write.parquet(f"{root}/arrivals/part-{i}")
        streams.upsert_stream(_source(spark, root + "/arrivals"), FeedState(spark, root, 4), root + "/base", store, root + "/ck")
    written = [store.read(n).where("not _marker").select("kode_kab", "tanggal", "suspect_meninggal").collect() for n in store.tables_under("upsert-overrides")]
    assert len(written[0]) == 30 and {tuple(r) for r in written[1]} == {(3201, days[0], 2), (3201, days[-1], 0)}
    assert streams.staged_copy_result(spark, root + "/base", store).count() == recap.count()


def test_compacted_deltas_give_the_same_totals(spark, shuffled_files):
    folder, _ = shuffled_files
    root = tempfile.mkdtemp(prefix="tallyhouse-compact-")
    store = TableStore(spark, root)
    state = FeedState(spark, root, buckets=4)
    arrivals = sorted(os.listdir(folder))
    landing = root + "/landing"
    for name in arrivals[:3]:
        spark.read.parquet(f"{folder}/{name}").write.parquet(f"{landing}/{name}")
    streams.state_with_totals(streams.stream_source(spark, landing + "/*", 1), state, store, root + "/ck", grains=("daily_province",))
    before = _rows(streams.totals_result(store, "daily_province"))
    assert streams.compact_deltas(store) is not None
    assert _rows(streams.totals_result(store, "daily_province")) == before
    for name in arrivals[3:]:
        spark.read.parquet(f"{folder}/{name}").write.parquet(f"{landing}/{name}")
    streams.state_with_totals(streams.stream_source(spark, landing + "/*", 1), state, store, root + "/ck", grains=("daily_province",))
    streams.compact_deltas(store)
    fresh_root = tempfile.mkdtemp(prefix="tallyhouse-compact-ref-")
    fresh_store = TableStore(spark, fresh_root)
    streams.state_with_totals(_source(spark, folder), FeedState(spark, fresh_root, 4), fresh_store, fresh_root + "/ck",
                              grains=("daily_province",))
    assert _rows(streams.totals_result(store, "daily_province")) == _rows(streams.totals_result(fresh_store, "daily_province"))


def test_state_compaction_keeps_the_state(spark, shuffled_files):
    folder, payloads = shuffled_files
    root = tempfile.mkdtemp(prefix="tallyhouse-state-compact-")
    state = FeedState(spark, root, buckets=4)
    streams.state_with_totals(_source(spark, folder), state, TableStore(spark, root), root + "/ck", grains=())
    before = _rows(state.records())
    assert state.compact() is not None
    assert _rows(state.records()) == before == _rows(feed.staged_records(payloads))


def test_fetch_health_survives_compaction(spark, shuffled_files):
    folder, payloads = shuffled_files
    root = tempfile.mkdtemp(prefix="tallyhouse-health-")
    store = TableStore(spark, root)
    streams.fetch_health_to_log(_source(spark, folder), store, root + "/ck")
    want = _rows(feed_reports.payload_errors(payloads))
    assert _rows(streams.fetch_health_result(store)) == want
    assert streams.compact_health(store) is not None
    assert _rows(streams.fetch_health_result(store)) == want


def test_streamed_merge_shuffles_only_rows_of_touched_district_months(spark, tmp_path):
    """Staged rows of districts that no response delivers pass by the join."""
    from tests.conftest import recap_rows

    recap = recap_rows(spark, [{"kode_kab": k, "kode_prov": 32, "tanggal": "2022-10-01"} for k in range(1, 201)])
    streams.start_staged_copy(recap, str(tmp_path / "base"))
    store = TableStore(spark, str(tmp_path / "store"))
    override = [(*[0] * 9, 7, 32, None, None, *[0] * 6, "2022-10-01", "2022-10", "7/2022-10-01", m, 0) for m in (True, False)]
    store.replace("upsert-overrides/batch-000000000", spark.createDataFrame(override, streams.OVERRIDE_SCHEMA))
    merged = streams.staged_copy_result(spark, str(tmp_path / "base"), store)
    assert sorted(r.kode_kab for r in merged.collect()) == list(range(1, 201))
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "getbit" in plan and "strategy=merge" in plan
