"""Parsing feed responses: strict typing by key, outcomes, latest response per URL."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import feed_reports
from tallyhouse.schema import PAYLOAD_SCHEMA
from tallyhouse.sources import feed


def _body(records):
    return json.dumps({"status_code": 200, "message": "OK", "data": {"metadata": {}, "content": records}})


def _payloads(spark, rows):
    full = [
        (pid, eid, url, datetime(2022, 10, day, 12), status, body, None)
        for pid, eid, url, day, status, body in rows
    ]
    return spark.createDataFrame(full, PAYLOAD_SCHEMA)


# Responses below are made up for the test.
RECORD = {"kode_kab": 3201, "kode_prov": 32, "nama_kab": "Kab. Alder", "nama_prov": "North", "tanggal": "2022-10-01",
          "closecontact_dikarantina": 5, "suspect_meninggal": 1}


def test_values_are_read_strictly_by_key(spark):
    odd = dict(RECORD, closecontact_discarded="7", probable_diisolasi=2.5, probable_discarded=3.0,
               nama_prov=12, suspect_dirujuk=4, nama_kab="Café")
    del odd["suspect_meninggal"]
    body = _body([odd, 3]).replace("Caf\\u00e9", "Caf\\u00e9")
    rows = feed.json_records(_payloads(spark, [(1, 10, "u1", 1, 200, body)])).orderBy("record_index").collect()
    first, second = rows
    assert first.record_index == 0 and first.kode_kab == 3201 and first.closecontact_dikarantina == 5
    assert first.closecontact_discarded is None  # quoted number
    assert first.probable_diisolasi is None and first.probable_discarded is None  # decimals
    assert first.nama_prov is None  # a number where text is expected
    assert first.suspect_meninggal is None  # missing key
    assert first.nama_kab == "Café"  # escape decoded
    assert second.record_index == 1 and second.kode_kab is None  # not an object


def test_repeated_keys_and_elements_that_are_no_records(spark):
    record = json.dumps(RECORD)
    repeated = record.replace('"kode_prov"', '"kode_kab": 3299, "kode_prov"')
    bodies = [_body([]).replace("[]", "[" + ", ".join(x) + "]") for x in ([repeated, record], [record, json.dumps(record), "[1]", "null"])]
    rows = feed.json_records(_payloads(spark, [(i, 10, "u", 1, 200, b) for i, b in enumerate(bodies)])).collect()
    assert [(r.payload_id, r.record_index, r.kode_kab, r.nama_prov) for r in rows] == [
        (0, 0, 3299, "North"), (0, 1, 3201, "North"), (1, 0, 3201, "North"), (1, 1, None, None), (1, 2, None, None), (1, 3, None, None)
    ]


def test_a_body_is_parsed_once(spark, data_root):
    from tallyhouse.sources.tables import read_payloads

    plan = feed.json_records(read_payloads(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    typed = [line for line in plan.splitlines() if "from_json" in line]
    assert len(typed) == 1 and "Generate" in typed[0]


@pytest.mark.parametrize(
    "status,body,outcome",
    [
        (None, None, "timeout"),
        (500, "<html>error</html>", "http_error"),
        (200, '{"data": {"content": [', "invalid_body"),
        (200, '{"data": null}', "invalid_body"),
        (200, None, "invalid_body"),
        (200, "[1, 2]", "invalid_body"),
        (200, _body([]), "empty"),
        (200, _body([RECORD]), "ok"),
    ],
)
def test_outcomes(spark, status, body, outcome):
    got = feed.classify(_payloads(spark, [(1, 10, "u1", 1, status, body)])).first().outcome
    assert got == outcome


def test_latest_counted_response_per_url_wins(spark):
    newer = dict(RECORD, closecontact_dikarantina=9)
    rows = [
        (1, 10, "u1", 1, 200, _body([RECORD, RECORD])),
        (2, 10, "u1", 3, 200, _body([newer])),
        (3, 10, "u1", 5, 500, "<html/>"),  # a later failure does not replace
        (4, 10, "u1", 4, 200, '{"data": {"content": ['),  # nor does a later unreadable body
        (5, 10, "u2", 2, 200, _body([])),
    ]
    staged = feed.staged_records(_payloads(spark, rows)).collect()
    assert [r.closecontact_dikarantina for r in staged] == [9]


def test_newer_empty_response_removes_records(spark):
    rows = [(1, 10, "u1", 1, 200, _body([RECORD])), (2, 10, "u1", 2, 200, _body([]))]
    assert feed.staged_records(_payloads(spark, rows)).count() == 0


def test_ties_on_fetch_time_go_to_the_larger_payload_id(spark):
    a = dict(RECORD, closecontact_dikarantina=1)
    b = dict(RECORD, closecontact_dikarantina=2)
    rows = [(7, 10, "u1", 1, 200, _body([b])), (6, 10, "u1", 1, 200, _body([a]))]
    assert feed.staged_records(_payloads(spark, rows)).first().closecontact_dikarantina == 2


def test_replay_counts_changes_and_running_records(spark):
    rows = [
        (1, 10, "u1", 1, 200, _body([RECORD, RECORD])),
        (2, 10, "u2", 1, 500, "<html/>"),
        (3, 10, "u2", 2, 200, _body([RECORD])),
        (4, 10, "u1", 3, 200, _body([RECORD])),
        (5, 10, "u1", 3, 200, _body([])),
    ]
    got = [tuple(r) for r in feed_reports.replay_fetch_batches(_payloads(spark, rows)).orderBy("batch_day").collect()]
    assert [(g[1], g[2], g[3]) for g in got] == [(2, 1, 2), (1, 1, 3), (2, 1, 1)]


def test_upsert_replaces_delivered_district_days(spark):
    from tests.conftest import recap_rows

    recap = recap_rows(spark, [
        {"kode_kab": 3201, "kode_prov": 32, "tanggal": "2022-10-01", "closecontact_dikarantina": 1},
        {"kode_kab": 3201, "kode_prov": 32, "tanggal": "2022-10-01", "closecontact_dikarantina": 1},
        {"kode_kab": 3201, "kode_prov": 32, "tanggal": "2022-10-02", "closecontact_dikarantina": 2},
    ])
    records = feed.staged_records(_payloads(spark, [
        (1, 10, "u1", 5, 200, _body([RECORD, dict(RECORD, kode_kab=None), dict(RECORD, tanggal="2022-10-5")]))
    ]))
    usable, rejected = feed_reports.split_valid_days(records)
    merged = feed_reports.upsert_staged(recap, usable)
    got = sorted((r.kode_kab or 0, r.tanggal, r.closecontact_dikarantina) for r in merged.collect())
    assert got == [(0, "2022-10-01", 5), (3201, "2022-10-01", 5), (3201, "2022-10-02", 2)]
    assert rejected.count() == 1


def test_fetch_days_are_utc_whatever_the_session_time_zone(spark):
    from tallyhouse.functions.dates import utc_date

    instant = F.timestamp_seconds(F.lit(1664656200))  # 2022-10-01 20:30 UTC, already 2022-10-02 in Jakarta
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
        row = spark.range(1).select(utc_date(instant).alias("utc"), F.to_date(instant).alias("local")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.utc.isoformat(), row.local.isoformat()) == ("2022-10-01", "2022-10-02")


def test_envelopes_are_read_strictly_and_whole(spark):
    from tallyhouse.sources.feed import content_array

    one = '{"data": {"content": [{"kode_kab": 1}]}}'
    bodies = {
        one: 1,
        one + " xyz": None,
        one + one: None,
        one + "," + one: None,
        '{"data": {"content": [{"kode_kab": 1}, {"kode_kab": 1, "kode_kab": 2}]}}': 2,
        '{"data": {"content": [1, "{}", null]}}': 3,
        '{"data": {"content": {"kode_kab": 1}}}': None,
        '{"data": null}': None,
        "": None,
    }
    df = spark.createDataFrame(list(bodies.items()), "body string, n int")
    got = df.select("body", "n", content_array(df.body).alias("c")).selectExpr("body", "n", "size(c) AS found").collect()
    assert [(r.body, r.found) for r in got] == [(r.body, r.n) for r in got]


def test_only_ten_character_days_are_valid(spark):
    from tallyhouse.functions.dates import is_valid_day

    days = ["2022-10-05", "+12345-01-01", "-0001-01-01", "12345-01-01", "2022-10-5", " 2022-10-05", None]
    df = spark.createDataFrame([(d,) for d in days], "d string")
    assert [r[0] for r in df.select(is_valid_day("d")).collect()] == [True] + [False] * 6


def test_merge_never_sends_all_delivered_days_to_every_task(spark, golden):
    merged = feed_reports.upsert_staged(golden, golden.where("kode_kab = 3204"))
    assert merged.count() == golden.count()
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    assert [line.split()[-1] for line in plan.splitlines() if "LeftAnti" in line and "BroadcastHashJoin" in line] == []
