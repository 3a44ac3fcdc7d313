"""Approximate and statistical reports against exact or brute-force computations on built rows."""

from __future__ import annotations

import math
from datetime import date, timedelta

import duckdb

from tallyhouse.plans import analytics
from tallyhouse.sources.http import fetch_endpoints, fetch_urls
from tallyhouse.sources.tables import read_recap
from tests.conftest import recap_rows


def test_approx_reporting_districts_within_five_percent(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = {(r.province_id, r.month): r.reporting_districts
           for r in analytics.approx_reporting_districts(read_recap(spark, path)).collect()}
    exact = duckdb.sql(f"""
        SELECT kode_prov, substr(tanggal, 1, 7), count(DISTINCT kode_kab) FROM '{path}/recap_daily.parquet'
        WHERE kode_prov IS NOT NULL AND kode_kab IS NOT NULL AND try_strptime(tanggal, '%Y-%m-%d') IS NOT NULL
          AND regexp_full_match(tanggal, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for prov, month, n in exact:
        assert abs(got[(prov, month)] - n) <= 0.05 * n


def test_approx_quantiles_land_within_one_percent_of_the_rank(spark):
    rows = []
    for i in range(1, 2001):
        rows.append({"tanggal": "2021-03-0" + str(1 + i % 9), "kode_prov": 32, "kode_kab": 3201,
                     "suspect_discarded": i, "probable_meninggal": None if i % 3 else i % 17})
    rows.append({"tanggal": "N/A", "kode_prov": 32, "suspect_discarded": 10**9})  # skipped: bad day
    out = {r.case_id: r for r in analytics.approx_daily_quantiles(recap_rows(spark, rows)).collect()}
    values = sorted(range(1, 2001))
    n = len(values)
    for q, got in ((0.5, out[8].p50), (0.9, out[8].p90)):
        rank = values.index(got) + 1
        assert abs(rank - math.ceil(q * n)) <= 0.01 * n
    assert out[8].n == 2000 and out[6].n == len([i for i in range(1, 2001) if i % 3 == 0])


def test_top_districts_rank_by_total_then_code(spark):
    rows = [{"tanggal": "2021-01-01", "kode_prov": 32, "kode_kab": k, "closecontact_dikarantina": t}
            for k, t in [(3201, 5), (3202, 9), (3203, 5), (3204, 1), (3205, 0), (3206, 7), (3207, 5)]]
    got = [(r.rank, r.district_id, r.total) for r in
           analytics.top_districts_by_month(recap_rows(spark, rows)).orderBy("rank").collect()]
    assert got == [(1, 3202, 9), (2, 3206, 7), (3, 3201, 5), (4, 3203, 5), (5, 3207, 5)]


def test_flags_a_spike_and_a_negative_count(spark):
    start = date(2021, 1, 1)
    rows = [{"tanggal": str(start + timedelta(days=d)), "kode_prov": 32, "kode_kab": 3201,
             "closecontact_dikarantina": 20 + d % 3} for d in range(40)]
    rows[35]["closecontact_dikarantina"] = 400
    rows[20]["suspect_meninggal"] = -2
    flags = {r.report_date.isoformat(): r.reason for r in analytics.flag_anomalous_reports(recap_rows(spark, rows)).collect()}
    assert flags == {str(start + timedelta(days=35)): "outlier", str(start + timedelta(days=20)): "negative_count"}


def test_forecast_extends_a_linear_trend(spark):
    start = date(2021, 1, 1)
    rows = [{"tanggal": str(start + timedelta(days=d)), "kode_prov": 32, "kode_kab": 3201,
             "closecontact_dikarantina": 10 + 2 * d} for d in range(30)]
    out = analytics.forecast_province_totals(recap_rows(spark, rows), horizon_days=3)
    got = [(r.forecast_date.isoformat(), r.forecast_total) for r in out.where("case_id = 1").orderBy("horizon_day").collect()]
    assert got == [(str(start + timedelta(days=29 + h)), 10.0 + 2 * (29 + h)) for h in (1, 2, 3)]


def test_fetch_keeps_one_row_per_request_with_status_body_and_error(spark):
    # The transport and its answers are made up for the test; no request leaves the process.
    def transport(url, timeout):
        if url.endswith("/ok"):
            return 200, '{"data": {"content": []}}', None
        if url.endswith("/down"):
            return 503, "<html>unavailable</html>", "HTTP 503"
        return None, None, "timeout"

    urls = spark.createDataFrame([("http://feed.test/ok", 1), ("http://feed.test/down", 2), ("http://feed.test/slow", 3)],
                                 "request_url string, endpoint_id bigint")
    got = {r.endpoint_id: (r.http_status, r.error) for r in fetch_urls(urls, transport=transport).collect()}
    assert got == {1: (200, None), 2: (503, "HTTP 503"), 3: (None, "timeout")}


def test_endpoints_are_fetched_by_several_tasks_at_normalized_urls(spark):
    # The transport answers with the number of its task; no request leaves the process.
    def transport(url, timeout):
        from pyspark import TaskContext

        return 200, str(TaskContext.get().partitionId()), None

    endpoints = spark.createDataFrame([(i, f"  HTTP://Feed.TEST/Path/{i} ") for i in range(40)], "endpoint_id long, base_url string").coalesce(1)
    got = fetch_endpoints(endpoints, transport=transport, tasks=8).collect()
    assert {(r.endpoint_id, r.request_url) for r in got} == {(i, f"http://feed.test/Path/{i}") for i in range(40)} and len(got) == 40
    assert len({r.body for r in got}) == 8


def test_anomaly_baselines_share_one_sort(spark, golden):
    plan = analytics.flag_anomalous_reports(golden)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1
