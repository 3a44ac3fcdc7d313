"""Report versions, outages and estimates of final totals, from responses that are polled again and again."""

from __future__ import annotations

import json
import random
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import history
from tallyhouse.schema import PAYLOAD_SCHEMA
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources.tables import open_table
from tallyhouse.streaming import jobs as streams
from tallyhouse.streaming import outages

DAYS = ["2022-10-01", "2022-10-02", "2022-13-01", None]


@pytest.fixture(scope="module")
def polls() -> list[tuple]:
    """Made-up responses of two endpoints over a few days: revisions, withdrawals, failures and equal fetch times."""
    r, rows, now = random.Random(11), [], datetime(2022, 10, 3)
    for i in range(400):
        now += timedelta(minutes=r.choice([0, 7, 25, 25, 90]))
        url = r.choice("aaab")
        records = [
            {"kode_kab": r.choice([1, 1, 1, 2, None]), "tanggal": r.choice(DAYS), "suspect_meninggal": r.choice([3, 3, 3, 4, None, "5"]), "CLOSECONTACT": i}
            for _ in range(r.choice([0, 1, 2, 2]))
        ]
        body = json.dumps({"data": {"content": records}})
        status, body = r.choice([(200, body)] * 8 + [(200, body[:-3]), (500, "<html/>"), (None, None), (200, '{"data": null}')])
        rows.append((1000 + i, 1 if url == "a" else r.choice([1, 2]), url, now, status, body, None))
    return rows


def counted(row: tuple):
    try:
        content = json.loads(row[5])["data"]["content"] if row[4] == 200 else None
        return content if isinstance(content, list) else None
    except (ValueError, TypeError):
        return None


def test_report_history_equals_brute_force(spark, polls):
    used: dict = defaultdict(dict)
    for row in polls:
        if counted(row) is not None:
            used[row[2]][row[3]] = counted(row)  # the largest payload_id of a fetch time comes last
    expected = set()
    for url, responses in used.items():
        times, before = sorted(responses), {}
        for at, following in zip(times, [*times[1:], None]):
            reports: dict = defaultdict(int)
            for rec in responses[at]:
                if rec["kode_kab"] and rec["tanggal"] in DAYS[:2]:
                    value = rec["suspect_meninggal"]
                    reports[rec["kode_kab"], rec["tanggal"]] += value if isinstance(value, int) else 0
            now = {}
            for key, total in reports.items():
                start = before[key][1] if key in before and before[key][0] == total else at
                expected.discard((url, *key, start, at, total))
                expected.add((url, *key, start, following, total))
                now[key] = (total, start)
            before = now
    got = history.report_history(spark.createDataFrame(polls, PAYLOAD_SCHEMA).repartition(5)).collect()
    assert {(r.request_url, r.district_id, str(r.report_date), r.valid_from, r.valid_to, r.suspect_meninggal) for r in got} == expected
    assert len(got) == len(expected) and all(r.probable_discarded == 0 for r in got)


def expected_outages(polls: list[tuple]) -> set:
    found, ends = {}, defaultdict(lambda: None)
    for row in sorted(polls, key=lambda x: (x[1], x[3], x[0])):
        endpoint, usable = row[1], counted(row) is not None
        current = ends[endpoint]
        if current is not None and usable:
            found[current][3] = row[3]
        if usable:
            ends[endpoint] = None
        elif current is None:
            ends[endpoint] = row[0]
            found[row[0]] = [endpoint, row[0], row[3], None, 1]
        else:
            found[current][4] += 1
    return set(map(tuple, found.values()))


@pytest.mark.parametrize("batches", [1, 6])
def test_outages_do_not_depend_on_arrival_order(spark, polls, batches):
    folder = tempfile.mkdtemp(prefix="tallyhouse-polls-")
    store = TableStore(spark, folder + "/state")
    rows = random.Random(batches).sample(polls, len(polls))
    for i in range(batches):
        spark.createDataFrame(rows[i::batches], PAYLOAD_SCHEMA).coalesce(1).write.parquet(f"{folder}/in/{i}")
        if i in (batches // 2, batches - 1):  # two runs over one checkpoint, with a compaction between
            outages.track_outages(streams.stream_source(spark, folder + "/in/*", 1), store, folder + "/checkpoint")
            if i < batches - 1:
                outages.compact_outages(store)
    assert {tuple(r) for r in outages.outages_result(store).collect()} == expected_outages(polls)


def test_estimates_are_closer_to_the_final_totals_than_the_reports(spark, data_root):
    versions = history.report_history(open_table(spark, f"{data_root}/sf0.1", "recap_polls")).cache()
    final = history.reporting_triangle(versions, F.lit("2023-03-01").cast("date"), 28).where("age = 28")
    final = final.select(*history.REPORT, history.stack_measures(history.MEASURES)).withColumnRenamed("total", "final")
    missed = defaultdict(float)
    for as_of in ("2022-11-24", "2022-12-01", "2022-12-15"):
        got = history.nowcast(versions, as_of).where("age <= 7").join(final, [*history.REPORT, "case_id"])
        sums = got.agg(F.sum("reported"), F.sum("estimate"), F.sum("final")).head()
        missed["reported"] += abs(sums[0] - sums[2])
        missed["estimate"] += abs(sums[1] - sums[2])
    assert missed["estimate"] < 0.6 * missed["reported"], dict(missed)
    assert history.nowcast(versions.limit(0)).count() == 0
