"""Dashboard tables on small staged tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from tallyhouse.plans.dashboard import detect_waves, district_dashboard
from tests.conftest import recap_rows


def report(day: str, n: int, prov: int | None = 32, kab: int = 3201, name: str | None = "Alder") -> dict:
    return {"tanggal": day, "kode_prov": prov, "nama_prov": "North", "kode_kab": kab, "nama_kab": name, "suspect_meninggal": n}


def test_dashboard_follows_calendar_months_and_keeps_districts_whole(spark):
    rows = [report("2020-12-03", 4), report("2021-01-05", 5, name="alder "), report("2021-01-06", -1, prov=33), report("2021-03-01", 2)]
    rows.append(report("2021-03-01", 7, prov=None, kab=9901, name=None))
    got = {(r.district_id, r.month): r for r in district_dashboard(recap_rows(spark, rows)).where("case_id = 9").collect()}
    values = {k: (r.total, r.previous_total, r.running_total) for k, r in got.items()}
    assert values == {(3201, "2020-12"): (4, None, 4), (3201, "2021-01"): (4, 4, 8), (3201, "2021-03"): (2, None, 10), (9901, "2021-03"): (7, None, 7)}
    assert {(r.province_id, r.province_name, r.district_name) for k, r in got.items() if k[0] == 3201} == {(32, "North", "Alder")}
    assert got[9901, "2021-03"].province_id is None and got[9901, "2021-03"].status_detail == "suspect_meninggal"


def test_waves_are_found_where_they_were_put(spark):
    first = dt.date(2021, 1, 1)

    def events(k: int) -> int:
        if 50 <= k < 90:
            return 100 - abs(k - 70) * 2
        return 90 if 200 <= k < 240 else 60 if k == 150 else 1

    rows = [report(str(first + dt.timedelta(k)), events(k)) for k in range(300) if k not in (60, 61)]
    rows += [report(str(first + dt.timedelta(k)), 5, prov=33) for k in range(60)]
    got = detect_waves(recap_rows(spark, rows)).orderBy("province_id", "wave").collect()
    assert [(r.province_id, r.wave) for r in got] == [(32, 1), (32, 2)]
    for r, (began, ended) in zip(got, ((50, 90), (200, 240))):
        assert 0 <= (r.began - first).days - began <= 3 and 0 <= (r.ended - first).days - ended <= 6
        span = range((r.began - first).days, (r.ended - first).days + 1)
        assert r.suspect_meninggal == sum(events(k) for k in span if k not in (60, 61)) and r.probable_meninggal == 0
    assert (got[0].peaked - first).days == 73 and got[1].peak == 90
    assert detect_waves(recap_rows(spark, [])).count() == 0
