"""Facts and dimensions against a direct pandas computation on random staged tables with odd rows."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from tallyhouse.plans import facts
from tallyhouse.schema import DEFAULT_MEASURES, RECAP_COLUMNS, RECAP_SCHEMA


def _random_recap(seed: int, n: int = 300):
    rnd = random.Random(seed)
    # Place codes and names below are made up for the test.
    names = ["Alder", " Alder", "ALDER", "Birch", "Cedar", "O'Dell", "Ñandú", None]
    rows = []
    for _ in range(n):
        prov = rnd.choice([31, 32, 32, 32, None])
        kab = None if rnd.random() < 0.05 else (prov or 33) * 100 + rnd.randint(1, 6)
        day = None if rnd.random() < 0.03 else f"202{rnd.randint(0, 2)}-{rnd.randint(1, 12):02d}-{rnd.randint(1, 28):02d}"
        row = {c: None for c in RECAP_COLUMNS}
        row.update(kode_prov=prov, kode_kab=kab, tanggal=day, nama_prov=rnd.choice(names), nama_kab=rnd.choice(names))
        for m in RECAP_COLUMNS:
            if RECAP_SCHEMA[m].dataType.typeName() == "long" and m not in ("kode_prov", "kode_kab"):
                r = rnd.random()
                row[m] = None if r < 0.1 else (-rnd.randint(1, 5) if r < 0.15 else (3_000_000_000 if r < 0.17 else rnd.randint(0, 50)))
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(dict(row))
    return rows


def _expected_fact(pdf: pd.DataFrame, grain) -> list[tuple]:
    d = pdf[pdf["tanggal"].notna() & pdf[grain.place].notna()].copy()
    if grain.period == "month":
        d["p"] = d["tanggal"].str[:7]
    elif grain.period == "year":
        d["p"] = d["tanggal"].str[:4]
    else:
        d["p"] = d["tanggal"]
    out = []
    keys = sorted({(int(a), b) for a, b in zip(d[grain.place], d["p"])})
    for case_id, m in enumerate(DEFAULT_MEASURES, start=1):
        sums = d.groupby([d[grain.place].astype("int64"), "p"])[m].apply(lambda s: int(sum(int(v) for v in s if pd.notna(v))))
        for place, p in keys:
            out.append((place, case_id, p, sums.get((place, p), 0)))
    out.sort(key=lambda r: (r[0], r[1], r[2]))
    return [(i, *r) for i, r in enumerate(out, start=1)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_facts_equal_a_direct_computation(spark, seed):
    rows = _random_recap(seed)
    recap = spark.createDataFrame([tuple(r[c] for c in RECAP_COLUMNS) for r in rows], RECAP_SCHEMA)
    pdf = pd.DataFrame(rows, columns=RECAP_COLUMNS).astype(object)
    for grain in facts.GRAINS.values():
        got = sorted(
            (r.id, r[grain.place_out], r.case_id, str(r[grain.period]), r.total)
            for r in facts.fact_table(recap, grain).collect()
        )
        assert got == _expected_fact(pdf, grain), grain.table
