"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from tallyhouse.schema import RECAP_COLUMNS, RECAP_SCHEMA
from tallyhouse.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="tallyhouse-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def recap_rows(spark, rows: list[dict]):
    """A staged table from partial rows; every count column not given is 0, names and codes as given."""
    full = []
    for r in rows:
        row = {c: 0 for c in RECAP_COLUMNS}
        row.update({"kode_kab": None, "kode_prov": None, "nama_kab": None, "nama_prov": None, "tanggal": None})
        row.update(r)
        full.append(tuple(row[c] for c in RECAP_COLUMNS))
    return spark.createDataFrame(full, RECAP_SCHEMA)


def golden_rows() -> list[dict]:
    """Six staged rows with hand-computed facts (names are invented)."""

    def r(day, prov, pname, kab, kname, cc, sm):
        return {
            "tanggal": day, "kode_prov": prov, "nama_prov": pname, "kode_kab": kab, "nama_kab": kname,
            "closecontact_dikarantina": cc, "suspect_meninggal": sm, "CLOSECONTACT": 999,
        }

    return [
        r("2020-08-05", 32, "North", 3204, "Birch", 10, 1),
        r("2020-08-05", 32, "North", 3273, "Cedar", 5, 0),
        r("2020-08-06", 32, "North", 3204, "Birch", 7, None),
        r("2020-12-31", 32, "North", 3201, "Alder", 0, 2),
        r("2021-01-01", 32, "North", 3201, "Alder", 3, 0),
        r("2021-01-01", 33, "South", 3301, "O'Dell, East", 4, 1),
    ]


@pytest.fixture()
def golden(spark):
    return recap_rows(spark, golden_rows())
