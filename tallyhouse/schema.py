"""Declared schemas and table specifications of the staging area and the warehouse.

The staged wide table holds one row per district and report day as delivered by the
feed.  Its nine detail columns (``<family>_<detail>``) are the measures of the
warehouse; the family totals and the confirmation columns never reach a fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Column order of the staged wide table, as delivered by the feed.
RECAP_COLUMNS = [
    "CLOSECONTACT",
    "CONFIRMATION",
    "PROBABLE",
    "SUSPECT",
    "closecontact_dikarantina",
    "closecontact_discarded",
    "closecontact_meninggal",
    "confirmation_meninggal",
    "confirmation_sembuh",
    "kode_kab",
    "kode_prov",
    "nama_kab",
    "nama_prov",
    "probable_diisolasi",
    "probable_discarded",
    "probable_meninggal",
    "suspect_diisolasi",
    "suspect_discarded",
    "suspect_meninggal",
    "tanggal",
]

# Columns of the staged table that hold text; every other staged column is a 64-bit count or code.
RECAP_TEXT_COLUMNS = ("nama_kab", "nama_prov", "tanggal")

RECAP_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType() if c in RECAP_TEXT_COLUMNS else T.LongType(), True)
        for c in RECAP_COLUMNS
    ]
)

# Status families whose detail columns are measures (matched without regard to case).
MEASURE_FAMILIES = ("closecontact", "probable", "suspect")

# The nine measures of the staged table in column order; case_id is the position from 1.
DEFAULT_MEASURES = [
    "closecontact_dikarantina",
    "closecontact_discarded",
    "closecontact_meninggal",
    "probable_diisolasi",
    "probable_discarded",
    "probable_meninggal",
    "suspect_diisolasi",
    "suspect_discarded",
    "suspect_meninggal",
]

# Longest name a warehouse VARCHAR column accepts, and the 32-bit integer range of its INT columns.
MAX_NAME_LENGTH = 255
INT32_MIN = -2147483648
INT32_MAX = 2147483647

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType(), True),
        T.StructField("endpoint_id", T.LongType(), True),
        T.StructField("request_url", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

CASE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType(), True),
        T.StructField("status_name", T.StringType(), True),
        T.StructField("status_detail", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its columns in order, its key and its name columns."""

    name: str
    ddl: str
    key: tuple[str, ...]
    names: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in self.ddl.split(",")]


CASE_TABLE = TableSpec("case_table", "id int, status_name string, status_detail string", ("id",))
PROVINCE_TABLE = TableSpec(
    "province_table", "province_id int, province_name string", ("province_id",), ("province_name",)
)
DISTRICT_TABLE = TableSpec(
    "district_table",
    "district_id int, province_id int, district_name string",
    ("district_id",),
    ("district_name",),
)
DAILY_PROVINCE = TableSpec(
    "daily_province", "id bigint, province_id int, case_id int, date date, total bigint", ("id",)
)
MONTHLY_PROVINCE = TableSpec(
    "monthly_province", "id bigint, province_id int, case_id int, month string, total bigint", ("id",)
)
YEARLY_PROVINCE = TableSpec(
    "yearly_province", "id bigint, province_id int, case_id int, year string, total bigint", ("id",)
)
MONTHLY_DISTRICT = TableSpec(
    "monthly_district", "id bigint, district_id int, case_id int, month string, total bigint", ("id",)
)
YEARLY_DISTRICT = TableSpec(
    "yearly_district", "id bigint, district_id int, case_id int, year string, total bigint", ("id",)
)

DIMENSION_SPECS = (CASE_TABLE, PROVINCE_TABLE, DISTRICT_TABLE)
FACT_SPECS = (DAILY_PROVINCE, MONTHLY_PROVINCE, YEARLY_PROVINCE, MONTHLY_DISTRICT, YEARLY_DISTRICT)
WAREHOUSE_SPECS = DIMENSION_SPECS + FACT_SPECS
SPECS = {spec.name: spec for spec in WAREHOUSE_SPECS}
