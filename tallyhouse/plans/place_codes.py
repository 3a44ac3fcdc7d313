"""Filling in missing district and province codes, so that the facts count every row's place."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.operators.materialize import materialize


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names in Unicode form NFC, lower-cased."""
    return names.map(lambda n: None if n is None else unicodedata.normalize("NFC", n).lower())


def comparable_name(name: Column) -> Column:
    """A district name without differences of case, spacing, Unicode form or the short form of "kabupaten"."""
    spaced = F.trim(F.regexp_replace(composed(name), r"[\x20\u00a0]+", " "))
    return F.regexp_replace(spaced, r"^kab\. ", "kabupaten ")


def only_value(code: str) -> Column:
    """The value of ``code`` when a group holds exactly one, else null."""
    return F.when(F.min(code) == F.max(code), F.min(code))


def repair_place_codes(recap: DataFrame) -> DataFrame:
    """``recap`` with null codes filled in from other rows of the same place; nothing else changes.

    A district code comes from rows of the same province and district name, a province code from rows of the same
    district code.  Both need those rows to agree on one code, and neither builds on codes filled in here.  Names are
    compared once per spelling, not per row.
    """
    places = materialize(recap.select("kode_prov", "kode_kab", "nama_kab").distinct())
    named = places.where("kode_prov is not null and nama_kab is not null").withColumn("_name", comparable_name(F.col("nama_kab"))).where("_name != ''")
    districts = named.groupBy("kode_prov", "_name").agg(only_value("kode_kab").alias("_kab"))
    spellings = named.where("kode_kab is null").join(districts.where("_kab is not null"), ["kode_prov", "_name"])
    by_name = spellings.select(F.col("kode_prov").alias("_of"), F.col("nama_kab").alias("_spelling"), "_kab")
    by_district = places.groupBy(F.col("kode_kab").alias("_district")).agg(only_value("kode_prov").alias("_prov"))

    rows = recap.join(by_name, F.col("kode_kab").isNull() & (F.col("kode_prov") == F.col("_of")) & (F.col("nama_kab") == F.col("_spelling")), "left")
    rows = rows.join(by_district, F.col("kode_prov").isNull() & (F.col("kode_kab") == F.col("_district")), "left")
    filled = {"kode_kab": F.coalesce("kode_kab", "_kab"), "kode_prov": F.coalesce("kode_prov", "_prov")}
    return rows.select(*[filled.get(c, F.col(c)).alias(c) for c in recap.columns])


# Reference SQL (DuckDB): the codes of each row looked up among all rows.
REPAIR_PLACE_CODES_SQL = """
WITH r AS (
  SELECT *, regexp_replace(trim(regexp_replace(replace(lower(nfc_normalize(nama_kab)), chr(160), ' '), ' +', ' ', 'g')),
                           '^kab\\. ', 'kabupaten ') AS n
  FROM recap_daily
), d AS (
  SELECT kode_prov AS p, n AS dn, min(kode_kab) AS k FROM r
  WHERE kode_prov IS NOT NULL AND kode_kab IS NOT NULL AND n <> '' GROUP BY ALL HAVING count(DISTINCT kode_kab) = 1
), p AS (
  SELECT kode_kab AS pk, min(kode_prov) AS pp FROM r
  WHERE kode_prov IS NOT NULL AND kode_kab IS NOT NULL GROUP BY ALL HAVING count(DISTINCT kode_prov) = 1
)
SELECT r.* EXCLUDE (n) REPLACE (coalesce(r.kode_kab, d.k) AS kode_kab, coalesce(r.kode_prov, p.pp) AS kode_prov)
FROM r LEFT JOIN d ON r.kode_prov = d.p AND r.n = d.dn LEFT JOIN p ON r.kode_kab = p.pk
"""
