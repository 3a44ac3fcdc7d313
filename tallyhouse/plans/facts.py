"""The five fact tables: status totals by place and period.

Every fact is the same computation at a different grain::

    staged rows -> (place, period, nine measures) summed -> one row per measure -> gapless ids

The wide measures are summed *before* they are turned into rows, so the shuffle
carries one partially aggregated row per (place, period) and map task instead of
nine rows per staged row.  A province holding a large share of the rows is
collapsed by the map-side partial aggregation before anything is exchanged.

Semantics kept from the warehouse's definition:

* rows with a null place or null report day add nothing to that grain (a row
  without a district still counts for its province);
* null measure values add nothing, an all-null group totals 0, repeated staged
  rows count each time, totals are exact 64-bit sums;
* a non-null report day that is not a valid ``yyyy-MM-dd`` date fails the job;
* ids number the rows 1..N in (place, case_id, period) order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import checked_day_text, month_of_day_text, year_of_day_text
from tallyhouse.functions.measures import measure_columns
from tallyhouse.operators.keys import rows_before
from tallyhouse.operators.materialize import materialize
from tallyhouse.operators.reshape import stack_measures


@dataclass(frozen=True)
class Grain:
    """One fact grain: the staged place column, its warehouse name, and the period."""

    table: str
    place: str
    place_out: str
    period: str  # "date", "month" or "year"

    def period_text(self, day_text: Column) -> Column:
        """The period as text: ``yyyy-MM-dd``, ``yyyy-MM`` or ``yyyy``."""
        if self.period == "date":
            return day_text
        if self.period == "month":
            return month_of_day_text(day_text)
        return year_of_day_text(day_text)

    def period_value(self, day_text: Column) -> Column:
        """The period as the fact stores it (a date for days, text otherwise)."""
        if self.period == "date":
            return F.to_date(day_text, "yyyy-MM-dd")
        return self.period_text(day_text)


DAILY_PROVINCE = Grain("daily_province", "kode_prov", "province_id", "date")
MONTHLY_PROVINCE = Grain("monthly_province", "kode_prov", "province_id", "month")
YEARLY_PROVINCE = Grain("yearly_province", "kode_prov", "province_id", "year")
MONTHLY_DISTRICT = Grain("monthly_district", "kode_kab", "district_id", "month")
YEARLY_DISTRICT = Grain("yearly_district", "kode_kab", "district_id", "year")

GRAINS = {g.table: g for g in (DAILY_PROVINCE, MONTHLY_PROVINCE, YEARLY_PROVINCE, MONTHLY_DISTRICT, YEARLY_DISTRICT)}
PROVINCE_GRAINS = (DAILY_PROVINCE, MONTHLY_PROVINCE, YEARLY_PROVINCE)
DISTRICT_GRAINS = (MONTHLY_DISTRICT, YEARLY_DISTRICT)


def _measures(recap: DataFrame, measures: Sequence[str] | None) -> list[str]:
    return list(measures) if measures is not None else measure_columns(recap.columns)


def _sums(measures: Sequence[str]) -> list[Column]:
    return [F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures]


def wide_totals(recap: DataFrame, grain: Grain, measures: Sequence[str] | None = None) -> DataFrame:
    """One row per observed (place, period) with each measure summed: place_out, period, measures...

    The report day is validated on every row with a non-null day.  Rows with a
    null place are dropped only after the aggregation, through a count that the
    optimizer cannot push into the scan, so an invalid day fails the job even on
    a row without a place.
    """
    ms = _measures(recap, measures)
    day = checked_day_text(F.col("tanggal"))
    return (
        recap.where(F.col("tanggal").isNotNull())
        .select(F.col(grain.place).alias("_place"), grain.period_value(day).alias(grain.period), *ms)
        .groupBy("_place", grain.period)
        .agg(F.count("_place").alias("_placed"), *_sums(ms))
        .where(F.col("_placed") > 0)
        .select(F.col("_place").cast("int").alias(grain.place_out), grain.period, *ms)
    )


def long_totals(wide: DataFrame, grain: Grain, measures: Sequence[str]) -> DataFrame:
    """Turn (place, period, measures...) into (place, case_id, period, total)."""
    return wide.select(grain.place_out, grain.period, stack_measures(measures)).select(
        grain.place_out, "case_id", grain.period, "total"
    )


def number_fact(wide: DataFrame, grain: Grain, measures: Sequence[str]) -> DataFrame:
    """Turn materialised wide totals of one grain into the numbered fact.

    Every observed (place, period) yields one row per measure, so the rows of a
    place form ``len(measures)`` blocks (one per case_id) of ``n`` periods each.
    The wide rows are numbered by period inside their place (a window
    partitioned by place, bounded by the calendar) and each place is shifted by
    the rows of the places before it; the id of (place, case_id, period) then
    follows arithmetically, so the sort handles one row per (place, period)
    instead of one per fact row.
    """
    place, period = grain.place_out, grain.period
    by_period = Window.partitionBy(place).orderBy(F.col(period).asc_nulls_last())
    numbered = wide.withColumn("_rn", F.row_number().over(by_period))
    periods = wide.groupBy(place).agg(F.count(F.lit(1)).alias("_n"))
    long = numbered.join(rows_before(periods, place, "_n", "_before"), place).select(
        place, period, "_rn", "_n", "_before", stack_measures(measures)
    )
    first = F.col("_before") * len(measures) + (F.col("case_id") - 1) * F.col("_n")
    return long.select(
        (first + F.col("_rn")).cast("bigint").alias("id"),
        place,
        "case_id",
        period,
        "total",
    )


def fact_table(recap: DataFrame, grain: Grain, measures: Sequence[str] | None = None) -> DataFrame:
    """The fact of ``grain``: id, place, case_id, period, total.

    The aggregated totals (one row per place and period, far smaller than the
    staged table) are materialised once so that numbering them does not scan
    the staged table a second time.
    """
    ms = _measures(recap, measures)
    return number_fact(materialize(wide_totals(recap, grain, ms)), grain, ms)


def facts_from_one_scan(
    recap: DataFrame,
    grains: Sequence[Grain] = tuple(GRAINS.values()),
    measures: Sequence[str] | None = None,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> dict[str, DataFrame]:
    """Several facts from a single scan and shuffle of the staged table, keyed by table name.

    ``keep`` stores the aggregated totals (by default in the shared folder; a
    job's :class:`~tallyhouse.operators.materialize.Scratch` removes them when
    the job is done).
    """
    ms = _measures(recap, measures)
    wide = keep(all_grains_wide(recap, grains, ms))
    out = {}
    for g in grains:
        one = wide.where(F.col("grain") == g.table).select(
            F.col("place_id").alias(g.place_out),
            (F.to_date("period", "yyyy-MM-dd") if g.period == "date" else F.col("period")).alias(g.period),
            *ms,
        )
        out[g.table] = number_fact(one, g, ms)
    return out


def daily_province(recap: DataFrame) -> DataFrame:
    return fact_table(recap, DAILY_PROVINCE)


def monthly_province(recap: DataFrame) -> DataFrame:
    return fact_table(recap, MONTHLY_PROVINCE)


def yearly_province(recap: DataFrame) -> DataFrame:
    return fact_table(recap, YEARLY_PROVINCE)


def monthly_district(recap: DataFrame) -> DataFrame:
    return fact_table(recap, MONTHLY_DISTRICT)


def yearly_district(recap: DataFrame) -> DataFrame:
    return fact_table(recap, YEARLY_DISTRICT)


def all_grains_wide(
    recap: DataFrame, grains: Sequence[Grain] = tuple(GRAINS.values()), measures: Sequence[str] | None = None
) -> DataFrame:
    """Wide totals of several grains from a single scan: grain, place_id, period (text), measures...

    Each staged row is expanded once per grain before the partial aggregation, so
    the table is read once and shuffled once for all grains together.
    """
    ms = _measures(recap, measures)
    day = checked_day_text(F.col("tanggal"))
    base = recap.where(F.col("tanggal").isNotNull()).select("kode_prov", "kode_kab", day.alias("_day"), *ms)
    keys = F.array(
        *[
            F.struct(
                F.lit(g.table).alias("grain"),
                F.col(g.place).alias("place"),
                g.period_text(F.col("_day")).alias("period"),
            )
            for g in grains
        ]
    )
    return (
        base.select(F.inline(keys), *ms)
        .groupBy("grain", "place", "period")
        .agg(F.count("place").alias("_placed"), *_sums(ms))
        .where(F.col("_placed") > 0)
        .select("grain", F.col("place").cast("int").alias("place_id"), "period", *ms)
    )


def all_grains(
    recap: DataFrame, grains: Sequence[Grain] = tuple(GRAINS.values()), measures: Sequence[str] | None = None
) -> DataFrame:
    """Every grain's totals from one scan, as one long result: grain, place_id, case_id, period, total."""
    ms = _measures(recap, measures)
    return all_grains_wide(recap, grains, ms).select("grain", "place_id", "period", stack_measures(ms)).select(
        "grain", "place_id", "case_id", "period", "total"
    )


# Reference SQL (DuckDB).  Builds the long table with one UNION ALL branch per measure
# (nulls kept), then sums and numbers it like the warehouse defines.
_LONG_SQL = " UNION ALL ".join(
    f"SELECT kode_prov, kode_kab, d, {i} AS case_id, {m} AS v FROM base"
    for i, m in enumerate(
        [
            "closecontact_dikarantina",
            "closecontact_discarded",
            "closecontact_meninggal",
            "probable_diisolasi",
            "probable_discarded",
            "probable_meninggal",
            "suspect_diisolasi",
            "suspect_discarded",
            "suspect_meninggal",
        ],
        start=1,
    )
)

_FACT_SQL_TEMPLATE = """
WITH base AS (
  SELECT *, CAST(strptime(tanggal, '%Y-%m-%d') AS DATE) AS d FROM recap_daily WHERE tanggal IS NOT NULL
), long AS ({long})
SELECT CAST(row_number() OVER (ORDER BY {place}, case_id, {period}) AS BIGINT) AS id,
       CAST({place} AS INTEGER) AS {place_out}, CAST(case_id AS INTEGER) AS case_id, {period} AS {period_name},
       CAST(coalesce(sum(v), 0) AS BIGINT) AS total
FROM (SELECT *, {period_expr} AS {period} FROM long WHERE {place} IS NOT NULL)
GROUP BY {place}, case_id, {period}
"""

DAILY_PROVINCE_SQL = _FACT_SQL_TEMPLATE.format(
    long=_LONG_SQL, place="kode_prov", place_out="province_id", period="p", period_name="date", period_expr="d"
)
MONTHLY_PROVINCE_SQL = _FACT_SQL_TEMPLATE.format(
    long=_LONG_SQL, place="kode_prov", place_out="province_id", period="p", period_name="month",
    period_expr="strftime(d, '%Y-%m')",
)
YEARLY_PROVINCE_SQL = _FACT_SQL_TEMPLATE.format(
    long=_LONG_SQL, place="kode_prov", place_out="province_id", period="p", period_name="year",
    period_expr="strftime(d, '%Y')",
)
MONTHLY_DISTRICT_SQL = _FACT_SQL_TEMPLATE.format(
    long=_LONG_SQL, place="kode_kab", place_out="district_id", period="p", period_name="month",
    period_expr="strftime(d, '%Y-%m')",
)
YEARLY_DISTRICT_SQL = _FACT_SQL_TEMPLATE.format(
    long=_LONG_SQL, place="kode_kab", place_out="district_id", period="p", period_name="year",
    period_expr="strftime(d, '%Y')",
)

ALL_FACTS_ONE_PASS_SQL = f"""
WITH base AS (
  SELECT *, CAST(strptime(tanggal, '%Y-%m-%d') AS DATE) AS d FROM recap_daily WHERE tanggal IS NOT NULL
), long AS ({_LONG_SQL}),
g AS (
  SELECT 'daily_province' AS grain, kode_prov AS place, strftime(d, '%Y-%m-%d') AS period, case_id, v FROM long
  UNION ALL SELECT 'monthly_province', kode_prov, strftime(d, '%Y-%m'), case_id, v FROM long
  UNION ALL SELECT 'yearly_province', kode_prov, strftime(d, '%Y'), case_id, v FROM long
  UNION ALL SELECT 'monthly_district', kode_kab, strftime(d, '%Y-%m'), case_id, v FROM long
  UNION ALL SELECT 'yearly_district', kode_kab, strftime(d, '%Y'), case_id, v FROM long
)
SELECT grain, CAST(place AS INTEGER) AS place_id, CAST(case_id AS INTEGER) AS case_id, period,
       CAST(coalesce(sum(v), 0) AS BIGINT) AS total
FROM g WHERE place IS NOT NULL GROUP BY grain, place, case_id, period
"""
