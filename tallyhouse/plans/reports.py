"""Reports derived from the facts: previews, row counts, rollups and reconciliations.

Each report reads the staged table once where it can and aggregates before it
shuffles; none of them collects data on the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import checked_day_text, is_valid_day, month_of_day_text, parse_report_day
from tallyhouse.functions.measures import measure_columns, status_rows
from tallyhouse.operators.joins import join_status
from tallyhouse.operators.materialize import materialize
from tallyhouse.operators.reshape import melt, stack_measures, unpivot_measures
from tallyhouse.plans import facts as fx
from tallyhouse.plans.dimensions import case_table


def unpivot_staged(recap: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Long form of the staged table: nine rows per staged row, nulls kept.

    Only the measure columns are turned into rows (status name and case id come
    from their position), so no other column is unpivoted and filtered away.
    """
    ms = list(measures) if measures is not None else measure_columns(recap.columns)
    return unpivot_measures(recap, ["kode_prov", "kode_kab", "tanggal"], ms)


def date_labels(recap: DataFrame) -> DataFrame:
    """Each distinct non-null report day with its date, month and year labels; an invalid day fails."""
    days = recap.select("tanggal").where(F.col("tanggal").isNotNull()).distinct()
    parsed = parse_report_day(F.col("tanggal"))
    return days.select(
        "tanggal",
        parsed.alias("report_date"),
        F.date_format(parsed, "yyyy-MM").alias("month"),
        F.date_format(parsed, "yyyy").alias("year"),
    )


def fact_preview(recap: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` rows by id of each fact, in one long table.

    Ids follow (place, case_id, period), so the first rows in that order are found
    as a top-k of each fact and only they are numbered.
    """
    order = ["place_id", "case_id", "period"]
    totals = materialize(fx.all_grains_wide(recap))
    ms = measure_columns(recap.columns)
    parts = []
    for name in fx.GRAINS:
        long = totals.where(F.col("grain") == name).select("place_id", "period", stack_measures(ms))
        number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        parts.append(long.orderBy(*order).limit(rows).select(F.lit(name).alias("table_name"), number.alias("id"), *order, "total"))
    return reduce(DataFrame.unionByName, parts)


def distinct_totals(recap: DataFrame) -> DataFrame:
    """Distinct total values of the monthly district fact and how many fact rows carry each."""
    wide = fx.wide_totals(recap, fx.MONTHLY_DISTRICT)
    ms = measure_columns(recap.columns)
    long = fx.long_totals(wide, fx.MONTHLY_DISTRICT, ms)
    return long.groupBy("total").agg(F.count(F.lit(1)).alias("fact_rows"))


def table_row_counts(recap: DataFrame) -> DataFrame:
    """Row counts of the eight warehouse tables from one scan of the staged table.

    Each staged row is expanded into one (table, place, period) key per table
    (the dimensions use an empty period), and the distinct keys are counted per
    table; a fact holds one row per status for each of its keys.  Every
    non-null report day is validated on the way, as the facts would.
    """
    spark = recap.sparkSession
    n_status = len(status_rows(recap.columns))
    day = checked_day_text(F.col("tanggal"))
    keys = [
        F.struct(F.lit(g.table).alias("t"), F.col(g.place).alias("place"), g.period_text(day).alias("period"))
        for g in fx.GRAINS.values()
    ] + [
        F.struct(F.lit("province_table").alias("t"), F.col("kode_prov").alias("place"), F.lit("").alias("period")),
        F.struct(F.lit("district_table").alias("t"), F.col("kode_kab").alias("place"), F.lit("").alias("period")),
    ]
    distinct_keys = (
        recap.select(F.inline(F.array(*keys)))
        .where(F.col("place").isNotNull() & F.col("period").isNotNull())
        .groupBy("t")
        .agg(F.count_distinct("place", "period").alias("n"))
    )
    tables = spark.createDataFrame(
        [(t, 0 if t in ("province_table", "district_table") else 1) for t in ["case_table", "province_table", "district_table", *fx.GRAINS]],
        "table_name string, is_fact int",
    )
    return tables.join(distinct_keys, tables["table_name"] == distinct_keys["t"], "left").select(
        "table_name",
        F.when(F.col("table_name") == "case_table", F.lit(n_status))
        .when(F.col("is_fact") == 1, F.coalesce(F.col("n"), F.lit(0)) * F.lit(n_status))
        .otherwise(F.coalesce(F.col("n"), F.lit(0)))
        .cast("bigint")
        .alias("row_count"),
    )


def period_consistency(recap: DataFrame) -> DataFrame:
    """Daily, monthly and yearly province facts rolled up to years, side by side with the yearly fact."""
    facts = fx.facts_from_one_scan(recap, fx.PROVINCE_GRAINS)
    keys = ["province_id", "case_id", "year"]
    daily = (
        facts["daily_province"]
        .groupBy("province_id", "case_id", F.date_format("date", "yyyy").alias("year"))
        .agg(F.sum("total").alias("daily_sum"))
    )
    monthly = (
        facts["monthly_province"]
        .groupBy("province_id", "case_id", F.substring("month", 1, 4).alias("year"))
        .agg(F.sum("total").alias("monthly_sum"))
    )
    yearly = facts["yearly_province"].select(*keys, F.col("total").alias("yearly_total"))
    return (
        yearly.join(daily, keys, "left")
        .join(monthly, keys, "left")
        .select(
            *keys,
            F.coalesce("daily_sum", F.lit(0)).alias("daily_sum"),
            F.coalesce("monthly_sum", F.lit(0)).alias("monthly_sum"),
            "yearly_total",
        )
    )


def rollup_reconciliation(recap: DataFrame) -> DataFrame:
    """Province-month-status totals that differ from the sum over rows that carry a district code.

    One scan and one aggregation: each measure is summed twice per (province,
    month), once over all rows and once over rows with a district code.
    """
    ms = measure_columns(recap.columns)
    day = checked_day_text(F.col("tanggal"))
    has_district = F.col("kode_kab").isNotNull()
    aggs = [F.count("kode_prov").alias("_placed")]
    for i, m in enumerate(ms):
        aggs.append(F.coalesce(F.sum(m), F.lit(0)).alias(f"p{i}"))
        aggs.append(F.coalesce(F.sum(F.when(has_district, F.col(m))), F.lit(0)).alias(f"d{i}"))
    wide = (
        recap.where(F.col("tanggal").isNotNull())
        .select("kode_prov", "kode_kab", month_of_day_text(day).alias("month"), *ms)
        .groupBy("kode_prov", "month")
        .agg(*aggs)
        .where(F.col("_placed") > 0)
    )
    args = []
    for i in range(len(ms)):
        args += [F.lit(i + 1), F.col(f"p{i}"), F.col(f"d{i}")]
    long = wide.select(
        F.col("kode_prov").cast("int").alias("province_id"),
        "month",
        F.stack(F.lit(len(ms)), *args).alias("case_id", "province_total", "district_sum"),
    )
    return long.where(F.col("province_total") != F.col("district_sum")).select(
        "province_id",
        F.col("case_id").cast("int").alias("case_id"),
        "month",
        "province_total",
        "district_sum",
        (F.col("province_total") - F.col("district_sum")).alias("difference"),
    )


def yearly_family_totals(recap: DataFrame) -> DataFrame:
    """Yearly province totals rolled up from status details to their family (the status name)."""
    ms = measure_columns(recap.columns)
    long = melt(fx.wide_totals(recap, fx.YEARLY_PROVINCE, ms), ["province_id", "year"], ms)
    return (
        join_status(long, case_table(recap))
        .groupBy("province_id", "status_name", "year")
        .agg(F.sum("total").alias("total"))
    )


def negative_corrections(recap: DataFrame) -> DataFrame:
    """Negative measure values (corrections) per status and month: how many rows and their sum."""
    ms = measure_columns(recap.columns)
    aggs = []
    for i, m in enumerate(ms):
        neg = F.col(m) < 0
        aggs.append(F.count_if(neg).alias(f"n{i}"))
        aggs.append(F.sum(F.when(neg, F.col(m))).alias(f"s{i}"))
    wide = (
        recap.where(is_valid_day("tanggal"))
        .select(month_of_day_text("tanggal").alias("month"), *ms)
        .groupBy("month")
        .agg(*aggs)
    )
    args = []
    for i in range(len(ms)):
        args += [F.lit(i + 1), F.col(f"n{i}"), F.col(f"s{i}")]
    return (
        wide.select("month", F.stack(F.lit(len(ms)), *args).alias("case_id", "negative_rows", "negative_sum"))
        .where(F.col("negative_rows") > 0)
        .select(F.col("case_id").cast("int").alias("case_id"), "month", "negative_rows", "negative_sum")
    )


# Reference SQL (DuckDB) over the staged table registered as ``recap_daily``.
_MEASURES_SQL = [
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

UNPIVOT_MEASURES_SQL = " UNION ALL ".join(
    f"SELECT kode_prov, kode_kab, tanggal, '{m}' AS status_detail, {i} AS case_id, {m} AS total FROM recap_daily"
    for i, m in enumerate(_MEASURES_SQL, start=1)
)

DATE_LABELS_SQL = """
SELECT tanggal, CAST(strptime(tanggal, '%Y-%m-%d') AS DATE) AS report_date,
       strftime(strptime(tanggal, '%Y-%m-%d'), '%Y-%m') AS month, strftime(strptime(tanggal, '%Y-%m-%d'), '%Y') AS year
FROM (SELECT DISTINCT tanggal FROM recap_daily WHERE tanggal IS NOT NULL)
"""

NEGATIVE_CORRECTIONS_SQL = f"""
WITH long AS ({UNPIVOT_MEASURES_SQL})
SELECT CAST(case_id AS INTEGER) AS case_id, substr(tanggal, 1, 7) AS month,
       CAST(count(*) AS BIGINT) AS negative_rows, CAST(sum(total) AS BIGINT) AS negative_sum
FROM long
WHERE total < 0 AND regexp_full_match(tanggal, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(tanggal, '%Y-%m-%d') IS NOT NULL
GROUP BY case_id, substr(tanggal, 1, 7)
"""

ROLLUP_RECONCILIATION_SQL = f"""
WITH base AS (SELECT * FROM recap_daily WHERE tanggal IS NOT NULL AND kode_prov IS NOT NULL
              AND strptime(tanggal, '%Y-%m-%d') IS NOT NULL),
long AS ({" UNION ALL ".join(f"SELECT kode_prov, kode_kab, substr(tanggal, 1, 7) AS month, {i} AS case_id, {m} AS v FROM base" for i, m in enumerate(_MEASURES_SQL, start=1))}),
agg AS (
  SELECT kode_prov, case_id, month, coalesce(sum(v), 0) AS province_total,
         coalesce(sum(v) FILTER (WHERE kode_kab IS NOT NULL), 0) AS district_sum
  FROM long GROUP BY kode_prov, case_id, month
)
SELECT CAST(kode_prov AS INTEGER) AS province_id, CAST(case_id AS INTEGER) AS case_id, month,
       CAST(province_total AS BIGINT) AS province_total, CAST(district_sum AS BIGINT) AS district_sum,
       CAST(province_total - district_sum AS BIGINT) AS difference
FROM agg WHERE province_total <> district_sum
"""

YEARLY_FAMILY_TOTALS_SQL = f"""
WITH base AS (SELECT * FROM recap_daily WHERE tanggal IS NOT NULL AND kode_prov IS NOT NULL
              AND strptime(tanggal, '%Y-%m-%d') IS NOT NULL),
long AS ({" UNION ALL ".join(f"SELECT kode_prov, substr(tanggal, 1, 4) AS year, '{m.split('_')[0]}' AS status_name, {m} AS v FROM base" for m in _MEASURES_SQL)})
SELECT CAST(kode_prov AS INTEGER) AS province_id, status_name, year, CAST(coalesce(sum(v), 0) AS BIGINT) AS total
FROM long GROUP BY kode_prov, status_name, year
"""

TABLE_ROW_COUNTS_SQL = """
WITH base AS (SELECT *, CAST(strptime(tanggal, '%Y-%m-%d') AS DATE) AS d FROM recap_daily WHERE tanggal IS NOT NULL)
SELECT 'case_table' AS table_name, CAST(9 AS BIGINT) AS row_count
UNION ALL SELECT 'province_table', count(DISTINCT kode_prov) FROM recap_daily
UNION ALL SELECT 'district_table', count(DISTINCT kode_kab) FROM recap_daily
UNION ALL SELECT 'daily_province', 9 * count(*) FROM (SELECT DISTINCT kode_prov, d FROM base WHERE kode_prov IS NOT NULL)
UNION ALL SELECT 'monthly_province', 9 * count(*) FROM (SELECT DISTINCT kode_prov, strftime(d, '%Y-%m') FROM base WHERE kode_prov IS NOT NULL)
UNION ALL SELECT 'yearly_province', 9 * count(*) FROM (SELECT DISTINCT kode_prov, strftime(d, '%Y') FROM base WHERE kode_prov IS NOT NULL)
UNION ALL SELECT 'monthly_district', 9 * count(*) FROM (SELECT DISTINCT kode_kab, strftime(d, '%Y-%m') FROM base WHERE kode_kab IS NOT NULL)
UNION ALL SELECT 'yearly_district', 9 * count(*) FROM (SELECT DISTINCT kode_kab, strftime(d, '%Y') FROM base WHERE kode_kab IS NOT NULL)
"""

PERIOD_CONSISTENCY_SQL = f"""
WITH d AS ({fx.DAILY_PROVINCE_SQL}), m AS ({fx.MONTHLY_PROVINCE_SQL}), y AS ({fx.YEARLY_PROVINCE_SQL}),
ds AS (SELECT province_id, case_id, strftime(date, '%Y') AS year, sum(total) AS s FROM d GROUP BY ALL),
ms AS (SELECT province_id, case_id, substr(month, 1, 4) AS year, sum(total) AS s FROM m GROUP BY ALL)
SELECT y.province_id, y.case_id, y.year, CAST(coalesce(ds.s, 0) AS BIGINT) AS daily_sum,
       CAST(coalesce(ms.s, 0) AS BIGINT) AS monthly_sum, y.total AS yearly_total
FROM y LEFT JOIN ds USING (province_id, case_id, year) LEFT JOIN ms USING (province_id, case_id, year)
"""

DISTINCT_TOTALS_SQL = f"""
SELECT total, count(*) AS fact_rows FROM ({fx.MONTHLY_DISTRICT_SQL}) GROUP BY total
"""

FACT_PREVIEW_SQL = f"""
SELECT 'daily_province' AS table_name, id, province_id AS place_id, case_id, strftime(date, '%Y-%m-%d') AS period, total
FROM ({fx.DAILY_PROVINCE_SQL}) WHERE id <= 5
UNION ALL SELECT 'monthly_province', id, province_id, case_id, month, total FROM ({fx.MONTHLY_PROVINCE_SQL}) WHERE id <= 5
UNION ALL SELECT 'yearly_province', id, province_id, case_id, year, total FROM ({fx.YEARLY_PROVINCE_SQL}) WHERE id <= 5
UNION ALL SELECT 'monthly_district', id, district_id, case_id, month, total FROM ({fx.MONTHLY_DISTRICT_SQL}) WHERE id <= 5
UNION ALL SELECT 'yearly_district', id, district_id, case_id, year, total FROM ({fx.YEARLY_DISTRICT_SQL}) WHERE id <= 5
"""
