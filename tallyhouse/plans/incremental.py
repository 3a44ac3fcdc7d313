"""Following a merge of feed records into the staged table without rebuilding every fact.

A merge only changes the months its records fall in: every replaced staged row
shares its (district, day) with a delivered record.  The staged table is stored with a
folder for each month, so a merge reads the touched months and no others.  Monthly
district totals are stored once; after a merge the totals of the touched months are
computed and added as a new version, and readers take the newest version of each month.  Ids are
numbered over the whole (small) fact when it is read.

Databases that hold copies of the facts can follow with the list of changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_of_day_text
from tallyhouse.functions.measures import measure_columns
from tallyhouse.plans import facts as fx
from tallyhouse.plans import feed_reports
from tallyhouse.plans.feed_reports import upsert_staged
from tallyhouse.sinks.store import TableStore

BY_MONTH = "staging/recap_by_month"
MONTHLY_TOTALS = "totals/monthly_district"


def touched_months(records: DataFrame) -> DataFrame:
    """Months (``yyyy-MM``) that a merge of ``records`` can change."""
    return (
        records.where(F.col("tanggal").isNotNull())
        .select(month_of_day_text("tanggal").alias("month"))
        .distinct()
    )


def store_by_month(store: TableStore, recap: DataFrame) -> None:
    """Store the staged table by report month, with the district totals of all months.

    Rows are dealt out by month and district first, so that a task writes to few folders and a busy month is spread.
    """
    dated = recap.withColumn("month", month_of_day_text("tanggal"))
    store.replace(BY_MONTH, dated.repartitionByRange("month", "kode_kab"), partition_by=("month",))
    store.replace(MONTHLY_TOTALS, fx.wide_totals(recap, fx.MONTHLY_DISTRICT).withColumn("version", F.lit(0)))


def staged_months(store: TableStore, months: list[str]) -> DataFrame:
    """Rows of the stored staged table in ``months``; other months' files are not read."""
    stored = store.read(BY_MONTH)
    return stored.where(F.col("month").cast("string").isin(months)).drop("month")


def refresh_touched_months(store: TableStore, records: DataFrame) -> None:
    """Store new totals for the months that merging ``records`` into the staged table touches, and for no others."""
    months = [r.month for r in touched_months(records).collect()]  # the calendar bounds their number
    touched = staged_months(store, months)
    totals = fx.wide_totals(upsert_staged(touched, records), fx.MONTHLY_DISTRICT, measure_columns(touched.columns))
    store.append(MONTHLY_TOTALS, totals.withColumn("version", F.lit(len(store.live_segments(MONTHLY_TOTALS)))))


def monthly_district(store: TableStore) -> DataFrame:
    """The monthly district fact from the newest stored totals of each month."""
    totals = store.read(MONTHLY_TOTALS)
    newest = totals.groupBy("month").agg(F.max("version").alias("version"))
    current = totals.join(F.broadcast(newest), ["month", "version"]).drop("version")
    return fx.number_fact(current, fx.MONTHLY_DISTRICT, measure_columns(current.columns))


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the five facts that differ between two staged tables, matched by place, status and period.

    ``change`` is insert, delete or update; a side without the row has a null total.
    """
    keys = ["table_name", "place_id", "case_id", "period"]
    old = fx.all_grains(before).withColumnsRenamed({"grain": "table_name", "total": "old_total"})
    new = fx.all_grains(after).withColumnsRenamed({"grain": "table_name", "total": "new_total"})
    change = F.when(F.col("old_total").isNull(), "insert").when(F.col("new_total").isNull(), "delete").otherwise("update")
    differs = ~F.col("old_total").eqNullSafe(F.col("new_total"))
    return old.join(new, keys, "full").where(differs).select(*keys, change.alias("change"), "old_total", "new_total")


# Reference SQL (DuckDB): facts over the merged staged table, and how all facts differ from those before the merge.
_STAGED = "FROM recap_daily WHERE tanggal IS NOT NULL"
_MERGED = f"FROM ({feed_reports.UPSERT_STAGED_RECAP_SQL}) merged WHERE tanggal IS NOT NULL"

REFRESH_TOUCHED_MONTHS_SQL = fx.MONTHLY_DISTRICT_SQL.replace(_STAGED, _MERGED)

FACT_CHANGES_SQL = f"""
SELECT grain AS table_name, place_id, case_id, period,
       CASE WHEN o.total IS NULL THEN 'insert' WHEN n.total IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.total AS old_total, n.total AS new_total
FROM ({fx.ALL_FACTS_ONE_PASS_SQL}) o
FULL JOIN ({fx.ALL_FACTS_ONE_PASS_SQL.replace(_STAGED, _MERGED)}) n USING (grain, place_id, case_id, period)
WHERE o.total IS DISTINCT FROM n.total
"""
