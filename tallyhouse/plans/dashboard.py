"""Tables for dashboards: labelled monthly district totals and the epidemic waves of each province.

Both work on aggregated totals (one row per place and period), so their windows hold
at most one row per month or day of the calendar, however many reports a place has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import measure_columns
from tallyhouse.plans import dimensions
from tallyhouse.plans import facts as fx


def district_dashboard(recap: DataFrame) -> DataFrame:
    """The monthly district fact with the names of its dimensions, the previous month's and the running total.

    ``previous_total`` is null when the district has no row in the calendar month just before.  Labels that a
    dimension lacks are null.
    """
    ms = measure_columns(recap.columns)
    totals = fx.long_totals(fx.wide_totals(recap, fx.MONTHLY_DISTRICT, ms), fx.MONTHLY_DISTRICT, ms)
    by_month = Window.partitionBy("district_id", "case_id").orderBy("month")
    month_before = F.date_format(F.add_months(F.to_date("month", "yyyy-MM"), -1), "yyyy-MM")
    previous = F.when(F.lag("month").over(by_month) == month_before, F.lag("total").over(by_month))
    followed = totals.withColumn("previous_total", previous).withColumn("running_total", F.sum("total").over(by_month))
    places = dimensions.district_table(recap).join(dimensions.province_table(recap), "province_id", "left")
    cases = F.broadcast(dimensions.case_table(recap).withColumnRenamed("id", "case_id"))  # one row per measure column
    return (
        followed.join(places, "district_id", "left")
        .join(cases, "case_id", "left")
        .select(
            "district_id", "case_id", "month", "province_id", "province_name", "district_name",
            "status_name", "status_detail", "total", "previous_total", "running_total",
        )
    )


def detect_waves(recap: DataFrame, level: float = 1.0, gap: int = 14, shortest: int = 14) -> DataFrame:
    """The waves of each province, numbered from 1: first, busiest and last day, and the events of each status.

    A day is busy when the mean of the seven days up to it (days without reports count as 0) is above ``level``
    times the province's mean over all days from its first to its last report.  Busy days no more than ``gap`` days
    apart belong to one wave, and waves of fewer than ``shortest`` days are left out.  ``peak`` is the busiest day's
    seven-day mean; on a tie the first day counts.  Negative corrections lower the totals.  A province with a
    constant rate has no wave.
    """
    ms = measure_columns(recap.columns)
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    days = (
        fx.wide_totals(recap, fx.DAILY_PROVINCE, ms)
        .withColumn("_day", day)
        .withColumn("_events", sum((F.col(m) for m in ms[1:]), F.col(ms[0])))
    )
    province = Window.partitionBy("province_id")
    by_day = province.orderBy("_day")
    mean = F.sum("_events").over(province) / (F.max("_day").over(province) - F.min("_day").over(province) + 1)
    rated = days.withColumn("_rate", F.sum("_events").over(by_day.rangeBetween(-6, 0)) / 7).withColumn("_busy", F.col("_rate") > level * mean)

    apart = F.col("_day") - F.lag("_day").over(by_day) > gap
    busy = rated.where("_busy").withColumn("_wave", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(by_day))
    peak = F.max(F.struct("_rate", (-F.col("_day")).alias("d")))
    waves = (
        busy.groupBy("province_id", "_wave")
        .agg(F.min("_day").alias("_first"), F.max("_day").alias("_last"), peak.alias("_peak"))
        .where(F.col("_last") - F.col("_first") + 1 >= shortest)
        .withColumn("wave", F.row_number().over(province.orderBy("_first")))
    )
    # quiet days inside a wave count too
    inside = waves.join(days, "province_id").where(F.col("_day").between(F.col("_first"), F.col("_last")))
    return inside.groupBy("province_id", "wave").agg(
        F.date_from_unix_date(F.min("_first")).alias("began"),
        F.date_from_unix_date(-F.min("_peak.d")).alias("peaked"),
        F.date_from_unix_date(F.min("_last")).alias("ended"),
        F.min("_peak._rate").alias("peak"),
        *[F.sum(m).alias(m) for m in ms],
    )


DISTRICT_DASHBOARD_SQL = f"""
WITH f AS ({fx.MONTHLY_DISTRICT_SQL}), d AS ({dimensions.DISTRICT_TABLE_SQL}),
p AS ({dimensions.PROVINCE_TABLE_SQL}), c AS ({dimensions.CASE_TABLE_SQL})
SELECT f.district_id, f.case_id, f.month, d.province_id, p.province_name, d.district_name,
       c.status_name, c.status_detail, f.total, b.total AS previous_total,
       CAST((SELECT sum(e.total) FROM f e
             WHERE e.district_id = f.district_id AND e.case_id = f.case_id AND e.month <= f.month) AS BIGINT) AS running_total
FROM f
LEFT JOIN f b ON b.district_id = f.district_id AND b.case_id = f.case_id
  AND b.month = strftime(strptime(f.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
LEFT JOIN d ON d.district_id = f.district_id
LEFT JOIN p ON p.province_id = d.province_id
LEFT JOIN c ON c.id = f.case_id
"""
