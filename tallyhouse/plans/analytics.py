"""Dashboard analytics over the staged table and the daily fact.

* top districts per province and month (a partitioned top-k window over
  district totals, never a global sort);
* approximate distinct reporting districts and approximate quantiles, using
  mergeable sketches so a hot province is reduced map-side;
* plausibility flags for district-day reports against the district's own
  recent history;
* a short-horizon forecast of daily province totals from a per-series linear
  trend fitted with built-in regression aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import checked_day_text, is_valid_day, month_of_day_text, try_report_day
from tallyhouse.functions.measures import measure_columns
from tallyhouse.plans import facts as fx


def _row_total(measures: list[str]):
    total = F.lit(0).cast("bigint")
    for m in measures:
        total = total + F.coalesce(F.col(m), F.lit(0))
    return total


def top_districts_by_month(recap: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` districts with the largest summed status counts per province and month."""
    ms = measure_columns(recap.columns)
    day = checked_day_text(F.col("tanggal"))
    totals = (
        recap.where(F.col("tanggal").isNotNull())
        .select("kode_prov", "kode_kab", month_of_day_text(day).alias("month"), _row_total(ms).alias("_t"))
        .groupBy("kode_prov", "month", "kode_kab")
        .agg(F.count("kode_prov").alias("_p"), F.count("kode_kab").alias("_k"), F.sum("_t").alias("total"))
        .where((F.col("_p") > 0) & (F.col("_k") > 0))
    )
    w = Window.partitionBy("kode_prov", "month").orderBy(F.col("total").desc(), F.col("kode_kab").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            F.col("kode_prov").cast("int").alias("province_id"),
            "month",
            F.col("rank").cast("int"),
            F.col("kode_kab").cast("int").alias("district_id"),
            "total",
        )
    )


def approx_reporting_districts(recap: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting districts per province and month (HyperLogLog++, relative error ``rsd``)."""
    return (
        recap.where(F.col("kode_prov").isNotNull() & F.col("kode_kab").isNotNull() & is_valid_day("tanggal"))
        .groupBy(F.col("kode_prov").alias("province_id"), month_of_day_text("tanggal").alias("month"))
        .agg(F.approx_count_distinct("kode_kab", rsd).cast("double").alias("reporting_districts"))
    )


def approx_daily_quantiles(recap: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of district-day values per status and month.

    One mergeable quantile sketch per measure and month, built without turning
    the nine measures into rows first; ``n`` is the exact number of values.
    """
    ms = measure_columns(recap.columns)
    aggs = []
    for i, m in enumerate(ms):
        aggs.append(F.count(m).alias(f"n{i}"))
        aggs.append(F.percentile_approx(m, [0.5, 0.9], accuracy).alias(f"q{i}"))
    wide = (
        recap.where(is_valid_day("tanggal"))
        .select(month_of_day_text("tanggal").alias("month"), *ms)
        .groupBy("month")
        .agg(*aggs)
    )
    args = []
    for i in range(len(ms)):
        args += [F.lit(i + 1), F.col(f"n{i}"), F.col(f"q{i}")]
    return (
        wide.select("month", F.stack(F.lit(len(ms)), *args).alias("case_id", "n", "q"))
        .where(F.col("n") > 0)
        .select(
            F.col("case_id").cast("int").alias("case_id"),
            "month",
            F.col("n").cast("bigint").alias("n"),
            F.get("q", 0).cast("bigint").alias("p50"),
            F.get("q", 1).cast("bigint").alias("p90"),
        )
    )


def flag_anomalous_reports(
    recap: DataFrame, history_days: int = 28, min_history: int = 7, threshold: float = 4.0
) -> DataFrame:
    """District-day reports that look implausible against the district's own recent history.

    The day's value is the sum of the nine measures over the district's rows of
    that day.  The baseline is the mean and standard deviation of the district's
    previous ``history_days`` reported days (at least ``min_history`` of them).
    A report is flagged when it holds a negative count, or when it lies more than
    ``threshold`` deviations (and at least 10 events) away from the baseline.
    The window is partitioned by district and bounded by the calendar, so one
    busy province spreads over its districts.
    """
    ms = measure_columns(recap.columns)
    has_negative = F.greatest(*[F.coalesce(F.col(m) < 0, F.lit(False)) for m in ms])
    reports = (
        recap.where(F.col("kode_kab").isNotNull() & is_valid_day("tanggal"))
        .select("kode_kab", try_report_day("tanggal").alias("report_date"), _row_total(ms).alias("total"), has_negative.alias("has_negative"))
        .groupBy("kode_kab", "report_date", "total", "has_negative")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    # ordered by a stored column, the three baselines share one sort
    w = Window.partitionBy("kode_kab").orderBy("_day").rangeBetween(-history_days, -1)
    scored = reports.withColumn("_day", F.unix_date("report_date")).select(
        "*",
        F.avg("total").over(w).alias("baseline_mean"),
        F.stddev_samp("total").over(w).alias("baseline_std"),
        F.count("total").over(w).alias("history"),
    )
    deviation = F.abs(F.col("total") - F.col("baseline_mean"))
    spread = F.greatest(F.coalesce(F.col("baseline_std"), F.lit(0.0)), F.lit(1.0))
    z = deviation / spread
    spike = (F.col("history") >= min_history) & (z > threshold) & (deviation >= 10)
    reason = F.when(F.col("has_negative"), F.lit("negative_count")).when(spike, F.lit("outlier"))
    return scored.select(
        F.col("kode_kab").alias("district_id"),
        "report_date",
        "total",
        "reports",
        F.round("baseline_mean", 3).alias("baseline_mean"),
        F.round("baseline_std", 3).alias("baseline_std"),
        F.round(F.when(F.col("history") >= min_history, z), 3).alias("z_score"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def forecast_province_totals(recap: DataFrame, horizon_days: int = 14, fit_days: int = 56) -> DataFrame:
    """Forecast daily province totals per status for the next ``horizon_days`` days.

    Each (province, status) series of the daily fact gets a linear trend fitted
    by least squares (``regr_slope`` / ``regr_intercept``) over its last
    ``fit_days`` calendar days; forecasts are clipped at zero.  Fitting is a
    grouped aggregation, so every series is fitted in parallel.
    """
    daily = fx.wide_totals(recap, fx.DAILY_PROVINCE)
    ms = measure_columns(recap.columns)
    long = fx.long_totals(daily, fx.DAILY_PROVINCE, ms)
    last = long.groupBy("province_id", "case_id").agg(F.max("date").alias("last_date"))
    x = F.datediff(F.col("date"), F.col("last_date")).cast("double")
    recent = long.join(last, ["province_id", "case_id"]).where(x > -fit_days)
    model = recent.groupBy("province_id", "case_id", "last_date").agg(
        F.coalesce(F.expr("regr_slope(total, datediff(date, last_date))"), F.lit(0.0)).alias("slope"),
        F.coalesce(
            F.expr("regr_intercept(total, datediff(date, last_date))"), F.avg("total").cast("double")
        ).alias("intercept"),
        F.count(F.lit(1)).alias("fit_points"),
    )
    return model.select(
        "province_id",
        "case_id",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon_day"),
        "slope",
        "intercept",
        "fit_points",
        "last_date",
    ).select(
        "province_id",
        "case_id",
        F.date_add("last_date", F.col("horizon_day")).alias("forecast_date"),
        "horizon_day",
        F.round(F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("horizon_day")), 3).alias(
            "forecast_total"
        ),
        "fit_points",
    )


# Reference SQL (DuckDB) over the staged table registered as ``recap_daily``.
TOP_DISTRICTS_BY_MONTH_SQL = """
WITH base AS (
  SELECT kode_prov, kode_kab, substr(tanggal, 1, 7) AS month,
         coalesce(closecontact_dikarantina, 0) + coalesce(closecontact_discarded, 0) + coalesce(closecontact_meninggal, 0)
       + coalesce(probable_diisolasi, 0) + coalesce(probable_discarded, 0) + coalesce(probable_meninggal, 0)
       + coalesce(suspect_diisolasi, 0) + coalesce(suspect_discarded, 0) + coalesce(suspect_meninggal, 0) AS t
  FROM recap_daily
  WHERE kode_prov IS NOT NULL AND kode_kab IS NOT NULL AND tanggal IS NOT NULL AND strptime(tanggal, '%Y-%m-%d') IS NOT NULL
), d AS (SELECT kode_prov, month, kode_kab, sum(t) AS total FROM base GROUP BY ALL)
SELECT CAST(kode_prov AS INTEGER) AS province_id, month, CAST(rank AS INTEGER) AS rank,
       CAST(kode_kab AS INTEGER) AS district_id, CAST(total AS BIGINT) AS total
FROM (SELECT *, row_number() OVER (PARTITION BY kode_prov, month ORDER BY total DESC, kode_kab ASC) AS rank FROM d)
WHERE rank <= 5
"""


def district_name_history(recap: DataFrame) -> DataFrame:
    """Every exact spelling of each district code: first and last valid report day and how many rows use it.

    Helps choose dimension names by recency rather than sort order, and shows
    when a spelling changed.  Rows with a null code or name, or an invalid day,
    are left out.
    """
    return (
        recap.where(F.col("kode_kab").isNotNull() & F.col("nama_kab").isNotNull() & is_valid_day("tanggal"))
        .groupBy(F.col("kode_kab").alias("district_id"), F.col("nama_kab").alias("district_name"))
        .agg(
            F.min(try_report_day("tanggal")).alias("first_day"),
            F.max(try_report_day("tanggal")).alias("last_day"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def province_daily_rolling(recap: DataFrame, days: int = 7) -> DataFrame:
    """Rolling ``days``-day sums of the daily province totals per status, over calendar days.

    The window is a range over the day number, partitioned by province and
    status, so missing days simply contribute nothing and each partition holds
    at most one row per calendar day.
    """
    ms = measure_columns(recap.columns)
    daily = fx.long_totals(fx.wide_totals(recap, fx.DAILY_PROVINCE, ms), fx.DAILY_PROVINCE, ms)
    day_number = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("province_id", "case_id").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.select(
        "province_id", "case_id", "date", "total", F.sum("total").over(w).alias(f"rolling_{days}d")
    )


DISTRICT_NAME_HISTORY_SQL = """
SELECT kode_kab AS district_id, nama_kab AS district_name,
       CAST(min(strptime(tanggal, '%Y-%m-%d')) AS DATE) AS first_day,
       CAST(max(strptime(tanggal, '%Y-%m-%d')) AS DATE) AS last_day, count(*) AS rows
FROM recap_daily
WHERE kode_kab IS NOT NULL AND nama_kab IS NOT NULL
  AND regexp_full_match(tanggal, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(tanggal, '%Y-%m-%d') IS NOT NULL
GROUP BY kode_kab, nama_kab
"""

PROVINCE_DAILY_ROLLING_SQL = f"""
WITH d AS ({fx.DAILY_PROVINCE_SQL})
SELECT province_id, case_id, date, total,
       CAST(sum(total) OVER (PARTITION BY province_id, case_id ORDER BY date
                             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM d
"""
