"""What the feed said when: versions of every report, and what they tell about reports still to grow.

A URL is fetched over and over, and most fetches bring nothing new.  Equal reports of successive responses are one
version, valid from the first of them until the URL's next other response.  Successive responses are first merged
inside one fetch day and then across days, so a URL that is fetched a million times is spread over as many tasks as it
has days, and only changes travel on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_valid_day, try_report_day, utc_date
from tallyhouse.functions.measures import measure_columns
from tallyhouse.operators.materialize import materialize
from tallyhouse.operators.reshape import stack_measures
from tallyhouse.schema import RECAP_COLUMNS
from tallyhouse.sources import feed

MEASURES = measure_columns(RECAP_COLUMNS)
REPORT = ["request_url", "district_id", "report_date"]


def reports_per_response(responses: DataFrame) -> DataFrame:
    """The nine sums of every report of every counted response.

    A response without a usable record (one with a district and a valid day) has one row without a district: it still
    ends the versions before it.
    """
    records = responses.select("request_url", "fetched_at", "payload_id", F.explode_outer("content").alias("_rec"))
    records = records.select("request_url", "fetched_at", "payload_id", *feed.record_columns(F.col("_rec")))
    usable = F.col("kode_kab").isNotNull() & is_valid_day("tanggal")
    return records.groupBy(
        "request_url",
        "fetched_at",
        "payload_id",
        F.when(usable, F.col("kode_kab")).alias("district_id"),
        F.when(usable, try_report_day("tanggal")).alias("report_date"),
    ).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES])


def with_next_response(reports: DataFrame) -> DataFrame:
    """Reports of the responses that count, with ``valid_to``: when the URL's next counted response was fetched.

    Of responses fetched at the same moment the largest payload_id counts.  The next response is looked up inside the
    fetch day; for a day's last response it is the first one of the URL's next day.
    """
    used = reports.groupBy("request_url", "fetched_at").agg(F.max("payload_id").alias("payload_id")).withColumn("_day", utc_date("fetched_at"))
    url_day = Window.partitionBy("request_url", "_day").orderBy("fetched_at")
    used = used.withColumn("_next", F.lead("fetched_at").over(url_day))
    days = used.groupBy(F.col("request_url").alias("_url"), F.col("_day").alias("_d")).agg(F.min("fetched_at").alias("_first"))
    days = days.withColumn("_later", F.lead("_first").over(Window.partitionBy("_url").orderBy("_d")))
    ends = used.join(days, (F.col("request_url") == F.col("_url")) & (F.col("_day") == F.col("_d"))).select(
        F.col("payload_id").alias("_id"), F.coalesce("_next", "_later").alias("valid_to")
    )
    return reports.where("district_id is not null").join(ends, F.col("payload_id") == F.col("_id")).drop("_id")


def merge_spans(spans: DataFrame, within: list[Column | str], keys: list[str], values: list[str]) -> DataFrame:
    """Join spans (``valid_from``, ``valid_to``) of equal ``keys`` and ``values`` that follow each other without a gap."""
    order = Window.partitionBy(*within).orderBy("valid_from")
    same = F.lag("valid_to").over(order).eqNullSafe(F.col("valid_from"))
    for v in values:
        same = same & F.lag(v).over(order).eqNullSafe(F.col(v))
    numbered = spans.withColumn("_new", (~same).cast("int")).withColumn("_span", F.sum("_new").over(order))
    # only the last span of a version can be open, so the latest one says when the version ends
    return (
        numbered.groupBy(*within, *[k for k in keys if k not in within], "_span", *values)
        .agg(F.min("valid_from").alias("valid_from"), F.max(F.struct("valid_from", "valid_to"))["valid_to"].alias("valid_to"))
        .select(*keys, "valid_from", "valid_to", *values)
    )


def report_history(payloads: DataFrame) -> DataFrame:
    """Every version of every report (URL, district, day) with the time it was valid.

    A version ends when the URL's next counted response has other sums for the report, or none; it is open
    (``valid_to`` null) while no later response came.  A report that disappears and returns starts a new version.
    """
    reports = with_next_response(materialize(reports_per_response(feed.counted(payloads)))).withColumnRenamed("fetched_at", "valid_from")
    inside_days = merge_spans(reports.withColumn("_day", utc_date("valid_from")), [*REPORT, "_day"], REPORT, MEASURES)
    return merge_spans(inside_days, REPORT, REPORT, MEASURES)


# -- estimating final totals ------------------------------------------------------------------
def reporting_triangle(history: DataFrame, as_of: Column, horizon: int) -> DataFrame:
    """What was known of each report at the end of every day after it: ``age`` in days and the nine sums.

    Only what was fetched by the day ``as_of`` is used.  A report that was withdrawn at an age has no row there.
    """
    first = F.greatest(F.datediff(utc_date("valid_from"), "report_date"), F.lit(0))
    # a version that was replaced on a day was not the one known at its end
    last = F.coalesce(F.datediff(utc_date("valid_to"), "report_date") - 1, F.lit(horizon))
    last = F.least(last, F.lit(horizon), F.datediff(as_of, "report_date"))
    ages = F.when(first <= last, F.sequence(first, last))
    return history.select(*REPORT, F.explode(ages).alias("age"), *MEASURES)


def nowcast(history: DataFrame, as_of: str | None = None, horizon: int = 28) -> DataFrame:
    """Final totals of recent days, estimated from how the reports of earlier days grew.

    For every status and age, the growth to the next day's value is taken over all reports known at both ages; the
    growth still to come is the product of these factors up to ``horizon`` days, when reports count as final.  One row
    per report of the last ``horizon`` days up to ``as_of`` (default: the day after the
    last report day) and status: the ``reported``
    total, the ``completeness`` expected at its age, and the ``estimate``.  A status without counts to learn from is
    taken as complete; so are corrections below zero.
    """
    if as_of is None:
        as_of = history.agg(F.date_add(F.max("report_date"), 1).cast("string")).head()[0] or "1970-01-01"
    day = F.lit(as_of).cast("date")
    known = materialize(reporting_triangle(history, day, horizon).select(*REPORT, "age", stack_measures(MEASURES)))
    report = [*REPORT, "case_id"]
    grown = known.withColumn("_next", F.lead(F.struct("age", "total")).over(Window.partitionBy(*report).orderBy("age"))).where("_next.age = age + 1")
    sums = grown.groupBy("case_id", "age").agg(F.sum("total").alias("_before"), F.sum("_next.total").alias("_after"))
    growth = F.when((F.col("_before") > 0) & (F.col("_after") > 0), F.ln(F.col("_after") / F.col("_before"))).otherwise(0.0)
    to_come = Window.partitionBy("case_id").orderBy(F.desc("age"))
    factors = sums.select("case_id", "age", F.exp(F.sum(growth).over(to_come)).alias("_factor"))
    recent = known.where((F.col("age") == F.datediff(day, "report_date")) & (F.col("age") < horizon))
    factor = F.when(F.col("total") > 0, F.coalesce("_factor", F.lit(1.0))).otherwise(1.0)
    return recent.join(F.broadcast(factors), ["case_id", "age"], "left").select(
        *report, "age", F.col("total").alias("reported"), (1 / factor).alias("completeness"), (F.col("total") * factor).alias("estimate")
    )


# Reference SQL (DuckDB) over the polled responses registered as ``recap_polls``.
_RESPONSES = """
SELECT request_url, fetched_at, payload_id, lead(fetched_at) OVER (PARTITION BY request_url ORDER BY fetched_at) AS next_at,
       row_number() OVER (PARTITION BY request_url ORDER BY fetched_at) AS place
FROM (SELECT request_url, fetched_at, max(payload_id) AS payload_id FROM counted GROUP BY ALL)
"""
_SUMS = ", ".join(f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS {m}" for m in MEASURES)
_NAMES = ", ".join(MEASURES)

REPORT_HISTORY_SQL = f"""
WITH recap_payloads AS (SELECT * FROM recap_polls), counted AS ({feed._COUNTED_SQL}), responses AS ({_RESPONSES}),
records AS ({feed.JSON_RECORDS_SQL}),
reports AS (
  SELECT request_url, kode_kab AS district_id, CAST(strptime(tanggal, '%Y-%m-%d') AS DATE) AS report_date, place, fetched_at, next_at, {_SUMS}
  FROM records JOIN responses USING (payload_id)
  WHERE kode_kab IS NOT NULL AND regexp_full_match(tanggal, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(tanggal, '%Y-%m-%d') IS NOT NULL
  GROUP BY ALL
),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY request_url, district_id, report_date, {_NAMES} ORDER BY place) AS run FROM reports)
SELECT request_url, district_id, report_date, min(fetched_at) AT TIME ZONE 'UTC' AS valid_from,
       arg_max(struct_pack(n := next_at), place).n AT TIME ZONE 'UTC' AS valid_to, {_NAMES}
FROM runs GROUP BY request_url, district_id, report_date, run, {_NAMES}
"""
