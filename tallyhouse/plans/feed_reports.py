"""Reports and transformations over the stored feed responses.

Fetch health, key drift, arrival lag, quarantine of unusable records, the
effect of later refetches, a day-by-day replay of the fetch log, and the merge
of the latest feed records into the staged table.

The latest response per URL is always chosen with a grouped max over
(fetched_at, payload_id) followed by a semi-join on the unique payload_id, so a
URL fetched many times is reduced map-side and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_valid_day, month_of_day_text, try_report_day, utc_date
from tallyhouse.functions.measures import measure_columns
from tallyhouse.operators.joins import without_keys
from tallyhouse.schema import RECAP_COLUMNS
from tallyhouse.sources import feed


def _nine_total(measures: list[str]) -> Column:
    total = F.lit(0).cast("bigint")
    for m in measures:
        total = total + F.coalesce(F.col(m), F.lit(0))
    return total


def payload_errors(payloads: DataFrame) -> DataFrame:
    """Fetches and distinct URLs per endpoint and outcome (ok, empty, invalid_body, http_error, timeout)."""
    return (
        feed.classify(payloads)
        .groupBy("endpoint_id", "outcome")
        .agg(F.count(F.lit(1)).alias("fetches"), F.count_distinct("request_url").alias("urls"))
    )


def schema_drift_report(payloads: DataFrame) -> DataFrame:
    """Every key found in the records of counted responses: how many records and responses hold it."""
    recs = feed.counted(payloads, feed.content_values).select("payload_id", F.explode("content").alias("_rec"))
    keys = recs.select(
        "payload_id", F.explode(F.map_keys(F.try_variant_get("_rec", "$", "map<string,variant>"))).alias("key_name")
    )
    known = F.col("key_name").isin(*RECAP_COLUMNS)
    return keys.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records_with_key"),
        F.count_distinct("payload_id").alias("payloads_with_key"),
        F.first(known).alias("in_schema"),
    )


def fetch_lag_by_province(payloads: DataFrame) -> DataFrame:
    """Days between the report day and the fetch (UTC calendar dates), per province."""
    recs = feed.explode_records(feed.counted(payloads), keep=("payload_id", "fetched_at"))
    lag = F.datediff(utc_date("fetched_at"), try_report_day("tanggal"))
    return (
        recs.where(F.col("kode_prov").isNotNull() & is_valid_day("tanggal"))
        .select(F.col("kode_prov").alias("province_id"), lag.alias("lag"))
        .groupBy("province_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("lag").cast("int").alias("min_lag"),
            F.max("lag").cast("int").alias("max_lag"),
            F.avg("lag").alias("avg_lag"),
        )
    )


def quarantine_reason(tanggal: Column, kode_kab: Column, kode_prov: Column) -> Column:
    """Why a record cannot be used: bad_date, no_district or no_province (checked in that order); null when usable."""
    return (
        F.when(~is_valid_day(tanggal), F.lit("bad_date"))
        .when(kode_kab.isNull(), F.lit("no_district"))
        .when(kode_prov.isNull(), F.lit("no_province"))
    )


def split_records(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records, quarantined records with their reason) over every counted response."""
    recs = feed.json_records(payloads).withColumn(
        "reason", quarantine_reason(F.col("tanggal"), F.col("kode_kab"), F.col("kode_prov"))
    )
    clean = recs.where(F.col("reason").isNull()).drop("reason")
    quarantined = recs.where(F.col("reason").isNotNull()).select(
        "payload_id", "record_index", "kode_kab", "tanggal", "reason"
    )
    return clean, quarantined


def revision_impact(payloads: DataFrame) -> DataFrame:
    """First versus latest counted response per URL, their nine-measure totals summed by province and month."""
    counted = feed.counted(payloads)
    versions = counted.select("request_url", "fetched_at", "payload_id")
    flags = (
        feed.latest_ids(versions, earliest=True)
        .withColumn("_first", F.lit(True))
        .unionByName(feed.latest_ids(versions).withColumn("_latest", F.lit(True)), allowMissingColumns=True)
        .groupBy("payload_id")
        .agg(F.max(F.coalesce("_first", F.lit(False))).alias("_first"), F.max(F.coalesce("_latest", F.lit(False))).alias("_latest"))
    )
    chosen = counted.join(flags, "payload_id")
    ms = measure_columns(RECAP_COLUMNS)
    recs = feed.explode_records(chosen, keep=("payload_id", "_first", "_latest")).where(
        F.col("kode_prov").isNotNull() & is_valid_day("tanggal")
    )
    total = _nine_total(ms)
    out = recs.groupBy(F.col("kode_prov").alias("province_id"), month_of_day_text("tanggal").alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("_first"), total)), F.lit(0)).alias("first_total"),
        F.coalesce(F.sum(F.when(F.col("_latest"), total)), F.lit(0)).alias("latest_total"),
    )
    return out.withColumn("change", F.col("latest_total") - F.col("first_total"))


def replay_fetch_batches(payloads: DataFrame) -> DataFrame:
    """Replay the fetch log one UTC day at a time and track the staged state after each day.

    A later day's fetches are always newer than earlier days', so a URL's used
    response changes exactly on the days it has a counted response, to the best
    response of that day.  The staged record count is a running sum of the
    per-URL changes in record count, ordered by day.
    """
    day = utc_date("fetched_at").alias("batch_day")
    responses = payloads.groupBy(day).agg(F.count(F.lit(1)).alias("responses"))
    counted = feed.counted(payloads).select(
        "request_url", "fetched_at", "payload_id", utc_date("fetched_at").alias("batch_day"), F.size("content").alias("_n")
    )
    best_of_day = counted.groupBy("request_url", "batch_day").agg(
        F.max(F.struct("fetched_at", "payload_id", "_n")).alias("_best")
    )
    per_url = Window.partitionBy("request_url").orderBy("batch_day")
    deltas = best_of_day.select(
        "request_url",
        "batch_day",
        (F.col("_best._n") - F.coalesce(F.lag("_best._n").over(per_url), F.lit(0))).alias("_delta"),
    )
    changes = deltas.groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("urls_changed"), F.sum("_delta").alias("_delta")
    )
    running = Window.orderBy("batch_day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        responses.join(changes, "batch_day", "left")
        .select(
            "batch_day",
            "responses",
            F.coalesce("urls_changed", F.lit(0)).cast("bigint").alias("urls_changed"),
            F.coalesce(F.sum(F.coalesce("_delta", F.lit(0))).over(running), F.lit(0)).cast("bigint").alias(
                "staged_records"
            ),
        )
    )


def split_valid_days(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records whose report day is null or valid, records whose non-null report day is invalid)."""
    bad = F.col("tanggal").isNotNull() & ~is_valid_day("tanggal")
    return records.where(~bad), records.where(bad)


def upsert_staged(recap: DataFrame, records: DataFrame) -> DataFrame:
    """Merge feed records into the staged table by (district, day).

    Every staged row whose (kode_kab, tanggal) pair is delivered by a record is
    replaced by all records of that pair (repeats kept); other staged rows stay;
    records with a null district or day are appended.  ``records`` must already
    be free of invalid days.
    """
    pairs = records.where(F.col("kode_kab").isNotNull() & F.col("tanggal").isNotNull()).select("kode_kab", "tanggal")
    district_month = ("cast(kode_kab as bigint)", "substring(tanggal, 1, 7)")
    kept = without_keys(recap, pairs, ["kode_kab", "tanggal"], *district_month)
    return kept.select(*RECAP_COLUMNS).unionByName(records.select(*RECAP_COLUMNS))


def merged_recap(recap: DataFrame, payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged staged table, rejected records) from the latest counted response per URL."""
    records = feed.staged_records(payloads)
    usable, rejected = split_valid_days(records)
    return upsert_staged(recap, usable), rejected


# Reference SQL (DuckDB) over the stored responses registered as ``recap_payloads``.
_NINE = " + ".join(
    f"coalesce({m}, 0)"
    for m in [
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
)
_VALID_DAY = "(regexp_full_match(tanggal, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(tanggal, '%Y-%m-%d') IS NOT NULL)"

PAYLOAD_ERRORS_SQL = """
WITH c AS (
  SELECT endpoint_id, request_url,
         CASE WHEN http_status IS NULL THEN 'timeout'
              WHEN http_status <> 200 THEN 'http_error'
              WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
                   OR coalesce(json_type(body, '$.data.content'), '') <> 'ARRAY' THEN 'invalid_body'
              WHEN json_array_length(body, '$.data.content') = 0 THEN 'empty'
              ELSE 'ok' END AS outcome
  FROM recap_payloads
)
SELECT endpoint_id, outcome, count(*) AS fetches, count(DISTINCT request_url) AS urls FROM c GROUP BY ALL
"""

STAGE_PAYLOADS_SQL = feed.STAGED_RECORDS_SQL

FETCH_LAG_BY_PROVINCE_SQL = f"""
WITH r AS (SELECT fetched_at, {feed.RECORD_COLUMNS_SQL} FROM ({feed._ELEMENTS_SQL}))
SELECT kode_prov AS province_id, count(*) AS records,
       CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag, avg(lag) AS avg_lag
FROM (SELECT kode_prov, date_diff('day', CAST(strptime(tanggal, '%Y-%m-%d') AS DATE), CAST(fetched_at AS DATE)) AS lag
      FROM r WHERE kode_prov IS NOT NULL AND {_VALID_DAY})
GROUP BY kode_prov
"""

QUARANTINE_BAD_RECORDS_SQL = f"""
SELECT payload_id, record_index, kode_kab, tanggal,
       CASE WHEN tanggal IS NULL OR NOT {_VALID_DAY} THEN 'bad_date'
            WHEN kode_kab IS NULL THEN 'no_district' ELSE 'no_province' END AS reason
FROM ({feed.JSON_RECORDS_SQL})
WHERE tanggal IS NULL OR NOT {_VALID_DAY} OR kode_kab IS NULL OR kode_prov IS NULL
"""

REVISION_IMPACT_SQL = f"""
WITH c AS ({feed._COUNTED_SQL}),
firsts AS (SELECT arg_min(payload_id, (fetched_at, payload_id)) AS payload_id FROM c GROUP BY request_url),
lasts AS (SELECT arg_max(payload_id, (fetched_at, payload_id)) AS payload_id FROM c GROUP BY request_url),
r AS (SELECT payload_id, {feed.RECORD_COLUMNS_SQL} FROM ({feed._ELEMENTS_SQL})),
v AS (SELECT payload_id, kode_prov, substr(tanggal, 1, 7) AS month, {_NINE} AS t FROM r
      WHERE kode_prov IS NOT NULL AND {_VALID_DAY})
SELECT kode_prov AS province_id, month,
       CAST(coalesce(sum(t) FILTER (WHERE payload_id IN (SELECT payload_id FROM firsts)), 0) AS BIGINT) AS first_total,
       CAST(coalesce(sum(t) FILTER (WHERE payload_id IN (SELECT payload_id FROM lasts)), 0) AS BIGINT) AS latest_total,
       CAST(coalesce(sum(t) FILTER (WHERE payload_id IN (SELECT payload_id FROM lasts)), 0)
          - coalesce(sum(t) FILTER (WHERE payload_id IN (SELECT payload_id FROM firsts)), 0) AS BIGINT) AS change
FROM v WHERE payload_id IN (SELECT payload_id FROM firsts UNION SELECT payload_id FROM lasts)
GROUP BY kode_prov, month
"""

UPSERT_STAGED_RECAP_SQL = f"""
WITH s AS ({feed.STAGED_RECORDS_SQL}),
ok AS (SELECT * FROM s WHERE tanggal IS NULL OR {_VALID_DAY}),
pairs AS (SELECT DISTINCT kode_kab, tanggal FROM ok WHERE kode_kab IS NOT NULL AND tanggal IS NOT NULL)
SELECT * FROM recap_daily r
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.kode_kab = r.kode_kab AND p.tanggal = r.tanggal)
UNION ALL SELECT * FROM ok
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH e AS (SELECT payload_id, rec FROM ({feed._ELEMENTS_SQL}) WHERE json_type(rec) = 'OBJECT'),
k AS (SELECT payload_id, unnest(json_keys(rec)) AS key_name FROM e)
SELECT key_name, count(*) AS records_with_key, count(DISTINCT payload_id) AS payloads_with_key,
       key_name IN ({", ".join(f"'{c}'" for c in RECAP_COLUMNS)}) AS in_schema
FROM k GROUP BY key_name
"""

REPLAY_FETCH_BATCHES_SQL = f"""
WITH c AS (SELECT request_url, fetched_at, payload_id, CAST(fetched_at AS DATE) AS day,
                  json_array_length(content) AS n FROM ({feed._COUNTED_SQL})),
days AS (SELECT CAST(fetched_at AS DATE) AS batch_day, count(*) AS responses FROM recap_payloads GROUP BY 1),
state AS (
  SELECT d.batch_day, c.request_url, arg_max(c.n, (c.fetched_at, c.payload_id)) AS n
  FROM days d JOIN c ON c.day <= d.batch_day GROUP BY d.batch_day, c.request_url
),
changed AS (SELECT day AS batch_day, count(DISTINCT request_url) AS urls_changed FROM c GROUP BY day)
SELECT d.batch_day, d.responses, CAST(coalesce(ch.urls_changed, 0) AS BIGINT) AS urls_changed,
       CAST(coalesce((SELECT sum(n) FROM state s WHERE s.batch_day = d.batch_day), 0) AS BIGINT) AS staged_records
FROM days d LEFT JOIN changed ch ON ch.batch_day = d.batch_day
"""
