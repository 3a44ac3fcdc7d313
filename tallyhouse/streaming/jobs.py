"""Streaming jobs over the stored feed responses.

Each job reads the responses table as a stream (new Parquet files are new
responses), keeps its progress in a checkpoint folder, and writes through sinks
that make a replayed micro-batch harmless:

* parsed records go to Spark's file sink, whose commit log makes it exactly-once
  across stops and restarts;
* the staged table is the per-URL state of :class:`FeedState`;
* running totals are kept as signed per-batch deltas: a batch that replaces a
  URL's response subtracts the old records and adds the new ones, and each
  batch's deltas are written once (a replay finds them committed and skips);
* fetch health is pre-aggregated per batch and written once per batch.

Results are read from those sinks at any time with the ``*_result`` functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.dates import is_valid_day, month_of_day_text, try_report_day
from tallyhouse.functions.measures import measure_columns
from tallyhouse.operators.joins import with_keys, without_keys
from tallyhouse.operators.reshape import stack_measures
from tallyhouse.plans.feed_reports import split_valid_days
from tallyhouse.schema import PAYLOAD_SCHEMA, RECAP_COLUMNS, RECAP_SCHEMA
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources import feed
from tallyhouse.streaming.feed_state import FeedState
from tallyhouse.streaming.logs import batch_number, folded_table, live_tables

MEASURES = measure_columns(RECAP_COLUMNS)


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored responses as a stream.  ``path`` is a folder of Parquet files or a single Parquet file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # a single file is streamed through a glob that matches only it
        path = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process everything that has arrived, then stop; the next call goes on from ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# -- parsed records into an exactly-once file sink ------------------------------------------
def records_to_sink(source: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Stream every record of every counted response into a Parquet file sink."""
    run_to_end(feed.json_records(source).writeStream.format("parquet").option("path", out_dir), checkpoint)


def records_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)


# -- fetch health ---------------------------------------------------------------------------
HEALTH_SCHEMA = "endpoint_id bigint, outcome string, request_url string, fetches bigint"


def fetch_health_to_log(source: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Per batch, count fetches per (endpoint, outcome, URL) and write them once under the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"health/batch-{batch_id:09d}"
        if store.exists(name):
            return
        counts = (
            feed.classify(batch)
            .groupBy("endpoint_id", "outcome", "request_url")
            .agg(F.count(F.lit(1)).alias("fetches"))
        )
        store.replace(name, counts)

    run_to_end(source.writeStream.foreachBatch(write), checkpoint)


def _read_health(store: TableStore) -> DataFrame:
    paths = [s.path for n in live_tables(store, "health") for s in store.live_segments(n)]
    if not paths:
        return store.spark.createDataFrame([], HEALTH_SCHEMA)
    return store.spark.read.schema(HEALTH_SCHEMA).parquet(*paths)


def fetch_health_result(store: TableStore) -> DataFrame:
    return (
        _read_health(store)
        .groupBy("endpoint_id", "outcome")
        .agg(F.sum("fetches").alias("fetches"), F.count_distinct("request_url").alias("urls"))
    )


def compact_health(store: TableStore) -> str | None:
    """Fold the per-batch fetch counts into one table per (endpoint, outcome, URL)."""
    batches = [n for n in live_tables(store, "health") if n.split("/")[-1].startswith("batch-")]
    if not batches:
        return None
    name = folded_table("health", max(batch_number(n) for n in batches))
    folded = _read_health(store).groupBy("endpoint_id", "outcome", "request_url").agg(
        F.sum("fetches").alias("fetches")
    )
    store.replace(name, folded)
    return name


# -- staged table and running totals ---------------------------------------------------------
DELTA_SCHEMA = "grain string, place bigint, period string, case_id int, total bigint, records bigint"


def _signed(rows: DataFrame, sign: int) -> DataFrame:
    return rows.where(F.col("record_index").isNotNull()).withColumn("_sign", F.lit(sign).cast("bigint"))


def grain_deltas(removed: DataFrame, added: DataFrame, grains: tuple[str, ...]) -> DataFrame:
    """Signed changes of the running totals caused by one batch, per grain, place, period and status."""
    rows = _signed(removed, -1).unionByName(_signed(added, 1)).where(is_valid_day("tanggal"))
    parts = []
    for grain in grains:
        place = "kode_kab" if grain == "monthly_district" else "kode_prov"
        period = month_of_day_text("tanggal") if grain == "monthly_district" else F.col("tanggal")
        keyed = rows.where(F.col(place).isNotNull()).select(
            F.lit(grain).alias("grain"), F.col(place).alias("place"), period.alias("period"), "_sign",
            *[(F.coalesce(F.col(m), F.lit(0)) * F.col("_sign")).alias(m) for m in MEASURES],
        )
        wide = keyed.groupBy("grain", "place", "period").agg(
            F.sum("_sign").alias("records"), *[F.sum(m).alias(m) for m in MEASURES]
        )
        parts.append(
            wide.select("grain", "place", "period", "records", stack_measures(MEASURES)).select(
                "grain", "place", "period", "case_id", "total", "records"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def state_with_totals(source: DataFrame, state: FeedState, store: TableStore, checkpoint: str,
                      grains: tuple[str, ...]) -> None:
    """Keep the per-URL state current and log the signed total changes of every batch once."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        def log(removed: DataFrame, added: DataFrame, bid: int) -> None:
            name = f"deltas/batch-{bid:09d}"
            if not store.exists(name):
                store.replace(name, grain_deltas(removed, added, grains))

        state.apply(batch, batch_id, on_change=log if grains else None)

    run_to_end(source.writeStream.foreachBatch(apply), checkpoint)


def _live_delta_tables(store: TableStore) -> list[str]:
    return live_tables(store, "deltas")


def _read_deltas(store: TableStore) -> DataFrame:
    names = _live_delta_tables(store)
    if not names:
        return store.spark.createDataFrame([], DELTA_SCHEMA)
    return store.spark.read.schema(DELTA_SCHEMA).parquet(*[s.path for n in names for s in store.live_segments(n)])


def compact_deltas(store: TableStore) -> str | None:
    """Fold the logged deltas into one table per key, so reads stop growing with the number of batches.

    The folded table is named after the last batch it covers; later batches
    keep their own tables and readers combine the two.  Nothing is deleted, and
    running it again without new batches changes nothing.
    """
    live = _live_delta_tables(store)
    batches = [n for n in live if n.split("/")[-1].startswith("batch-")]
    if not batches:
        return None
    upto = max(batch_number(n) for n in batches)
    folded = (
        _read_deltas(store)
        .groupBy("grain", "place", "period", "case_id")
        .agg(F.sum("total").alias("total"), F.sum("records").alias("records"))
        .where(F.col("records") != 0)
        .select(*[c.strip().split(" ")[0] for c in DELTA_SCHEMA.split(",")])
    )
    name = folded_table("deltas", upto)
    store.replace(name, folded)
    return name


def totals_result(store: TableStore, grain: str) -> DataFrame:
    """Running totals of one grain: the sum of all logged deltas, keeping keys that still have records."""
    summed = (
        _read_deltas(store)
        .where(F.col("grain") == grain)
        .groupBy("place", "period", "case_id")
        .agg(F.sum("total").alias("total"), F.sum("records").alias("records"))
        .where(F.col("records") > 0)
    )
    if grain == "monthly_district":
        return summed.select(F.col("place").alias("district_id"), "case_id", F.col("period").alias("month"), "total")
    return summed.select(
        F.col("place").alias("province_id"), "case_id", try_report_day("period").alias("date"), "total"
    )


def rejected_result(state: FeedState) -> DataFrame:
    """Records of the latest responses whose report day is invalid; the merged copy leaves them out."""
    return split_valid_days(state.records())[1]


# -- merging the stream into a copy of the staged table ---------------------------------------
PLACE_DAY = ["_month", "_place_day"]
PLACE_DAY_SCHEMA = "_month string, _place_day string"
DISTRICT_MONTH = ("_month", "substring_index(_place_day, '/', 1)")


def _with_place_day(rows: DataFrame) -> DataFrame:
    """``rows`` with their district-day as one text, null parts included, and its month."""
    month = F.when(is_valid_day("tanggal"), month_of_day_text("tanggal")).otherwise(F.lit("none"))
    district_day = F.concat_ws("/", F.coalesce(F.col("kode_kab").cast("string"), F.lit("-")), F.coalesce("tanggal", F.lit("-")))
    return rows.select(*RECAP_COLUMNS, month.alias("_month"), district_day.alias("_place_day"))


def start_staged_copy(recap: DataFrame, base_path: str) -> None:
    """Write the staged table once, in its own order, as the base of the merged copy."""
    _with_place_day(recap).write.mode("errorifexists").parquet(base_path)


def upsert_stream(source: DataFrame, state: FeedState, base_path: str, store: TableStore, checkpoint: str) -> None:
    """Merge streamed records into the staged copy, rewriting only the district-days a batch touches.

    A batch changes the state of some URLs; only the district-days of records that it really changed can have other
    merged rows.  These are recorded under the batch id before the state moves on.  Then their rows are taken from the
    base and the state and written as the batch's override, with one marker row each, so a district-day can also
    become empty.  Both writes happen once per batch id, so a batch replayed after a failure completes the same work.
    """
    spark = source.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched_name, override_name = f"upsert-touched/batch-{batch_id:09d}", f"upsert-overrides/batch-{batch_id:09d}"

        def record_touched(removed: DataFrame, added: DataFrame, bid: int) -> None:
            if not store.exists(touched_name):
                # a refetch mostly repeats what was there; only records that came or went count
                rows = _signed(removed, -1).unionByName(_signed(added, 1)).groupBy(*RECAP_COLUMNS).agg(F.sum("_sign").alias("_n")).where("_n != 0")
                store.replace(touched_name, _with_place_day(rows).select(*PLACE_DAY).distinct())

        state.apply(batch, batch_id, on_change=record_touched)
        if store.exists(override_name) or not store.exists(touched_name):
            return
        touched = store.read(touched_name, PLACE_DAY_SCHEMA)
        usable = _with_place_day(split_valid_days(state.records())[0]).join(touched.hint("merge"), PLACE_DAY, "left_semi")
        base = with_keys(spark.read.parquet(base_path), touched, PLACE_DAY, *DISTRICT_MONTH)
        # a record without district or day replaces nothing
        delivered = usable.where("kode_kab is not null and tanggal is not null").select(*PLACE_DAY).distinct()
        rebuilt = base.join(delivered.hint("merge"), PLACE_DAY, "left_anti").select(*RECAP_COLUMNS, *PLACE_DAY).unionByName(usable)
        markers = touched.withColumn("_marker", F.lit(True))
        rows = rebuilt.withColumn("_marker", F.lit(False)).unionByName(markers, allowMissingColumns=True)
        store.replace(override_name, rows.withColumn("_batch", F.lit(batch_id).cast("long")))

    run_to_end(source.writeStream.foreachBatch(apply), checkpoint)


OVERRIDE_SCHEMA = T.StructType(
    [*RECAP_SCHEMA.fields, *[T.StructField(c, T.StringType()) for c in PLACE_DAY], T.StructField("_marker", T.BooleanType()), T.StructField("_batch", T.LongType())]
)


def _current_overrides(store: TableStore) -> DataFrame:
    """For every overridden district-day, the rows and marker of its newest override."""
    names = live_tables(store, "upsert-overrides")
    if not names:
        return store.spark.createDataFrame([], OVERRIDE_SCHEMA)
    overrides = store.spark.read.schema(OVERRIDE_SCHEMA).parquet(
        *[s.path for n in names for s in store.live_segments(n)]
    )
    newest = overrides.where(F.col("_marker")).groupBy(*PLACE_DAY).agg(F.max("_batch").alias("_batch"))
    return overrides.join(newest.hint("merge"), [*PLACE_DAY, "_batch"], "left_semi")


def staged_copy_result(spark: SparkSession, base_path: str, store: TableStore) -> DataFrame:
    """The merged copy: for each district-day the newest override, else the base's rows."""
    current = _current_overrides(store)
    touched = current.where(F.col("_marker")).select(*PLACE_DAY)
    base = without_keys(spark.read.parquet(base_path), touched, PLACE_DAY, *DISTRICT_MONTH)
    return base.select(*RECAP_COLUMNS).unionByName(current.where(~F.col("_marker")).select(*RECAP_COLUMNS))


def compact_overrides(store: TableStore) -> str | None:
    """Fold the batches' overrides into one table holding each district-day's newest override.

    The folded table is named after the last batch it covers; later batches
    keep their own tables.  Nothing is deleted.
    """
    batches = [n for n in live_tables(store, "upsert-overrides") if n.split("/")[-1].startswith("batch-")]
    if not batches:
        return None
    name = folded_table("upsert-overrides", max(batch_number(n) for n in batches))
    store.replace(name, _current_overrides(store))
    return name


# Reference SQL (DuckDB) for the running totals once the whole responses table has arrived.
_VALID = "(regexp_full_match(tanggal, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(tanggal, '%Y-%m-%d') IS NOT NULL)"
_LONG = " UNION ALL ".join(
    f"SELECT kode_prov, kode_kab, tanggal, {i} AS case_id, {m} AS v FROM s"
    for i, m in enumerate(MEASURES, start=1)
)

STREAM_MONTHLY_DISTRICT_SQL = f"""
WITH s AS ({feed.STAGED_RECORDS_SQL}), long AS ({_LONG})
SELECT kode_kab AS district_id, CAST(case_id AS INTEGER) AS case_id, substr(tanggal, 1, 7) AS month,
       CAST(coalesce(sum(v), 0) AS BIGINT) AS total
FROM long WHERE kode_kab IS NOT NULL AND {_VALID} GROUP BY ALL
"""

STREAM_DAILY_PROVINCE_SQL = f"""
WITH s AS ({feed.STAGED_RECORDS_SQL}), long AS ({_LONG})
SELECT kode_prov AS province_id, CAST(case_id AS INTEGER) AS case_id, CAST(strptime(tanggal, '%Y-%m-%d') AS DATE) AS date,
       CAST(coalesce(sum(v), 0) AS BIGINT) AS total
FROM long WHERE kode_prov IS NOT NULL AND {_VALID} GROUP BY ALL
"""
