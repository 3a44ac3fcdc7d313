"""When endpoints stopped delivering usable responses, kept current from the stream of polls.

The responses of an endpoint, in order of their fetch time, form runs that are all usable or all failed; a failed run
is an outage.  Responses arrive late and in any order, so a late success can split an outage and a late failure can
extend one.  The state therefore keeps a few bytes of every response, and the runs of every hour.  A batch computes
the runs of only those hours anew that it brings responses for, and writes them once under its number; the newest
version of an hour counts.  When outages are read, only the first and last run of each hour are looked at to join runs
across hours, however many responses an endpoint has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.sinks.store import TableStore
from tallyhouse.sources import feed
from tallyhouse.streaming.jobs import run_to_end
from tallyhouse.streaming.logs import batch_number, batch_table, folded_table, live_paths, live_tables

SEEN, RUNS = "outages/responses", "outages/runs"
SEEN_SCHEMA = "endpoint_id bigint, hour timestamp, fetched_at timestamp, payload_id bigint, usable boolean"
RUNS_SCHEMA = "endpoint_id bigint, hour timestamp, place int, usable boolean, started_at timestamp, first_payload_id bigint, responses bigint, next_at timestamp, version bigint"


def responses(payloads: DataFrame) -> DataFrame:
    """Every response of the feed, reduced to what outages need."""
    return feed.with_content(payloads).select(
        "endpoint_id", F.date_trunc("hour", "fetched_at").alias("hour"), "fetched_at", "payload_id", F.col("content").isNotNull().alias("usable")
    )


def hourly_runs(seen: DataFrame) -> DataFrame:
    """The runs of every endpoint and hour in order, with the start of the next run in that hour."""
    order = Window.partitionBy("endpoint_id", "hour").orderBy("fetched_at", "payload_id")
    turns = seen.withColumn("_turn", F.coalesce(F.lag("usable").over(order) != F.col("usable"), F.lit(True)).cast("int"))
    runs = turns.withColumn("place", F.sum("_turn").over(order).cast("int")).groupBy("endpoint_id", "hour", "place", "usable")
    runs = runs.agg(F.min(F.struct("fetched_at", "payload_id")).alias("_first"), F.count(F.lit(1)).alias("responses"))
    runs = runs.select(
        "endpoint_id", "hour", "place", "usable", F.col("_first.fetched_at").alias("started_at"), F.col("_first.payload_id").alias("first_payload_id"), "responses"
    )
    return runs.withColumn("next_at", F.lead("started_at").over(Window.partitionBy("endpoint_id", "hour").orderBy("place")))


def outages(runs: DataFrame) -> DataFrame:
    """One row per outage: an hour's last run goes on in the next hour's first run when both failed."""
    columns = ["endpoint_id", "first_payload_id", "started_at", "recovered_at", "failures"]
    edge = (F.col("place") == 1) | F.col("next_at").isNull()
    inner = runs.where(~edge & ~F.col("usable")).select("endpoint_id", "first_payload_id", "started_at", F.col("next_at").alias("recovered_at"), F.col("responses").alias("failures"))
    order = Window.partitionBy("endpoint_id").orderBy("hour", "place")
    goes_on = (F.col("place") == 1) & ~F.col("usable") & ~F.coalesce(F.lag("usable").over(order), F.lit(True))
    edges = runs.where(edge).select("*", (~goes_on).cast("int").alias("_new"), F.coalesce("next_at", F.lead("started_at").over(order)).alias("_next"))
    joined = edges.withColumn("_outage", F.sum("_new").over(order)).where("not usable").groupBy("endpoint_id", "_outage")
    joined = joined.agg(
        F.min(F.struct("started_at", "first_payload_id")).alias("_first"),
        F.max(F.struct("hour", "place", "_next"))["_next"].alias("recovered_at"),
        F.sum("responses").alias("failures"),
    )
    return inner.unionByName(joined.select("endpoint_id", "_first.*", "recovered_at", "failures")).select(*columns)


def _read(spark: SparkSession, store: TableStore, prefix: str, schema: str) -> DataFrame:
    paths = live_paths(store, prefix)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _newest_runs(store: TableStore) -> DataFrame:
    runs = _read(store.spark, store, RUNS, RUNS_SCHEMA)
    newest = runs.groupBy("endpoint_id", "hour").agg(F.max("version").alias("version"))
    return runs.join(newest, ["endpoint_id", "hour", "version"], "left_semi")


def track_outages(source: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Fold the streamed responses into the state below ``store``, once per batch."""
    spark = source.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        seen, runs = batch_table(SEEN, batch_id), batch_table(RUNS, batch_id)
        if not store.exists(seen):
            store.replace(seen, responses(batch).sortWithinPartitions("hour"))
        if not store.exists(runs):
            touched = store.read(seen, SEEN_SCHEMA).select("endpoint_id", "hour").distinct()
            first, last = touched.agg(F.min("hour"), F.max("hour")).head()
            # the range lets the scan skip files; which hours are computed is up to the join
            near = _read(spark, store, SEEN, SEEN_SCHEMA).where(F.col("hour").between(first, last))
            changed = hourly_runs(near.join(touched, ["endpoint_id", "hour"], "left_semi"))
            store.replace(runs, changed.withColumn("version", F.lit(batch_id).cast("long")))

    run_to_end(source.writeStream.foreachBatch(apply), checkpoint)


def outages_result(store: TableStore) -> DataFrame:
    """All outages known so far; ``recovered_at`` is null while no later response came."""
    return outages(_newest_runs(store))


def compact_outages(store: TableStore) -> None:
    """Fold the batches' tables into one of responses and one of runs, so that reads stop growing with their number."""
    for prefix, rows in ((RUNS, _newest_runs(store)), (SEEN, _read(store.spark, store, SEEN, SEEN_SCHEMA))):
        batches = [n for n in live_tables(store, prefix) if "/batch-" in n]
        if batches:
            store.replace(folded_table(prefix, max(map(batch_number, batches))), rows)


# Reference SQL (DuckDB) over the polled responses registered as ``recap_polls``, once all have arrived.
FEED_OUTAGES_SQL = f"""
WITH recap_payloads AS (SELECT * FROM recap_polls),
seen AS (
  SELECT endpoint_id, fetched_at, payload_id, payload_id IN (SELECT payload_id FROM ({feed._COUNTED_SQL})) AS usable,
         row_number() OVER all_of AS place, lead(fetched_at) OVER all_of AS next_at
  FROM recap_payloads WINDOW all_of AS (PARTITION BY endpoint_id ORDER BY fetched_at, payload_id)
),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY endpoint_id, usable ORDER BY place) AS run FROM seen)
SELECT endpoint_id, arg_min(payload_id, place) AS first_payload_id, min(fetched_at) AT TIME ZONE 'UTC' AS started_at,
       arg_max(struct_pack(n := next_at), place).n AT TIME ZONE 'UTC' AS recovered_at, count(*) AS failures
FROM runs WHERE NOT usable GROUP BY endpoint_id, run
"""
