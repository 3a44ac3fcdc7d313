"""Streaming state of the feed: the latest counted response of every URL.

Responses may arrive in any order and in any batch sizes.  The state keeps, for
every request URL, the records of its counted response with the latest
(fetched_at, payload_id); an older response arriving after a newer one changes
nothing, a newer one replaces the URL's records (an empty one removes them).

A micro-batch writes one table with the records of the responses that became
their URL's latest, and nothing else: what it writes follows the size of the
batch, not of the state.  The current state of a URL is its newest response in
all tables.  Nothing earlier is rewritten or deleted, a batch's table is written
once (a replayed batch finds it and skips), and :meth:`FeedState.compact` folds
the tables when they pile up.

Rows are stored in the order of their URL's hash bucket, so that a batch with few
URLs skips most of the state when it looks up what it replaces.

Consumers that maintain aggregates get the rows a batch removed and added
(``on_change``) before the state moves on, so totals of replaced responses are
retracted instead of recomputed from scratch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.materialize import Scratch
from tallyhouse.schema import RECAP_COLUMNS, RECAP_SCHEMA
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources import feed
from tallyhouse.streaming.logs import batch_number, batch_table, folded_table, live_paths, live_tables

STATE_SCHEMA = T.StructType(
    [
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("record_index", T.IntegerType()),
        *RECAP_SCHEMA.fields,
        T.StructField("bucket", T.IntegerType()),
    ]
)
PREFIX = "state"

ChangeHandler = Callable[[DataFrame, DataFrame, int], None]


def response_rows(counted: DataFrame, buckets: int) -> DataFrame:
    """State rows of counted responses: one per record, or one row with a null record_index when empty."""
    exploded = counted.select(
        "request_url", "fetched_at", "payload_id", F.posexplode_outer("content").alias("record_index", "_rec")
    )
    return exploded.select(
        "request_url",
        "fetched_at",
        "payload_id",
        F.col("record_index").cast("int"),
        *feed.record_columns(F.col("_rec")),
        F.pmod(F.xxhash64("request_url"), F.lit(buckets)).cast("int").alias("bucket"),
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """``request_url`` and ``version`` (fetched_at, payload_id) of each URL's latest response."""
    return rows.groupBy("request_url").agg(F.max(F.struct("fetched_at", "payload_id")).alias("version"))


def best_per_url(rows: DataFrame) -> DataFrame:
    """Keep the rows of each URL's latest response (fetched_at, then payload_id)."""
    winners = latest_versions(rows).select("request_url", F.col("version.payload_id").alias("payload_id"))
    return rows.join(winners, ["request_url", "payload_id"], "left_semi")


class FeedState:
    """Latest counted response per URL, kept under ``root``; its rows are ordered by ``buckets`` hash buckets."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.store = TableStore(spark, root)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Current state rows (one response per URL), optionally of some buckets only."""
        paths = live_paths(self.store, PREFIX)
        if not paths:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        stored = self.spark.read.schema(STATE_SCHEMA).parquet(*paths)
        return best_per_url(stored if buckets is None else stored.where(F.col("bucket").isin(buckets)))

    def records(self) -> DataFrame:
        """The staged records of the state, in the 20 staged columns."""
        return self.read().where(F.col("record_index").isNotNull()).select(*RECAP_COLUMNS)

    def _write(self, name: str, rows: DataFrame) -> None:
        self.store.replace(name, rows.select(*STATE_SCHEMA.fieldNames()).sortWithinPartitions("bucket"))

    def apply(self, batch: DataFrame, batch_id: int, on_change: ChangeHandler | None = None) -> None:
        """Fold one micro-batch of stored responses into the state (once per batch id)."""
        name = batch_table(PREFIX, batch_id)
        if self.store.exists(name):
            return
        with Scratch(self.spark) as scratch:
            incoming = scratch.materialize(response_rows(feed.counted(batch), self.buckets))
            touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
            if not touched:
                return
            current = self.read(touched)
            held = latest_versions(current).withColumnRenamed("version", "held")
            # an older response, or one that the state already holds, changes nothing
            newer = (
                latest_versions(incoming)
                .join(held, "request_url", "left")
                .where(F.col("held").isNull() | (F.col("version") > F.col("held")))
                .select("request_url", F.col("version.payload_id").alias("payload_id"))
            )
            added = scratch.materialize(incoming.join(newer, ["request_url", "payload_id"], "left_semi"))
            if on_change is not None:
                replaced = added.select("request_url").distinct()
                on_change(scratch.materialize(current.join(replaced, "request_url", "left_semi")), added, batch_id)
            self._write(name, added)

    def compact(self) -> str | None:
        """Fold the state's batch tables into one table; later batches keep their own tables."""
        batches = [n for n in live_tables(self.store, PREFIX) if n.split("/")[-1].startswith("batch-")]
        if not batches:
            return None
        name = folded_table(PREFIX, max(batch_number(n) for n in batches))
        self._write(name, self.read().repartition("bucket"))
        return name
