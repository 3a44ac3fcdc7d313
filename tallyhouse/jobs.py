"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

The input folder holds ``recap_daily``, ``recap_payloads``, ``recap_endpoints``,
``district_loaded`` and ``province_loaded`` as Parquet.  Jobs that write
(warehouse loads, staging tables, CSV hand-offs) write below a fresh folder of
the shared working folder (``spark.checkpoint.dir``) and return what they read
back from their output.  Every job returns a DataFrame; none collects data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.materialize import Scratch, materialize
from tallyhouse.plans import analytics, dashboard, dimensions, facts, feed_reports, history, incremental, place_codes, quality, reports, warehouse
from tallyhouse.schema import RECAP_SCHEMA
from tallyhouse.session import fresh_dir
from tallyhouse.sinks.files import read_csv, write_csv
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources import feed, http
from tallyhouse.sources.tables import open_table, read_payloads, read_recap, read_staged, table_path
from tallyhouse.streaming import jobs as streams
from tallyhouse.streaming import outages
from tallyhouse.streaming.feed_state import FeedState


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, fresh_dir(spark, purpose))


# -- staged table, dimensions and facts ---------------------------------------------------
def read_staged_recap(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged wide table with its declared 20-column schema."""
    return read_staged(spark, table_path(source_dir, "recap_daily"))


def case_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.case_table(read_recap(spark, source_dir))


def province_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.province_table(read_recap(spark, source_dir))


def district_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.district_table(read_recap(spark, source_dir))


def daily_province(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.daily_province(read_recap(spark, source_dir))


def monthly_province(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.monthly_province(read_recap(spark, source_dir))


def yearly_province(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.yearly_province(read_recap(spark, source_dir))


def monthly_district(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.monthly_district(read_recap(spark, source_dir))


def yearly_district(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.yearly_district(read_recap(spark, source_dir))


def all_facts_one_pass(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.all_grains(read_recap(spark, source_dir))


# -- reports on the staged table ----------------------------------------------------------
def unpivot_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unpivot_staged(read_recap(spark, source_dir))


def date_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.date_labels(read_recap(spark, source_dir))


def fact_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fact_preview(read_recap(spark, source_dir))


def distinct_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.distinct_totals(read_recap(spark, source_dir))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.table_row_counts(read_recap(spark, source_dir))


def period_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.period_consistency(read_recap(spark, source_dir))


def rollup_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rollup_reconciliation(read_recap(spark, source_dir))


def yearly_family_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yearly_family_totals(read_recap(spark, source_dir))


def negative_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.negative_corrections(read_recap(spark, source_dir))


def top_districts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_districts_by_month(read_recap(spark, source_dir))


def approx_reporting_districts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_reporting_districts(read_recap(spark, source_dir))


def approx_daily_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_daily_quantiles(read_recap(spark, source_dir))


def flag_anomalous_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.flag_anomalous_reports(read_recap(spark, source_dir))


def forecast_province_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.forecast_province_totals(read_recap(spark, source_dir))


def duplicate_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_reports(read_recap(spark, source_dir))


def conflicting_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.conflicting_reports(read_recap(spark, source_dir))


def place_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.place_name_conflicts(read_recap(spark, source_dir))


def dimension_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dimension_drift(read_recap(spark, source_dir), open_table(spark, source_dir, "district_loaded"))


def constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.constraint_check(read_recap(spark, source_dir))


def repair_place_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return place_codes.repair_place_codes(read_staged(spark, table_path(source_dir, "recap_daily")))


def reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.reporting_gaps(read_recap(spark, source_dir))


# -- feed responses -----------------------------------------------------------------------
def json_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.json_records(read_payloads(spark, source_dir))


def payload_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_reports.payload_errors(read_payloads(spark, source_dir))


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_reports.schema_drift_report(read_payloads(spark, source_dir))


def fetch_lag_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_reports.fetch_lag_by_province(read_payloads(spark, source_dir))


def revision_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_reports.revision_impact(read_payloads(spark, source_dir))


def replay_fetch_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_reports.replay_fetch_batches(read_payloads(spark, source_dir))


def report_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every polled report with the time it was valid."""
    return history.report_history(open_table(spark, source_dir, "recap_polls"))


def nowcast_recent_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final totals of the polled reports of recent days, estimated from how earlier ones grew."""
    return history.nowcast(materialize(report_history(spark, source_dir)))


def quarantine_bad_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean and quarantined feed records to two tables; return the quarantine."""
    store = _store(spark, "quarantine")
    clean, quarantined = feed_reports.split_records(read_payloads(spark, source_dir))
    store.replace("clean_records", clean)
    store.replace("quarantined_records", quarantined)
    return store.read("quarantined_records")


def stage_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.stage_payloads(read_payloads(spark, source_dir), _store(spark, "staging"))


def upsert_staged_recap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the latest feed records into the staged table and return the merged table (written to a new store)."""
    store = _store(spark, "upsert")
    return warehouse.merge_latest_feed(read_payloads(spark, source_dir), store, initial=read_recap(spark, source_dir))


def refresh_touched_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly district fact after a merge of the latest feed, with new totals for the touched months only."""
    store = _store(spark, "monthly")
    incremental.store_by_month(store, read_recap(spark, source_dir))
    with Scratch(spark) as scratch:
        usable, _ = feed_reports.split_valid_days(scratch.materialize(feed.staged_records(read_payloads(spark, source_dir))))
        incremental.refresh_touched_months(store, usable)
    return incremental.monthly_district(store)


def fact_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows that a merge of the latest feed adds, changes or removes."""
    recap = read_recap(spark, source_dir)
    usable, _ = feed_reports.split_valid_days(materialize(feed.staged_records(read_payloads(spark, source_dir))))
    return incremental.fact_changes(recap, feed_reports.upsert_staged(recap, usable))


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.refresh_warehouse(read_payloads(spark, source_dir), _store(spark, "warehouse"))


def resume_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refresh that records its progress, so a rerun with the same run id finishes where it stopped."""
    store = _store(spark, "warehouse")
    return warehouse.refresh_warehouse(read_payloads(spark, source_dir), store, run_id="refresh")


def fetch_endpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch every endpoint URL once and store the responses; returns them."""
    store = _store(spark, "fetch")
    store.replace("responses", http.fetch_endpoints(open_table(spark, source_dir, "recap_endpoints"), timeout=5.0))
    return store.read("responses")


# -- loads of the staged table ------------------------------------------------------------
def export_staging_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the staged table as CSV with a header row and read it back with the declared schema."""
    path = fresh_dir(spark, "export") + "/recap_daily.csv"
    write_csv(read_staged(spark, table_path(source_dir, "recap_daily")), path)
    return read_csv(spark, path, RECAP_SCHEMA)


def append_status_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the status rows three times to a new, empty staging status table."""
    return warehouse.append_status_rows(read_recap(spark, source_dir), _store(spark, "staging"), runs=3)


def insert_ignore_districts(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, "dimensions")
    store.replace("district_table", open_table(spark, source_dir, "district_loaded"))
    incoming = dimensions.district_table(read_recap(spark, source_dir))
    return warehouse.insert_ignore_dimension(store, "district_table", incoming, "district_id")


def insert_ignore_provinces(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, "dimensions")
    store.replace("province_table", open_table(spark, source_dir, "province_loaded"))
    incoming = dimensions.province_table(read_recap(spark, source_dir))
    return warehouse.insert_ignore_dimension(store, "province_table", incoming, "province_id")


def create_staging_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.create_staging_tables(read_recap(spark, source_dir), _store(spark, "staging"))


def build_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    root = fresh_dir(spark, "dimensions")
    return warehouse.build_dimensions(read_recap(spark, source_dir), TableStore(spark, root), root + "/handoff")


def province_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.load_facts(read_recap(spark, source_dir), _store(spark, "facts"), facts.PROVINCE_GRAINS)


def district_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.load_facts(read_recap(spark, source_dir), _store(spark, "facts"), facts.DISTRICT_GRAINS)


def flagship(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly province fact: the smallest end-to-end slice of the warehouse."""
    return monthly_province(spark, source_dir).orderBy(F.col("id"))


# -- streams over the stored responses --------------------------------------------------------
def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, TableStore]:
    root = fresh_dir(spark, purpose)
    return root, TableStore(spark, root)


def stream_restart_exactly_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream parsed records into an exactly-once file sink; returns the sink's rows."""
    root, _ = _stream_dirs(spark, "stream-records")
    source = streams.stream_source(spark, table_path(source_dir, "recap_payloads"))
    streams.records_to_sink(source, root + "/records", root + "/checkpoint")
    return streams.records_result(spark, root + "/records")


def stream_fetch_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch health counts kept current from the streamed responses."""
    root, store = _stream_dirs(spark, "stream-health")
    source = streams.stream_source(spark, table_path(source_dir, "recap_payloads"))
    streams.fetch_health_to_log(source, store, root + "/checkpoint")
    return streams.fetch_health_result(store)


def stream_stage_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged table kept current from the streamed responses."""
    root, store = _stream_dirs(spark, "stream-staging")
    state = FeedState(spark, root)
    source = streams.stream_source(spark, table_path(source_dir, "recap_payloads"))
    streams.state_with_totals(source, state, store, root + "/checkpoint", grains=())
    return state.records()


def stream_monthly_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running monthly district totals from the streamed responses, revised when responses are replaced."""
    root, store = _stream_dirs(spark, "stream-monthly")
    source = streams.stream_source(spark, table_path(source_dir, "recap_payloads"))
    streams.state_with_totals(source, FeedState(spark, root), store, root + "/checkpoint", grains=("monthly_district",))
    return streams.totals_result(store, "monthly_district")


def stream_daily_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running daily province totals from the streamed responses, late records included."""
    root, store = _stream_dirs(spark, "stream-daily")
    source = streams.stream_source(spark, table_path(source_dir, "recap_payloads"))
    streams.state_with_totals(source, FeedState(spark, root), store, root + "/checkpoint", grains=("daily_province",))
    return streams.totals_result(store, "daily_province")


def stream_upsert_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """A copy of the staged table merged with the streamed responses, one district-day at a time as batches touch them."""
    root, store = _stream_dirs(spark, "stream-upsert")
    streams.start_staged_copy(read_staged(spark, table_path(source_dir, "recap_daily")), root + "/base")
    source = streams.stream_source(spark, table_path(source_dir, "recap_payloads"))
    streams.upsert_stream(source, FeedState(spark, root), root + "/base", store, root + "/checkpoint")
    return streams.staged_copy_result(spark, root + "/base", store)


def stream_feed_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each polled endpoint stopped delivering usable responses and when it recovered."""
    root, store = _stream_dirs(spark, "stream-outages")
    outages.track_outages(streams.stream_source(spark, table_path(source_dir, "recap_polls")), store, root + "/checkpoint")
    return outages.outages_result(store)


# -- further reports --------------------------------------------------------------------------
def district_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.district_name_history(read_recap(spark, source_dir))


def province_daily_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.province_daily_rolling(read_recap(spark, source_dir))


def district_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.district_dashboard(read_recap(spark, source_dir))


def detect_waves(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.detect_waves(read_recap(spark, source_dir))
