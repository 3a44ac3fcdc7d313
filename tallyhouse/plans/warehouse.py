"""Loading the warehouse: dimensions, facts, staging tables and the full refresh.

Tables are written through :class:`~tallyhouse.sinks.store.TableStore`, so each
table is replaced or appended atomically.  The full refresh computes and
validates every table before it writes any of them, and shows readers all of
them at once.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.materialize import Scratch, materialize
from tallyhouse.operators.merge import insert_ignore
from tallyhouse.plans import dimensions as dim_sql
from tallyhouse.plans import facts as fx
from tallyhouse.plans import reports as report_sql
from tallyhouse.plans.dimensions import case_table, district_table, province_table
from tallyhouse.plans.feed_reports import split_valid_days, upsert_staged
from tallyhouse.schema import CASE_TABLE_SCHEMA, FACT_SPECS, MAX_NAME_LENGTH, RECAP_SCHEMA, SPECS, WAREHOUSE_SPECS
from tallyhouse.sinks.files import write_csv
from tallyhouse.sinks.store import TableStore
from tallyhouse.sources import feed

STAGING_STATUS = "staging/case_table"
STAGING_PROVINCE = "staging/province_table"
STAGING_DISTRICT = "staging/district_table"
STAGED_RECAP = "staging/recap_daily"
REJECTED_RECORDS = "staging/rejected_records"

# Column names of the CSV hand-off files of the dimensions (the staged names).
HANDOFF_COLUMNS = {
    "province_table": {"province_id": "kode_prov", "province_name": "nama_prov"},
    "district_table": {"district_id": "kode_kab", "province_id": "kode_prov", "district_name": "nama_kab"},
    "case_table": {"id": "case_id", "status_name": "status_name", "status_detail": "status_detail"},
}


def conform_to_spec(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of warehouse table ``name`` by name, in its declared order."""
    spec = SPECS[name]
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in (p.strip().split(" ", 1) for p in spec.ddl.split(","))])


def row_counts(store: TableStore, names: list[str]) -> DataFrame:
    """(table_name, row_count) read back from the written tables, as one lazy union."""
    parts = [store.read(n).agg(F.lit(n.split("/")[-1]).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- dimensions ---------------------------------------------------------------------------
def dimension_tables(recap: DataFrame) -> dict[str, DataFrame]:
    return {
        "province_table": conform_to_spec(province_table(recap), "province_table"),
        "district_table": conform_to_spec(district_table(recap), "district_table"),
        "case_table": conform_to_spec(case_table(recap), "case_table"),
    }


def write_handoff(df: DataFrame, name: str, handoff_dir: str) -> str:
    """Write one dimension as a CSV hand-off file with the staged column names."""
    renamed = df.select(*[F.col(c).alias(HANDOFF_COLUMNS[name][c]) for c in df.columns])
    path = f"{handoff_dir.rstrip('/')}/{name}.csv"
    write_csv(renamed, path)
    return path


def build_dimensions(recap: DataFrame, store: TableStore, handoff_dir: str) -> DataFrame:
    """Load the three dimensions, write their CSV hand-offs and append the status rows to staging."""
    dims = {name: materialize(df) for name, df in dimension_tables(recap).items()}
    for name, df in dims.items():
        store.replace(name, df)
        write_handoff(df, name, handoff_dir)
    store.append(STAGING_STATUS, dims["case_table"])
    return row_counts(store, list(dims))


def append_status_rows(recap: DataFrame, store: TableStore, runs: int = 1) -> DataFrame:
    """Append the status rows to the keyless staging status table ``runs`` times; return the table."""
    store.create_empty(STAGING_STATUS, CASE_TABLE_SCHEMA)
    rows = conform_to_spec(case_table(recap), "case_table")
    for _ in range(runs):
        store.append(STAGING_STATUS, rows)
    return store.read(STAGING_STATUS)


def create_staging_tables(recap: DataFrame, store: TableStore) -> DataFrame:
    """Create the staging status table (empty) and the distinct place snapshots, each only when absent."""
    store.create_empty(STAGING_STATUS, CASE_TABLE_SCHEMA)
    store.create_if_absent(STAGING_PROVINCE, recap.select("kode_prov", "nama_prov").distinct())
    store.create_if_absent(STAGING_DISTRICT, recap.select("kode_kab", "kode_prov", "nama_kab").distinct())
    return row_counts(store, [STAGING_STATUS, STAGING_PROVINCE, STAGING_DISTRICT])


def insert_ignore_dimension(store: TableStore, name: str, incoming: DataFrame, key: str) -> DataFrame:
    """Add incoming rows whose key the table lacks; existing rows stay exactly as they are."""
    target = store.read(name)
    insert_ignore(store, name, incoming.select(*[F.col(c).cast(t) for c, t in target.dtypes]), [key])
    return store.read(name)


# -- facts --------------------------------------------------------------------------------
def load_facts(recap: DataFrame, store: TableStore, grains) -> DataFrame:
    """Write the facts of ``grains`` (one scan of the staged table) and report rows and grand totals."""
    with Scratch(recap.sparkSession) as scratch:
        facts = fx.facts_from_one_scan(recap, grains, keep=scratch.materialize)
        for name, df in facts.items():
            store.replace(name, conform_to_spec(df, name))
    parts = [
        store.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("grand_total"),
        )
        for name in facts
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- validation ---------------------------------------------------------------------------
def violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rule, column_name, violations) for null or repeated keys and null or overlong names.

    All rules of a table are counted in one pass over it.
    """
    parts = []
    for name, df in tables.items():
        spec = SPECS[name]
        key = spec.key[0]
        rules = [("not_null", c, F.col(c).isNull()) for c in spec.names]
        rules += [("max_length", c, F.char_length(c) > MAX_NAME_LENGTH) for c in spec.names]
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"), *[F.count_if(broken).alias(f"_{i}") for i, (_, _, broken) in enumerate(rules)]
        )
        in_bad_keys = F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))
        counts = [("primary_key", key, in_bad_keys)] + [(rule, c, F.col(f"_{i}")) for i, (rule, c, _) in enumerate(rules)]
        report = F.array(
            *[
                F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), F.coalesce(F.sum(n), F.lit(0)).alias("violations"))
                for rule, c, n in counts
            ]
        )
        parts.append(per_key.agg(report.alias("_report")).select(F.lit(name).alias("table_name"), F.inline("_report")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ValidationError(RuntimeError):
    """The warehouse tables would break a key, not-null or length rule; nothing was written."""


def without_gapless_ids(tables: Mapping[str, DataFrame]) -> list[str]:
    """Names of the tables whose ``id`` is not exactly 1 to the number of rows, each once.

    Grouping a fact by its id would shuffle all its rows.  Instead the number of ids, a sum and an exclusive or of
    their hashes are compared with those of the wanted numbers, which takes one pass over each.
    """

    def summed(wanted: Column) -> list[Column]:
        hashed = F.when(wanted, F.xxhash64("id"))
        return [F.count(hashed), F.coalesce(F.sum(hashed.bitwiseAND(0x7FFFFFFF)), F.lit(0)), F.coalesce(F.bit_xor(hashed), F.lit(0))]

    if not tables:
        return []
    sums = F.array(F.count(F.lit(1)), *summed(F.col("id").isNotNull())).alias("s")
    parts = [df.select(F.col("id").cast("long")).agg(sums).select(F.lit(n).alias("n"), "s") for n, df in tables.items()]
    found = {r.n: r.s for r in functools.reduce(DataFrame.unionByName, parts).collect()}
    spark = next(iter(tables.values())).sparkSession
    numbers = spark.range(1, max(s[0] for s in found.values()) + 1)
    wanted = numbers.agg(*[F.array(*summed(F.col("id") <= s[0])) for s in found.values()]).head()
    return [n for (n, s), w in zip(found.items(), wanted) if s[1:] != w]


def check(tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`ValidationError` when any rule is broken (the report has one row per rule).

    Facts have no rule but their key, so a fact with gapless ids needs no report.
    """
    suspects = without_gapless_ids({n: df for n, df in tables.items() if SPECS[n] in FACT_SPECS})
    reported = {n: df for n, df in tables.items() if SPECS[n] not in FACT_SPECS or n in suspects}
    broken = violations(reported).where(F.col("violations") > 0).collect()
    detail = [f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in broken]
    # ids can also be all different and still leave gaps
    detail += [f"{n}.id has gaps" for n in suspects if n not in {r.table_name for r in broken}]
    if detail:
        raise ValidationError(f"warehouse validation failed, nothing written ({', '.join(detail)})")


# -- full refresh -------------------------------------------------------------------------
def warehouse_tables(recap: DataFrame, keep=materialize) -> dict[str, DataFrame]:
    """All eight warehouse tables from valid staged rows; the facts share one scan.

    ``recap`` should already be materialised (the refresh stages it once): the
    dimensions are small aggregations of it and are recomputed by each reader.
    """
    tables = dict(dimension_tables(recap))
    for name, df in fx.facts_from_one_scan(recap, keep=keep).items():
        tables[name] = conform_to_spec(df, name)
    return {spec.name: tables[spec.name] for spec in WAREHOUSE_SPECS}


def refresh_warehouse(payloads: DataFrame, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Stage the latest counted response per URL and rebuild all eight warehouse tables.

    Staged rows with an invalid report day are set aside.  Every table is computed and validated before any is
    written; a broken rule raises :class:`ValidationError`.  Readers get all new tables at once when the last is
    written, and until then, or if the run stops, the earlier ones.

    A run that stopped can be started again with its ``run_id``: it keeps the rows it has staged, also when new
    responses have arrived since, and the tables it has written, and does the rest.  A finished run changes nothing.
    """
    run = store.for_run(run_id or uuid.uuid4().hex)
    with Scratch(payloads.sparkSession) as scratch:
        if not run.wrote(STAGED_RECAP):
            staged = scratch.materialize(feed.staged_records(payloads).select(*[F.col(f.name).cast(f.dataType) for f in RECAP_SCHEMA]))
            usable, rejected = split_valid_days(staged)
            run.replace(REJECTED_RECORDS, rejected)
            run.replace(STAGED_RECAP, usable)
        missing = [spec.name for spec in WAREHOUSE_SPECS if not run.wrote(spec.name)]
        if missing:
            tables = warehouse_tables(run.read(STAGED_RECAP, RECAP_SCHEMA), keep=scratch.materialize)
            check(tables)
            for name in missing:
                run.replace(name, tables[name])
        run.release([REJECTED_RECORDS, STAGED_RECAP, *[spec.name for spec in WAREHOUSE_SPECS]])
    return row_counts(run, [spec.name for spec in WAREHOUSE_SPECS])


UNMERGED_RECAP = "staging/recap_unmerged"


def merge_latest_feed(payloads: DataFrame, store: TableStore, initial: DataFrame | None = None) -> DataFrame:
    """Merge the latest counted response per URL into the staged table.

    ``payloads`` holds all responses so far.  The table as it was before any merge is kept, and every run merges into
    that one: a rerun changes nothing, merging in two runs gives the same rows as merging once, and a run that stops
    between two writes is put right by the next.  Records with an invalid report day replace the rejected table.
    ``initial`` is the table to merge into when the store has none yet.
    """
    if not store.exists(UNMERGED_RECAP):
        if initial is None and not store.exists(STAGED_RECAP):
            raise FileNotFoundError("no staged table to merge into")
        before = store.read(STAGED_RECAP, RECAP_SCHEMA) if store.exists(STAGED_RECAP) else initial
        store.replace(UNMERGED_RECAP, before.select(*[F.col(f.name).cast(f.dataType) for f in RECAP_SCHEMA]))
    with Scratch(payloads.sparkSession) as scratch:
        records = scratch.materialize(feed.staged_records(payloads).select(*[F.col(f.name).cast(f.dataType) for f in RECAP_SCHEMA]))
        usable, rejected = split_valid_days(records)
        store.replace(REJECTED_RECORDS, rejected)
        store.replace(STAGED_RECAP, upsert_staged(store.read(UNMERGED_RECAP, RECAP_SCHEMA), usable))
    return store.read(STAGED_RECAP, RECAP_SCHEMA)


def stage_payloads(payloads: DataFrame, store: TableStore) -> DataFrame:
    """Replace the staging table with the records of the latest counted response per URL."""
    staged = feed.staged_records(payloads).select(*[F.col(f.name).cast(f.dataType) for f in RECAP_SCHEMA])
    store.replace(STAGED_RECAP, staged)
    return store.read(STAGED_RECAP, RECAP_SCHEMA)


# Reference SQL (DuckDB) over the input tables registered under their names.
APPEND_STATUS_ROWS_SQL = " UNION ALL ".join([f"SELECT * FROM ({dim_sql.CASE_TABLE_SQL})"] * 3)

INSERT_IGNORE_DISTRICTS_SQL = f"""
SELECT district_id, province_id, district_name FROM district_loaded
UNION ALL
SELECT CAST(district_id AS BIGINT), CAST(province_id AS BIGINT), district_name FROM ({dim_sql.DISTRICT_TABLE_SQL})
WHERE district_id NOT IN (SELECT district_id FROM district_loaded)
"""

INSERT_IGNORE_PROVINCES_SQL = f"""
SELECT province_id, province_name FROM province_loaded
UNION ALL
SELECT CAST(province_id AS BIGINT), province_name FROM ({dim_sql.PROVINCE_TABLE_SQL})
WHERE province_id NOT IN (SELECT province_id FROM province_loaded)
"""

CREATE_STAGING_TABLES_SQL = """
SELECT 'case_table' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'province_table', count(*) FROM (SELECT DISTINCT kode_prov, nama_prov FROM recap_daily)
UNION ALL SELECT 'district_table', count(*) FROM (SELECT DISTINCT kode_kab, kode_prov, nama_kab FROM recap_daily)
"""

BUILD_DIMENSIONS_SQL = f"""
SELECT 'province_table' AS table_name, count(*) AS row_count FROM ({dim_sql.PROVINCE_TABLE_SQL})
UNION ALL SELECT 'district_table', count(*) FROM ({dim_sql.DISTRICT_TABLE_SQL})
UNION ALL SELECT 'case_table', count(*) FROM ({dim_sql.CASE_TABLE_SQL})
"""


def _fact_load_sql(names: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, count(*) AS row_count, CAST(coalesce(sum(total), 0) AS BIGINT) AS grand_total "
        f"FROM ({getattr(fx, n.upper() + '_SQL')})"
        for n in names
    )


PROVINCE_FACTS_SQL = _fact_load_sql(("daily_province", "monthly_province", "yearly_province"))
DISTRICT_FACTS_SQL = _fact_load_sql(("monthly_district", "yearly_district"))

# The eight tables' row counts when the staged table is rebuilt from the responses (invalid days set aside).
REFRESH_WAREHOUSE_SQL = f"""
WITH recap_daily AS (
  SELECT * FROM ({feed.STAGED_RECORDS_SQL})
  WHERE tanggal IS NULL OR (regexp_full_match(tanggal, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                            AND try_strptime(tanggal, '%Y-%m-%d') IS NOT NULL)
)
SELECT * FROM ({report_sql.TABLE_ROW_COUNTS_SQL})
"""
