"""Physical plans: scans prune columns, facts run without Python and aggregate before unpivoting."""

from __future__ import annotations

from tallyhouse.plans import facts
from tallyhouse.sources.tables import read_recap


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_prunes_columns_and_runs_without_python(spark, data_root):
    recap = read_recap(spark, f"{data_root}/sf0.001")
    wide = facts.wide_totals(recap, facts.MONTHLY_PROVINCE)
    plan = _plan(wide)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "nama_kab" not in plan.split("ReadSchema:")[-1].split("\n")[0]
    assert "partial_sum" in plan


def test_all_grains_read_the_staged_table_once(spark, data_root):
    recap = read_recap(spark, f"{data_root}/sf0.001")
    plan = _plan(facts.all_grains(recap))
    assert plan.count("FileScan parquet") == 1


def test_measures_are_summed_before_they_become_rows(spark, data_root):
    recap = read_recap(spark, f"{data_root}/sf0.001")
    text = facts.long_totals(
        facts.wide_totals(recap, facts.YEARLY_DISTRICT), facts.YEARLY_DISTRICT, facts.measure_columns(recap.columns)
    )._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Generate") < text.index("Aggregate")


def test_feed_parsing_reads_only_the_columns_it_needs(spark, data_root):
    from tallyhouse.sources import feed
    from tallyhouse.sources.tables import read_payloads

    plan = _plan(feed.json_records(read_payloads(spark, f"{data_root}/sf0.001")))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "request_url" not in read_schema and "error" not in read_schema and "body" in read_schema


def test_numbering_gathers_only_block_totals_in_one_task(spark, data_root):
    recap = read_recap(spark, f"{data_root}/sf0.001")
    lines = _plan(facts.monthly_district(recap)).splitlines()
    gathered = [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert len(gathered) == 1 and "HashAggregate(keys=[_block" in gathered[0]
