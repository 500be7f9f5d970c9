"""Physical plan checks: filters reach the scan, the range join is an equi-join, and no
Python runs per row."""

from __future__ import annotations

import contextlib
import io

from chargeflow.context import SAMPLE_RUN
from chargeflow.plans import jobs
from chargeflow.plans.batch import BatchPlan, RunInputs
from chargeflow.plans.store import Warehouse
from chargeflow.sources.tables import Tables
from tests.conftest import sf_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_window_filter_reaches_the_scan(spark):
    text = plan_text(jobs.new_charges(spark, sf_dir("sf0.001")))
    assert "PushedFilters" in text and "ilm_dt" in text.split("PushedFilters")[1].splitlines()[0]


def test_due_periods_join_on_keys_without_cartesian_product(spark):
    text = plan_text(jobs.due_occurrences(spark, sf_dir("sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_no_python_in_the_billing_plan(spark):
    text = plan_text(jobs.bill_items(spark, sf_dir("sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert marker not in text


def test_staging_is_read_once_for_new_and_once_for_retried_charges(spark):
    plan = BatchPlan(RunInputs.from_tables(Tables(spark, sf_dir("sf0.001"))), SAMPLE_RUN)
    assert plan_text(plan.charges_with_lcp).count("charge_staging.parquet") == 2
    assert "charge_staging.parquet" not in plan_text(plan.share("charges_with_lcp").bill_items)
    assert "charge_staging.parquet" not in plan_text(plan.run_metrics())


def test_accounts_are_looked_up_before_periods_are_listed(spark):
    plan = BatchPlan(RunInputs.from_tables(Tables(spark, sf_dir("sf0.001"))), SAMPLE_RUN, bill_from_merged=False)
    steps = plan.occurrences_resolved._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < steps.index("Generate explode(sequence") < steps.index("Join LeftOuter, ((((__party")


def test_subscriptions_are_priced_before_periods_are_listed(spark):
    plan = BatchPlan(RunInputs.from_tables(Tables(spark, sf_dir("sf0.001"))), SAMPLE_RUN, bill_from_merged=False)
    steps = plan.occurrences_checked._jdf.queryExecution().optimizedPlan().toString().lower()
    assert 0 < steps.index("generate explode(sequence") < steps.index("floor(")


def test_a_run_prices_its_periods_once(spark, tmp_path):
    plan = BatchPlan(RunInputs.from_tables(Tables(spark, sf_dir("sf0.001"))), SAMPLE_RUN)
    plan.execute(Warehouse(spark, str(tmp_path / "store")))
    assert "floor(" not in plan_text(plan.recurring_error_rows()).lower()


def test_retries_read_only_the_ingest_days_of_their_charges(spark, tmp_path):
    store, folder = Warehouse(spark, str(tmp_path / "store")), sf_dir("sf0.001")
    jobs.ingest_staging(spark, folder, store)
    plan = BatchPlan(RunInputs.from_store(Tables(spark, folder), store), SAMPLE_RUN)
    retried = plan.retry_charges
    days = {r.ingested_at.date() for r in retried.collect()}
    assert sorted(map(tuple, retried.collect()), key=str) == sorted(map(tuple, jobs.retry_charges(spark, folder).collect()), key=str)
    listed = next(line for line in plan_text(retried).splitlines() if line.startswith("PartitionFilters") and "ingest_date" in line)
    read = {day for day in store.read("staging").select("ingest_date").distinct().toPandas()["ingest_date"] if str(day) in listed}
    assert read == days and days
