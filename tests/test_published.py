"""What a run stores and publishes, against SQL over the delivered tables.

Ids are left out of the comparison and checked by themselves: each names one item of the run.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from chargeflow.context import SAMPLE_RUN
from chargeflow.functions.columns import ts
from chargeflow.plans import duckdb_sql as q
from chargeflow.plans import jobs, publishing
from chargeflow.plans.store import Warehouse
from chargeflow.sources.tables import Tables
from tests.conftest import rows_of_duckdb, rows_of_spark, sf_dir

IDS = ("item_id", "line_id")


@pytest.mark.parametrize("name", [
    "assign_ids", "item_lines", "stamp_outputs", "publish_headers", "publish_attributes", "publish_lines", "publish_charge_traits",
    "publish_line_traits", "item_attributes"])
def test_same_rows_as_sql_but_for_ids(spark, name):
    folder = sf_dir("sf0.001")
    found = getattr(jobs, name)(spark, folder).cache()
    assert Counter(rows_of_spark(found.drop(*IDS))) == Counter(rows_of_duckdb(getattr(q, f"{name.upper()}_SQL"), folder))
    for key in set(IDS) & set(found.columns):
        per_item = found.count() if name != "publish_line_traits" else found.where("char_type = 'DNTRERT'").count()
        assert found.select(key).distinct().count() == per_item > 0
    found.unpersist()


@pytest.mark.parametrize("name, sql", [
    ("ingest_staging", q.NORMALIZED_CHARGES_SQL), ("stream_staged_charges", q.STREAM_STAGED_CHARGES_SQL),
    ("refresh_accounts", q.ACCOUNT_DIMENSION_SQL)])
def test_stored_inputs_match_sql(spark, name, sql):
    folder = sf_dir("sf0.001")
    assert Counter(rows_of_spark(getattr(jobs, name)(spark, folder))) == Counter(rows_of_duckdb(sql, folder))


def test_publishing_again_replaces_a_run_and_only_committed_runs_are_exported(spark, tmp_path):
    folder, store = sf_dir("sf0.001"), Warehouse(spark, str(tmp_path / "store"))
    counts = {r["table"]: r["rows"] for r in jobs.publish_completed_run(spark, folder, store=store).collect()}
    attrs = Tables(spark, folder).product_attrs
    publishing.publish_run(store, SAMPLE_RUN, attrs)
    assert counts == {name: store.read(name).count() for name in publishing.PUBLISHED_TABLES}
    # A later run that never completes adds items, but nobody sees them.
    later = SAMPLE_RUN.with_changes(batch_code="TESTRUN0000002")
    jobs._plan(spark, folder, later).execute(store, record_completion=False)
    exported = publishing.committed_exports(store, attrs, "text")
    assert store.read("items").count() == 2 * counts["published_headers"] == 2 * exported.count()
    assert exported.where("non_zero_trait IS NOT NULL").count() == counts["published_charge_traits"]


def test_published_tables_keep_the_files_of_the_stored_items(spark, tmp_path):
    store, ctx = Warehouse(spark, str(tmp_path)), SAMPLE_RUN
    known = {"item_id": F.col("id").cast("string"), "ingested_at": ts(ctx.started_at)}
    items = spark.range(100).select(*[known.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in store.schema("items")])
    store.write_run(items.coalesce(1), "items", ctx.batch_code, ctx.attempt)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        publishing.publish_run(store, ctx, Tables(spark, sf_dir("sf0.001")).product_attrs, ["published_attributes"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = store.read("published_attributes")
    assert stored.count() == 100 and len(stored.inputFiles()) == len(store.read("items").inputFiles())


def test_a_rerun_shows_one_clean_attempt(spark):
    folder = sf_dir("sf0.001")
    seen = jobs.restart_failed_attempt(spark, folder)
    assert [r.attempt for r in seen.select("attempt").distinct().collect()] == [2]
    assert seen.count() == len(rows_of_duckdb(q.BILL_ITEMS_SQL, folder))


def test_retried_charges_are_billed_or_fail_again(spark, tmp_path):
    folder, store = sf_dir("sf0.01"), Warehouse(spark, str(tmp_path / "store"))
    billed = jobs.retry_failed_charges(spark, folder, store=store)
    retried = {(r.txn_id, r.retry_count) for r in jobs.retry_charges(spark, folder).collect()}
    failed = store.read("one_off_errors").collect()
    assert {r.txn_id for r in billed.collect()} | {r.txn_id for r in failed} == {txn for txn, _ in retried}
    assert all(r.retry_count == 999 or (r.txn_id, r.retry_count - 1) in retried for r in failed)
