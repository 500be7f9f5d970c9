"""Missed charges, dead rows and the watch over incoming charges, against SQL over the delivered tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from chargeflow.context import SAMPLE_RUN
from chargeflow.plans import duckdb_sql, upkeep
from chargeflow.plans.batch import BatchPlan, RunInputs
from chargeflow.plans.store import Warehouse
from chargeflow.sources.tables import Tables
from chargeflow.streaming import incoming
from tests.conftest import rows_of_duckdb, rows_of_spark, sf_dir

SCALES = pytest.mark.parametrize("folder", [sf_dir("sf0.01"), sf_dir("odd")], ids=os.path.basename)


def needed(folder):
    if not os.path.isdir(folder):
        pytest.skip("no such tables")


@SCALES
def test_missed_charges_are_billed_once(spark, tmp_path, folder):
    needed(folder)
    store = Warehouse(spark, str(tmp_path / "store"))
    items = upkeep.bill_missed_charges(spark, folder, store=store)
    missed = Counter(rows_of_duckdb(duckdb_sql.MISSED_CHARGES_SQL, folder))
    key = lambda rows: {(r.txn_id, r.sub_account_type) for r in rows.select("txn_id", "sub_account_type").collect()}
    assert missed and key(items) | key(store.read("one_off_errors")) == set(missed)
    assert store.read("lines").count() == store.read("items").count() == items.count() > 0
    again = upkeep.bill_missed_charges(spark, folder, SAMPLE_RUN.with_changes(batch_code="TESTRUN0000002"), store)
    assert again.count() == 0 and store.read("items").count() == items.count()


def test_a_run_after_missed_charges_goes_on_where_the_last_one_stopped(spark, tmp_path):
    folder, store = sf_dir("sf0.001"), Warehouse(spark, str(tmp_path / "store"))
    state = lambda: RunInputs.from_store(Tables(spark, folder), store)
    cutoffs = lambda: sorted(map(tuple, BatchPlan(state(), SAMPLE_RUN).current_cutoffs.collect()))
    BatchPlan(state(), SAMPLE_RUN).execute(store)
    buckets, before = state().buckets, cutoffs()
    later = SAMPLE_RUN.with_changes(batch_code="TESTRUN0000002", started_at=SAMPLE_RUN.started_at + dt.timedelta(hours=9))
    upkeep.bill_missed_charges(spark, folder, later, store)
    assert state().buckets == buckets != {} and cutoffs() == before != []


@SCALES
def test_purged_copies_hold_the_living_rows(spark, tmp_path, folder):
    needed(folder)
    store = Warehouse(spark, str(tmp_path / "store"))
    found = rows_of_spark(upkeep.purge_failed_attempts(spark, folder, store))
    assert sorted(found) == sorted(rows_of_duckdb(duckdb_sql.PURGE_FAILED_ATTEMPTS_SQL, folder)) and sum(r[2] for r in found) > 0
    for name, kept, _ in found:
        copy = spark.read.schema(getattr(Tables(spark, folder), name).schema).parquet(store.path(f"purged/{name}.parquet"))
        assert copy.count() == kept
        assert upkeep.with_dead(copy, Tables(spark, folder).batch_history).where("dead").count() == 0


@SCALES
def test_incoming_charges(spark, folder):
    needed(folder)
    assert Counter(rows_of_spark(incoming.watch_incoming_charges(spark, folder))) == Counter(
        rows_of_duckdb(duckdb_sql.WATCH_INCOMING_CHARGES_SQL, folder))
