"""Store semantics: full overwrite for the account lookup, per-run partitions elsewhere.
Values are made up for the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from chargeflow.plans.store import FILE_ROWS, Warehouse, stored


def accounts(spark, ids):
    return spark.createDataFrame([("P1", "00001", "GBP", "CHRG", "C1", a, f"S{a}") for a in ids],
                                 "party_id string, division string, currency string, sub_account_type string, "
                                 "bill_cycle string, account_id string, sub_account_id string")


def test_account_lookup_is_replaced_in_full(spark):
    store = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="store-"), "w"))
    store.write(accounts(spark, ["A1", "A2", "A3"]), "accounts", mode="overwrite")
    store.write(accounts(spark, ["A9"]), "accounts", mode="overwrite")
    assert [r["account_id"] for r in store.read("accounts").collect()] == ["A9"]


def test_rewriting_a_run_leaves_other_runs_alone(spark):
    store = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="store-"), "w"))
    schema = store.schema("cutoffs")

    def cutoffs(batch, n):
        return spark.createDataFrame([(f"R{i}", "BPDY", None, None, batch, 1) for i in range(n)], schema)

    store.write(cutoffs("B1", 3), "cutoffs")
    store.write(cutoffs("B2", 2), "cutoffs")
    store.write(cutoffs("B2", 4), "cutoffs")
    counts = {r["batch_code"]: r["count"] for r in store.read("cutoffs").groupBy("batch_code").count().collect()}
    assert counts == {"B1": 3, "B2": 4}
    assert store.read("items").count() == 0
    assert store.read("cutoffs").filter(F.col("attempt") == 1).count() == 7


def test_an_empty_rewrite_replaces_the_attempt(spark):
    store = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="store-"), "w"))
    schema = store.schema("cutoffs")
    for attempt in (1, 2):
        rows = spark.createDataFrame([("R1", "BPDY", None, None, "B 1", attempt)], schema)
        store.write_run(rows, "cutoffs", "B 1", attempt)
    store.write_run(spark.createDataFrame([], schema), "cutoffs", "B 1", 2)
    assert [(r.batch_code, r.attempt) for r in store.read("cutoffs").collect()] == [("B 1", 1)]


def test_many_equal_rows_are_stored_in_several_files(spark):
    rows = FILE_ROWS * 2 + 1
    kept = stored(spark.range(rows).selectExpr("1 AS same").coalesce(1), "equal")
    assert kept.count() == rows and len(kept.inputFiles()) == 3
