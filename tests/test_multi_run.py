"""Several consecutive runs through the store: failed occurrences are retried with
growing retry counts until the missing account appears. Values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from chargeflow.context import RunContext
from chargeflow.plans.batch import BatchPlan, RunInputs
from chargeflow.plans.store import Warehouse
from chargeflow.sources.tables import SCHEMAS, Tables
from tests.builders import CODES, table, ts


def staged(txn: str, currency: str) -> dict:
    return {"txn_header_id": txn, "upload_dttm": ts("2026-09-27 10:00:00"), "bo_status_cd": "UPLD",
            "per_id_nbr": "P9", "cis_division": "00001", "sa_type_cd": "CHRG", "priceitem_cd": "PROD1",
            "svc_qty": 1, "charge_amt": Decimal("3.333"), "currency_cd": currency,
            "ilm_dt": ts("2026-09-27 12:00:00")}


def write_tables(spark, folder: str, with_account: bool, staging: list[dict] | None = None) -> None:
    day = dt.timedelta(days=1)
    tables = {
        "charge_staging": staging or [],
        "division_attrs": [{"cis_division": "00001", "char_type_cd": "BOLE", "char_val": "LE00001",
                            "effdt": ts("2001-01-01 00:00:00")}],
        "product_attrs": [],
        "code_values": [{"code_set": s, "code": c, "decimal_positions": d} for s, c, d in CODES],
        "bill_calendar": [{"bill_cyc_cd": "BPDY", "win_start_dt": ts("2026-09-01 00:00:00") + i * day,
                           "win_end_dt": ts("2026-09-01 00:00:00") + i * day} for i in range(60)],
        "acct": [{"acct_id": "A9", "party_id": "P9", "lcp": "LE00001", "currency_cd": "GBP", "bill_cyc_id": "C1",
                  "status": "ACTIVE"}] if with_account else [],
        "sub_acct": [{"sub_acct_id": "S9", "acct_id": "A9", "sub_acct_type": "CHRG", "status": "ACTIVE"}]
        if with_account else [],
        "batch_history": [
            {"batch_code": "RUN0", "attempt": 1, "state": "STARTED", "watermark_low": ts("2026-09-26 00:00:00"),
             "watermark_high": ts("2026-09-27 00:00:00"), "created_at": ts("2026-09-27 00:30:00")},
            {"batch_code": "RUN0", "attempt": 1, "state": "COMPLETED", "watermark_low": ts("2026-09-26 00:00:00"),
             "watermark_high": ts("2026-09-27 00:00:00"), "created_at": ts("2026-09-27 00:40:00")},
        ],
        "recurring_charges": [{
            "subscription_id": "SUB9", "txn_header_id": "T9", "source_id": "R9", "priceitem_cd": "PROD1",
            "lcp": "LE00001", "cis_division": "00001", "per_id_nbr": "P9", "sa_type_cd": "CHRG",
            "bill_period_cd": "BPDY", "currency_cd": "GBP", "price": Decimal("2.5"), "svc_qty": 2,
            "start_dt": ts("2026-09-01 00:00:00"), "end_dt": ts("2100-01-01 00:00:00"), "status": "ACTIVE",
            "cre_dttm": ts("2026-09-01 00:00:00"), "upd_dttm": ts("2026-09-01 00:00:00"), "batch_code": "RUN0",
            "batch_attempt": 1, "ilm_dt": ts("2026-09-27 00:30:00")}],
        "recurring_cutoffs": [{"source_id": "R9", "bill_period_cd": "BPDY", "cutoff_dt": ts("2026-09-27 00:00:00"),
                               "batch_code": "RUN0", "batch_attempt": 1, "ilm_dt": ts("2026-09-27 00:30:00")}],
        "charge_errors": [],
        "recurring_errors": [],
    }
    for name, rows in tables.items():
        assert name in SCHEMAS
        table(spark, name, rows).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_occurrence_retries_until_the_account_appears(spark):
    root = tempfile.mkdtemp(prefix="multi-run-")
    before, after = os.path.join(root, "before"), os.path.join(root, "after")
    write_tables(spark, before, with_account=False)
    write_tables(spark, after, with_account=True)
    store = Warehouse(spark, os.path.join(root, "store"))
    day = dt.timedelta(days=1)
    ctx = RunContext(batch_code="RUN1", attempt=1, low=ts("2026-09-27 00:00:00"), high=ts("2026-09-28 00:00:00"),
                     logical_date=ts("2026-09-28 00:00:00"), started_at=ts("2026-09-28 00:30:00"))
    seen = []
    for n in range(1, 5):
        folder = after if n == 4 else before
        result = BatchPlan(RunInputs.from_store(Tables(spark, folder), store), ctx).execute(store)
        assert result.state == "COMPLETED"
        errors = result.table("recurring_errors").collect()
        seen.append(sorted((r["cutoff"].day, r["retry_count"]) for r in errors))
        items = result.table("items")
        if n == 4:
            billed = sorted(r["cutoff"] for r in items.collect())
            assert billed == [ts("2026-09-28 00:00:00") + i * day for i in range(4)]
            assert {r["amount"] for r in items.select("amount").collect()} == {Decimal("5.00")}
        else:
            assert items.count() == 0
        ctx = ctx.next_day(f"RUN{n + 1}")
    assert seen == [[(28, 1)], [(28, 2), (29, 1)], [(28, 3), (29, 2), (30, 1)], []]
    cutoffs = store.read("cutoffs").filter(F.col("batch_code") == "RUN4").collect()
    assert [(r["source_id"], r["cutoff"]) for r in cutoffs] == [("R9", ts("2026-10-01 00:00:00"))]


def test_one_off_retried_once_the_account_appears(spark):
    root = tempfile.mkdtemp(prefix="multi-run-one-off-")
    staging = [staged("C1", "GBP"), staged("C2", "XXX")]
    before, after = os.path.join(root, "before"), os.path.join(root, "after")
    write_tables(spark, before, with_account=False, staging=staging)
    write_tables(spark, after, with_account=True, staging=staging)
    store = Warehouse(spark, os.path.join(root, "store"))
    ctx = RunContext(batch_code="RUN1", attempt=1, low=ts("2026-09-27 00:00:00"), high=ts("2026-09-28 00:00:00"),
                     logical_date=ts("2026-09-28 00:00:00"), started_at=ts("2026-09-28 00:30:00"))
    first = BatchPlan(RunInputs.from_store(Tables(spark, before), store), ctx).execute(store)
    errs = {r["txn_id"]: r["retry_count"] for r in first.table("one_off_errors").collect()}
    assert errs == {"C1": 1, "C2": 999}
    second = BatchPlan(RunInputs.from_store(Tables(spark, after), store), ctx.next_day("RUN2")).execute(store)
    items = second.table("items").filter(F.col("source_type").isNull() | (F.col("source_type") != "REC_CHG"))
    assert [(r["txn_id"], r["amount"]) for r in items.collect()] == [("C1", Decimal("3.33"))]
    assert second.table("one_off_errors").count() == 0
