"""A small billing run built by hand: window edges, repeated rows, every failure kind,
retries, subscriptions and catch-up billing. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chargeflow.context import RunContext
from chargeflow.operators import runs as rn
from chargeflow.operators.accounts import resolve_accounts
from chargeflow.operators.items import assign_ids
from chargeflow.operators.validation import ChargingRules, Rule, one_off_rules
from chargeflow.plans.batch import BatchPlan, RunInputs
from chargeflow.plans.rule_change import compare_rules
from chargeflow.plans.snapshots import latest_buckets
from chargeflow.plans.store import Warehouse
from chargeflow.sources.state import (
    cutoffs_from_source, one_off_errors_from_source, recurring_errors_from_source, subscriptions_from_source,
)
from tests.builders import code_values, empty, money, table, ts

CTX = RunContext(
    batch_code="RUN0002", attempt=1, low=ts("2026-09-29 00:00:00"), high=ts("2026-09-30 00:00:00"),
    logical_date=ts("2026-09-30 00:00:00"), started_at=ts("2026-09-30 00:30:00"),
)


def staged(txn, **kw):
    row = {
        "txn_header_id": txn, "upload_dttm": ts("2026-09-29 10:00:00"), "bo_status_cd": "UPLD ",
        "per_id_nbr": "P1  ", "cis_division": "00001", "sa_type_cd": "CHRG", "priceitem_cd": "PROD1",
        "svc_qty": 2, "charge_amt": money("1.005"), "currency_cd": "GBP", "ilm_dt": ts("2026-09-29 12:00:00"),
        "adhoc_sw": "N", "fast_pay_val": "N", "rel_reserve_flg": "N", "rel_waf_flg": "N",
        "pay_narrative": "fee", "start_dt": ts("2026-09-01 00:00:00"),
    }
    row.update(kw)
    return row


@pytest.fixture(scope="module")
def inputs(spark):
    staging = table(spark, "charge_staging", [
        staged("T1"),
        staged("T1"),  # an exact repeat
        staged("T2", priceitem_cd="BAD", currency_cd="gbp", charge_amt=None),
        staged("T3", per_id_nbr="P2"),  # the party's sub-account has expired
        staged("T4", ilm_dt=ts("2026-09-29 00:00:00")),  # exactly at low: previous run
        staged("T5", ilm_dt=ts("2026-09-30 00:00:00"), rel_waf_flg="y", case_identifier="C9", event_id="E5"),
        staged("T6", bo_status_cd="upld"),
        staged("T7", sa_type_cd="RECR", recr_idfr="R1 ", recr_rate=money("10"), bill_period_cd="BPDY",
               end_dt=ts("2100-01-01 00:00:00"), charge_amt=None),
        staged("T8", sa_type_cd="RECR", recr_idfr="R3", recr_rate=money("5"), bill_period_cd="BPDY",
               currency_cd="XXX", end_dt=ts("2026-12-31 00:00:00")),
        staged("T9", cis_division="00002"),  # a division without a legal entity
        staged("T0", ilm_dt=ts("2026-08-01 00:00:00"), bo_status_cd="COMP"),  # retried below
    ])
    division_attrs = table(spark, "division_attrs", [
        {"cis_division": "00001", "char_type_cd": "BOLE", "char_val": "LE00001 ", "effdt": ts("2001-01-01 00:00:00")},
        {"cis_division": "00002", "char_type_cd": "REGION", "char_val": "EMEA", "effdt": ts("2001-01-01 00:00:00")},
    ])
    acct = table(spark, "acct", [
        {"acct_id": "A1", "party_id": "P1", "acct_type": "CHRG", "lcp": "LE00001", "currency_cd": "GBP",
         "status": "ACTIVE", "bill_cyc_id": "C1", "valid_from": ts("2020-01-01 00:00:00"), "cre_dttm": ts("2020-01-01 00:00:00")},
        {"acct_id": "A2", "party_id": "P2", "acct_type": "CHRG", "lcp": "LE00001", "currency_cd": "GBP",
         "status": "ACTIVE", "bill_cyc_id": "C1", "valid_from": ts("2020-01-01 00:00:00"), "cre_dttm": ts("2020-01-01 00:00:00")},
    ])
    sub_acct = table(spark, "sub_acct", [
        {"sub_acct_id": "S1", "acct_id": "A1", "sub_acct_type": "CHRG", "status": "ACTIVE",
         "valid_from": ts("2020-01-01 00:00:00"), "cre_dttm": ts("2020-01-01 00:00:00")},
        {"sub_acct_id": "S2", "acct_id": "A2", "sub_acct_type": "CHRG", "status": "ACTIVE",
         "valid_from": ts("2020-01-01 00:00:00"), "valid_to": ts("2026-01-01 00:00:00"),
         "cre_dttm": ts("2020-01-01 00:00:00")},
    ])
    product_attrs = table(spark, "product_attrs", [
        {"priceitem_cd": "PROD1", "char_type_cd": "CLASS", "char_val": "FX  ", "effdt": ts("2001-01-01 00:00:00")},
        {"priceitem_cd": "PROD1", "char_type_cd": "NON_ZERO", "char_val": "Y", "effdt": ts("2001-01-01 00:00:00")},
    ])
    calendar = [{"bill_cyc_cd": "BPDY", "win_start_dt": ts("2026-09-01 00:00:00") + dt.timedelta(days=i),
                 "win_end_dt": ts("2026-09-01 00:00:00") + dt.timedelta(days=i)} for i in range(30)]
    calendar.append(dict(calendar[-1]))  # a window listed twice
    runs = table(spark, "batch_history", [
        {"batch_code": "RUN0001", "attempt": 1, "state": "STARTED", "watermark_low": ts("2026-09-28 00:00:00"),
         "watermark_high": ts("2026-09-29 00:00:00"), "created_at": ts("2026-09-29 00:30:00")},
        {"batch_code": "RUN0001", "attempt": 1, "state": "COMPLETED", "watermark_low": ts("2026-09-28 00:00:00"),
         "watermark_high": ts("2026-09-29 00:00:00"), "created_at": ts("2026-09-29 00:50:00")},
        {"batch_code": "RUN0009", "attempt": 1, "state": "FAILED", "watermark_low": ts("2026-09-28 00:00:00"),
         "watermark_high": ts("2026-09-29 00:00:00"), "created_at": ts("2026-09-29 00:40:00")},
    ])
    subs = table(spark, "recurring_charges", [
        {"subscription_id": "SUB1", "txn_header_id": "T-OLD", "source_id": "R1", "priceitem_cd": "PROD1",
         "lcp": "LE00001", "cis_division": "00001", "per_id_nbr": "P1", "sa_type_cd": "CHRG",
         "bill_period_cd": "BPDY", "currency_cd": "GBP", "price": money("7"), "svc_qty": 1,
         "start_dt": ts("2026-09-01 00:00:00"), "end_dt": ts("2100-01-01 00:00:00"), "status": "ACTIVE",
         "cre_dttm": ts("2026-09-01 00:00:00"), "upd_dttm": ts("2026-09-01 00:00:00"), "batch_code": "RUN0001",
         "batch_attempt": 1, "ilm_dt": ts("2026-09-29 00:30:00")},
    ])
    cutoffs = table(spark, "recurring_cutoffs", [
        {"source_id": "R1", "bill_period_cd": "BPDY ", "cutoff_dt": ts("2026-09-27 00:00:00"),
         "batch_code": "RUN0001", "batch_attempt": 1, "ilm_dt": ts("2026-09-29 00:30:00")},
    ])
    errors = table(spark, "charge_errors", [
        {"txn_header_id": "T0 ", "per_id_nbr": "P1", "sa_type_cd": "CHRG", "retry_count": 2, "code": "ACCOUNT_NOT_FOUND",
         "reason": "x", "first_failure_at": dt.date(2026, 8, 1), "batch_code": "RUN0001", "batch_attempt": 1,
         "ilm_dt": ts("2026-09-29 00:30:00")},
        {"txn_header_id": "T0", "per_id_nbr": "P1", "sa_type_cd": "CHRG", "retry_count": 999, "code": "X",
         "reason": "x", "first_failure_at": dt.date(2026, 8, 1), "batch_code": "RUN0001", "batch_attempt": 1,
         "ilm_dt": ts("2026-09-29 00:30:00")},
        {"txn_header_id": "T0", "per_id_nbr": "P1", "sa_type_cd": "CHRG", "retry_count": 1, "code": "X",
         "reason": "x", "first_failure_at": dt.date(2026, 8, 1), "batch_code": "RUN0009", "batch_attempt": 1,
         "ilm_dt": ts("2026-09-29 00:30:00")},
    ])
    return RunInputs(
        staging=staging, division_attrs=division_attrs, product_attrs=product_attrs, code_values=code_values(spark),
        bill_calendar=table(spark, "bill_calendar", calendar), acct=acct, sub_acct=sub_acct, runs=runs,
        subscriptions=subscriptions_from_source(subs), cutoffs=cutoffs_from_source(cutoffs),
        one_off_errors=one_off_errors_from_source(errors),
        recurring_errors=recurring_errors_from_source(empty(spark, "recurring_errors")),
    )


def test_window_and_retries(inputs):
    plan = BatchPlan(inputs, CTX)
    new = sorted(r["txn_id"] for r in plan.new_charges.collect())
    assert new == ["T1", "T1", "T2", "T3", "T5", "T7", "T8", "T9"]
    retried = plan.retry_charges.collect()
    assert [(r["txn_id"], r["retry_count"], r["first_failure"]) for r in retried] == [("T0", 2, dt.date(2026, 8, 1))]


def test_one_off_outcomes_and_errors(inputs):
    plan = BatchPlan(inputs, CTX)
    outcome = {r["txn_id"]: (r["outcome"], [e["code"] for e in r["errors"]])
               for r in plan.one_off_validated.collect()}
    assert outcome["T1"] == ("ok", [])
    assert outcome["T2"] == ("ignored", ["INVALID_PRODUCT_IDENTIFIER", "INVALID_CURRENCY", "NULL"])
    assert outcome["T3"] == ("retryable", ["ACCOUNT_NOT_FOUND"])
    assert outcome["T9"] == ("ignored", ["NULL"])
    errs = {r["txn_id"]: r for r in plan.one_off_error_rows().collect()}
    assert errs["T2"]["retry_count"] == 999 and errs["T2"]["code"] == "INVALID_PRODUCT_IDENTIFIER\nINVALID_CURRENCY\nNULL"
    assert errs["T2"]["reason"].split("\n")[0] == "invalid productIdentifier 'BAD'"
    assert errs["T3"]["retry_count"] == 1 and errs["T3"]["first_failure"] == dt.date(2026, 9, 30)


def test_items_amounts_flags_and_ids(inputs):
    plan = BatchPlan(inputs, CTX)
    items = plan.items_with_ids.filter(F.col("kind") == "one_off").collect()
    by_txn = sorted((r["txn_id"], r["amount"], r["product_class"], r["case_flag"], r["source_type"]) for r in items)
    assert by_txn == [
        ("T0", Decimal("2.01"), "FX", "N", None),
        ("T1", Decimal("2.01"), "FX", "N", None),
        ("T1", Decimal("2.01"), "FX", "N", None),
        ("T5", Decimal("2.01"), "FX", "C9", "EVENT"),
    ]
    ids = [r["item_id"] for r in items]
    assert len(set(ids)) == len(ids)
    t5 = [r for r in items if r["txn_id"] == "T5"][0]
    assert t5["hash_string"] == "NfeeNyNC9" and t5["source_id"] == "E5"
    lines = {r["item_id"]: r for r in plan.lines.collect()}
    assert lines[t5["item_id"]]["price"] == Decimal("2.010000000000000000")


def test_every_one_off_input_ends_once(inputs):
    plan = BatchPlan(inputs, CTX)
    resolved = plan.one_off_resolved.count()
    items = plan.one_off_items.count()
    errors = plan.one_off_error_rows().count()
    assert items + errors == resolved


def test_ids_do_not_depend_on_partitioning(inputs, spark):
    a = BatchPlan(inputs, CTX).items_with_ids.select("txn_id", "item_id").collect()
    moved = RunInputs(**{**inputs.__dict__, "staging": inputs.staging.repartition(5)})
    b = BatchPlan(moved, CTX).items_with_ids.select("txn_id", "item_id").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_many_copies_of_an_item_keep_distinct_ids(inputs):
    one = BatchPlan(inputs, CTX).bill_items.limit(1)
    copies = one.withColumn("copy", F.expr("explode(sequence(1, 25001))")).drop("copy")
    ids = assign_ids(copies, CTX).select("item_id", "line_id")
    assert ids.count() == ids.select("item_id").distinct().count() == ids.select("line_id").distinct().count() == 25001


def test_only_repeated_items_are_grouped_by_their_whole_content(inputs):
    items = BatchPlan(inputs, CTX).share("bill_items").bill_items
    once = items.limit(1)
    mixed = items.unionByName(once)
    ids = assign_ids(mixed, CTX)
    assert ids.count() == ids.select("item_id").distinct().count() == items.count() + 1
    alone = {r.item_id for r in assign_ids(items, CTX).collect()}
    assert alone < {r.item_id for r in ids.collect()}
    plan = assign_ids(items, CTX)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftAnti" in plan and "Join LeftSemi" in plan.partition("__copies")[2]


def test_charges_without_party_match_no_account_and_stay(inputs, spark):
    charges = spark.createDataFrame([("T1", None), ("T2", None), (None, None)], "txn_id string, party_id string").selectExpr(
        "*", "'GBP' AS currency", "'CHRG' AS sub_account_type", "'00001' AS division")
    accounts = spark.createDataFrame([(None, "GBP", "CHRG", "00001", "A", "S"), ("P", "GBP", "CHRG", "00001", "B", "S")],
                                     "party_id string, currency string, sub_account_type string, division string, "
                                     "account_id string, sub_account_id string")
    found = resolve_accounts(charges, accounts).collect()
    assert sorted(str(r.txn_id) for r in found) == ["None", "T1", "T2"] and all(r.account_id is None for r in found)


def test_subscriptions_and_catch_up(inputs):
    plan = BatchPlan(inputs, CTX)
    merged = {r["source_id"]: r for r in plan.merged_subscriptions.collect()}
    assert merged["R1"]["subscription_id"] == "SUB1" and merged["R1"]["price"] == Decimal("10")
    assert merged["R1"]["created_at"] == ts("2026-09-01 00:00:00") and merged["R1"]["txn_id"] == "T7"
    assert "R3" not in merged
    due = sorted(r["cutoff"].day for r in plan.due_occurrences.collect())
    assert due == [28, 29, 30]
    recurring = plan.recurring_error_rows().collect()
    assert [(r["source_id"], r["retry_count"], r["status"]) for r in recurring] == [("R3", 999, "INACTIVE")]
    cut = {(r["source_id"], r["frequency"]): r["cutoff"] for r in plan.advanced_cutoffs.collect()}
    assert cut == {("R1", "BPDY"): ts("2026-09-30 00:00:00")}


def test_execute_rerun_and_visibility(inputs, spark, scratch):
    store = Warehouse(spark, os.path.join(scratch, "run-store"))
    BatchPlan(inputs, CTX).execute(store, record_completion=False)
    runs = inputs.runs.unionByName(store.read("runs"))
    assert rn.committed_rows(store.read("items"), runs, "batch_code", "attempt").count() == 0
    first = BatchPlan(inputs, CTX).execute(store)
    again = BatchPlan(inputs, CTX).execute(store)
    assert first.metrics["items"] == again.metrics["items"] == store.read("items").count()
    assert store.read("lines").count() == store.read("items").count()
    kept = store.read("quarantined").select("kind", "txn_id", "missing").collect()
    assert sorted(map(tuple, kept)) == sorted(map(tuple, BatchPlan(inputs, CTX).quarantined.select("kind", "txn_id", "missing").collect()))
    runs = inputs.runs.unionByName(store.read("runs"))
    assert rn.committed_rows(store.read("items"), runs, "batch_code", "attempt").count() == first.metrics["items"]
    assert first.state == "COMPLETED"


def test_a_valid_message_without_end_is_audited_and_recorded(inputs, spark, scratch):
    message = staged("T20", sa_type_cd="RECR", recr_idfr="R20", recr_rate=money("3"), bill_period_cd="BPDY")
    given = RunInputs(**{**inputs.__dict__, "staging": table(spark, "charge_staging", [message])})
    store = Warehouse(spark, os.path.join(scratch, "incomplete-store"))
    BatchPlan(given, CTX).execute(store)
    kept = store.read("quarantined").select("kind", "txn_id", "missing", "batch_code").collect()
    assert [tuple(r) for r in kept if r.txn_id == "T20" and r.kind == "message"] == [("message", "T20", "valid_to", "RUN0002")]
    assert [r.txn_id for r in store.read("subscription_audit").collect()] == ["T20"]


def own_rules() -> ChargingRules:
    flagged = Rule("RESERVED", F.concat(F.lit("case "), "case_id"), F.col("case_id").isNotNull())
    return ChargingRules(one_off=[*one_off_rules(), flagged], amount=F.col("price") * 3)


def test_one_more_rule_and_another_price(inputs):
    plan = BatchPlan(inputs, CTX, rules=own_rules())
    errors = {r.txn_id: (r.code, r.reason, r.retry_count) for r in plan.one_off_error_rows().collect()}
    assert errors["T5"] == ("RESERVED", "case C9", 999) and errors["T3"][0] == "ACCOUNT_NOT_FOUND"
    assert {(r.txn_id, r.amount) for r in plan.one_off_items.collect()} == {("T0", Decimal("3.02")), ("T1", Decimal("3.02"))}


def test_a_change_is_compared_with_the_run_as_it_stands(inputs):
    found = {r.kind: tuple(r)[3:] for r in compare_rules(BatchPlan(inputs, CTX), own_rules()).collect()}
    assert found["one_off"] == (4, Decimal("8.04"), 3, Decimal("9.06"))
    same = compare_rules(BatchPlan(inputs, CTX), ChargingRules(one_off=one_off_rules())).collect()
    assert same and all((r["items"], r["amount"]) == (r["new_items"], r["new_amount"]) for r in same)


def test_a_run_rewrites_only_the_subscriptions_that_its_messages_touch(inputs, spark, scratch):
    store = Warehouse(spark, os.path.join(scratch, "bucket-store"))
    many = inputs.subscriptions.withColumn("n", F.expr("explode(sequence(0, 99))")).withColumns({
        "source_id": F.expr("CASE n WHEN 0 THEN source_id ELSE concat('X', n) END"), "subscription_id": F.expr("concat(subscription_id, n)")})
    BatchPlan(RunInputs(**{**inputs.__dict__, "subscriptions": many.drop("n")}), CTX).execute(store)
    before = latest_buckets(store)
    assert len(set(before)) > 20 and set(before.values()) == {("RUN0002", 1)}

    def files():
        return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
                for folder, _, names in os.walk(store.path("subscriptions")) for name in names if "snapshot_batch=RUN0002" in folder}

    written, next_run = files(), CTX.next_day("RUN0003")
    message = staged("T30", sa_type_cd="RECR", recr_idfr="X7", recr_rate=money("3"), bill_period_cd="BPDY",
                     end_dt=ts("2100-01-01 00:00:00"), ilm_dt=ts("2026-09-30 12:00:00"))
    again = {"staging": table(spark, "charge_staging", [message]), "buckets": before, "runs": store.read("runs"),
             "subscriptions": inputs.subscriptions.limit(0)}
    result = BatchPlan(RunInputs(**{**inputs.__dict__, **again}), next_run).execute(store)
    after = latest_buckets(store)
    assert files() == written and sum(after[b] != before[b] for b in after) == 1
    snapshot = {r.source_id: (r.price, r.txn_id) for r in result.table("subscriptions").collect()}
    assert len(snapshot) == 100 and snapshot["X7"] == (Decimal("3"), "T30") and snapshot["X8"][1] == snapshot["X9"][1] != "T30"


def test_recorded_metrics_count_what_was_stored(inputs, spark, scratch):
    result = BatchPlan(inputs, CTX).execute(Warehouse(spark, os.path.join(scratch, "metrics-store")))
    counted = BatchPlan(inputs, CTX).run_metrics().first().asDict()
    assert {name: result.metrics[name] for name in counted} == counted
    assert result.table("items").count() == counted["items"] > 0 and result.table("cutoffs").count() == counted["cutoffs"]
    lines = {tuple(r) for r in result.table("lines").select("line_id", "item_id", "line_type", "amount", "price").collect()}
    assert lines == {tuple(r) for r in BatchPlan(inputs, CTX).lines.select("line_id", "item_id", "line_type", "amount", "price").collect()}
