"""Publishing shapes, grouping numbers, account lookups and cutoff backfill, on small
made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from chargeflow.context import RunContext
from chargeflow.functions.columns import md5_prefix_number
from chargeflow.operators import accounts, items, publish, schedule
from tests.builders import table, ts

CTX = RunContext(batch_code="B1", attempt=1, low=ts("2026-03-14 00:00:00"), high=ts("2026-03-15 00:00:00"),
                 logical_date=ts("2026-03-15 00:00:00"), started_at=ts("2026-03-15 00:30:00"))

ITEM_SCHEMA = ("item_id string, sub_account_id string, accrued_at timestamp_ntz, status string, frequency string, "
               "product_id string, adhoc_flag string, created_at timestamp_ntz, ingested_at timestamp_ntz, "
               "source_type string, quantity bigint, amount decimal(22,2), fast_payment_flag string, "
               "individual_flag string, release_reserve_flag string, release_waf_flag string, narrative string, "
               "event_id string, debt_date timestamp_ntz, source_id string, case_flag string, hash_string string")


def test_headers_and_attributes(spark):
    rows = [
        ("I1", "S1", ts("2026-03-15 00:00:00"), "ACTIVE", None, "P1", "Y", ts("2026-03-15 00:30:00"),
         ts("2026-03-15 00:30:00"), None, 2, Decimal("4.02"), "N", "N", "N", "N", "N", None, None, None, "N", "YNNNNN"),
        ("I2", "S1", ts("2026-03-14 00:00:00"), "INACTIVE", "BPDY", "P1", "N", ts("2026-03-15 00:30:00"),
         ts("2026-03-15 00:30:00"), "REC_CHG", 1, Decimal("7.00"), "N", "N", "N", "N", "N", None, None, "R1", "N", "###"),
        ("I3", "S1", ts("2026-03-15 00:00:00"), "ACTIVE", None, "P1", "N", ts("2026-03-15 00:30:00"),
         ts("2026-03-15 00:30:00"), "EVENT", 1, Decimal("1.00"), "N", "N", "N", "N", "  N ", "E1", None, "E1", "N",
         "N  N NNN"),
    ]
    df = spark.createDataFrame(rows, ITEM_SCHEMA)
    headers = {r["item_id"]: r for r in publish.publish_headers(df, CTX).collect()}
    assert headers["I1"]["status"] == "10" and headers["I1"]["group_reference"] == "ADHOCGRP0001"
    assert headers["I1"]["frequency"] == " "
    assert headers["I2"]["status"] == "20" and headers["I2"]["group_reference"] == " "
    assert headers["I2"]["start_date"] == ts("2026-03-14 00:00:00")
    attrs = {r["item_id"]: r for r in publish.publish_attributes(df).collect()}
    assert set(attrs) == {"I1", "I3"}
    assert attrs["I3"]["group_hash"] == 0
    want = spark.createDataFrame([("YNNNNN",)], "h string").select(md5_prefix_number("h")).first()[0]
    assert attrs["I1"]["group_hash"] == want > 0


def test_line_traits_three_or_four_per_line(spark):
    lines = spark.createDataFrame([
        ("I1", "PI_MBA", Decimal("4.020000000000000000"), 2),
        ("I2", "PI_RECUR", Decimal("0.500000000000000000"), 3),
    ], "item_id string, line_type string, price decimal(38,18), quantity bigint")
    got = sorted((r["item_id"], r["char_type"], r["char_val"], r["adhoc_char_val"])
                 for r in publish.publish_line_traits(lines).collect())
    assert got == [
        ("I1", "BCL-TYPE", "PI_MBA", " "), ("I1", "DNTRERT", "Y", " "), ("I1", "TXN_VOL", " ", "2"),
        ("I2", "BCL-TYPE", "PI_RECUR", " "), ("I2", "DNTRERT", "Y", " "), ("I2", "NUMBER", " ", "3"),
        ("I2", "RECRRATE", " ", ".5"),
    ]


def test_charge_traits_once_per_item(spark):
    attrs = table(spark, "product_attrs", [
        {"priceitem_cd": "P1 ", "char_type_cd": "NON_ZERO", "char_val": "Y", "effdt": ts("2001-01-01 00:00:00")},
        {"priceitem_cd": "P1", "char_type_cd": "NON_ZERO ", "char_val": "N", "effdt": ts("2002-01-01 00:00:00")},
        {"priceitem_cd": "P2", "char_type_cd": "CLASS", "char_val": "FX", "effdt": ts("2001-01-01 00:00:00")},
    ])
    df = spark.createDataFrame([("I1", "P1", ts("2026-03-15 10:00:00")), ("I2", "P2", ts("2026-03-15 00:00:00"))],
                               "item_id string, product_id string, accrued_at timestamp_ntz")
    got = publish.publish_charge_traits(df, attrs).collect()
    assert [(r["item_id"], r["char_value"], r["effective_date"]) for r in got] == [
        ("I1", "2026-03-15", ts("2026-03-15 00:00:00"))]


def test_group_hash_is_zero_only_when_all_n(spark):
    df = spark.createDataFrame([
        (None, "  ", "N", None, "N", "N", "NNNN"),
        ("n", None, "N", None, "N", "N", "nNNNN"),
    ], "adhoc_flag string, narrative string, release_reserve_flag string, release_waf_flag string, "
       "fast_payment_flag string, case_flag string, hash_string string")
    got = [r[0] for r in df.select(items.group_hash()).collect()]
    assert got[0] == 0 and got[1] > 0


def test_party_accounts_keep_greatest_live_sub_account(spark):
    acct = table(spark, "acct", [
        {"acct_id": "A1", "party_id": "P1", "lcp": "LE900000001", "currency_cd": "GBP", "status": "ACTIVE",
         "bill_cyc_id": "C1"},
        {"acct_id": "A2", "party_id": "P1", "lcp": "LE900000001", "currency_cd": "GBP", "status": "INACTIVE",
         "bill_cyc_id": "C1"},
    ])
    sub = table(spark, "sub_acct", [
        {"sub_acct_id": "S1", "acct_id": "A1", "sub_acct_type": "CHRG", "status": "ACTIVE"},
        {"sub_acct_id": "S9", "acct_id": "A1", "sub_acct_type": "CHRG", "status": "ACTIVE"},
        {"sub_acct_id": "S5", "acct_id": "A1", "sub_acct_type": "FUND", "status": "ACTIVE",
         "valid_to": ts("2020-01-01 00:00:00")},
        {"sub_acct_id": "S7", "acct_id": "A2", "sub_acct_type": "CHRG", "status": "ACTIVE"},
    ])
    got = [tuple(r) for r in accounts.party_accounts(acct, sub, CTX.as_of).collect()]
    assert got == [("P1", "A1", "00001", "GBP", "C1", "CHRG", "S9")]


def test_sub_accounts_are_paid_for_by_their_parent(spark):
    acct = table(spark, "acct", [{"acct_id": f"A{i}", "party_id": f"PER{i}", "acct_type": kind, "lcp": "LE900000001",
                                  "currency_cd": "GBP", "bill_cyc_id": "C1"}
                                 for i, kind in enumerate(["CHRG", "FUND ", "CHBK", "CRWD", "CHRG", "CHRG"])])
    sub = table(spark, "sub_acct", [{"sub_acct_id": f"S{i}", "acct_id": f"A{i} ", "sub_acct_type": "CRWD", "status": "ACTIVE"}
                                    for i in range(6)] + [{"sub_acct_id": "S9", "acct_id": "A0", "sub_acct_type": "CHRG", "status": "INACTIVE"}])
    links = [("S2", "C1_SAFCD", "S0  "), ("S1", "C1_SAFCD", "S0"), ("GONE", "C1_SAFCD", "S1"), ("S3", "C1_SAFCD", "S2"),
             ("S0", "OTHER", "S4"), ("S9", "C1_SAFCD", "S4"), ("S0", "C1_SAFCD", "S5")]
    ids = [(f"PER{i}", "EXPRTYID", f"X{i} ") for i in range(5)] + [("PER1", "EXPRTYID", "X0A"), ("PER5", "TAXREF", "T")]
    found = accounts.billing_hierarchy(
        acct, sub, table(spark, "sub_acct_links", [dict(zip(("parent_sa_id", "link_type_cd", "child_sa_id"), r)) for r in links]),
        table(spark, "party_ids", [dict(zip(("per_id", "id_type_cd", "per_id_nbr"), r)) for r in ids]))
    # S0 has two parents, S1's is gone, S2's has another type, S4's is closed; S3's type and S5's party leave them out.
    assert {r.sub_account_id: (r.parent_sub_account_id, r.parent_account_id, r.parent_party_id) for r in found.collect()} == {
        "S0": ("S1", "A1", "X0A"), "S1": ("S1", "A1", "X0A"), "S2": ("S2", "A2", "X2"), "S4": ("S4", "A4", "X4")}
    assert found.count() == 4


def test_backfill_takes_the_last_period_of_sources_without_a_cutoff(spark):
    at = lambda month, hour=0: dt.datetime(2031, month, 28, hour)
    billed = [("REC_CHG", "rent", "BPMO", at(m), at(m, 6)) for m in (1, 3, 2)] + [
        ("REC_CHG", "rent", "BPQU", at(3), at(4)), ("REC_CHG", "lease", "BPMO", at(2), at(2, 5)), (None, "fee", None, None, at(5))]
    history = spark.createDataFrame(
        billed, "source_type string, source_id string, frequency string, cutoff timestamp_ntz, created_at timestamp_ntz")
    known = spark.createDataFrame([("lease", "BPQU", at(1)), (None, "BPMO", at(1))],
                                  "source_id string, frequency string, cutoff timestamp_ntz")
    found = schedule.backfill_cutoffs(history, known, CTX).select("source_id", "frequency", "cutoff", "last_billed_at")
    assert sorted(map(tuple, found.collect())) == [("rent", "BPMO", at(3), at(3, 6)), ("rent", "BPQU", at(3), at(4))]


def test_due_periods_follow_the_last_cutoff_or_the_start(spark):
    weeks = [ts("2026-02-01 00:00:00") + dt.timedelta(days=7 * i) for i in range(6)]
    calendar = table(spark, "bill_calendar", [
        {"bill_cyc_cd": "BPWK", "win_start_dt": w - dt.timedelta(days=6), "win_end_dt": w} for w in weeks])
    rows = [("new", ts("2026-02-09 10:00:00"), ts("2027-01-01 00:00:00")), ("billed", weeks[0], ts("2027-01-01 00:00:00")),
            ("expired", weeks[0], ts("2026-02-20 00:00:00"))]
    subs = spark.createDataFrame(rows, "source_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    subs = subs.withColumns({c: F.lit("x") for c in ["subscription_id", "txn_id", "product_id", "lcp", "division", "party_id",
                                                     "sub_account_type", "currency"]})
    subs = subs.withColumns({"status": F.lit("ACTIVE"), "created_at": F.col("valid_from"), "frequency": F.lit("BPWK"), "quantity": F.lit(1).cast("bigint"),
                             "price": F.lit(Decimal("1")).cast("decimal(28,18)")})
    last = spark.createDataFrame([("billed", "BPWK", weeks[2])], "source_id string, frequency string, cutoff timestamp_ntz")
    due = schedule.due_occurrences(subs, calendar, last, weeks[4])
    assert sorted((r.source_id, r.cutoff) for r in due.collect()) == [
        ("billed", weeks[3]), ("billed", weeks[4]), ("new", weeks[2]), ("new", weeks[3]), ("new", weeks[4])]
