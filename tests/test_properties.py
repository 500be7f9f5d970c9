"""Billing properties over made-up subscriptions: daily runs bill exactly the periods one
catch-up run bills, and no (source id, cutoff) is billed twice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from chargeflow.operators import schedule
from tests.builders import table, ts

D0 = ts("2026-07-01 00:00:00")


def subscriptions(spark):
    rows = [
        ("S1", "R1", "BPDY", "2026-06-20 00:00:00", "2026-06-25 00:00:00", "2100-01-01 00:00:00"),
        ("S2", "R2", "BPWK", "2026-05-01 00:00:00", "2026-05-01 00:00:00", "2100-01-01 00:00:00"),
        ("S3", "R3", "BPMO", "2026-01-15 00:00:00", "2026-01-15 00:00:00", "2100-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(
        [(a, b, c, ts(d), ts(e), ts(f)) for a, b, c, d, e, f in rows],
        "subscription_id string, source_id string, frequency string, created_at timestamp_ntz, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz")
    for c in ["txn_id", "product_id", "lcp", "division", "party_id", "sub_account_type", "currency"]:
        df = df.withColumn(c, F.lit("x"))
    return df.withColumns({"price": F.lit(Decimal("1")).cast("decimal(28,18)"),
                           "quantity": F.lit(1).cast("bigint"), "status": F.lit("ACTIVE")})


def calendar(spark):
    start = dt.date(2026, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(240)]
    rows = [{"bill_cyc_cd": "BPDY", "win_start_dt": ts(f"{d} 00:00:00"), "win_end_dt": ts(f"{d} 00:00:00")}
            for d in days]
    rows += [{"bill_cyc_cd": "BPWK", "win_start_dt": ts(f"{d} 00:00:00"), "win_end_dt": ts(f"{d} 00:00:00")}
             for d in days if d.weekday() == 6]
    rows += [{"bill_cyc_cd": "BPMO", "win_start_dt": ts(f"{d} 00:00:00"), "win_end_dt": ts(f"{d} 00:00:00")}
             for d in days if (d + dt.timedelta(days=1)).day == 1]
    return table(spark, "bill_calendar", rows)


def test_daily_runs_equal_one_catch_up_run(spark):
    subs, cal = subscriptions(spark), calendar(spark)
    empty = spark.createDataFrame([], "source_id string, frequency string, cutoff timestamp_ntz")
    catch_up = schedule.due_occurrences(subs, cal, empty, D0 + dt.timedelta(days=30))
    once = sorted((r["subscription_id"], r["cutoff"]) for r in catch_up.collect())

    billed, cutoffs = [], empty
    for day in range(31):
        due = schedule.due_occurrences(subs, cal, cutoffs, D0 + dt.timedelta(days=day)).cache()
        billed += [(r["subscription_id"], r["cutoff"]) for r in due.collect()]
        cutoffs = spark.createDataFrame(
            schedule.advance_cutoffs(cutoffs, due).collect(), "source_id string, frequency string, cutoff timestamp_ntz")
    assert sorted(billed) == once
    assert len(set(billed)) == len(billed)
    assert len(once) > 30
