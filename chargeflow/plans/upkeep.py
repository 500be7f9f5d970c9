"""Jobs that put stored history right: charges that no run read, and rows that no reader sees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chargeflow.context import SAMPLE_RUN, RunContext
from chargeflow.functions.columns import clean, ts
from chargeflow.operators.checks import committed_windows, in_committed_window
from chargeflow.operators.items import ITEM_COLUMNS
from chargeflow.operators.review import SUBSCRIPTION_SOURCE
from chargeflow.operators.runs import FAILED, committed_attempts, committed_rows, latest_completed_run
from chargeflow.plans.batch import BatchPlan, RunInputs
from chargeflow.plans.store import Warehouse
from chargeflow.sources.staging import UPLOADED, charge_type, normalize_charges
from chargeflow.sources.tables import Tables

#: Tables that hold what past runs wrote, stamped with batch code and attempt.
HISTORY = ["billed_items", "billed_lines", "charge_errors", "recurring_errors", "recurring_cutoffs"]


def missed_charges(staging: DataFrame, runs: DataFrame, handled: DataFrame, until: dt.datetime) -> DataFrame:
    """One-off charges staged up to ``until`` that lie in no committed run's window and were never handled.

    ``handled`` has the keys (txn_id, sub_account_type) of items and errors; null matches nothing.
    """
    charges = normalize_charges(staging).filter(
        (F.col("status") == UPLOADED) & F.col("recurring_id").isNull() & (F.col("ingested_at") <= ts(until)))
    unread = charges.join(committed_windows(runs), in_committed_window(), "left_anti")
    return unread.join(handled.distinct(), ["txn_id", "sub_account_type"], "left_anti")


def bill_missed_charges(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                        store: Warehouse | None = None) -> DataFrame:
    """Bill the one-off charges that no committed run ever read; their items, as built.

    Late deliveries get there: their ingest time precedes the window of the next run. Items,
    lines and errors are stored as a run of their own, after which nothing is left to bill.
    """
    store, ctx, tables = store or Warehouse.fresh(spark, "missed"), ctx or SAMPLE_RUN, Tables(spark, tables_dir)
    inputs = RunInputs.from_store(tables, store)
    # A rerun of this very batch starts from the state before it.
    runs = inputs.runs.filter(F.col("batch_code") != ctx.batch_code)
    one_off = lambda items: items.filter(F.coalesce(clean("source_type") != SUBSCRIPTION_SOURCE, F.lit(True)))
    key = lambda rows, txn, sub_type: rows.select(clean(txn).alias("txn_id"), charge_type(sub_type).alias("sub_account_type"))
    handled = (
        key(committed_rows(one_off(tables.billed_items), runs), "txn_header_id", "sub_acct_type")
        .unionByName(key(committed_rows(one_off(store.read("items")), runs, "batch_code", "attempt"), "txn_id", "sub_account_type"))
        .unionByName(key(committed_rows(inputs.one_off_errors, runs, "batch_code", "attempt"), "txn_id", "sub_account_type")))
    plan = BatchPlan(inputs, ctx)
    plan.pending_charges = missed_charges(tables.charge_staging, runs, handled, ctx.low)
    return plan.execute_one_offs(store).built_items.select(*ITEM_COLUMNS)


def with_dead(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Mark rows that a failed or superseded attempt left behind, which no reader sees.

    Rows of a batch's committed attempt, of the latest completed run, of attempts still going
    and of batches that the run log doesn't know are alive.
    """
    last = committed_attempts(runs).select("batch_code", F.col("attempt").alias("committed"))
    failed = runs.filter(F.col("state") == FAILED).select("batch_code", F.col("attempt").alias("batch_attempt"), F.lit(True).alias("failed")).distinct()
    latest = latest_completed_run(runs).select("batch_code", F.col("attempt").alias("batch_attempt"), F.lit(True).alias("latest"))
    known = rows.join(last, "batch_code", "left").join(failed, ["batch_code", "batch_attempt"], "left").join(
        latest, ["batch_code", "batch_attempt"], "left")
    return known.select(*rows.columns, F.expr(
        "latest IS NULL AND NOT (batch_attempt <=> committed) AND (coalesce(batch_attempt < committed, false) OR failed IS NOT NULL)")
        .alias("dead"))


def purge_failed_attempts(spark: SparkSession, tables_dir: str, store: Warehouse | None = None) -> DataFrame:
    """Write a copy of each history table without dead rows; rows kept and removed per table.

    The delivered tables stay as they are. Rows are counted while the copies are written.
    """
    store, tables, found = store or Warehouse.fresh(spark, "purged"), Tables(spark, tables_dir), []
    for name in HISTORY:
        seen = Observation()
        rows = with_dead(getattr(tables, name), tables.batch_history).observe(
            seen, F.count_if(~F.col("dead")).alias("kept"), F.count_if("dead").alias("removed"))
        rows.filter("NOT dead").drop("dead").write.mode("overwrite").parquet(store.path(f"purged/{name}.parquet"))
        found.append((name, seen.get["kept"], seen.get["removed"]))
    return spark.createDataFrame(found, "table_name string, kept bigint, removed bigint")
