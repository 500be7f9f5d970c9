"""Runnable jobs: each takes a Spark session and the folder of input tables.

Every job reads the delivered tables of ``tables_dir`` and runs with ``SAMPLE_RUN``
unless given another ``RunContext``. Jobs that store outputs write them to a new
warehouse under the cluster's shared folder (``spark.checkpoint.dir``) unless given
one, then return a DataFrame read back from what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.context import CATCH_UP_RUN, SAMPLE_RUN, RunContext
from chargeflow.functions.columns import clean, ts
from chargeflow.operators import (
    accounts as acc, items as itm, metrics as met, pricing as prc,
    publish as pub, reference as ref, runs as rn, schedule as sch, subscriptions as sub,
    validation as val,
)
from chargeflow.plans.batch import BatchPlan, RunInputs, RunResult
from chargeflow.plans.rule_change import compare_rules, no_credits_and_bulk_discount
from chargeflow.plans.store import Warehouse
from chargeflow.sources import staging as stg
from chargeflow.sources.state import SUBSCRIPTION_COLUMNS
from chargeflow.sources.tables import Tables

CHARGE_COLUMNS = stg.CHARGE_COLUMNS
ITEM_COLUMNS = itm.ITEM_COLUMNS


def _plan(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None, **kw) -> BatchPlan:
    return BatchPlan(RunInputs.from_tables(Tables(spark, tables_dir)), ctx or SAMPLE_RUN, **kw)


def _store(spark: SparkSession, store: Warehouse | None, label: str) -> Warehouse:
    return store or Warehouse.fresh(spark, label)


# -- staged charges ------------------------------------------------------------------

def normalize_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row in the charge schema, ids and codes trimmed."""
    return stg.normalize_charges(Tables(spark, tables_dir).charge_staging)


def new_charges(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Staged UPLD rows ingested inside the run's window."""
    return _plan(spark, tables_dir, ctx).new_charges


def retry_charges(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Current staged rows of the window's committed, retryable one-off errors."""
    return _plan(spark, tables_dir, ctx).retry_charges


def pending_charges(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """New and retried charges of the run."""
    return _plan(spark, tables_dir, ctx).pending_charges


def split_charges(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Pending charges tagged as subscription message or one-off."""
    return stg.split_charges(_plan(spark, tables_dir, ctx).pending_charges)


def pending_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All unprocessed staged charges, any ingest time, with legal entity and subscription."""
    t = Tables(spark, tables_dir)
    return stg.pending_backlog(t.charge_staging, t.division_attrs, t.recurring_charges)


# -- reference data and accounts ------------------------------------------------------

def load_code_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reference codes with each currency's decimal places."""
    return ref.load_code_sets(Tables(spark, tables_dir).code_values)


def with_legal_entity(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Pending charges with their division's legal counterparty."""
    return _plan(spark, tables_dir, ctx).charges_with_lcp


def account_dimension(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """The account lookup as of the run's start day."""
    return _plan(spark, tables_dir, ctx).accounts


def resolve_accounts(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Pending charges (with legal entity) with every matching account."""
    plan = _plan(spark, tables_dir, ctx)
    return acc.resolve_accounts(plan.charges_with_lcp, plan.accounts)


def refresh_accounts(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                     store: Warehouse | None = None) -> DataFrame:
    """Recompute the account lookup and replace the stored snapshot in full."""
    plan = _plan(spark, tables_dir, ctx)
    store = _store(spark, store, "accounts")
    store.write(plan.accounts, "accounts", mode="overwrite")
    return store.read("accounts")


def party_accounts(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Older, unique account lookup: the greatest live sub-account per key."""
    t = Tables(spark, tables_dir)
    return acc.party_accounts(t.acct, t.sub_acct, (ctx or SAMPLE_RUN).as_of)


def billing_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who pays for each sub-account: its parent, or itself."""
    t = Tables(spark, tables_dir)
    return acc.billing_hierarchy(t.acct, t.sub_acct, t.sub_acct_links, t.party_ids)


def parent_statements(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """The run's billed items summed up for the sub-account that pays for them."""
    return acc.parent_statements(bill_items(spark, tables_dir, ctx), billing_hierarchy(spark, tables_dir))


# -- validation and pricing ---------------------------------------------------------

def validate_one_off(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Violations and outcome of each one-off charge."""
    return _plan(spark, tables_dir, ctx).one_off_validated.select("txn_id", "sub_account_type", "errors", "outcome")


def route_outcomes(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Each checked one-off on exactly one side, ok or failed."""
    checked = _plan(spark, tables_dir, ctx).one_off_validated
    return val.route_outcomes(checked).select("txn_id", "sub_account_type", "errors", "outcome", "side")


def validate_subscriptions(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Violations and outcome of each subscription message."""
    return _plan(spark, tables_dir, ctx).messages_validated.select(
        "txn_id", "sub_account_type", "errors", "outcome", "source_id")


def validate_occurrences(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Account and source-id check of each pending occurrence (subscriptions before the run)."""
    return _plan(spark, tables_dir, ctx, bill_from_merged=False).occurrences_validated.select(
        "subscription_id", "source_id", "cutoff", "account_id", "sub_account_id", "errors", "outcome")


def quarantine_incomplete(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Valid rows lacking a required field, as ignored errors."""
    return _plan(spark, tables_dir, ctx, bill_from_merged=False).quarantined


def price_charges(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Exact amounts of the valid one-offs and occurrences that the run bills."""
    plan = _plan(spark, tables_dir, ctx).share("charges_with_lcp")
    one_off = plan.one_off_validated.filter(F.col("outcome") == val.OK)
    occ = plan.occurrences_validated.filter(F.col("outcome") == val.OK)
    return prc.price_charges(one_off, occ)


def round_amounts(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Priced rows with amounts rounded to their currency's places."""
    plan = _plan(spark, tables_dir, ctx)
    return prc.round_amounts(price_charges(spark, tables_dir, ctx), plan.code_sets)


# -- items -----------------------------------------------------------------------------

def one_off_items(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Items of every priced one-off charge."""
    plan = _plan(spark, tables_dir, ctx)
    return itm.one_off_items(plan.one_off_priced_all, plan.ctx).select(*ITEM_COLUMNS)


def recurring_items(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Items of every priced subscription occurrence (subscriptions before the run)."""
    return _plan(spark, tables_dir, ctx, bill_from_merged=False).recurring_items.select(*ITEM_COLUMNS)


def bill_items(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """All billable items of the run: one-offs, then occurrences."""
    return _plan(spark, tables_dir, ctx).share("charges_with_lcp").bill_items.select(*ITEM_COLUMNS)


def with_product_class(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Each item's product class."""
    return _plan(spark, tables_dir, ctx).share("charges_with_lcp").bill_items.select("txn_id", "product_id", "product_class")


def assign_ids(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Item and line ids of every item."""
    return _plan(spark, tables_dir, ctx).share("charges_with_lcp").items_with_ids.select("item_id", "line_id", "txn_id", "source_id", "cutoff")


def item_lines(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """One line per item."""
    return _plan(spark, tables_dir, ctx).share("charges_with_lcp").lines


def grouping_keys(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Grouping text and number of each one-off item."""
    plan = _plan(spark, tables_dir, ctx)
    return itm.grouping_keys(itm.one_off_items(plan.one_off_priced_all, plan.ctx))


def stamp_outputs(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Items with storage defaults and run stamps."""
    plan = _plan(spark, tables_dir, ctx).share("charges_with_lcp")
    return itm.stamp_outputs(plan.bill_items.select(*ITEM_COLUMNS), plan.ctx)


# -- subscriptions -------------------------------------------------------------------

def match_subscriptions(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Subscription messages with the subscription each would update."""
    plan = _plan(spark, tables_dir, ctx)
    msgs = plan.pending_charges.filter(F.col("recurring_id").isNotNull())
    return sub.match_subscriptions(msgs, plan.inputs.subscriptions).select(*CHARGE_COLUMNS, "subscription_id")


def to_subscriptions(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Subscription rows of the valid messages."""
    plan = _plan(spark, tables_dir, ctx)
    return sub.to_subscriptions(plan.messages_validated, plan.ctx)


def latest_subscriptions(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """The latest valid message per source id."""
    plan = _plan(spark, tables_dir, ctx)
    return sub.latest_subscriptions(sub.to_subscriptions(plan.messages_validated, plan.ctx))


def visible_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriptions of committed runs and of the newest started run."""
    t = Tables(spark, tables_dir)
    return rn.visible_subscriptions(t.recurring_charges, t.batch_history)


# -- runs ---------------------------------------------------------------------------------

def committed_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest completed attempt per batch."""
    return rn.committed_attempts(Tables(spark, tables_dir).batch_history)


def latest_completed_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest completed run and its start time."""
    return rn.latest_completed_run(Tables(spark, tables_dir).batch_history)


def latest_started_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest started run."""
    return rn.latest_started_run(Tables(spark, tables_dir).batch_history)


def committed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-off error rows of committed attempts only."""
    t = Tables(spark, tables_dir)
    return rn.committed_rows(t.charge_errors, t.batch_history)


# -- recurring schedule ----------------------------------------------------------------

def current_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cutoff snapshot of the latest completed run."""
    return _plan(spark, tables_dir).current_cutoffs


def subscription_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active subscriptions with every window of their frequency and their last cutoff."""
    plan = _plan(spark, tables_dir)
    return sch.subscription_schedule(plan.inputs.subscriptions, plan.inputs.bill_calendar, plan.current_cutoffs)


def due_occurrences(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Due, unbilled periods of the prior subscriptions up to the logical date."""
    return _plan(spark, tables_dir, ctx, bill_from_merged=False).due_occurrences


def catch_up_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Due periods after an outage: the sample run a month later, in one run."""
    return due_occurrences(spark, tables_dir, CATCH_UP_RUN)


def retry_occurrences(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Committed, retryable occurrence failures of the window, frozen payload."""
    return _plan(spark, tables_dir, ctx).retry_occurrences


def pending_occurrences(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Due periods plus replayed failures (prior subscriptions)."""
    return _plan(spark, tables_dir, ctx, bill_from_merged=False).pending_occurrences


def advance_cutoffs(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """New cutoff state over the old snapshot and every handled occurrence."""
    return _plan(spark, tables_dir, ctx, bill_from_merged=False).advanced_cutoffs


# -- errors and metrics --------------------------------------------------------------

def one_off_error_rows(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Error rows of failed and quarantined one-off charges."""
    return _plan(spark, tables_dir, ctx).one_off_error_rows()


def recurring_error_rows(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Error rows of subscription messages and occurrences that failed or lack a required field."""
    return _plan(spark, tables_dir, ctx).share("charges_with_lcp").recurring_error_rows()


def run_metrics(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """The run's eight counts, all over the subscriptions merged in the run."""
    return _plan(spark, tables_dir, ctx).share(
        "charges_with_lcp", "accounts", "messages_validated", "one_off_validated", "occurrences_checked").run_metrics()


def failure_gate(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Whether the run's share of first failures breaches the threshold."""
    return met.failure_gate(run_metrics(spark, tables_dir, ctx), ctx or SAMPLE_RUN)


def rule_change_dry_run(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                        rules: val.ChargingRules | None = None) -> DataFrame:
    """What the run bills as it stands and under replaced rules (a sample change if none are given)."""
    return compare_rules(_plan(spark, tables_dir, ctx), rules or no_credits_and_bulk_discount())


# -- runs that store outputs ----------------------------------------------------------

def execute_run(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                store: Warehouse | None = None, **kw) -> RunResult:
    """Run one batch end to end into ``store`` (new if not given)."""
    store = _store(spark, store, "run")
    return _plan(spark, tables_dir, ctx, **kw).execute(store)


def bill_one_off_charges(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                         store: Warehouse | None = None) -> DataFrame:
    """Run the batch; the billable one-off items it stored, as built."""
    result = execute_run(spark, tables_dir, ctx, store)
    return result.built_items.filter(F.col("kind") == "one_off").select(*ITEM_COLUMNS)


def bill_recurring_charges(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                           store: Warehouse | None = None) -> DataFrame:
    """Run the batch; the billable subscription occurrences it stored, as built."""
    result = execute_run(spark, tables_dir, ctx, store)
    return result.built_items.filter(F.col("kind") == "occurrence").select(*ITEM_COLUMNS)


def audit_subscriptions(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                        store: Warehouse | None = None) -> DataFrame:
    """Append every valid message of the run to the audit table; the rows stored."""
    plan = _plan(spark, tables_dir, ctx)
    store, run = _store(spark, store, "audit"), (plan.ctx.batch_code, plan.ctx.attempt)
    store.write_run(plan.audited_subscriptions, "subscription_audit", *run)
    return store.read_run("subscription_audit", *run).select(*SUBSCRIPTION_COLUMNS)


def merge_subscriptions(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                        store: Warehouse | None = None) -> DataFrame:
    """Upsert the latest valid message per source id; the new snapshot as stored."""
    return _plan(spark, tables_dir, ctx).store_subscriptions(_store(spark, store, "subscriptions"))


def maintain_subscriptions(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                           store: Warehouse | None = None) -> DataFrame:
    """Audit every valid message, store failed messages as errors, write the new snapshot."""
    plan = _plan(spark, tables_dir, ctx).share("messages_validated")
    store, run = _store(spark, store, "subscriptions"), (plan.ctx.batch_code, plan.ctx.attempt)
    store.write_run(plan.audited_subscriptions, "subscription_audit", *run)
    store.write_run(plan.recurring_error_rows().filter(F.col("cutoff").isNull()), "recurring_errors", *run)
    return plan.store_subscriptions(store)


def write_items(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                store: Warehouse | None = None) -> DataFrame:
    """Run the batch; counts of the items and lines it stored."""
    result = execute_run(spark, tables_dir, ctx, store)
    items = result.table("items").select(F.lit("items").alias("t"))
    lines = result.table("lines").select(F.lit("lines").alias("t"))
    return items.unionByName(lines).agg(
        F.count_if(F.col("t") == "items").cast("bigint").alias("items"),
        F.count_if(F.col("t") == "lines").cast("bigint").alias("lines"))


def write_errors(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                 store: Warehouse | None = None) -> DataFrame:
    """Run the batch; counts of the one-off and recurring error rows it appended."""
    result = execute_run(spark, tables_dir, ctx, store)
    a = result.table("one_off_errors").select(F.lit("one_off").alias("t"))
    b = result.table("recurring_errors").select(F.lit("recurring").alias("t"))
    return a.unionByName(b).agg(
        F.count_if(F.col("t") == "one_off").cast("bigint").alias("one_off"),
        F.count_if(F.col("t") == "recurring").cast("bigint").alias("recurring"))


def write_cutoffs(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                  store: Warehouse | None = None) -> DataFrame:
    """Store the advanced cutoff snapshot under this run; the rows stored."""
    plan = _plan(spark, tables_dir, ctx)
    store, run = _store(spark, store, "cutoffs"), (plan.ctx.batch_code, plan.ctx.attempt)
    store.write_run(plan.advanced_cutoffs.withColumn("ingested_at", ts(plan.ctx.started_at)), "cutoffs", *run)
    return store.read_run("cutoffs", *run).select("source_id", "frequency", "cutoff", "batch_code", "attempt", "ingested_at")


def _published_query(table: str):
    from chargeflow.plans import publishing

    def job(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
            store: Warehouse | None = None) -> DataFrame:
        result = execute_run(spark, tables_dir, ctx, store)
        publishing.publish_run(result.store, result.ctx, Tables(spark, tables_dir).product_attrs, [table])
        return publishing.published(result.store, table, result.ctx)
    return job


def publish_headers(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                    store: Warehouse | None = None) -> DataFrame:
    """Run the batch and publish one header per stored item."""
    return _published_query("published_headers")(spark, tables_dir, ctx, store)


def publish_attributes(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                       store: Warehouse | None = None) -> DataFrame:
    """Run the batch and publish the attributes of its one-off items."""
    return _published_query("published_attributes")(spark, tables_dir, ctx, store)


def publish_lines(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                  store: Warehouse | None = None) -> DataFrame:
    """Run the batch and publish one line per stored line."""
    return _published_query("published_lines")(spark, tables_dir, ctx, store)


def publish_charge_traits(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                          store: Warehouse | None = None) -> DataFrame:
    """Run the batch and publish the NON_ZERO traits of its items."""
    return _published_query("published_charge_traits")(spark, tables_dir, ctx, store)


def publish_line_traits(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                        store: Warehouse | None = None) -> DataFrame:
    """Run the batch and publish the key/value traits of its lines."""
    return _published_query("published_line_traits")(spark, tables_dir, ctx, store)


def item_attributes(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                    store: Warehouse | None = None) -> DataFrame:
    """Run the batch; each stored item's flags next to its line amount."""
    from chargeflow.plans import publishing

    result = execute_run(spark, tables_dir, ctx, store)
    return pub.item_attributes(publishing.run_items(result.store, result.ctx),
                               publishing.run_lines(result.store, result.ctx))


def retry_failed_charges(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                         store: Warehouse | None = None) -> DataFrame:
    """Re-bill retried one-offs only; repeated failures are appended as new error rows."""
    plan = _plan(spark, tables_dir, ctx, include_new=False).share("one_off_validated")
    store = _store(spark, store, "retry")
    store.write_run(plan.one_off_error_rows(), "one_off_errors", plan.ctx.batch_code, plan.ctx.attempt)
    return plan.one_off_items.select(*ITEM_COLUMNS)


def _table_counts(result: RunResult, tables: list[str]) -> DataFrame:
    """Rows per stored table of one run, as one small aggregate over a tagged union."""
    parts = None
    for name in tables:
        tagged = result.table(name).select(F.lit(name).alias("table"))
        parts = tagged if parts is None else parts.unionByName(tagged)
    return parts.groupBy("table").agg(F.count(F.lit(1)).alias("rows"))


RUN_TABLES = ["subscription_audit", "subscriptions", "items", "lines", "one_off_errors", "recurring_errors",
              "cutoffs"]


def run_batch(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
              store: Warehouse | None = None) -> DataFrame:
    """Run one billing batch end to end; rows stored per output table, plus the run's
    final state from the run log."""
    result = execute_run(spark, tables_dir, ctx, store)
    counts = _table_counts(result, RUN_TABLES)
    state = result.store.read("runs").filter(
        (F.col("batch_code") == result.ctx.batch_code) & (F.col("attempt") == result.ctx.attempt)
        & (F.col("state") != rn.STARTED)
    ).select(F.concat(F.lit("run:"), F.col("state")).alias("table"), F.lit(1).cast("bigint").alias("rows"))
    return counts.unionByName(state)


def publish_completed_run(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                          store: Warehouse | None = None) -> DataFrame:
    """Run the batch, then publish its five downstream tables once it committed; rows
    written per published table."""
    from chargeflow.plans import publishing

    result = execute_run(spark, tables_dir, ctx, store)
    if result.state != rn.COMPLETED:
        raise RuntimeError(f"run {result.ctx.batch_code}/{result.ctx.attempt} did not complete: {result.state}")
    publishing.publish_run(result.store, result.ctx, Tables(spark, tables_dir).product_attrs)
    return _table_counts(result, publishing.PUBLISHED_TABLES)


def committed_exports(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                      store: Warehouse | None = None) -> DataFrame:
    """Run the batch (an interrupted first attempt, then a complete second one) and
    export header, line and trait shapes over every committed run of the store."""
    from chargeflow.plans import publishing

    store = _store(spark, store, "exports")
    first = ctx or SAMPLE_RUN
    _plan(spark, tables_dir, first).execute(store, record_completion=False)
    second = first.with_changes(attempt=first.attempt + 1)
    _plan(spark, tables_dir, second).execute(store)
    return publishing.committed_exports(store, Tables(spark, tables_dir).product_attrs, second.description)


def restart_failed_attempt(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                           store: Warehouse | None = None) -> DataFrame:
    """Rerun a batch whose first attempt stopped before completing.

    Attempt 1 writes its outputs but never records ``COMPLETED``; attempt 2 runs from
    the same prior state. Readers go through the committed-attempt semi-join, so the
    result, the visible items, holds attempt 2's rows only.
    """
    store = _store(spark, store, "restart")
    first = ctx or SAMPLE_RUN
    _plan(spark, tables_dir, first).execute(store, record_completion=False)
    second = first.with_changes(attempt=first.attempt + 1)
    _plan(spark, tables_dir, second).execute(store)
    runs = Tables(spark, tables_dir).batch_history.unionByName(store.read("runs"))
    return rn.committed_rows(store.read("items"), runs, "batch_code", "attempt")


def run_sequence(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                 store: Warehouse | None = None, days: int = 3) -> DataFrame:
    """Run ``days`` consecutive daily batches, each reading the state the previous one
    stored (subscriptions, cutoffs, errors, run log); the metrics of each run as
    recorded in the run log. Delivered runs that began later than the first don't count."""
    store = _store(spark, store, "sequence")
    tables = Tables(spark, tables_dir)
    # The last of the days is the sample run's, so that every day has staged charges.
    day = dt.timedelta(days=1)
    run_ctx = ctx or SAMPLE_RUN.with_changes(**{
        name: getattr(SAMPLE_RUN, name) - (days - 1) * day for name in ("low", "high", "logical_date", "started_at")})
    began, prefix, codes = run_ctx.started_at, run_ctx.batch_code[:-3], []
    for number in range(days):
        if number:
            run_ctx = run_ctx.next_day(f"{prefix}{number + 1:03d}")
        BatchPlan(RunInputs.from_store(tables, store, known_by=began), run_ctx).execute(store)
        codes.append(run_ctx.batch_code)
    log = store.read("runs").filter(F.col("state") == rn.COMPLETED)
    schema = "subscriptions_merged bigint, audited bigint, recurring_failures bigint, one_off_failures bigint, " \
             "items bigint, cutoffs bigint, first_failures bigint, ignored bigint"
    parsed = log.withColumn("m", F.from_json("metadata", schema))
    return parsed.select("batch_code", "attempt", F.col("watermark_low").alias("low"),
                         F.col("watermark_high").alias("high"), "m.*")


def backfill_cutoffs(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Cutoff state from the items of committed runs for every source id that the current
    cutoff snapshot lacks."""
    t = Tables(spark, tables_dir)
    history = rn.committed_rows(t.billed_items, t.batch_history).select(
        clean("source_type").alias("source_type"), clean("source_id").alias("source_id"),
        clean("frequency_id").alias("frequency"), F.col("cutoff_dt").alias("cutoff"), F.col("ilm_dt").alias("created_at"))
    plan = _plan(spark, tables_dir, ctx)
    return sch.backfill_cutoffs(history, plan.current_cutoffs, plan.ctx)


def bill_ingested_charges(spark: SparkSession, tables_dir: str, ctx: RunContext | None = None,
                          store: Warehouse | None = None) -> DataFrame:
    """Ingest the staged charges, refresh the account lookup and run the batch from these two
    stored tables, as a scheduled run does; the items it stored, as built."""
    store = _store(spark, store, "scheduled")
    ingest_staging(spark, tables_dir, store)
    refresh_accounts(spark, tables_dir, ctx, store)
    inputs = RunInputs.from_store(Tables(spark, tables_dir), store)
    return BatchPlan(inputs, ctx or SAMPLE_RUN).execute(store).built_items.select(*ITEM_COLUMNS)


def ingest_staging(spark: SparkSession, tables_dir: str, store: Warehouse | None = None) -> DataFrame:
    """Load staged charges into the typed staging table partitioned by ingest day."""
    from chargeflow.streaming.staged import ingest_staging_job

    return ingest_staging_job(spark, tables_dir, store)


def stream_staged_charges(spark: SparkSession, tables_dir: str, store: Warehouse | None = None) -> DataFrame:
    """Keep the table of new work current by streaming the staged charge files."""
    from chargeflow.streaming.staged import stream_staged_charges_job

    return stream_staged_charges_job(spark, tables_dir, store)
