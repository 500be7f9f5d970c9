"""One billing run, declared as DataFrames and executed against a store.

``BatchPlan`` names every intermediate frame of a run (pending charges, validated
one-offs and messages, the merged subscriptions, due occurrences, items, errors and
cutoffs). Each is built lazily from the operators, so a caller asking for one frame
plans only what that frame needs, and Catalyst optimises the whole chain.
``BatchPlan.share`` stores frames that several others need. ``BatchPlan.execute`` writes the
run's outputs in order, reading the subscription snapshot back before billing from it, and
appends the ``COMPLETED`` row last.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.context import RunContext
from chargeflow.functions.columns import date_lit, ts
from chargeflow.operators import (
    accounts, errors, items, metrics, pricing, reference, schedule, subscriptions, validation,
)
from chargeflow.operators.runs import COMPLETED, FAILED, STARTED
from chargeflow.operators.validation import ChargingRules
from chargeflow.plans.snapshots import Buckets, latest_buckets, read_buckets, run_buckets, store_merged
from chargeflow.plans.store import Warehouse, stored
from chargeflow.sources import staging as stg
from chargeflow.sources.state import (
    cutoffs_from_source, one_off_errors_from_source, recurring_errors_from_source,
    subscriptions_from_source,
)
from chargeflow.sources.tables import Tables


#: What :meth:`BatchPlan._check` and the account lookup add to an occurrence.
CHECKED_COLUMNS = ("account_id", "sub_account_id", "errors", "outcome", "kind", "line_type", "exact_amount", "missing",
                   "amount", "product_class")


@dataclass
class RunInputs:
    """A run's inputs. State frames use the engine's column names.

    A run takes its charges from ``ingested`` and its accounts from ``account_lookup``, the stored
    tables of both, where these are given.
    ``buckets`` names the stored snapshot that ``subscriptions`` is, if it is one.
    """

    staging: DataFrame
    division_attrs: DataFrame
    product_attrs: DataFrame
    code_values: DataFrame
    bill_calendar: DataFrame
    acct: DataFrame
    sub_acct: DataFrame
    runs: DataFrame
    subscriptions: DataFrame
    cutoffs: DataFrame
    one_off_errors: DataFrame
    recurring_errors: DataFrame
    ingested: DataFrame | None = None
    account_lookup: DataFrame | None = None
    buckets: Buckets = field(default_factory=dict)

    @classmethod
    def from_tables(cls, tables: Tables) -> "RunInputs":
        """Inputs and prior state as delivered by the source system."""
        return cls(
            staging=tables.charge_staging,
            division_attrs=tables.division_attrs,
            product_attrs=tables.product_attrs,
            code_values=tables.code_values,
            bill_calendar=tables.bill_calendar,
            acct=tables.acct,
            sub_acct=tables.sub_acct,
            runs=tables.batch_history,
            subscriptions=subscriptions_from_source(tables.recurring_charges),
            cutoffs=cutoffs_from_source(tables.recurring_cutoffs),
            one_off_errors=one_off_errors_from_source(tables.charge_errors),
            recurring_errors=recurring_errors_from_source(tables.recurring_errors),
        )

    @classmethod
    def from_store(cls, tables: Tables, store: Warehouse, known_by: dt.datetime | None = None) -> "RunInputs":
        """Inputs whose state is the delivered state plus everything ``store`` holds.

        With ``known_by``, delivered runs logged from that time on don't count as committed.
        Charges and accounts come from the store once it holds them.

        Subscriptions are the snapshot of the store's latest committed run that wrote
        one, or the delivered table before any such run.
        """
        base = cls.from_tables(tables)
        delivered = base.runs if known_by is None else base.runs.filter(F.col("created_at") < ts(known_by))
        runs = delivered.unionByName(store.read("runs"))
        cutoffs = base.cutoffs.unionByName(store.read("cutoffs").select(*base.cutoffs.columns))
        one_off = base.one_off_errors.unionByName(store.read("one_off_errors").select(*base.one_off_errors.columns))
        recurring = base.recurring_errors.unionByName(
            store.read("recurring_errors").select(*base.recurring_errors.columns))
        buckets = latest_buckets(store)
        subs = read_buckets(store, buckets) if buckets else base.subscriptions
        return cls(
            staging=base.staging, division_attrs=base.division_attrs, product_attrs=base.product_attrs,
            code_values=base.code_values, bill_calendar=base.bill_calendar, acct=base.acct,
            sub_acct=base.sub_acct, runs=runs, subscriptions=subs, cutoffs=cutoffs,
            one_off_errors=one_off, recurring_errors=recurring,
            ingested=store.read("staging") if store.exists("staging") else None,
            buckets=buckets,
            account_lookup=store.read("accounts") if store.exists("accounts") else None,
        )


class BatchPlan:
    """Every frame of one run, built lazily.

    ``bill_from_merged``: when true (a real run), subscriptions are billed from the
    snapshot this run's messages produce; when false, from the prior subscriptions.
    ``rules`` replace the engine's checks and price.
    """

    def __init__(self, inputs: RunInputs, ctx: RunContext, bill_from_merged: bool = True,
                 include_new: bool = True, rules: ChargingRules | None = None):
        self.inputs = inputs
        self.ctx = ctx
        self.bill_from_merged = bill_from_merged
        self.include_new = include_new
        self.rules = rules or ChargingRules()
        self._billing_subscriptions: DataFrame | None = None

    def share(self, *names: str) -> "BatchPlan":
        """Compute each named frame once and store it for the frames that build on it."""
        for name in names:
            self.__dict__[name] = stored(getattr(self, name), name)
        return self

    def with_rules(self, rules: ChargingRules) -> "BatchPlan":
        """The same run under other rules; it keeps the stored charges and accounts."""
        other = BatchPlan(self.inputs, self.ctx, self.bill_from_merged, self.include_new, rules)
        other.__dict__ |= {name: df for name, df in self.__dict__.items() if name in ("charges_with_lcp", "accounts")}
        return other

    # -- reference data ------------------------------------------------------------
    @cached_property
    def code_sets(self) -> DataFrame:
        return reference.load_code_sets(self.inputs.code_values)

    @cached_property
    def accounts(self) -> DataFrame:
        if self.inputs.account_lookup is not None:
            return self.inputs.account_lookup
        return accounts.account_dimension(self.inputs.acct, self.inputs.sub_acct, self.ctx.as_of)

    # -- charges -------------------------------------------------------------------
    @cached_property
    def new_charges(self) -> DataFrame:
        if self.inputs.ingested is not None:
            return stg.ingested_charges(self.inputs.ingested, self.ctx)
        return stg.new_charges(self.inputs.staging, self.ctx)

    @cached_property
    def retry_charges(self) -> DataFrame:
        if self.inputs.ingested is not None:
            return stg.retried_ingested_charges(self.inputs.ingested, self.inputs.one_off_errors, self.inputs.runs, self.ctx)
        return stg.retry_charges(self.inputs.staging, self.inputs.one_off_errors, self.inputs.runs, self.ctx)

    @cached_property
    def pending_charges(self) -> DataFrame:
        """New rows then retried rows; with ``include_new`` false, retried rows only."""
        if not self.include_new:
            return self.retry_charges
        return self.new_charges.unionByName(self.retry_charges)

    @cached_property
    def charges_with_lcp(self) -> DataFrame:
        return reference.with_legal_entity(self.pending_charges, self.inputs.division_attrs)

    @cached_property
    def one_off_charges(self) -> DataFrame:
        return self.charges_with_lcp.filter(F.col("recurring_id").isNull())

    @cached_property
    def messages(self) -> DataFrame:
        return self.charges_with_lcp.filter(F.col("recurring_id").isNotNull())

    # -- one-off path --------------------------------------------------------------
    @cached_property
    def one_off_resolved(self) -> DataFrame:
        return accounts.resolve_accounts(self.one_off_charges, self.accounts)

    @cached_property
    def one_off_validated(self) -> DataFrame:
        return validation.validate_one_off(self.one_off_resolved, self.code_sets, self.rules.one_off)

    @cached_property
    def one_off_checked(self) -> DataFrame:
        """Valid one-offs with their exact amount and the first missing required field."""
        ok = pricing.price_rows(self.one_off_validated.filter(F.col("outcome") == validation.OK), "one_off",
                                self.rules.amount)
        return ok.withColumn("missing", _missing_for_item({"status": F.lit("ACTIVE")}))

    @cached_property
    def one_off_quarantined(self) -> DataFrame:
        return self.one_off_checked.filter(F.col("missing").isNotNull())

    def _finish_pricing(self, df: DataFrame) -> DataFrame:
        rounded = pricing.with_rounded_amount(df, self.code_sets)
        return reference.with_product_class(rounded, self.inputs.product_attrs)

    @cached_property
    def one_off_priced(self) -> DataFrame:
        """Valid, complete one-offs, priced, rounded and classed: the billable ones."""
        return self._finish_pricing(self.one_off_checked.filter(F.col("missing").isNull()).drop("missing"))

    @cached_property
    def one_off_priced_all(self) -> DataFrame:
        """Every valid one-off priced, quarantined ones included."""
        return self._finish_pricing(self.one_off_checked.drop("missing"))

    @cached_property
    def one_off_items(self) -> DataFrame:
        return items.one_off_items(self.one_off_priced, self.ctx)

    # -- subscription messages -------------------------------------------------------
    @cached_property
    def messages_validated(self) -> DataFrame:
        return validation.validate_subscriptions(self.messages, self.code_sets, self.rules.subscriptions)

    @cached_property
    def message_payloads(self) -> DataFrame:
        """Subscription payload of every message, with outcome, errors, first failure and
        the first missing required field (valid messages only)."""
        out = subscriptions.message_payload(self.messages_validated, self.ctx,
                                            ("outcome", "errors", "first_failure"))
        missing = validation.first_missing(validation.SUBSCRIPTION_REQUIRED)
        return out.withColumn("missing", F.when(F.col("outcome") == validation.OK, missing))

    @cached_property
    def audited_subscriptions(self) -> DataFrame:
        """``to_subscriptions`` rows: every valid message, repeats kept."""
        return self.message_payloads.filter(F.col("outcome") == validation.OK).select(*subscriptions.SUBSCRIPTION_COLUMNS)

    @cached_property
    def messages_quarantined(self) -> DataFrame:
        return self.message_payloads.filter(F.col("missing").isNotNull())

    @cached_property
    def latest_subscriptions(self) -> DataFrame:
        return subscriptions.latest_subscriptions(self.audited_subscriptions)

    @cached_property
    def merged_subscriptions(self) -> DataFrame:
        return subscriptions.merge_subscriptions(self.inputs.subscriptions, self.latest_subscriptions, self.ctx)

    # -- recurring billing ---------------------------------------------------------
    @property
    def billing_subscriptions(self) -> DataFrame:
        if self._billing_subscriptions is not None:
            return self._billing_subscriptions
        return self.merged_subscriptions if self.bill_from_merged else self.inputs.subscriptions

    def use_subscriptions(self, df: DataFrame) -> None:
        """Bill from ``df`` (for example the snapshot as written) instead of the plan's own."""
        self._billing_subscriptions = df
        for name in ("due_occurrences", "pending_occurrences", "occurrences_resolved", "occurrences_validated",
                     "subscriptions_checked", "occurrences_checked", "occurrences_priced", "recurring_items", "advanced_cutoffs", "bill_items",
                     "items_with_ids", "lines"):
            self.__dict__.pop(name, None)

    @cached_property
    def current_cutoffs(self) -> DataFrame:
        return schedule.current_cutoffs(self.inputs.cutoffs, self.inputs.runs)

    @cached_property
    def due_occurrences(self) -> DataFrame:
        return schedule.due_occurrences(self.billing_subscriptions, self.inputs.bill_calendar,
                                        self.current_cutoffs, self.ctx.logical_date)

    @cached_property
    def retry_occurrences(self) -> DataFrame:
        return schedule.retry_occurrences(self.inputs.recurring_errors, self.inputs.runs, self.ctx)

    @cached_property
    def pending_occurrences(self) -> DataFrame:
        return schedule.pending_occurrences(self.due_occurrences, self.retry_occurrences)

    @cached_property
    def occurrences_resolved(self) -> DataFrame:
        """The pending occurrences with their accounts.

        Accounts are looked up once for each subscription, before its due periods are listed, so
        that no join has to sort the periods.
        """
        ids = "account_id", "sub_account_id"
        subs = accounts.resolve_accounts(self.billing_subscriptions, self.accounts)
        due = schedule.due_occurrences(subs, self.inputs.bill_calendar, self.current_cutoffs, self.ctx.logical_date, ids)
        return schedule.pending_occurrences(due, accounts.resolve_accounts(self.retry_occurrences, self.accounts), ids)

    @cached_property
    def occurrences_validated(self) -> DataFrame:
        return validation.validate_occurrences(self.occurrences_resolved, self.code_sets, self.rules.occurrences)

    def _check(self, validated: DataFrame) -> DataFrame:
        """Validated occurrences, or subscriptions, with their amounts and product class; a valid one also with
        its first missing field."""
        priced = pricing.price_rows(validated, "occurrence", self.rules.amount)
        return self._finish_pricing(
            priced.withColumn("missing", F.when(F.col("outcome") == validation.OK, _missing_for_item({}))))

    @cached_property
    def subscriptions_checked(self) -> DataFrame:
        """Each subscription with due periods, checked and priced as every one of these."""
        subs = accounts.resolve_accounts(self.billing_subscriptions, self.accounts)
        due = schedule.due_subscriptions(subs, self.current_cutoffs, self.ctx.logical_date)
        return self._check(validation.validate_occurrences(due, self.code_sets))

    @cached_property
    def retries_checked(self) -> DataFrame:
        """The replayed occurrences, checked and priced."""
        retried = accounts.resolve_accounts(self.retry_occurrences, self.accounts)
        return self._check(validation.validate_occurrences(retried, self.code_sets))

    @cached_property
    def occurrences_checked(self) -> DataFrame:
        """Every occurrence with its amounts and product class; a valid one also with its first missing field.

        The engine's own rules and price ask for nothing that differs between the periods of a
        subscription, so these are listed last. Rules of the caller's own may ask for any column.
        """
        if self.rules.occurrences is not None or self.rules.amount is not None:
            return self._check(self.occurrences_validated)
        due = schedule.due_periods(self.subscriptions_checked, self.inputs.bill_calendar, self.ctx.logical_date, CHECKED_COLUMNS)
        return schedule.pending_occurrences(due, self.retries_checked, CHECKED_COLUMNS)

    @cached_property
    def occurrences_priced(self) -> DataFrame:
        """Every valid occurrence, priced, rounded and classed; a missing field stays null in its item."""
        return self.occurrences_checked.filter(F.col("outcome") == validation.OK).drop("missing")

    @cached_property
    def recurring_items(self) -> DataFrame:
        return items.recurring_items(self.occurrences_priced)

    @cached_property
    def advanced_cutoffs(self) -> DataFrame:
        return schedule.advance_cutoffs(self.current_cutoffs, self.pending_occurrences)

    # -- outputs -------------------------------------------------------------------
    @cached_property
    def bill_items(self) -> DataFrame:
        return items.bill_items(self.one_off_items, self.recurring_items)

    @cached_property
    def items_with_ids(self) -> DataFrame:
        """The items with their ids. The items are stored first with their content keys, as both are read more than once."""
        self.bill_items = stored(self.bill_items.withColumn(items.CONTENT_KEY, items.content_key()), "bill_items")
        repeated = stored(items.repeated_contents(self.bill_items), "repeated-items")
        return items.assign_ids(self.bill_items, self.ctx, repeated)

    @cached_property
    def lines(self) -> DataFrame:
        return items.item_lines(self.items_with_ids)

    @cached_property
    def quarantined(self) -> DataFrame:
        """Every quarantined row: one-offs, occurrences and messages."""
        return (
            validation.quarantine_rows(self.one_off_quarantined, "one_off")
            .unionByName(validation.quarantine_rows(self.occurrences_checked, "occurrence"))
            .unionByName(validation.quarantine_rows(self.messages_quarantined, "message"))
        )

    def one_off_error_rows(self, keep_input_first: bool = False) -> DataFrame:
        return errors.one_off_error_rows(self.one_off_validated, self.one_off_quarantined, self.ctx,
                                         keep_input_first)

    def recurring_error_rows(self, keep_input_first: bool = False) -> DataFrame:
        """Messages and occurrences that failed, or are valid but lack a required field."""
        failed = lambda df, outcome: df.filter((F.col("outcome") == outcome) | F.col("missing").isNotNull())
        return errors.recurring_error_rows(
            failed(self.message_payloads, validation.IGNORED), failed(self.occurrences_checked, validation.RETRYABLE),
            self.ctx, keep_input_first)

    def run_metrics(self) -> DataFrame:
        return metrics.run_metrics(
            self.latest_subscriptions, self.audited_subscriptions, self.one_off_error_rows(True),
            self.recurring_error_rows(True), self.bill_items,
            schedule.advance_cutoffs(self.current_cutoffs, self.occurrences_checked), self.ctx,
        )

    # -- execution -----------------------------------------------------------------
    def store_subscriptions(self, store: Warehouse) -> DataFrame:
        """Write this run's subscription snapshot and bill from it as stored."""
        snapshot = store_merged(store, self.inputs.subscriptions, self.inputs.buckets, self.latest_subscriptions, self.ctx)
        if self.bill_from_merged:
            self.use_subscriptions(snapshot)
        return snapshot

    def store_items(self, store: Warehouse) -> dict[str, int]:
        """Write this run's items, and their lines from the stored items."""
        run = self.ctx.batch_code, self.ctx.attempt
        built = self.items_with_ids.withColumn("line_amount", F.col("amount"))
        billed = store.write_run(items.stamp_outputs(built, self.ctx), "items", *run, even=False)
        store.write_run(items.lines_of_stored(store.read_run("items", *run)), "lines", *run, even=False)
        return billed

    def execute_one_offs(self, store: Warehouse) -> "RunResult":
        """Bill the pending one-off charges alone, as a run of its own.

        Subscriptions stay as they are, and the cutoffs are carried over for the runs that follow.
        """
        ctx = self.ctx
        _append_run(store, ctx, STARTED, ctx.started_at, None)
        self.share("one_off_validated")
        self.bill_items = self.one_off_items
        counts = {"items": self.store_items(store)["rows"]}
        counts["errors"] = store.write_run(self.one_off_error_rows(), "one_off_errors", ctx.batch_code, ctx.attempt)["rows"]
        store.write_run(self.current_cutoffs.withColumn("ingested_at", ts(ctx.started_at)), "cutoffs", ctx.batch_code, ctx.attempt)
        _append_run(store, ctx, COMPLETED, ctx.started_at + dt.timedelta(seconds=1), json.dumps(counts))
        return RunResult(store, ctx, counts, COMPLETED, self.bill_items)

    def execute(self, store: Warehouse, record_completion: bool = True) -> "RunResult":
        """Run the batch into ``store`` and record it in the store's run log.

        Order: ``STARTED``; the audit trail; the subscription snapshot, read back to bill
        from; items, and lines from the stored items; both error tables and the rows that lack
        a required field; the cutoff snapshot; then ``COMPLETED`` with the run's metrics
        (``FAILED`` instead when the failure gate is enforced and breached). The metrics are
        counted while the tables are written. Frames with several consumers (the run's charges,
        the account lookup, checked messages, one-offs and subscriptions, the latest messages)
        are stored in the shared folder: each is computed once, and what follows plans against
        a short lineage.
        """
        ctx = self.ctx
        run = ctx.batch_code, ctx.attempt
        began = time.monotonic()
        _append_run(store, ctx, STARTED, ctx.started_at, None)
        self.share("charges_with_lcp", "accounts", "messages_validated")
        audited = store.write_run(self.audited_subscriptions, "subscription_audit", *run)
        self.share("latest_subscriptions")
        self.store_subscriptions(store)
        self.share("one_off_validated", "retries_checked")
        if self.rules.occurrences is None and self.rules.amount is None:
            # Few rows that become many periods.
            self.subscriptions_checked = stored(self.subscriptions_checked, "subscriptions_checked", by="subscription_id")
        else:
            self.share("occurrences_checked")
        billed = self.store_items(store)
        failures = {"ignored": F.count_if(F.col("retry_count") == validation.IGNORED_RETRY_COUNT),
                    # A stored first failure is the failing row's own, or D when it had none.
                    "first": F.count_if(F.col("first_failure") == date_lit(ctx.logical_date))}
        one_off = store.write_run(self.one_off_error_rows(), "one_off_errors", *run, **failures)
        recurring = store.write_run(self.recurring_error_rows(), "recurring_errors", *run, **failures)
        store.write_run(self.quarantined, "quarantined", *run)
        cutoffs = store.write_run(schedule.advance_cutoffs(self.current_cutoffs, self.occurrences_checked).withColumn(
            "ingested_at", ts(ctx.started_at)), "cutoffs", *run)
        row = {
            # Answered from the footers of its files.
            "subscriptions_merged": self.latest_subscriptions.count(), "audited": audited["rows"],
            "recurring_failures": recurring["rows"] - recurring["ignored"],
            "one_off_failures": one_off["rows"] - one_off["ignored"], "items": billed["rows"], "cutoffs": cutoffs["rows"],
            "first_failures": one_off["first"] + recurring["first"], "ignored": one_off["ignored"] + recurring["ignored"],
        }
        percent = _percent(row["first_failures"], row["items"])
        breached = (percent is not None and percent > ctx.failure_percent) or (
            ctx.failure_count is not None and row["first_failures"] > ctx.failure_count)
        row.update({"failure_percent": percent, "breached": breached})
        state = FAILED if (ctx.enforce_failure_gate and breached) else COMPLETED
        if record_completion:
            # The run's own clock: a machine whose clock is behind must not hide the run from the next one.
            ended = ctx.started_at + dt.timedelta(seconds=max(1, round(time.monotonic() - began)))
            _append_run(store, ctx, state, ended, json.dumps(row, default=str, sort_keys=True))
        return RunResult(store, ctx, row, state if record_completion else STARTED, self.bill_items)


def _percent(first: int, items_count: int) -> float | None:
    total = first + items_count
    return None if total == 0 else 100.0 * first / total


@dataclass
class RunResult:
    """What a run wrote: its store, context, metrics and final state, and its items as they
    were before storage defaults."""

    store: Warehouse
    ctx: RunContext
    metrics: dict
    state: str
    built_items: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        """This run's rows of a stored table; of subscriptions, its whole snapshot."""
        if name == "subscriptions":
            return read_buckets(self.store, run_buckets(self.store, self.ctx.batch_code, self.ctx.attempt))
        return self.store.read_run(name, self.ctx.batch_code, self.ctx.attempt)


def _append_run(store: Warehouse, ctx: RunContext, state: str, at: dt.datetime, metadata: str | None) -> None:
    spark = store.spark
    row = spark.createDataFrame(
        [(ctx.batch_code, ctx.attempt, state, ctx.low, ctx.high, None, metadata)],
        "batch_code string, attempt int, state string, watermark_low timestamp_ntz, "
        "watermark_high timestamp_ntz, comments string, metadata string",
    )
    # The start row's time stamps the run's outputs.
    store.append(row.withColumn("created_at", ts(at)), "runs")


def _missing_for_item(overrides: dict) -> F.Column:
    """First missing item field; an amount too large to represent counts as missing."""
    missing = validation.first_missing(validation.ITEM_REQUIRED, overrides)
    overflow = F.col("price").isNotNull() & F.col("quantity").isNotNull() & F.col("exact_amount").isNull()
    return F.coalesce(missing, F.when(overflow, F.lit("amount")))
