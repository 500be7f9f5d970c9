"""Recurring billing schedule: which subscription periods are due, and cutoff state.

A billing window's end is its *cutoff*. A subscription is billed once per due window;
the greatest cutoff handled per (source id, frequency) is kept as state so the next
run starts after it, and missed windows are caught up one row each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.context import RunContext
from chargeflow.functions.columns import clean, ts
from chargeflow.operators.runs import latest_completed_run
from chargeflow.sources.state import OCCURRENCE_COLUMNS

ACTIVE = "ACTIVE"


def calendar_windows(bill_calendar: DataFrame) -> DataFrame:
    """Distinct (frequency, cutoff) windows; a window listed twice counts once."""
    return bill_calendar.select(
        clean("bill_cyc_cd").alias("frequency"), F.col("win_end_dt").alias("cutoff")
    ).distinct()


def current_cutoffs(cutoffs: DataFrame, runs: DataFrame) -> DataFrame:
    """The cutoff snapshot of the latest completed run.

    A snapshot row is visible only if its batch, attempt and ingest time all equal that
    run's, the ingest time being the run's start; no ingest window applies.
    """
    run = latest_completed_run(runs).select(
        F.col("batch_code").alias("__batch"), F.col("attempt").alias("__attempt"),
        F.col("started_at").alias("__started"),
    )
    cond = (
        (cutoffs["batch_code"] == run["__batch"])
        & (cutoffs["attempt"] == run["__attempt"])
        & (cutoffs["ingested_at"] == run["__started"])
    )
    return cutoffs.join(run, cond, "left_semi").select("source_id", "frequency", "cutoff")


def last_cutoffs(cutoffs: DataFrame) -> DataFrame:
    """Greatest cutoff per source id over all frequencies."""
    return (
        cutoffs.filter(F.col("source_id").isNotNull())
        .groupBy(F.col("source_id").alias("__source"))
        .agg(F.max("cutoff").alias("last_cutoff"))
    )


def _with_last_cutoff(subscriptions: DataFrame, cutoffs: DataFrame) -> DataFrame:
    last = last_cutoffs(cutoffs)
    out = subscriptions.join(last, subscriptions["source_id"] == last["__source"], "left")
    return out.drop("__source")


def subscription_schedule(subscriptions: DataFrame, bill_calendar: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Every active subscription paired with each window of its frequency and its last cutoff."""
    subs = _with_last_cutoff(subscriptions.filter(F.col("status") == ACTIVE), cutoffs)
    windows = calendar_windows(bill_calendar).withColumnRenamed("frequency", "__freq")
    out = subs.join(windows, subs["frequency"] == windows["__freq"], "inner")
    return out.select("subscription_id", "source_id", "frequency", "cutoff", "last_cutoff")


def due_occurrences(subscriptions: DataFrame, bill_calendar: DataFrame, cutoffs: DataFrame,
                    logical_date: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every due, unbilled period of every active subscription, one row per window.

    Each row also has the columns of its subscription that ``keep`` names.
    """
    return due_periods(due_subscriptions(subscriptions, cutoffs, logical_date), bill_calendar, logical_date, keep)


def due_subscriptions(subscriptions: DataFrame, cutoffs: DataFrame, logical_date: dt.datetime) -> DataFrame:
    """The active subscriptions that may have due periods, with ``last_cutoff`` and ``due_from``, from which these count.

    Due means: cutoff <= D; the subscription started on or before D and is valid at D
    (``valid_to`` untruncated); and the cutoff is after the day of the last cutoff, or,
    with no cutoff yet, on or after the later of the days of creation and start. An
    expired subscription therefore loses its unbilled periods, and once a cutoff exists
    the start no longer bounds catch-up.
    """
    d, day = _midnight(logical_date), "CAST(to_date({}) AS TIMESTAMP_NTZ)".format
    subs = _with_last_cutoff(
        subscriptions.filter(F.expr(
            f"status = '{ACTIVE}' AND {day('valid_from')} <= {d} AND valid_to >= {d}")),
        cutoffs,
    )
    # Lower bound of the due cutoffs: exclusive after a last cutoff, else inclusive.
    lower = (f"CASE WHEN last_cutoff IS NOT NULL THEN {day('last_cutoff')} "
             f"ELSE greatest({day('created_at')}, {day('valid_from')}) END")
    return subs.selectExpr("*", f"{lower} AS due_from").filter(F.expr(f"due_from <= {d}"))


def _midnight(logical_date: dt.datetime) -> str:
    return f"CAST('{logical_date:%Y-%m-%d %H:%M:%S}' AS TIMESTAMP_NTZ)"


def due_periods(due: DataFrame, bill_calendar: DataFrame, logical_date: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row for each due period of the subscriptions in ``due`` (:func:`due_subscriptions`).

    This is a range join. Joining every subscription to every window of its frequency
    would test hundreds of daily windows per subscription; instead both sides are
    binned by month and joined on (frequency, month), each subscription listing only
    the months from its lower bound to D, with the exact bounds as a residual. The
    calendar is small and fixed, so Spark broadcasts it from its size estimate.
    """
    d = _midnight(logical_date)
    subs = due.selectExpr(
        "*", f"explode(sequence(trunc(to_date(due_from), 'month'), trunc(to_date({d}), 'month'), "
             "interval 1 month)) AS __bin")
    windows = calendar_windows(bill_calendar).filter(F.expr(f"cutoff <= {d}")).selectExpr(
        "frequency AS __freq", "cutoff", "trunc(to_date(cutoff), 'month') AS __wbin")
    cond = F.expr("frequency = __freq AND __bin = __wbin AND CASE WHEN last_cutoff IS NOT NULL "
                  "THEN cutoff > due_from ELSE cutoff >= due_from END")
    out = subs.join(windows, cond, "inner")
    return out.selectExpr(
        *[c for c in OCCURRENCE_COLUMNS if c not in ("cutoff", "retry_count", "first_failure")],
        "cutoff", "CAST(0 AS INT) AS retry_count", "CAST(NULL AS DATE) AS first_failure", *keep,
    )


def retry_occurrences(recurring_errors: DataFrame, runs: DataFrame, ctx: RunContext) -> DataFrame:
    """Committed, retryable occurrence failures of the window, replayed with their frozen
    payload (price as at failure, even if the subscription changed since)."""
    from chargeflow.sources.staging import retryable_errors

    return retryable_errors(recurring_errors, runs, ctx).select(*OCCURRENCE_COLUMNS)


def pending_occurrences(due: DataFrame, retried: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All occurrences a run bills: due periods, then replayed failures; also the columns in ``keep``."""
    return due.select(*OCCURRENCE_COLUMNS, *keep).unionByName(retried.select(*OCCURRENCE_COLUMNS, *keep))


def advance_cutoffs(current: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Greatest cutoff per (source id, frequency) over the old snapshot and every occurrence
    handled, billed or failed. Null source ids or cutoffs are left out."""
    rows = current.select("source_id", "frequency", "cutoff").unionByName(
        occurrences.select("source_id", "frequency", "cutoff")
    )
    return (
        rows.filter(F.col("source_id").isNotNull() & F.col("cutoff").isNotNull())
        .groupBy("source_id", "frequency")
        .agg(F.max("cutoff").alias("cutoff"))
    )


def backfill_cutoffs(items: DataFrame, cutoffs: DataFrame, ctx: RunContext) -> DataFrame:
    """Rebuild cutoff state from billed-item history for sources that have none.

    For recurring items (source type ``REC_CHG``) whose source id has no row in
    ``cutoffs``, the greatest accrued cutoff and latest creation time per (source id,
    frequency), stamped with the run doing the rebuild. The anti-join ships only the
    known source ids; the grouping aggregates partially before its shuffle.
    """
    rec = items.filter(F.col("source_type") == "REC_CHG").select(
        "source_id", "frequency", "cutoff", "created_at")
    known = cutoffs.select(F.col("source_id").alias("__known")).filter(F.col("__known").isNotNull()).distinct()
    missing = rec.join(known, rec["source_id"] == known["__known"], "left_anti")
    rebuilt = missing.groupBy("source_id", "frequency").agg(
        F.max("cutoff").alias("cutoff"), F.max("created_at").alias("last_billed_at"))
    return rebuilt.select(
        "source_id", "frequency", "cutoff", "last_billed_at",
        F.lit(ctx.batch_code).alias("batch_code"),
        F.lit(ctx.attempt).alias("attempt"),
        ts(ctx.started_at).alias("ingested_at"),
    )
