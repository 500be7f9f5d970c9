"""Reviews of past runs: what they billed, missed, repeated or left to retry.

All of them read the delivered history tables and look only at rows of committed attempts.
Each compares large tables by one aggregation or equi-join on the key that they share; the
run log and the billing calendar are small, so Spark broadcasts them from their own size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.functions.columns import clean, day_of, ts
from chargeflow.operators.runs import COMPLETED, committed_rows
from chargeflow.sources.staging import UPLOADED, charge_type

IGNORED_RETRIES = 999
SUBSCRIPTION_SOURCE = "REC_CHG"
EXACT = "decimal(38,18)"


def committed_runs(runs: DataFrame) -> DataFrame:
    """The run log's ``COMPLETED`` row of each batch's highest completed attempt."""
    last = F.max(F.struct("attempt", "watermark_low", "metadata")).alias("last")
    return runs.filter(F.col("state") == COMPLETED).groupBy("batch_code").agg(last).select("batch_code", "last.*")


def run_reconciliation(runs: DataFrame, items: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored items, lines and amounts of each committed run and currency, against the run log.

    A run is complete when it stored as many items as it recorded and every item has lines
    whose amounts add up. A run without items gives one row of zeros with a null currency.
    """
    log = committed_runs(runs).select(
        "batch_code", "attempt", F.expr("try_cast(get_json_object(metadata, '$.items') AS BIGINT)").alias("recorded_items"))
    run_item = ["batch_code", "batch_attempt", "item_id"]
    lined = committed_rows(lines, runs).groupBy(*run_item).agg(F.sum("amount").alias("lined"), F.lit(True).alias("has_line"))
    sums = committed_rows(items, runs).join(lined, run_item, "left").groupBy(
        "batch_code", F.col("batch_attempt").cast("int").alias("attempt"), clean("currency_cd").alias("currency"),
    ).agg(
        F.count(F.lit(1)).alias("items"), F.sum("amount").alias("amount"),
        F.count_if(F.col("has_line").isNull()).alias("unlined"), F.sum("lined").alias("line_amount"))
    rows = log.join(sums, ["batch_code", "attempt"], "left").withColumns(
        {c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("items", "unlined")}
        | {c: F.coalesce(F.col(c).cast(EXACT), F.lit(0).cast(EXACT)) for c in ("amount", "line_amount")})
    run = Window.partitionBy("batch_code", "attempt")  # a few currencies each
    whole = F.min((F.col("unlined") == 0) & (F.col("line_amount") == F.col("amount"))).over(run)
    return rows.withColumn("run_items", F.sum("items").over(run)).select(
        "batch_code", "attempt", "currency", "items", "amount", "unlined", "line_amount", "run_items", "recorded_items",
        F.coalesce(whole & (F.col("run_items") == F.col("recorded_items")), F.lit(False)).alias("complete"))


def error_backlog(charge_errors: DataFrame, recurring_errors: DataFrame, runs: DataFrame,
                  max_attempts: int = 10) -> DataFrame:
    """Committed errors that can still be retried, by batch, kind, code and age in days.

    The age runs from the first failure to the start of the batch's ingest window.
    """
    def retryable(errors: DataFrame, kind: str) -> DataFrame:
        return errors.filter((F.col("retry_count") <= max_attempts) & (F.col("retry_count") != IGNORED_RETRIES)).select(
            "batch_code", F.col("batch_attempt").alias("attempt"), F.lit(kind).alias("kind"), "code", "first_failure_at")

    errors = retryable(charge_errors, "one_off").unionByName(retryable(recurring_errors, "recurring"))
    age = F.date_diff(F.to_date("watermark_low"), "first_failure_at").alias("age_days")
    return errors.join(committed_runs(runs), ["batch_code", "attempt"]).groupBy("batch_code", "kind", "code", age).agg(
        F.count(F.lit(1)).alias("errors"))


def charge_outcomes(staging: DataFrame, items: DataFrame, errors: DataFrame, runs: DataFrame,
                    max_attempts: int = 10) -> DataFrame:
    """Where each staged one-off charge stands: billed, ignored, exhausted, retrying or unprocessed.

    Charges, items and errors are counted together by transaction id and sub-account type, so
    each table is shuffled once and a key with many rows is reduced before the shuffle. A charge
    without one of the two values matches no item and no error.
    """
    def keyed(df: DataFrame, kind: str, sub_type: str = "sa_type_cd", retries: str = "CAST(NULL AS INT)",
              failed: str = "CAST(NULL AS DATE)") -> DataFrame:
        return df.select(clean("txn_header_id").alias("txn_id"), charge_type(sub_type).alias("sub_account_type"),
                         F.lit(kind).alias("kind"), F.expr(retries).alias("retries"), F.expr(failed).alias("failed"))

    charges = keyed(staging.filter((clean("bo_status_cd") == UPLOADED) & clean("recr_idfr").isNull()), "charge")
    one_off = F.coalesce(clean("source_type") != SUBSCRIPTION_SOURCE, F.lit(True))
    history = keyed(committed_rows(items.filter(one_off), runs), "item", "sub_acct_type").unionByName(
        keyed(committed_rows(errors, runs), "error", retries="retry_count", failed="first_failure_at"))
    found = charges.unionByName(history.dropna(subset=["txn_id", "sub_account_type"])).groupBy(
        "txn_id", "sub_account_type",
    ).agg(
        F.count_if(F.col("kind") == "charge").alias("staged"), F.count_if(F.col("kind") == "item").alias("items"),
        F.count_if(F.col("kind") == "error").alias("errors"), F.min("failed").alias("first_failure"),
        F.count_if(F.col("retries") == IGNORED_RETRIES).alias("ignored"), F.max("retries").alias("retries"))
    outcome = (F.when(F.col("items") > 0, "BILLED").when(F.col("ignored") > 0, "IGNORED")
               .when(F.col("retries") > max_attempts, "EXHAUSTED").when(F.col("errors") > 0, "RETRYING")
               .otherwise("UNPROCESSED"))
    return found.filter("staged > 0").select(
        "txn_id", "sub_account_type", "items", "errors", "first_failure", outcome.alias("outcome"))


def unbilled_periods(subscriptions: DataFrame, calendar: DataFrame, items: DataFrame, errors: DataFrame, runs: DataFrame,
                     since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Periods of active subscriptions, ending from ``since`` to ``until``, that no committed run billed.

    Stored cutoffs play no part, so a period that a run skipped by mistake shows up too.
    """
    reviewed = (F.col("cutoff") >= ts(since)) & (F.col("cutoff") <= ts(until))
    windows = calendar.select(clean("bill_cyc_cd").alias("frequency"), F.col("win_end_dt").alias("cutoff")).filter(
        reviewed).distinct()
    active = subscriptions.filter(clean("status") == "ACTIVE").select(
        clean("subscription_id").alias("subscription_id"), clean("source_id").alias("source_id"),
        clean("bill_period_cd").alias("frequency"), clean("currency_cd").alias("currency"), "price",
        F.col("svc_qty").alias("quantity"), F.greatest(day_of("cre_dttm"), day_of("start_dt")).alias("first_day"), "end_dt")
    periods = active.join(windows, "frequency").filter("cutoff >= first_day AND cutoff <= end_dt")

    def handled(df: DataFrame, billed: bool) -> DataFrame:
        return committed_rows(df, runs).select(
            clean("source_id").alias("source_id"), F.col("cutoff_dt").alias("cutoff"), F.lit(billed).alias("billed")).filter(reviewed)

    history = handled(items.filter(clean("source_type") == SUBSCRIPTION_SOURCE), True).unionByName(
        handled(errors, False)).dropna(subset=["source_id"]).groupBy("source_id", "cutoff").agg(
        F.max("billed").alias("billed"), F.count_if(~F.col("billed")).alias("failures"))
    failures = F.coalesce("failures", F.lit(0).cast("bigint"))
    return periods.join(history, ["source_id", "cutoff"], "left").filter("billed IS NOT TRUE").select(
        "subscription_id", "source_id", "frequency", "cutoff", "currency", "price", "quantity", failures.alias("failures"),
        F.when(failures > 0, "FAILED").otherwise("MISSED").alias("state"))


def duplicate_billing(items: DataFrame, runs: DataFrame) -> DataFrame:
    """One-off charges and subscription periods billed by several committed runs, with their items.

    Several items from one run are no duplicate: a charge may match several accounts.
    """
    recurring = F.coalesce(clean("source_type") == SUBSCRIPTION_SOURCE, F.lit(False))
    keyed = committed_rows(items, runs).select(
        F.when(recurring, "recurring").otherwise("one_off").alias("kind"),
        F.when(~recurring, clean("txn_header_id")).alias("txn_id"),
        F.when(~recurring, clean("sub_acct_type")).alias("sub_account_type"),
        F.when(recurring, clean("source_id")).alias("source_id"),
        F.when(recurring, F.col("cutoff_dt")).alias("cutoff"), "batch_code", clean("item_id").alias("item_id"),
    ).filter("txn_id IS NOT NULL OR (source_id IS NOT NULL AND cutoff IS NOT NULL)")
    key = ["kind", "txn_id", "sub_account_type", "source_id", "cutoff"]
    return keyed.groupBy(*key).agg(
        F.size(F.collect_set("batch_code")).cast("bigint").alias("runs"),
        F.sort_array(F.collect_list("item_id")).alias("item_ids")).filter("runs > 1")
