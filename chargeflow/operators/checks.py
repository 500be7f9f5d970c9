"""Checks of charges, items and accounts that find money at risk before or after it is billed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.context import RunContext
from chargeflow.functions.columns import clean, day_of, ts
from chargeflow.operators.pricing import price_rows, with_rounded_amount
from chargeflow.operators.reference import load_code_sets, with_legal_entity
from chargeflow.operators.review import SUBSCRIPTION_SOURCE
from chargeflow.operators.runs import COMPLETED, committed_attempts, committed_rows
from chargeflow.operators.subscriptions import message_payload
from chargeflow.operators.validation import OK, SUBSCRIPTION_REQUIRED, first_missing, validate_subscriptions
from chargeflow.sources.staging import UPLOADED, charge_type, normalize_charges

SUM = "decimal(32,2)"


def committed_windows(runs: DataFrame) -> DataFrame:
    """(batch_code, low, high, day): the ingest window of each committed run, once for each day that it touches.

    The day makes a join by ingest time an equi-join; the run log is small.
    """
    done = runs.filter(F.col("state") == COMPLETED).join(committed_attempts(runs), ["batch_code", "attempt"], "left_semi")
    return done.filter("watermark_high > watermark_low").select(
        "batch_code", F.col("watermark_low").alias("low"), F.col("watermark_high").alias("high"),
        F.explode(F.sequence(F.to_date("watermark_low"), F.to_date("watermark_high"))).alias("day")).distinct()


def in_committed_window() -> F.Column:
    """Joins charges to :func:`committed_windows`; a charge stamped exactly at ``low`` belongs to the run before."""
    return F.expr("to_date(ingested_at) = day AND ingested_at > low AND ingested_at <= high")


def mispriced_items(items: DataFrame, runs: DataFrame, staging: DataFrame, code_values: DataFrame) -> DataFrame:
    """Billed one-off items whose amount isn't what any staged charge with their key gives.

    ``expected`` lists the different right amounts. Items whose charge is no longer staged, or
    has no price or quantity, are left out. Repeated charges collapse before the shuffle.
    """
    charges = normalize_charges(staging).filter("recurring_id IS NULL AND txn_id IS NOT NULL AND sub_account_type IS NOT NULL")
    priced = with_rounded_amount(price_rows(charges, "one_off"), load_code_sets(code_values))
    expected = priced.groupBy("txn_id", "sub_account_type").agg(F.sort_array(F.collect_set("amount")).alias("expected"))
    one_off = F.coalesce(clean("source_type") != SUBSCRIPTION_SOURCE, F.lit(True))
    billed = committed_rows(items.filter(one_off), runs).select(
        "item_id", "batch_code", clean("txn_header_id").alias("txn_id"), charge_type("sub_acct_type").alias("sub_account_type"),
        clean("currency_cd").alias("currency"), "amount")
    found = billed.join(expected, ["txn_id", "sub_account_type"])
    return found.filter("size(expected) > 0 AND NOT exists(expected, e -> e = amount)").select(
        "item_id", "batch_code", "txn_id", "sub_account_type", "currency", "amount", "expected")


def repeated_submissions(staging: DataFrame, hours: int = 24) -> DataFrame:
    """Groups of alike one-off charges, each staged at most ``hours`` after the one before.

    Charges are alike if party, division, sub-account type, currency, product, price and quantity
    are equal. Those staged at the same moment are summed up before they are put in order.
    """
    alike = ["party_id", "division", "sub_account_type", "currency", "product_id", "price", "quantity"]
    charges = normalize_charges(staging).filter(F.col("status") == UPLOADED).filter(
        "recurring_id IS NULL AND party_id IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL")
    moments = charges.groupBy(*alike, "ingested_at").agg(F.count(F.lit(1)).alias("n"), F.collect_set("txn_id").alias("ids"))
    order = Window.partitionBy(*alike).orderBy("ingested_at")
    later = F.coalesce(F.col("ingested_at") > F.lag("ingested_at").over(order) + F.make_dt_interval(hours=F.lit(hours)), F.lit(True))
    groups = moments.withColumn("new", later).withColumn("number", F.count_if("new").over(order))
    return groups.groupBy(*alike, "number").agg(
        F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at"), F.sum("n").alias("submissions"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("txn_ids")).filter("submissions > 1").drop("number")


def ambiguous_accounts(accounts: DataFrame, items: DataFrame) -> DataFrame:
    """Keys of the account lookup with several matches, and what a run bills too much by them.

    Each charge with such a key is billed once for every match; ``excess`` is all but one of them.
    """
    key = ["party_id", "division", "currency", "sub_account_type"]
    matches = accounts.dropna(subset=key).groupBy(*key).agg(
        F.count(F.lit(1)).alias("matches"), F.sort_array(F.collect_set("sub_account_id")).alias("sub_account_ids")).filter("matches > 1")
    billed = items.groupBy(*key).agg(F.count(F.lit(1)).alias("items"), F.sum("amount").alias("amount"))
    amount = F.coalesce("amount", F.lit(0)).cast(SUM)
    return matches.join(billed, key, "left").select(
        *key, "sub_account_ids", F.coalesce("items", F.lit(0).cast("bigint")).alias("items"), amount.alias("amount"),
        (amount - amount / F.col("matches")).cast(SUM).alias("excess"))


def subscription_versions(staging: DataFrame, division_attrs: DataFrame, code_values: DataFrame, runs: DataFrame,
                          ctx: RunContext) -> DataFrame:
    """Price, quantity and validity of each subscription after each committed run that changed it.

    A run applies the greatest valid message of its window, as it would then have. A version is in
    force from the end of that window until the next one.
    """
    messages = normalize_charges(staging).filter((F.col("status") == UPLOADED) & F.col("recurring_id").isNotNull())
    read = with_legal_entity(messages.join(committed_windows(runs), in_committed_window()), division_attrs)
    checked = validate_subscriptions(read, load_code_sets(code_values)).filter(F.col("outcome") == OK)
    # The payload carries the stamps of the run at hand; these are of the run that read the message.
    payload = message_payload(checked.withColumnRenamed("batch_code", "read_by"), ctx, ("ingested_at", "read_by", "high")).filter(
        first_missing(SUBSCRIPTION_REQUIRED).isNull())
    values = ["txn_id", "ingested_at", "price", "quantity", "valid_from", "valid_to", "status"]
    latest = payload.groupBy("source_id", F.col("read_by").alias("batch_code")).agg(
        F.max(F.struct(*values)).alias("last"), F.max("high").alias("in_force_from"))
    following = F.lead("in_force_from").over(Window.partitionBy("source_id").orderBy("in_force_from", "batch_code"))
    return latest.select("source_id", "batch_code", *[f"last.{v}" for v in values if v != "ingested_at"], "in_force_from",
                         following.alias("in_force_to"))


def recurring_forecast(subscriptions: DataFrame, calendar: DataFrame, code_values: DataFrame, after: dt.datetime,
                       until: dt.datetime) -> DataFrame:
    """What active subscriptions will be billed for periods ending after ``after`` and by ``until``.

    One row per month, frequency and currency. Each period is rounded by itself. Summed up per
    subscription first, so that no task counts all subscriptions of a month.
    """
    windows = calendar.select(clean("bill_cyc_cd").alias("frequency"), F.col("win_end_dt").alias("cutoff")).filter(
        (F.col("cutoff") > ts(after)) & (F.col("cutoff") <= ts(until))).distinct()
    active = subscriptions.filter(clean("status") == "ACTIVE").select(
        "subscription_id", clean("bill_period_cd").alias("frequency"), clean("currency_cd").alias("currency"), "price",
        F.col("svc_qty").alias("quantity"), day_of("start_dt").alias("first_day"), "end_dt")
    periods = active.join(windows, "frequency").filter("cutoff >= first_day AND cutoff <= end_dt")
    priced = with_rounded_amount(price_rows(periods, "occurrence"), load_code_sets(code_values))
    group = ["month", "frequency", "currency"]
    each = priced.withColumn("month", F.to_date(F.trunc(F.to_date("cutoff"), "month"))).groupBy("subscription_id", *group).agg(
        F.count(F.lit(1)).alias("periods"), F.sum("amount").alias("amount"))
    return each.groupBy(*group).agg(F.count(F.lit(1)).alias("subscriptions"), F.sum("periods").alias("periods"),
                                    F.sum("amount").cast(SUM).alias("amount"))
