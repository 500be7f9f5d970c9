"""What a change of rules or prices would do to a run, before it is made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.columns import exact_amount_sql
from chargeflow.operators.validation import ChargingRules, Rule, occurrence_rules, one_off_rules
from chargeflow.plans.batch import BatchPlan


def no_credits_and_bulk_discount() -> ChargingRules:
    """A sample change: prices below 0 fail, and units beyond the first 1,000 cost half."""
    credit = Rule("NEGATIVE_PRICE", F.lit("price is below 0"), F.expr("price < 0"))
    # Twice the units that are paid in full.
    doubled = exact_amount_sql("price", "quantity + least(quantity, 1000)")
    return ChargingRules(one_off=[*one_off_rules(), credit], occurrences=[*occurrence_rules(), credit],
                         amount=F.expr(f"{doubled} / 2"))


def compare_rules(plan: BatchPlan, rules: ChargingRules) -> DataFrame:
    """Items and amounts that ``plan`` bills per kind, product and currency, and those under ``rules``.

    Nothing of the run is stored, apart from the charges and accounts that both sides read.
    """
    plan = plan.share("charges_with_lcp", "accounts")
    part = lambda items, new: items.select("kind", "product_id", "currency", "amount", F.lit(new).alias("new"))
    both = part(plan.bill_items, False).unionByName(part(plan.with_rules(rules).bill_items, True))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("amount"))), F.lit(0)).cast("decimal(32,2)")
    return both.groupBy("kind", "product_id", "currency").agg(
        F.count_if(~F.col("new")).alias("items"), total(~F.col("new")).alias("amount"),
        F.count_if("new").alias("new_items"), total(F.col("new")).alias("new_amount")).filter("items > 0")
