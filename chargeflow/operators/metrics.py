"""Run metrics and the failure gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.context import RunContext
from chargeflow.functions.columns import date_lit
from chargeflow.operators.validation import IGNORED_RETRY_COUNT

METRIC_COLUMNS = [
    "subscriptions_merged", "audited", "recurring_failures", "one_off_failures", "items", "cutoffs",
    "first_failures", "ignored",
]


def run_metrics(latest: DataFrame, audited: DataFrame, one_off_errors: DataFrame,
                recurring_errors: DataFrame, items: DataFrame, cutoffs: DataFrame,
                ctx: RunContext) -> DataFrame:
    """The eight counts of a run, computed in one aggregation over a tagged union.

    The error frames carry ``input_first_failure``, the failing row's first failure
    before the run defaulted it: a row is a first failure when that
    was null or D. Ignored rows (999) count as first failures too, but not as failures.
    """
    d = date_lit(ctx.logical_date)

    def tag(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("__m"), F.lit(None).cast("int").alias("__retry"),
                         F.lit(False).alias("__first"))

    def tag_errors(df: DataFrame, name: str) -> DataFrame:
        first = F.col("input_first_failure").isNull() | (F.col("input_first_failure") == d)
        return df.select(F.lit(name).alias("__m"), F.col("retry_count").alias("__retry"),
                         F.coalesce(first, F.lit(False)).alias("__first"))

    rows = (
        tag(latest, "merged").unionByName(tag(audited, "audited")).unionByName(tag(items, "items"))
        .unionByName(tag(cutoffs, "cutoffs"))
        .unionByName(tag_errors(one_off_errors, "one_off"))
        .unionByName(tag_errors(recurring_errors, "recurring"))
    )
    return tagged_counts(rows)


def tagged_counts(rows: DataFrame) -> DataFrame:
    """The eight counts over rows tagged ``__m`` (merged, audited, items, cutoffs, one_off,
    recurring) with ``__retry`` and ``__first`` for error rows."""
    m = F.col("__m")
    is_error = m.isin("one_off", "recurring")
    not_ignored = F.col("__retry") != IGNORED_RETRY_COUNT
    return rows.agg(
        F.count_if(m == "merged").cast("bigint").alias("subscriptions_merged"),
        F.count_if(m == "audited").cast("bigint").alias("audited"),
        F.count_if((m == "recurring") & not_ignored).cast("bigint").alias("recurring_failures"),
        F.count_if((m == "one_off") & not_ignored).cast("bigint").alias("one_off_failures"),
        F.count_if(m == "items").cast("bigint").alias("items"),
        F.count_if(m == "cutoffs").cast("bigint").alias("cutoffs"),
        F.count_if(is_error & F.col("__first")).cast("bigint").alias("first_failures"),
        F.count_if(is_error & (F.col("__retry") == IGNORED_RETRY_COUNT)).cast("bigint").alias("ignored"),
    )


def failure_gate(metrics: DataFrame, ctx: RunContext) -> DataFrame:
    """Flag a run whose first failures exceed ``ctx.failure_percent`` of first failures plus
    items (or ``ctx.failure_count``, when set). An empty run is never flagged."""
    first = F.col("first_failures")
    items = F.col("items")
    percent = F.when((first + items) == 0, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * first / (first + items))
    breached = F.coalesce(percent > F.lit(ctx.failure_percent), F.lit(False))
    if ctx.failure_count is not None:
        breached = breached | (first > F.lit(ctx.failure_count))
    return metrics.select(
        first.alias("first_failures"), items.alias("items"), percent.alias("failure_percent"),
        breached.alias("breached"),
    )
