"""Jobs that review past runs; each takes a Spark session and the folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chargeflow.context import SAMPLE_RUN
from chargeflow.operators import checks, review
from chargeflow.plans import jobs
from chargeflow.sources.tables import Tables

#: First and last period end of the half-year under review.
HALF_YEAR = dt.datetime(2026, 1, 1), dt.datetime(2026, 6, 30)
#: The forecast covers periods that end after the first and by the second.
NEXT_HALF_YEAR = dt.datetime(2026, 6, 30), dt.datetime(2026, 12, 31)


def run_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored items, lines and amounts of every committed run against its run log entry."""
    t = Tables(spark, tables_dir)
    return review.run_reconciliation(t.batch_history, t.billed_items, t.billed_lines)


def error_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors that each batch left to retry, by code and age."""
    t = Tables(spark, tables_dir)
    return review.error_backlog(t.charge_errors, t.recurring_errors, t.batch_history)


def charge_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every staged one-off charge stands after all committed runs."""
    t = Tables(spark, tables_dir)
    return review.charge_outcomes(t.charge_staging, t.billed_items, t.charge_errors, t.batch_history)


def unbilled_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription periods of the half-year that should have been billed but have no item."""
    t = Tables(spark, tables_dir)
    return review.unbilled_periods(t.recurring_charges, t.bill_calendar, t.billed_items, t.recurring_errors,
                                   t.batch_history, *HALF_YEAR)


def duplicate_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges and periods that more than one committed run billed."""
    t = Tables(spark, tables_dir)
    return review.duplicate_billing(t.billed_items, t.batch_history)


def mispriced_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed one-off items whose amount isn't what their staged charge gives."""
    t = Tables(spark, tables_dir)
    return checks.mispriced_items(t.billed_items, t.batch_history, t.charge_staging, t.code_values)


def repeated_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-off charges that were probably submitted twice within a day."""
    return checks.repeated_submissions(Tables(spark, tables_dir).charge_staging)


def ambiguous_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account lookups with several matches and what the run overcharges by them."""
    return checks.ambiguous_accounts(jobs.account_dimension(spark, tables_dir), jobs.bill_items(spark, tables_dir))


def subscription_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which price, quantity and validity each subscription had after which run."""
    t = Tables(spark, tables_dir)
    return checks.subscription_versions(t.charge_staging, t.division_attrs, t.code_values, t.batch_history, SAMPLE_RUN)


def recurring_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription revenue of the next half-year by month, frequency and currency."""
    t = Tables(spark, tables_dir)
    return checks.recurring_forecast(t.recurring_charges, t.bill_calendar, t.code_values, *NEXT_HALF_YEAR)
