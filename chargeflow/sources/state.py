"""Prior state of the engine, renamed to the engine's own column names.

The engine's store writes its state tables in these shapes, so a run reads prior state
the same way whether it was loaded from the source system or written by an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chargeflow.functions.columns import clean_sql, name_ref

SUBSCRIPTION_COLUMNS = [
    "subscription_id", "txn_id", "source_id", "product_id", "lcp", "division", "party_id",
    "sub_account_type", "frequency", "currency", "price", "quantity", "valid_from", "valid_to",
    "status", "created_at", "updated_at", "batch_code", "attempt",
]
OCCURRENCE_COLUMNS = [
    "subscription_id", "txn_id", "source_id", "product_id", "lcp", "division", "party_id",
    "sub_account_type", "frequency", "currency", "price", "quantity", "valid_from", "valid_to",
    "status", "cutoff", "retry_count", "first_failure",
]
CUTOFF_COLUMNS = ["source_id", "frequency", "cutoff", "batch_code", "attempt", "ingested_at"]
ONE_OFF_ERROR_COLUMNS = [
    "txn_id", "party_id", "sub_account_type", "retry_count", "code", "reason", "first_failure",
    "batch_code", "attempt", "ingested_at",
]
RECURRING_ERROR_COLUMNS = OCCURRENCE_COLUMNS + ["code", "reason", "batch_code", "attempt", "ingested_at"]

# Source column -> engine column for subscription payloads.
_PAYLOAD = [
    ("subscription_id", "subscription_id"), ("txn_header_id", "txn_id"), ("source_id", "source_id"),
    ("priceitem_cd", "product_id"), ("lcp", "lcp"), ("cis_division", "division"),
    ("per_id_nbr", "party_id"), ("sa_type_cd", "sub_account_type"), ("bill_period_cd", "frequency"),
    ("currency_cd", "currency"), ("price", "price"), ("svc_qty", "quantity"),
    ("start_dt", "valid_from"), ("end_dt", "valid_to"), ("status", "status"),
]


def _renamed(df: DataFrame, pairs: list[tuple[str, str]]) -> list[str]:
    """SQL projections renaming ``pairs``, trimming strings. Run stamps are compared exactly
    with the run log, so they are not trimmed."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [
        f"{clean_sql(name_ref(old)) if isinstance(types[old], T.StringType) and old != 'batch_code' else name_ref(old)}"
        f" AS {name_ref(new)}"
        for old, new in pairs
    ]


def subscriptions_from_source(recurring_charges: DataFrame) -> DataFrame:
    """Current subscriptions with strings trimmed and engine names (plus ``ingested_at``)."""
    pairs = _PAYLOAD + [
        ("cre_dttm", "created_at"), ("upd_dttm", "updated_at"), ("batch_code", "batch_code"),
        ("batch_attempt", "attempt"), ("ilm_dt", "ingested_at"),
    ]
    return recurring_charges.selectExpr(*_renamed(recurring_charges, pairs))


def cutoffs_from_source(recurring_cutoffs: DataFrame) -> DataFrame:
    """Cutoff snapshots with engine names."""
    pairs = [("source_id", "source_id"), ("bill_period_cd", "frequency"), ("cutoff_dt", "cutoff"),
             ("batch_code", "batch_code"), ("batch_attempt", "attempt"), ("ilm_dt", "ingested_at")]
    return recurring_cutoffs.selectExpr(*_renamed(recurring_cutoffs, pairs))


def one_off_errors_from_source(charge_errors: DataFrame) -> DataFrame:
    """One-off error rows with engine names; the sub-account type is only trimmed."""
    pairs = [("txn_header_id", "txn_id"), ("per_id_nbr", "party_id"), ("sa_type_cd", "sub_account_type"),
             ("retry_count", "retry_count"), ("code", "code"), ("reason", "reason"),
             ("first_failure_at", "first_failure"), ("batch_code", "batch_code"),
             ("batch_attempt", "attempt"), ("ilm_dt", "ingested_at")]
    return charge_errors.selectExpr(*_renamed(charge_errors, pairs))


def recurring_errors_from_source(recurring_errors: DataFrame) -> DataFrame:
    """Recurring error rows (frozen payload) with engine names."""
    pairs = _PAYLOAD + [
        ("cutoff_dt", "cutoff"), ("retry_count", "retry_count"), ("first_failure_at", "first_failure"),
        ("code", "code"), ("reason", "reason"), ("batch_code", "batch_code"),
        ("batch_attempt", "attempt"), ("ilm_dt", "ingested_at"),
    ]
    return recurring_errors.selectExpr(*_renamed(recurring_errors, pairs)).select(*RECURRING_ERROR_COLUMNS)
