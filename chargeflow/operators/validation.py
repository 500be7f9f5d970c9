"""Validation: collect every rule violation of a row, in rule order, as an array column.

A row's ``errors`` is an ``array<struct<code, message>>`` and its ``outcome`` one of
``ok``, ``ignored`` (never retried) or ``retryable``. Rules and the price are ``Column``
expressions, so a caller can add or replace them (:class:`ChargingRules`) without leaving the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.columns import ERROR_TYPE, name_ref, sql_text
from chargeflow.operators.reference import (
    BILL_PERIOD, CURRENCY, PRICEITEM, SA_TYPE, with_memberships,
)

OK = "ok"
IGNORED = "ignored"
RETRYABLE = "retryable"
IGNORED_RETRY_COUNT = 999
UNHANDLED = "UNHANDLED_EXCEPTION"

# Error codes and message texts of the validation rules, as downstream systems expect them.
INVALID_PRODUCT = ("INVALID_PRODUCT_IDENTIFIER", "invalid productIdentifier '%s'")
INVALID_SUBACCOUNT_TYPE = ("INVALID_SUBACCOUNT_TYPE", "invalid subAccountType '%s'")
INVALID_CURRENCY = ("INVALID_CURRENCY", "invalid currency '%s'")
INVALID_FREQUENCY = ("INVALID_FREQUENCY_IDENTIFIER", "invalid frequencyIdentifier '%s'")
NULL_PRICE = ("NULL", "Unexpected null field `PRICE`")
NULL_SOURCE_ID = ("NULL", "Unexpected null field `SOURCEID`")
NULL_LEGAL_ENTITY = ("NULL", "Unexpected null field `LEGALCOUNTERPARTY`")
ACCOUNT_NOT_FOUND = ("ACCOUNT_NOT_FOUND", "Could not determine account")

# Fields a billable item needs, in the order they are reported when missing.
ITEM_REQUIRED = [
    "txn_id", "party_id", "lcp", "division", "sub_account_type", "account_id", "sub_account_id",
    "currency", "status", "product_id", "price", "quantity",
]
# Fields a subscription needs, in the order they are reported when missing.
SUBSCRIPTION_REQUIRED = [
    "txn_id", "product_id", "lcp", "division", "party_id", "source_id", "valid_from", "valid_to",
]


class Rule(NamedTuple):
    """A row fails with ``code`` and ``message`` where ``condition`` is true (null is no failure)."""

    code: str
    message: Column
    condition: Column


@dataclass(frozen=True)
class ChargingRules:
    """What a run checks and how it prices. None stands for the engine's own rules or price.

    The lists replace the engine's: start from :func:`one_off_rules`, :func:`subscription_rules`
    or :func:`occurrence_rules` to add to them. Conditions may use every column of the checked
    rows and the flags ``known_product``, ``known_type``, ``known_currency`` (and
    ``known_frequency`` for subscriptions). ``amount`` is the exact amount of a charge or an
    occurrence, over its columns, such as ``price`` and ``quantity``.
    """

    one_off: list[Rule] | None = None
    subscriptions: list[Rule] | None = None
    occurrences: list[Rule] | None = None
    amount: Column | None = None


def _unknown(rule: tuple[str, str], column: str, flag: str) -> Rule:
    return Rule(rule[0], F.expr(f"format_string({sql_text(rule[1])}, {name_ref(column)})"), F.expr(f"NOT {flag}"))


def _fixed(rule: tuple[str, str], condition: str) -> Rule:
    return Rule(rule[0], F.lit(rule[1]), F.expr(condition))


def one_off_rules() -> list[Rule]:
    """Rules over the fields of a one-off charge, in the order in which failures are reported."""
    return [
        _unknown(INVALID_PRODUCT, "product_id", "known_product"),
        _unknown(INVALID_SUBACCOUNT_TYPE, "sub_account_type", "known_type"),
        _unknown(INVALID_CURRENCY, "currency", "known_currency"),
        _fixed(NULL_PRICE, "price IS NULL"),
        _fixed(NULL_LEGAL_ENTITY, "lcp IS NULL"),
    ]


def subscription_rules() -> list[Rule]:
    """Rules over a subscription message, in the order in which failures are reported."""
    return [
        _unknown(INVALID_PRODUCT, "product_id", "known_product"),
        _unknown(INVALID_SUBACCOUNT_TYPE, "sub_account_type", "known_type"),
        _unknown(INVALID_CURRENCY, "currency", "known_currency"),
        _unknown(INVALID_FREQUENCY, "frequency", "known_frequency"),
        _fixed(NULL_PRICE, "recurring_rate IS NULL"),
        _fixed(NULL_SOURCE_ID, "recurring_id IS NULL"),
        _fixed(NULL_LEGAL_ENTITY, "lcp IS NULL"),
    ]


def occurrence_rules() -> list[Rule]:
    """Rules over a resolved subscription occurrence, in the order in which failures are reported."""
    return [
        _fixed(ACCOUNT_NOT_FOUND, "account_id IS NULL OR sub_account_id IS NULL"),
        _fixed(NULL_SOURCE_ID, "source_id IS NULL"),
    ]


def violations(rules: list[Rule]) -> Column:
    """The (code, message) of every rule that a row breaks, in the order of ``rules``."""
    if not rules:
        return F.array().cast(ERROR_TYPE)
    entry = lambda rule: F.when(rule.condition, F.struct(F.lit(rule.code).alias("code"), rule.message.alias("message")))
    return F.array_compact(F.array(*map(entry, rules))).cast(ERROR_TYPE)


#: Column, code set and flag of each membership that rules may ask for.
MEMBERSHIPS = [("product_id", PRICEITEM, "known_product"), ("sub_account_type", SA_TYPE, "known_type"),
               ("currency", CURRENCY, "known_currency")]


def _checked(df: DataFrame, code_sets: DataFrame, memberships: list[tuple[str, str, str]], rules: list[Rule]) -> DataFrame:
    known = with_memberships(df, code_sets, memberships)
    return known.withColumn("errors", violations(rules)).drop(*[flag for _, _, flag in memberships])


def validate_one_off(charges: DataFrame, code_sets: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Field rules first (any violation: ``ignored``); only a clean charge is then checked
    for an account (a miss is ``retryable``)."""
    df = _checked(charges, code_sets, MEMBERSHIPS, one_off_rules() if rules is None else rules)
    no_account = F.col("account_id").isNull() | F.col("sub_account_id").isNull()
    return df.withColumns({
        "outcome": F.when(F.size("errors") > 0, F.lit(IGNORED))
        .when(no_account, F.lit(RETRYABLE))
        .otherwise(F.lit(OK)),
        "errors": F.when((F.size("errors") == 0) & no_account,
                         violations([_fixed(ACCOUNT_NOT_FOUND, "true")])).otherwise(F.col("errors")),
    })


def validate_subscriptions(messages: DataFrame, code_sets: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Check subscription messages; any violation makes one ``ignored``.

    Accounts are not checked. Adds ``source_id`` = recurring id.
    """
    df = _checked(messages, code_sets, [*MEMBERSHIPS, ("frequency", BILL_PERIOD, "known_frequency")],
                  subscription_rules() if rules is None else rules)
    return df.withColumns({
        "outcome": F.when(F.size("errors") > 0, F.lit(IGNORED)).otherwise(F.lit(OK)),
        "source_id": F.col("recurring_id"),
    })


def validate_occurrences(occurrences: DataFrame, code_sets: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Check resolved occurrences; any failure is retryable. Code sets are only read for
    ``rules`` of the caller's own."""
    if rules is None:
        checked = occurrences.withColumn("errors", violations(occurrence_rules()))
    else:
        checked = _checked(occurrences, code_sets, MEMBERSHIPS, rules)
    return checked.withColumn("outcome", F.when(F.size("errors") > 0, F.lit(RETRYABLE)).otherwise(F.lit(OK)))


def route_outcomes(checked: DataFrame) -> DataFrame:
    """Tag each checked row with exactly one side: ``ok`` when it has no errors, else ``failed``."""
    return checked.withColumn("side", F.when(F.size("errors") == 0, F.lit("ok")).otherwise(F.lit("failed")))


def first_missing(fields: list[str], overrides: dict[str, Column] | None = None) -> Column:
    """Name of the first listed field that is null, or null when all are present."""
    overrides = overrides or {}
    if not overrides:
        return F.expr("coalesce(" + ", ".join(f"CASE WHEN {name_ref(f)} IS NULL THEN {sql_text(f)} END"
                                              for f in fields) + ")")
    checks = [F.when(overrides.get(f, F.col(f)).isNull(), F.lit(f)) for f in fields]
    return F.coalesce(*checks)


def quarantine_rows(df: DataFrame, kind: str, missing_col: str = "missing",
                    source_col: str = "source_id") -> DataFrame:
    """The ignored-error view of rows whose ``missing_col`` names an absent field."""
    return df.filter(F.col(missing_col).isNotNull()).select(
        F.lit(kind).alias("kind"),
        F.col("txn_id"),
        F.col(source_col).alias("source_id"),
        F.col(missing_col).alias("missing"),
        F.lit(UNHANDLED).alias("code"),
        F.lit(IGNORED_RETRY_COUNT).alias("retry_count"),
    )
