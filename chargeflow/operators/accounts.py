"""Account lookup: which account and sub-account serve a party.

The lookup is keyed by (party, division, currency, sub-account type). Keys are not
unique: every match is kept, so a charge matching two accounts bills twice, as the
source system does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.columns import clean, name_ref, ts

ACCOUNT_COLUMNS = [
    "party_id", "division", "currency", "sub_account_type", "bill_cycle", "account_id", "sub_account_id",
]
LOOKUP_KEYS = ["party_id", "currency", "sub_account_type", "division"]


def division_of(legal_entity) -> F.Column:
    """Last five characters of the trimmed legal entity; a shorter value whole."""
    return F.substring(clean(legal_entity), -5, 5)


def account_dimension(acct: DataFrame, sub_acct: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Accounts joined to their sub-accounts still valid after ``as_of``; distinct rows.

    Statuses and account validity are not read.
    """
    a = acct.select(
        clean("acct_id").alias("__acct"),
        clean("party_id").alias("party_id"),
        division_of("lcp").alias("division"),
        clean("currency_cd").alias("currency"),
        clean("bill_cyc_id").alias("bill_cycle"),
    )
    s = sub_acct.filter(F.col("valid_to").isNull() | (F.col("valid_to") > ts(as_of))).select(
        clean("acct_id").alias("__sacct"),
        clean("sub_acct_type").alias("sub_account_type"),
        clean("sub_acct_id").alias("sub_account_id"),
    )
    joined = a.join(s, a["__acct"] == s["__sacct"], "inner")
    return joined.select(
        "party_id", "division", "currency", "sub_account_type", "bill_cycle",
        F.col("__acct").alias("account_id"), "sub_account_id",
    ).distinct()


def resolve_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``account_id`` and ``sub_account_id`` by party, currency, type and division.

    Every match gives a row; no match gives one row with both ids null; a null key
    never matches. Spark broadcasts the lookup when its size allows; otherwise a shuffle
    join runs, and adaptive execution splits a hot party's partition. Rows without a party
    are spread over all partitions by a key that no trimmed party id equals.
    """
    lookup = accounts.selectExpr(*[f"{k} AS __{k}" for k in LOOKUP_KEYS],
                                 "account_id AS __account_id", "sub_account_id AS __sub_account_id")
    keyed = df.withColumn("__party", F.expr("coalesce(party_id, concat(' ', txn_id))"))
    cond = F.expr(" AND ".join(f"{'__party' if k == 'party_id' else k} = __{k}" for k in LOOKUP_KEYS))
    out = keyed.join(lookup, cond, "left")
    return out.selectExpr(*[name_ref(c) for c in df.columns],
                          "__account_id AS account_id", "__sub_account_id AS sub_account_id")


def party_accounts(acct: DataFrame, sub_acct: DataFrame, as_of: dt.datetime,
                   live_statuses: tuple[str, ...] = ("ACTIVE",),
                   account_types: tuple[str, ...] = ("CHRG", "FUND", "CHBK", "CRWD")) -> DataFrame:
    """Older account lookup: the greatest sub-account id per party, account, division,
    currency, billing cycle and sub-account type.

    Only live accounts and sub-accounts (by status) of the listed types count, and
    sub-accounts must still be valid after ``as_of``. Keeping one sub-account per key
    makes the lookup unique, unlike :func:`account_dimension`. The grouping aggregates
    partially before its shuffle, so a party with many sub-accounts is no hot spot.
    """
    a = acct.filter(clean("status").isin(*live_statuses)).select(
        clean("acct_id").alias("account_id"),
        clean("party_id").alias("party_id"),
        division_of("lcp").alias("division"),
        clean("currency_cd").alias("currency"),
        clean("bill_cyc_id").alias("bill_cycle"),
    )
    s = sub_acct.filter(
        clean("status").isin(*live_statuses)
        & clean("sub_acct_type").isin(*account_types)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > ts(as_of)))
    ).select(
        clean("acct_id").alias("__acct"),
        clean("sub_acct_type").alias("sub_account_type"),
        clean("sub_acct_id").alias("sub_account_id"),
    )
    joined = a.join(s, a["account_id"] == s["__acct"], "inner")
    return joined.groupBy(
        "party_id", "account_id", "division", "currency", "bill_cycle", "sub_account_type"
    ).agg(F.max("sub_account_id").alias("sub_account_id"))


def billing_hierarchy(acct: DataFrame, sub_acct: DataFrame, links: DataFrame, party_ids: DataFrame,
                      link_type: str = "C1_SAFCD", party_id_type: str = "EXPRTYID",
                      live_statuses: tuple[str, ...] = ("ACTIVE",),
                      account_types: tuple[str, ...] = ("CHRG", "FUND", "CHBK")) -> DataFrame:
    """For each sub-account, the party, account and sub-account that pay for it; one row each.

    A sub-account linked to a parent (one level, by ``link_type``) is paid for by the parent,
    any other by itself. Both must be live, belong to an account of ``account_types`` and have a
    party with an external id; a parent that doesn't, or no longer exists, is passed over. Of
    several parents, and of several external ids of a party, the smallest in character order
    counts. Parents of parents play no part.
    """
    accounts = acct.filter(clean("acct_type").isin(*account_types)).select(
        clean("acct_id").alias("account_id"), clean("party_id").alias("__party"), division_of("lcp").alias("division"),
        clean("currency_cd").alias("currency"), clean("acct_type").alias("account_type"), clean("bill_cyc_id").alias("bill_cycle"))
    external = party_ids.filter(clean("id_type_cd") == party_id_type).groupBy(clean("per_id").alias("__party")).agg(
        F.min(clean("per_id_nbr")).alias("party_id"))
    live = sub_acct.filter(clean("status").isin(*live_statuses)).select(
        clean("acct_id").alias("account_id"), clean("sub_acct_id").alias("sub_account_id"),
        clean("sub_acct_type").alias("sub_account_type"))
    own = live.join(accounts, "account_id").join(external, "__party").drop("__party")
    payer = F.struct(F.col("sub_account_id").alias("sub_account"), F.col("account_id").alias("account"), F.col("party_id").alias("party"))
    parents = links.filter(clean("link_type_cd") == link_type).select(
        clean("parent_sa_id").alias("sub_account_id"), clean("child_sa_id").alias("__child")).join(
        own.select("sub_account_id", payer.alias("payer")), "sub_account_id").groupBy("__child").agg(F.min("payer").alias("parent"))
    found = own.join(parents, own["sub_account_id"] == parents["__child"], "left").withColumn("payer", F.coalesce("parent", payer))
    return found.select(
        "sub_account_id", "account_id", "party_id", "division", "currency", "account_type", "sub_account_type", "bill_cycle",
        F.col("payer.sub_account").alias("parent_sub_account_id"), F.col("payer.account").alias("parent_account_id"),
        F.col("payer.party").alias("parent_party_id"))


def parent_statements(items: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Billed items summed up for the sub-account that pays for them: one row per payer and currency.

    A sub-account that ``hierarchy`` (:func:`billing_hierarchy`) doesn't have pays for itself.
    Items are summed per sub-account before they meet the hierarchy, so a large customer is no
    hot spot. ``members`` counts the sub-accounts behind a statement.
    """
    members = items.groupBy("sub_account_id", "currency").agg(
        F.min("account_id").alias("account_id"), F.count(F.lit(1)).alias("items"), F.sum("amount").alias("amount"))
    payers = hierarchy.select("sub_account_id", "parent_sub_account_id", "parent_account_id")
    return members.join(payers, "sub_account_id", "left").groupBy(
        F.coalesce("parent_sub_account_id", "sub_account_id").alias("payer_sub_account_id"), "currency").agg(
        F.min(F.coalesce("parent_account_id", "account_id")).alias("payer_account_id"), F.sum("items").alias("items"),
        F.count(F.lit(1)).alias("members"), F.sum("amount").cast("decimal(32,2)").alias("amount")).select(
        "payer_sub_account_id", "payer_account_id", "currency", "items", "members", "amount")
