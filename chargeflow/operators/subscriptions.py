"""Subscriptions: from valid messages to the new subscription snapshot.

Every valid message is audited; the latest message per source id (greatest
transaction id, compared as text) is upserted into the current subscriptions. Nothing
is deleted: the result is written as a new snapshot, never over the one being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.context import RunContext
from chargeflow.functions.columns import clean_sql, is_yes, name_ref, name_uuid_sql, sql_text
from chargeflow.sources.state import SUBSCRIPTION_COLUMNS

ACTIVE = "ACTIVE"
INACTIVE = "INACTIVE"
OPEN_END = "2100-01-01 00:00:00"

# Columns an update may change; every other column of a subscription is kept.
UPDATABLE = ["txn_id", "price", "quantity", "valid_from", "valid_to", "status"]


def resolve_open_end(valid_to, open_end_from_year: int = 2000) -> F.Column:
    """Midnight of 1 January of a century year (from ``open_end_from_year`` on; fractions of
    a second ignored) marks an open end and becomes 2100-01-01. 1900 and null are kept."""
    v = F.col(valid_to) if isinstance(valid_to, str) else valid_to
    marker = (
        (F.month(v) == 1) & (F.dayofmonth(v) == 1) & (F.hour(v) == 0) & (F.minute(v) == 0)
        & (F.second(v) == 0) & (F.year(v) % 100 == 0) & (F.year(v) >= open_end_from_year)
    )
    return F.when(marker, F.lit(OPEN_END).cast("timestamp_ntz")).otherwise(v)


def subscription_status(valid_from, valid_to, cancel_flag) -> F.Column:
    """``INACTIVE`` if validity is inverted or the cancel flag is Y (any case), else ``ACTIVE``."""
    inverted = F.coalesce(F.col(valid_from) > F.col(valid_to), F.lit(False))
    return F.when(inverted | is_yes(cancel_flag), F.lit(INACTIVE)).otherwise(F.lit(ACTIVE))


def open_end_sql(ref: str, open_end_from_year: int = 2000) -> str:
    """SQL form of :func:`resolve_open_end` over the expression ``ref``."""
    return (f"CASE WHEN month({ref}) = 1 AND dayofmonth({ref}) = 1 AND hour({ref}) = 0 AND minute({ref}) = 0 "
            f"AND second({ref}) = 0 AND year({ref}) % 100 = 0 AND year({ref}) >= {int(open_end_from_year)} "
            f"THEN CAST('{OPEN_END}' AS TIMESTAMP_NTZ) ELSE {ref} END")


def message_payload(messages: DataFrame, ctx: RunContext, extra: tuple[str, ...] = ()) -> DataFrame:
    """Subscription-shaped payload of messages (validity resolved, status decided), plus
    the ``extra`` columns of the input. Built as one SQL projection."""
    started = f"CAST('{ctx.started_at:%Y-%m-%d %H:%M:%S}' AS TIMESTAMP_NTZ)"
    resolved = messages.withColumn("__valid_to", F.expr(open_end_sql("valid_to", ctx.open_end_from_year)))
    status = (f"CASE WHEN coalesce(valid_from > __valid_to, false) OR {_cancelled_sql()} "
              f"THEN '{INACTIVE}' ELSE '{ACTIVE}' END")
    return resolved.selectExpr(
        "CAST(NULL AS STRING) AS subscription_id", "txn_id", "recurring_id AS source_id", "product_id", "lcp",
        "division", "party_id", "'CHRG' AS sub_account_type", "frequency", "currency", "recurring_rate AS price",
        "quantity", "valid_from", "__valid_to AS valid_to", f"{status} AS status", f"{started} AS created_at",
        f"{started} AS updated_at", f"{sql_text(ctx.batch_code)} AS batch_code",
        f"CAST({int(ctx.attempt)} AS INT) AS attempt", *extra,
    )


def _cancelled_sql() -> str:
    return f"coalesce(upper({clean_sql(name_ref('cancel_flag'))}) = 'Y', false)"


def to_subscriptions(validated_messages: DataFrame, ctx: RunContext) -> DataFrame:
    """Subscription rows of the messages that passed validation."""
    return message_payload(validated_messages.filter(F.col("outcome") == "ok"), ctx)


def latest_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """One row per source id: the greatest transaction id in character order ('9' > '10').

    ``max`` over a struct led by the transaction id aggregates partially before the
    shuffle, so a source id with many messages is no hot spot; the remaining fields
    break ties deterministically.
    """
    rest = [c for c in SUBSCRIPTION_COLUMNS if c not in ("txn_id", "source_id")]
    best = subscriptions.groupBy("source_id").agg(F.max(F.struct("txn_id", *rest)).alias("__best"))
    return best.select(*[F.col(f"__best.{c}").alias(c) if c != "source_id" else F.col("source_id")
                         for c in SUBSCRIPTION_COLUMNS])


def match_subscriptions(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Messages with the id of every existing subscription whose source id equals their
    recurring id; no match gives one row with a null id."""
    subs = subscriptions.select(F.col("source_id").alias("__source"), "subscription_id").filter(
        F.col("__source").isNotNull())
    out = messages.join(subs, messages["recurring_id"] == subs["__source"], "left")
    return out.drop("__source")


def merge_subscriptions(current: DataFrame, latest: DataFrame, ctx: RunContext) -> DataFrame:
    """Upsert ``latest`` (one row per source id) into ``current``; the whole new snapshot.

    A match changes only transaction id, price, quantity, validity and status, and sets
    ``updated_at`` to the run start; several subscriptions sharing a source id are all
    updated. Unmatched messages are inserted with a new id derived from the batch and
    source id. Unmatched subscriptions are kept unchanged.

    One full outer join on the source id reads each side once.
    """
    cur = current.select(F.lit(True).alias("__kept"), *SUBSCRIPTION_COLUMNS)
    new_id = name_uuid_sql(sql_text(ctx.batch_code), str(int(ctx.attempt)), "source_id")
    new = latest.select(*[(new_id if c == "subscription_id" else F.col(c)).alias(f"__new_{c}")
                          for c in SUBSCRIPTION_COLUMNS])
    joined = cur.join(new, F.expr("source_id = __new_source_id"), "full_outer")
    started = f"CAST('{ctx.started_at:%Y-%m-%d %H:%M:%S}' AS TIMESTAMP_NTZ)"
    inserted = {
        "created_at": started, "updated_at": started, "batch_code": sql_text(ctx.batch_code),
        "attempt": str(int(ctx.attempt)),
    }
    updated = {c: f"__new_{c}" for c in UPDATABLE} | {"updated_at": started}
    return joined.selectExpr(*[
        f"CASE WHEN __kept IS NULL THEN {inserted.get(c, f'__new_{c}')} "
        f"WHEN __new_source_id IS NOT NULL THEN {updated.get(c, c)} ELSE {c} END AS {c}"
        for c in SUBSCRIPTION_COLUMNS
    ])
