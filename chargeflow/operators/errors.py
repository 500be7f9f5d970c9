"""Error rows a run appends: one per failed attempt, never updated afterwards.

A later run retries an error only while its retry count allows and it is not ignored
(999); a repeat failure writes a new row with the count one higher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.context import RunContext
from chargeflow.functions.columns import date_lit, ts
from chargeflow.operators.validation import IGNORED, IGNORED_RETRY_COUNT, RETRYABLE, UNHANDLED
from chargeflow.sources.state import ONE_OFF_ERROR_COLUMNS, OCCURRENCE_COLUMNS, RECURRING_ERROR_COLUMNS

# Longest message kept per violation.
MESSAGE_LIMIT = 2048


def joined_codes() -> F.Column:
    return F.array_join(F.transform("errors", lambda e: e["code"]), "\n")


def joined_reasons() -> F.Column:
    return F.array_join(F.transform("errors", lambda e: F.substring(e["message"], 1, MESSAGE_LIMIT)), "\n")


def _stamps(ctx: RunContext) -> list:
    return [F.lit(ctx.batch_code).alias("batch_code"), F.lit(ctx.attempt).alias("attempt"),
            ts(ctx.started_at).alias("ingested_at")]


def _first_failure(ctx: RunContext) -> F.Column:
    return F.coalesce(F.col("first_failure"), date_lit(ctx.logical_date)).alias("first_failure")


def missing_reason(missing: str = "missing") -> F.Column:
    return F.concat(F.lit("missing required field "), F.col(missing))


def one_off_error_rows(validated: DataFrame, quarantined: DataFrame, ctx: RunContext,
                       keep_input_first: bool = False) -> DataFrame:
    """Failed one-off charges (``ignored`` or ``retryable``) plus quarantined ones.

    Codes and messages are newline-joined in rule order, each message cut to 2,048
    characters. Ignored and quarantined rows get retry count 999, others one more than
    before. The first failure is kept, or set to D. With ``keep_input_first`` the failing
    row's own first failure is kept too, as ``input_first_failure``.
    """
    extra = [F.col("first_failure").alias("input_first_failure")] if keep_input_first else []
    failed = validated.filter(F.col("outcome").isin(IGNORED, RETRYABLE)).select(
        "txn_id", "party_id", "sub_account_type",
        F.when(F.col("outcome") == IGNORED, F.lit(IGNORED_RETRY_COUNT))
        .otherwise(F.col("retry_count") + 1).alias("retry_count"),
        joined_codes().alias("code"), joined_reasons().alias("reason"),
        _first_failure(ctx), *_stamps(ctx), *extra,
    )
    stuck = quarantined.select(
        "txn_id", "party_id", "sub_account_type", F.lit(IGNORED_RETRY_COUNT).alias("retry_count"),
        F.lit(UNHANDLED).alias("code"), missing_reason().alias("reason"), _first_failure(ctx), *_stamps(ctx),
        *extra,
    )
    cols = ONE_OFF_ERROR_COLUMNS + (["input_first_failure"] if keep_input_first else [])
    return failed.unionByName(stuck).select(*cols)


def recurring_error_rows(messages: DataFrame, occurrences: DataFrame, ctx: RunContext,
                         keep_input_first: bool = False) -> DataFrame:
    """Failed subscription messages and failed occurrences, each with its full payload.

    Both have ``errors``, ``first_failure`` and ``missing``, the first required field that an
    otherwise valid row lacks. ``messages`` (payloads in subscription shape) are stored
    ``INACTIVE`` at the rate, with no cutoff and retry count 999. ``occurrences`` keep status and
    cutoff; their retry count goes up by one, or to 999 where a field is missing.
    """
    extra = [F.col("first_failure").alias("input_first_failure")] if keep_input_first else []
    payload = [c for c in OCCURRENCE_COLUMNS if c not in ("status", "cutoff", "retry_count", "first_failure")]
    lacking = F.col("missing").isNotNull()
    why = [F.when(lacking, F.lit(UNHANDLED)).otherwise(joined_codes()).alias("code"),
           F.coalesce(F.col("missing"), joined_reasons()).alias("reason")]
    failed_messages = messages.select(
        *payload, F.lit("INACTIVE").alias("status"), F.lit(None).cast("timestamp_ntz").alias("cutoff"),
        F.lit(IGNORED_RETRY_COUNT).alias("retry_count"), _first_failure(ctx), *why, *_stamps(ctx), *extra,
    )
    retries = F.when(lacking, F.lit(IGNORED_RETRY_COUNT)).otherwise(F.col("retry_count") + 1)
    failed_occurrences = occurrences.select(
        *payload, "status", "cutoff", retries.alias("retry_count"), _first_failure(ctx), *why, *_stamps(ctx), *extra,
    )
    cols = RECURRING_ERROR_COLUMNS + (["input_first_failure"] if keep_input_first else [])
    return failed_messages.unionByName(failed_occurrences).select(*cols)
