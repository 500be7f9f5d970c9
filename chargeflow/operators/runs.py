"""Run history: which attempts are committed, and which runs are the newest.

A run appends ``STARTED`` when it begins and ``COMPLETED`` (or ``FAILED``) when it ends.
Readers only see rows written by a batch's highest completed attempt, so failed and
superseded attempts stay invisible without ever deleting their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


COMPLETED = "COMPLETED"
STARTED = "STARTED"
FAILED = "FAILED"

RUN_COLUMNS = ["batch_code", "attempt", "low", "high", "created_at", "started_at"]


def committed_attempts(runs: DataFrame) -> DataFrame:
    """Per batch code, the highest attempt with a ``COMPLETED`` row."""
    return (
        runs.filter(F.col("state") == COMPLETED)
        .groupBy("batch_code")
        .agg(F.max("attempt").alias("attempt"))
    )


def _newest(runs: DataFrame, state: str) -> DataFrame:
    return (
        runs.filter(F.col("state") == state)
        .orderBy(F.col("created_at").desc(), F.col("batch_code").desc(), F.col("attempt").desc())
        .limit(1)
    )


def latest_completed_run(runs: DataFrame) -> DataFrame:
    """The newest completed run with its start time (its ``STARTED`` row's time, or its own)."""
    newest = _newest(runs, COMPLETED)
    starts = (
        runs.filter(F.col("state") == STARTED)
        .groupBy("batch_code", "attempt")
        .agg(F.max("created_at").alias("start_time"))
    )
    return newest.join(starts, ["batch_code", "attempt"], "left").select(
        "batch_code",
        "attempt",
        F.col("watermark_low").alias("low"),
        F.col("watermark_high").alias("high"),
        "created_at",
        F.coalesce("start_time", "created_at").alias("started_at"),
    )


def latest_started_run(runs: DataFrame) -> DataFrame:
    """The newest started run; its rows are visible before it completes."""
    return _newest(runs, STARTED).select(
        "batch_code",
        "attempt",
        F.col("watermark_low").alias("low"),
        F.col("watermark_high").alias("high"),
        "created_at",
        F.col("created_at").alias("started_at"),
    )


def committed_rows(
    df: DataFrame,
    runs: DataFrame,
    batch_col: str = "batch_code",
    attempt_col: str = "batch_attempt",
) -> DataFrame:
    """Rows of ``df`` written by their batch's committed attempt; repeats are kept."""
    keys = committed_attempts(runs).select(
        F.col("batch_code").alias("__batch"), F.col("attempt").alias("__attempt")
    )
    cond = (df[batch_col] == keys["__batch"]) & (df[attempt_col] == keys["__attempt"])
    return df.join(keys, cond, "left_semi")


def visible_subscriptions(subscriptions: DataFrame, runs: DataFrame) -> DataFrame:
    """Subscription rows of committed runs, plus those the newest started run stamped.

    A single semi-join against both sets of run keys, so every row appears at most once.
    """
    committed = committed_attempts(runs).select(
        F.col("batch_code").alias("__batch"), F.col("attempt").alias("__attempt"),
        F.lit(None).cast("timestamp_ntz").alias("__ilm"),
    )
    started = latest_started_run(runs).select(
        F.col("batch_code").alias("__batch"), F.col("attempt").alias("__attempt"),
        F.col("created_at").alias("__ilm"),
    )
    keys = committed.unionByName(started)
    cond = (
        (subscriptions["batch_code"] == keys["__batch"])
        & (subscriptions["batch_attempt"] == keys["__attempt"])
        & (keys["__ilm"].isNull() | (subscriptions["ilm_dt"] == keys["__ilm"]))
    )
    return subscriptions.join(keys, cond, "left_semi")
