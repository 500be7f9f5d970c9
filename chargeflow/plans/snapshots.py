"""Subscription snapshots of which a run rewrites only what its messages changed.

Subscriptions are dealt into buckets by source id. A run writes the buckets that hold a source
id of its messages, and a list that says for each bucket which run wrote it last; all others
stay as they are. A snapshot is read by the list of one run, so runs that failed leave nothing
that later ones would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.context import RunContext
from chargeflow.functions.columns import sql_text
from chargeflow.operators.runs import COMPLETED, committed_attempts
from chargeflow.operators.subscriptions import merge_subscriptions
from chargeflow.plans.store import Warehouse
from chargeflow.sources.state import SUBSCRIPTION_COLUMNS

#: For each bucket, the batch code and attempt of the run that wrote it.
Buckets = dict[int, tuple[str, int]]


def bucket_of(buckets: int) -> F.Column:
    return F.expr(f"cast(pmod(xxhash64(source_id), {int(buckets)}L) AS int)")


def run_buckets(store: Warehouse, batch_code: str, attempt: int) -> Buckets:
    """The snapshot that one run left; empty if it wrote none. One small row for each bucket."""
    rows = store.read("subscription_buckets").filter(
        (F.col("snapshot_batch") == batch_code) & (F.col("snapshot_attempt") == attempt))
    return {r["bucket"]: (r["written_batch"], r["written_attempt"]) for r in rows.collect()}


def latest_buckets(store: Warehouse) -> Buckets:
    """The snapshot of the newest committed run in the store's run log that wrote one; empty before any."""
    runs = store.read("runs")
    wrote = store.read("subscription_buckets").select(
        F.col("snapshot_batch").alias("batch_code"), F.col("snapshot_attempt").alias("attempt"))
    done = runs.filter(F.col("state") == COMPLETED).join(committed_attempts(runs), ["batch_code", "attempt"], "left_semi")
    newest = done.join(wrote, ["batch_code", "attempt"], "left_semi").orderBy(F.desc("created_at"), F.desc("batch_code"), F.desc("attempt")).select("batch_code", "attempt").first()
    return run_buckets(store, *newest) if newest else {}


def read_buckets(store: Warehouse, buckets: Buckets) -> DataFrame:
    """The subscriptions in ``buckets``. Only folders of the runs that wrote them are listed."""
    if not buckets:
        return store.read("subscriptions").filter(F.lit(False)).select(*SUBSCRIPTION_COLUMNS)
    folders = sorted({store.run_path("subscriptions", batch, attempt) for batch, attempt in buckets.values()})
    written = ", ".join(f"({sql_text(batch)}, {attempt}, {bucket})" for bucket, (batch, attempt) in sorted(buckets.items()))
    rows = (store.spark.read.schema(store.schema("subscriptions")).option("basePath", store.path("subscriptions"))
            .parquet(*folders))
    return rows.filter(f"(snapshot_batch, snapshot_attempt, bucket) IN ({written})").select(*SUBSCRIPTION_COLUMNS)


def store_merged(store: Warehouse, current: DataFrame, buckets: Buckets, latest: DataFrame, ctx: RunContext,
                 new_buckets: int = 32) -> DataFrame:
    """Upsert ``latest`` (one row per source id) and return the whole new snapshot as stored.

    With ``buckets``, the snapshot that the run starts from, only those of them that ``latest``
    touches are read and written. Without, ``current`` is dealt into ``new_buckets`` and written
    in full.
    """
    count = len(buckets) or new_buckets
    if buckets:
        touched = [r["bucket"] for r in latest.select(bucket_of(count).alias("bucket")).distinct().collect()]
        current = read_buckets(store, {b: buckets[b] for b in touched})
    else:
        touched = range(count)
    merged = merge_subscriptions(current, latest, ctx).withColumn("bucket", bucket_of(count))
    store.write_run(merged, "subscriptions", ctx.batch_code, ctx.attempt)
    after = buckets | {b: (ctx.batch_code, ctx.attempt) for b in touched}
    rows = store.spark.createDataFrame([(b, *run) for b, run in sorted(after.items())],
                                       "bucket int, written_batch string, written_attempt int")
    store.write_run(rows.coalesce(1), "subscription_buckets", ctx.batch_code, ctx.attempt)
    return read_buckets(store, after)
