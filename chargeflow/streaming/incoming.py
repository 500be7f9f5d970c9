"""Watch staged charges as they arrive: failures per hour and division, before any run bills them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators.reference import legal_entities, load_code_sets
from chargeflow.operators.validation import validate_one_off, validate_subscriptions
from chargeflow.plans.store import Warehouse
from chargeflow.sources.tables import Tables
from chargeflow.streaming.staged import new_work, staged_stream, table_files

SUMMARY = "hour timestamp_ntz, division string, charges bigint, failed bigint, codes array<string>"


def failures_by_hour(charges: DataFrame, division_attrs: DataFrame, code_values: DataFrame) -> DataFrame:
    """Charges, failed ones and their error codes per hour and division; accounts aren't checked.

    A division with several legal entities counts each charge once.
    """
    codes = load_code_sets(code_values)
    entities = legal_entities(division_attrs).groupBy(F.col("__division").alias("division")).agg(F.min("lcp").alias("lcp"))
    known = charges.join(entities, "division", "left").withColumns({c: F.lit("any") for c in ("account_id", "sub_account_id")})
    checked = validate_one_off(known.filter("recurring_id IS NULL"), codes).select("ingested_at", "division", "errors").unionByName(
        validate_subscriptions(known.filter("recurring_id IS NOT NULL"), codes).select("ingested_at", "division", "errors"))
    hour = F.date_trunc("hour", "ingested_at").cast("timestamp_ntz").alias("hour")
    return checked.select(hour, "division", F.transform("errors", lambda e: e["code"]).alias("broken")).groupBy("hour", "division").agg(
        F.count(F.lit(1)).alias("charges"), F.count_if(F.size("broken") > 0).alias("failed"),
        F.array_distinct(F.flatten(F.collect_set("broken"))).alias("codes"))


def watch(spark: SparkSession, source_dir: str, pattern: str, division_attrs: DataFrame, code_values: DataFrame,
          output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Summarise every staged file that isn't yet, then stop; safe to call again and again.

    Each micro-batch has a folder of its own, which a repeated batch replaces. Nothing is kept in
    memory between batches, so a late charge counts in its own hour, however late it is.
    """
    def store(batch: DataFrame, number: int) -> None:
        failures_by_hour(batch, division_attrs, code_values).write.mode("overwrite").parquet(os.path.join(output_dir, f"batch={number}"))

    query = (new_work(staged_stream(spark, source_dir, pattern, files_per_batch)).writeStream.foreachBatch(store)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def incoming_failures(spark: SparkSession, output_dir: str, percent: int = 10) -> DataFrame:
    """The state of each hour and division so far; ``breached`` if over ``percent`` percent failed."""
    parts = spark.read.schema(SUMMARY).parquet(output_dir)
    return parts.groupBy("hour", "division").agg(
        F.sum("charges").alias("charges"), F.sum("failed").alias("failed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("codes")).withColumn(
        "breached", F.col("failed") * 100 > F.col("charges") * percent)


def watch_incoming_charges(spark: SparkSession, tables_dir: str, store: Warehouse | None = None) -> DataFrame:
    """Drain the staged charge files of ``tables_dir`` through the watch; the state after that."""
    store, tables = store or Warehouse.fresh(spark, "incoming"), Tables(spark, tables_dir)
    out = store.path("incoming")
    watch(spark, *table_files(spark, tables_dir, "charge_staging"), tables.division_attrs, tables.code_values, out,
          store.path("_checkpoints/incoming"))
    return incoming_failures(spark, out)
