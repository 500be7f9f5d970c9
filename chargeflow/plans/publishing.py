"""Publishing a committed run into the five downstream billing tables.

Publishing reads the items and lines one run stored, chosen by batch code, attempt and
ingest time, and appends the five downstream shapes under the same run partition, so a
republish of the same run replaces rather than duplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.context import RunContext
from chargeflow.operators import publish as pub
from chargeflow.operators import runs as rn
from chargeflow.plans.store import Warehouse

PUBLISHED_TABLES = [
    "published_headers", "published_attributes", "published_lines", "published_charge_traits",
    "published_line_traits",
]

#: What stored items keep for their lines only.
LINE_COLUMNS_OF_ITEMS = ["line_type", "line_price", "line_amount"]


def run_items(store: Warehouse, ctx: RunContext) -> DataFrame:
    return pub.run_rows(store.read("items"), ctx).drop(*LINE_COLUMNS_OF_ITEMS)


def run_lines(store: Warehouse, ctx: RunContext) -> DataFrame:
    return pub.run_rows(store.read("lines"), ctx)


def published_frames(store: Warehouse, ctx: RunContext, product_attrs: DataFrame) -> dict[str, DataFrame]:
    """The five downstream shapes of one stored run, unwritten."""
    items = run_items(store, ctx)
    lines = run_lines(store, ctx)
    return {
        "published_headers": pub.publish_headers(items, ctx),
        "published_attributes": pub.publish_attributes(items),
        "published_lines": pub.publish_lines(lines, ctx),
        "published_charge_traits": pub.publish_charge_traits(items, product_attrs),
        "published_line_traits": pub.publish_line_traits(lines),
    }


def publish_run(store: Warehouse, ctx: RunContext, product_attrs: DataFrame,
                tables: list[str] | None = None) -> None:
    """Write the downstream tables of one stored run (all five unless ``tables`` is given).

    Each reads the columns that it needs from the stored items or lines, and keeps the sizes of their files.
    """
    frames = published_frames(store, ctx, product_attrs)
    for name in tables or PUBLISHED_TABLES:
        store.write_run(frames[name], name, ctx.batch_code, ctx.attempt, even=False)


def published(store: Warehouse, table: str, ctx: RunContext) -> DataFrame:
    """One run's rows of a published table, without the run partition columns."""
    df = store.read(table)
    return df.filter((F.col("batch_code") == ctx.batch_code) & (F.col("attempt") == ctx.attempt)).drop(
        "batch_code", "attempt")


def committed_exports(store: Warehouse, product_attrs: DataFrame, description: str) -> DataFrame:
    """Export rows over every committed run: header fields, the line amount and the
    NON_ZERO trait value (null when the product has none), one row per stored item.

    Items and lines are read through the committed-attempt semi-join, so failed and
    superseded attempts never reach downstream systems. Items and lines of a run share
    ids; the join is on item id.
    """
    runs = store.read("runs")
    items = rn.committed_rows(store.read("items"), runs, "batch_code", "attempt").drop(*LINE_COLUMNS_OF_ITEMS)
    lines = rn.committed_rows(store.read("lines"), runs, "batch_code", "attempt")
    from chargeflow.operators.reference import non_zero_products
    from chargeflow.functions.columns import day_of

    flagged = non_zero_products(product_attrs).withColumn("__flag", F.lit(True))
    ln = lines.select(F.col("item_id").alias("__item"), F.col("amount").alias("line_amount"),
                      F.col("currency").alias("line_currency"), "line_type")
    day = day_of("accrued_at")
    out = items.join(ln, items["item_id"] == ln["__item"], "inner").join(
        flagged, F.col("product_id") == flagged["__product"], "left")
    return out.select(
        "batch_code", "attempt", "item_id", "sub_account_id", day.alias("start_date"), day.alias("end_date"),
        day.alias("bill_after"), F.lit(description).alias("description"),
        F.when(F.col("status") == "ACTIVE", F.lit("10")).otherwise(F.lit("20")).alias("status"),
        F.coalesce(F.col("frequency"), F.lit(" ")).alias("frequency"), "product_id", "adhoc_flag",
        "line_type", "line_amount", "line_currency",
        F.when(F.col("__flag"), F.date_format(day, "yyyy-MM-dd")).alias("non_zero_trait"),
        "created_at", "ingested_at",
    )
