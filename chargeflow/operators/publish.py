"""Publishing: the downstream billing tables built from a run's stored items and lines.

Downstream systems read five tables: a header per item, the charge attributes of
one-off items, a line per item, a NON_ZERO trait per item of a flagged product, and
three or four key/value traits per line. Constant filler columns of those tables are
left to the writer of the downstream schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.context import RunContext
from chargeflow.functions.columns import day_of, plain_number, ts
from chargeflow.operators.items import RECURRING_SOURCE, group_hash
from chargeflow.operators.reference import NON_ZERO_ATTR, non_zero_products

BLANK = " "


def run_rows(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Rows stored by one run, chosen by batch code, attempt (partition pruning) and ingest time."""
    return df.filter(
        (F.col("batch_code") == ctx.batch_code) & (F.col("attempt") == ctx.attempt)
        & (F.col("ingested_at") == ts(ctx.started_at))
    )


def publish_headers(items: DataFrame, ctx: RunContext) -> DataFrame:
    """One header per stored item; start, end and bill-after are the accrual day."""
    day = day_of("accrued_at")
    return items.select(
        "item_id", "sub_account_id", day.alias("start_date"), day.alias("end_date"), day.alias("bill_after"),
        F.lit(ctx.description).alias("description"),
        F.when(F.col("status") == "ACTIVE", F.lit("10")).otherwise(F.lit("20")).alias("status"),
        F.coalesce(F.col("frequency"), F.lit(BLANK)).alias("frequency"),
        "product_id", "adhoc_flag",
        F.when(F.col("adhoc_flag") == "Y", F.lit(ctx.adhoc_group_reference)).otherwise(F.lit(BLANK))
        .alias("group_reference"),
        "created_at", "ingested_at",
    )


def publish_attributes(items: DataFrame) -> DataFrame:
    """Charge attributes of stored one-off items (source type null or not ``REC_CHG``)."""
    one_off = items.filter(~F.col("source_type").eqNullSafe(RECURRING_SOURCE))
    return one_off.select(
        "item_id", "product_id", "quantity", "amount", "adhoc_flag", "fast_payment_flag", "individual_flag",
        "release_reserve_flag", "release_waf_flag", "narrative", "event_id", "debt_date", "source_type",
        "source_id", F.col("case_flag").alias("case_identifier"), group_hash().alias("group_hash"),
    )


def publish_lines(lines: DataFrame, ctx: RunContext) -> DataFrame:
    """One line per stored line, sequence 1; amount and precise amount are the rounded amount."""
    return lines.select(
        "item_id", F.lit("1").alias("line_seq"), "amount", F.col("amount").alias("precise_amount"),
        "currency", F.lit(ctx.description).alias("description"), "ingested_at",
    )


def publish_charge_traits(items: DataFrame, product_attrs: DataFrame) -> DataFrame:
    """A ``NON_ZERO`` trait, dated at the accrual day, per item of a flagged product."""
    flagged = non_zero_products(product_attrs)
    hits = items.join(flagged, items["product_id"] == flagged["__product"], "left_semi")
    day = day_of("accrued_at")
    return hits.select(
        "item_id", F.lit(NON_ZERO_ATTR).alias("char_type"), day.alias("effective_date"),
        F.date_format(day, "yyyy-MM-dd").alias("char_value"),
    )


def publish_line_traits(lines: DataFrame) -> DataFrame:
    """Key/value traits per line, as one generator over a single scan.

    Always line type (``BCL-TYPE``) and ``DNTRERT`` = Y in ``char_val``; a one-off line
    adds ``TXN_VOL`` = quantity, a recurring line ``RECRRATE`` = price and ``NUMBER`` =
    quantity, in ``adhoc_char_val``. The unused value column holds one blank.
    """
    def trait(code: str, char_val, adhoc_val, when=None):
        entry = F.struct(F.lit(code).alias("char_type"), char_val.alias("char_val"),
                         adhoc_val.alias("adhoc_char_val"))
        return entry if when is None else F.when(when, entry)

    blank = F.lit(BLANK)
    qty = plain_number(F.col("quantity"))
    traits = F.array(
        trait("BCL-TYPE", F.col("line_type"), blank),
        trait("DNTRERT", F.lit("Y"), blank),
        trait("TXN_VOL", blank, qty, F.col("line_type") == "PI_MBA"),
        trait("RECRRATE", blank, plain_number(F.col("price")), F.col("line_type") == "PI_RECUR"),
        trait("NUMBER", blank, qty, F.col("line_type") == "PI_RECUR"),
    )
    kept = F.filter(traits, lambda t: t.isNotNull())
    return lines.select("item_id", F.inline(kept))


def item_attributes(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Each stored item's flags next to its line amount (recurring items included); the
    case id is shown as stored."""
    ln = lines.select(F.col("item_id").alias("__item"), F.col("amount").alias("__amount"))
    joined = items.join(ln, items["item_id"] == ln["__item"], "inner")
    return joined.select(
        "item_id", "product_id", "quantity", "adhoc_flag", "fast_payment_flag", "individual_flag",
        "release_reserve_flag", "release_waf_flag", "narrative", "case_id", "event_id", "debt_date",
        "source_type", "source_id", F.col("__amount").alias("amount"),
    )
