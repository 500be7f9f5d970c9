"""Pricing: exact amounts, then rounding to the currency's places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.columns import EXACT_AMOUNT, exact_amount, round_half_up
from chargeflow.operators.reference import currency_places

ONE_OFF_LINE = "PI_MBA"
RECURRING_LINE = "PI_RECUR"
PRICED_COLUMNS = ["kind", "txn_id", "source_id", "cutoff", "currency", "line_type", "price", "quantity", "amount"]


def price_rows(df: DataFrame, kind: str, amount: Column | None = None) -> DataFrame:
    """Add ``kind``, ``line_type`` and the exact ``exact_amount``: price x quantity, or ``amount``.

    One-offs (``kind='one_off'``) bill on line type ``PI_MBA``, subscription occurrences
    (``kind='occurrence'``) on ``PI_RECUR``. Negative prices give negative amounts.
    """
    line_type = ONE_OFF_LINE if kind == "one_off" else RECURRING_LINE
    return df.withColumns({
        "kind": F.lit(kind),
        "line_type": F.lit(line_type),
        "exact_amount": exact_amount("price", "quantity") if amount is None else amount.cast(EXACT_AMOUNT),
    })


def price_charges(one_off: DataFrame, occurrences: DataFrame, amount: Column | None = None) -> DataFrame:
    """The priced view of billable rows: one-offs first, then occurrences."""
    def view(df: DataFrame, kind: str) -> DataFrame:
        cutoff = F.col("cutoff") if "cutoff" in df.columns else F.lit(None).cast("timestamp_ntz")
        return price_rows(df, kind, amount).select(
            "kind", "txn_id", "source_id", cutoff.alias("cutoff"), "currency", "line_type", "price",
            "quantity", F.col("exact_amount").cast(EXACT_AMOUNT).alias("amount"))
    return view(one_off, "one_off").unionByName(view(occurrences, "occurrence"))


def with_rounded_amount(df: DataFrame, code_sets: DataFrame, exact_col: str = "exact_amount",
                        out_col: str = "amount") -> DataFrame:
    """Round ``exact_col`` half away from zero to ``min(2, currency scale)`` places (2 when
    the currency is unknown or null) into ``out_col``; the price is not rounded."""
    places = currency_places(code_sets)
    out = df.join(places, df["currency"] == places["__currency"], "left")
    return out.withColumn(out_col, round_half_up(exact_col, "coalesce(`__places`, 2)")).drop(
        "__currency", "__places")


def round_amounts(priced: DataFrame, code_sets: DataFrame) -> DataFrame:
    """``price_charges`` rows with the amount replaced by its rounded value."""
    out = with_rounded_amount(priced.withColumnRenamed("amount", "__exact"), code_sets, "__exact", "amount")
    return out.select(*PRICED_COLUMNS)
