"""Reference data: code sets, legal entities and product attributes.

All of these are small, fixed-size lookups; Spark broadcasts them from its size estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.columns import clean, name_ref

CURRENCY = "CURRENCY"
PRICEITEM = "PRICEITEM"
SA_TYPE = "SA_TYPE"
BILL_PERIOD = "BILL_PERIOD"
CHG_TYPE = "CHG_TYPE"

LEGAL_ENTITY_ATTR = "BOLE"
CLASS_ATTR = "CLASS"
NON_ZERO_ATTR = "NON_ZERO"
NO_CLASS = "NONE"


def load_code_sets(code_values: DataFrame) -> DataFrame:
    """Distinct ``(code_set, trimmed code, decimal_positions)``; case is kept, null codes dropped."""
    return (
        code_values.select("code_set", clean("code").alias("code"), "decimal_positions")
        .filter(F.col("code").isNotNull())
        .distinct()
    )


def with_memberships(df: DataFrame, code_sets: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Add one boolean flag per ``(column, code_set, flag)``: the (trimmed) value is a code
    of the set. Case-sensitive; a null value is never a member. One left join per set,
    then a single projection."""
    base = df.columns
    for column, code_set, flag in checks:
        codes = (code_sets.filter(F.col("code_set") == code_set)
                 .selectExpr(f"code AS __code_{flag}", f"true AS __hit_{flag}").distinct())
        df = df.join(codes, F.expr(f"{name_ref(column)} = __code_{flag}"), "left")
    return df.selectExpr(*[name_ref(c) for c in base],
                         *[f"coalesce(__hit_{flag}, false) AS {flag}" for _, _, flag in checks])


def currency_places(code_sets: DataFrame) -> DataFrame:
    """Rounding places per currency: ``min(2, decimal_positions)``; one row per currency."""
    return (
        code_sets.filter(F.col("code_set") == CURRENCY)
        .groupBy(F.col("code").alias("__currency"))
        .agg(F.min("decimal_positions").alias("__positions"))
        .select("__currency", F.least(F.col("__positions"), F.lit(2)).alias("__places"))
    )


def legal_entities(division_attrs: DataFrame) -> DataFrame:
    """Trimmed legal entity of each ``BOLE`` row, keyed by trimmed division (``__division``).

    The effective date is not read, so a division with two such rows has two entities.
    """
    return division_attrs.filter(clean("char_type_cd") == LEGAL_ENTITY_ATTR).select(
        clean("cis_division").alias("__division"), clean("char_val").alias("lcp")
    )


def with_legal_entity(charges: DataFrame, division_attrs: DataFrame) -> DataFrame:
    """Attach each charge's legal counterparty (``lcp``) from its division's attributes."""
    entities = legal_entities(division_attrs)
    return charges.join(entities, charges["division"] == entities["__division"], "left").drop("__division")


def product_classes(product_attrs: DataFrame) -> DataFrame:
    """One class per product (the greatest when several are listed), keyed ``__product``."""
    return (
        product_attrs.filter(clean("char_type_cd") == CLASS_ATTR)
        .select(clean("priceitem_cd").alias("__product"), clean("char_val").alias("__class"))
        .filter(F.col("__product").isNotNull())
        .groupBy("__product")
        .agg(F.max("__class").alias("__class"))
    )


def with_product_class(items: DataFrame, product_attrs: DataFrame) -> DataFrame:
    """Add ``product_class``: the product's class, or ``NONE``. Each item stays once."""
    classes = product_classes(product_attrs)
    out = items.join(classes, items["product_id"] == classes["__product"], "left")
    return out.withColumn("product_class", F.coalesce(F.col("__class"), F.lit(NO_CLASS))).drop(
        "__product", "__class"
    )


def non_zero_products(product_attrs: DataFrame) -> DataFrame:
    """Products carrying a ``NON_ZERO`` attribute, whatever its value; one row each."""
    return (
        product_attrs.filter(clean("char_type_cd") == NON_ZERO_ATTR)
        .select(clean("priceitem_cd").alias("__product"))
        .filter(F.col("__product").isNotNull())
        .distinct()
    )
