"""Small input tables built in the tests, in the delivered schemas.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from chargeflow.sources.tables import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``name``'s schema; columns a row leaves out are null."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


CODES = [
    ("CURRENCY", "GBP", 2), ("CURRENCY", "JPY", 0), ("CURRENCY", "MGA", 1), ("CURRENCY", "BHD", 3),
    ("PRICEITEM", "PROD1", None), ("PRICEITEM", "PROD2", None),
    ("SA_TYPE", "CHRG", None), ("SA_TYPE", "FUND", None),
    ("BILL_PERIOD", "BPDY", None), ("BILL_PERIOD", "BPMO", None),
]


def code_values(spark: SparkSession) -> DataFrame:
    return table(spark, "code_values", [{"code_set": s, "code": c + "  ", "decimal_positions": d} for s, c, d in CODES])


def empty(spark: SparkSession, name: str) -> DataFrame:
    return table(spark, name, [])
