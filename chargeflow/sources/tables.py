"""Explicit schemas of the input tables and a typed Parquet loader.

Types are never inferred: every table is read with the schema declared here, so a file
with a drifting column type fails fast instead of silently changing the plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(28, 18)
LONG = T.LongType()
INT = T.IntegerType()
DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "charge_staging": _schema(
        ("txn_header_id", S), ("upload_dttm", TS), ("bo_status_cd", S), ("per_id_nbr", S),
        ("cis_division", S), ("sa_type_cd", S), ("start_dt", TS), ("end_dt", TS),
        ("bill_period_cd", S), ("priceitem_cd", S), ("svc_qty", LONG), ("bill_after_dt", TS),
        ("adhoc_sw", S), ("charge_amt", MONEY), ("currency_cd", S), ("fast_pay_val", S),
        ("case_identifier", S), ("pay_narrative", S), ("is_ind_flg", S), ("rel_reserve_flg", S),
        ("rel_waf_flg", S), ("event_id", S), ("recr_rate", MONEY), ("recr_idfr", S), ("can_flg", S),
        ("ilm_dt", TS), ("debt_dt", TS), ("source_type", S), ("source_id", S),
    ),
    "acct": _schema(
        ("acct_id", S), ("party_id", S), ("acct_type", S), ("lcp", S), ("currency_cd", S),
        ("status", S), ("bill_cyc_id", S), ("valid_from", TS), ("valid_to", TS), ("cre_dttm", TS),
    ),
    "sub_acct": _schema(
        ("sub_acct_id", S), ("acct_id", S), ("sub_acct_type", S), ("status", S),
        ("valid_from", TS), ("valid_to", TS), ("cre_dttm", TS),
    ),
    "division_attrs": _schema(
        ("cis_division", S), ("char_type_cd", S), ("effdt", TS), ("char_val", S), ("adhoc_char_val", S),
    ),
    "product_attrs": _schema(
        ("priceitem_cd", S), ("char_type_cd", S), ("effdt", TS), ("char_val", S), ("adhoc_char_val", S),
    ),
    "code_values": _schema(("code_set", S), ("code", S), ("decimal_positions", INT)),
    "bill_calendar": _schema(
        ("bill_cyc_cd", S), ("win_start_dt", TS), ("win_end_dt", TS), ("accounting_dt", TS),
        ("freeze_complete_sw", S),
    ),
    "batch_history": _schema(
        ("batch_code", S), ("attempt", INT), ("state", S), ("watermark_low", TS),
        ("watermark_high", TS), ("comments", S), ("metadata", S), ("created_at", TS),
    ),
    "recurring_charges": _schema(
        ("subscription_id", S), ("txn_header_id", S), ("source_id", S), ("priceitem_cd", S),
        ("lcp", S), ("cis_division", S), ("per_id_nbr", S), ("sa_type_cd", S), ("bill_period_cd", S),
        ("currency_cd", S), ("price", MONEY), ("svc_qty", LONG), ("start_dt", TS), ("end_dt", TS),
        ("status", S), ("cre_dttm", TS), ("upd_dttm", TS), ("batch_code", S), ("batch_attempt", INT),
        ("ilm_dt", TS),
    ),
    "recurring_cutoffs": _schema(
        ("source_id", S), ("bill_period_cd", S), ("cutoff_dt", TS), ("batch_code", S),
        ("batch_attempt", INT), ("ilm_dt", TS),
    ),
    "charge_errors": _schema(
        ("txn_header_id", S), ("per_id_nbr", S), ("sa_type_cd", S), ("retry_count", INT), ("code", S),
        ("reason", S), ("first_failure_at", DATE), ("batch_code", S), ("batch_attempt", INT), ("ilm_dt", TS),
    ),
    "recurring_errors": _schema(
        ("subscription_id", S), ("txn_header_id", S), ("source_id", S), ("priceitem_cd", S),
        ("lcp", S), ("cis_division", S), ("per_id_nbr", S), ("sa_type_cd", S), ("bill_period_cd", S),
        ("currency_cd", S), ("price", MONEY), ("svc_qty", LONG), ("start_dt", TS), ("end_dt", TS),
        ("status", S), ("cutoff_dt", TS), ("retry_count", INT), ("code", S), ("reason", S),
        ("first_failure_at", DATE), ("batch_code", S), ("batch_attempt", INT), ("ilm_dt", TS),
    ),
    "party_ids": _schema(("per_id", S), ("id_type_cd", S), ("per_id_nbr", S)),
    "sub_acct_links": _schema(("parent_sa_id", S), ("link_type_cd", S), ("child_sa_id", S)),
    "billed_items": _schema(
        ("item_id", S), ("txn_header_id", S), ("party_id", S), ("sub_acct_type", S), ("currency_cd", S),
        ("product_id", S), ("qty", LONG), ("amount", MONEY), ("source_type", S), ("source_id", S),
        ("frequency_id", S), ("cutoff_dt", TS), ("accrued_dt", TS), ("batch_code", S), ("batch_attempt", LONG),
        ("ilm_dt", TS),
    ),
    "billed_lines": _schema(
        ("line_id", S), ("item_id", S), ("line_type", S), ("amount", MONEY), ("currency_cd", S), ("batch_code", S),
        ("batch_attempt", LONG), ("ilm_dt", TS),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a ``NAME.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (column pruning and filter pushdown
    still reach the Parquet scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy, typed access to every input table of a folder, by table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
