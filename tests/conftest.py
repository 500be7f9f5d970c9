"""Shared fixtures: one local Spark session and the delivered table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "charge_staging", "acct", "sub_acct", "division_attrs", "product_attrs", "code_values", "bill_calendar",
    "batch_history", "recurring_charges", "recurring_cutoffs", "charge_errors", "recurring_errors",
    "billed_items", "billed_lines", "party_ids", "sub_acct_links",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="chargeflow-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("chargeflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def canon(value):
    """A hashable, order-free representation of a collected value."""
    from pyspark.sql import Row

    if isinstance(value, Row):
        return tuple(sorted((k, canon(v)) for k, v in value.asDict(recursive=False).items()))
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def rows_of_spark(df):
    return [tuple(canon(v) for v in row) for row in df.collect()]


def rows_of_duckdb(sql: str, folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(canon(v) for v in row) for row in con.sql(sql).fetchall()]
