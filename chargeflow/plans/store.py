"""The engine's own tables: Parquet folders partitioned by batch code and attempt.

Every output of a run is written under its (batch_code, attempt) partition with dynamic
partition overwrite, so rewriting an attempt replaces exactly its rows and never
touches other runs. The run log is appended last; readers see a run's rows only once
its ``COMPLETED`` row exists (see :mod:`chargeflow.operators.runs`). Subscription
snapshots are partitioned by the run that wrote them, because their rows keep the
batch stamp of the run that created them (see :mod:`chargeflow.plans.snapshots`).
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.sources.tables import SCHEMAS

S = T.StringType()
TS = T.TimestampNTZType()
INT = T.IntegerType()
LONG = T.LongType()
DATE = T.DateType()
MONEY = T.DecimalType(28, 18)
EXACT = T.DecimalType(38, 18)
ROUNDED = T.DecimalType(22, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_SUBSCRIPTION_FIELDS = [
    ("subscription_id", S), ("txn_id", S), ("source_id", S), ("product_id", S), ("lcp", S),
    ("division", S), ("party_id", S), ("sub_account_type", S), ("frequency", S), ("currency", S),
    ("price", MONEY), ("quantity", LONG), ("valid_from", TS), ("valid_to", TS), ("status", S),
]
_ITEM_FIELDS = [
    ("item_id", S), ("txn_id", S), ("party_id", S), ("lcp", S), ("division", S), ("sub_account_type", S),
    ("account_id", S), ("sub_account_id", S), ("currency", S), ("status", S), ("product_id", S),
    ("product_class", S), ("quantity", LONG), ("amount", ROUNDED), ("adhoc_flag", S),
    ("fast_payment_flag", S), ("individual_flag", S), ("release_reserve_flag", S), ("release_waf_flag", S),
    ("narrative", S), ("case_id", S), ("case_flag", S), ("debt_date", TS), ("source_type", S),
    ("source_id", S), ("event_id", S), ("frequency", S), ("cutoff", TS), ("accrued_at", TS),
    ("hash_string", S), ("ingested_at", TS), ("created_at", TS), ("archive_flag", S),
    ("line_type", S), ("line_price", EXACT), ("line_amount", ROUNDED),
]
_RUN_PARTS = [("batch_code", S), ("attempt", INT)]

# Stored schema of each table; the partition columns come last.
TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "runs": (SCHEMAS["batch_history"], []),
    "subscription_audit": (_schema(*_SUBSCRIPTION_FIELDS, ("created_at", TS), ("updated_at", TS),
                                   *_RUN_PARTS), ["batch_code", "attempt"]),
    "subscriptions": (_schema(*_SUBSCRIPTION_FIELDS, ("created_at", TS), ("updated_at", TS),
                              ("batch_code", S), ("attempt", INT), ("snapshot_batch", S),
                              ("snapshot_attempt", INT), ("bucket", INT)), ["snapshot_batch", "snapshot_attempt", "bucket"]),
    "subscription_buckets": (_schema(("bucket", INT), ("written_batch", S), ("written_attempt", INT),
                                     ("snapshot_batch", S), ("snapshot_attempt", INT)), ["snapshot_batch", "snapshot_attempt"]),
    "cutoffs": (_schema(("source_id", S), ("frequency", S), ("cutoff", TS), ("ingested_at", TS),
                        *_RUN_PARTS), ["batch_code", "attempt"]),
    "items": (_schema(*_ITEM_FIELDS, *_RUN_PARTS), ["batch_code", "attempt"]),
    "lines": (_schema(("line_id", S), ("item_id", S), ("line_type", S), ("amount", ROUNDED),
                      ("price", EXACT), ("currency", S), ("quantity", LONG), ("ingested_at", TS),
                      ("archive_flag", S), *_RUN_PARTS), ["batch_code", "attempt"]),
    "one_off_errors": (_schema(("txn_id", S), ("party_id", S), ("sub_account_type", S), ("retry_count", INT),
                               ("code", S), ("reason", S), ("first_failure", DATE), ("ingested_at", TS),
                               *_RUN_PARTS), ["batch_code", "attempt"]),
    "recurring_errors": (_schema(*_SUBSCRIPTION_FIELDS, ("cutoff", TS), ("retry_count", INT),
                                 ("first_failure", DATE), ("code", S), ("reason", S), ("ingested_at", TS),
                                 *_RUN_PARTS), ["batch_code", "attempt"]),
    "quarantined": (_schema(("kind", S), ("txn_id", S), ("source_id", S), ("missing", S), ("code", S),
                            ("retry_count", INT), *_RUN_PARTS), ["batch_code", "attempt"]),
    "published_headers": (_schema(("item_id", S), ("sub_account_id", S), ("start_date", TS), ("end_date", TS),
                                  ("bill_after", TS), ("description", S), ("status", S), ("frequency", S),
                                  ("product_id", S), ("adhoc_flag", S), ("group_reference", S),
                                  ("created_at", TS), ("ingested_at", TS), *_RUN_PARTS),
                          ["batch_code", "attempt"]),
    "published_attributes": (_schema(("item_id", S), ("product_id", S), ("quantity", LONG), ("amount", ROUNDED),
                                     ("adhoc_flag", S), ("fast_payment_flag", S), ("individual_flag", S),
                                     ("release_reserve_flag", S), ("release_waf_flag", S), ("narrative", S),
                                     ("event_id", S), ("debt_date", TS), ("source_type", S), ("source_id", S),
                                     ("case_identifier", S), ("group_hash", LONG), *_RUN_PARTS),
                             ["batch_code", "attempt"]),
    "published_lines": (_schema(("item_id", S), ("line_seq", S), ("amount", ROUNDED), ("precise_amount", ROUNDED),
                                ("currency", S), ("description", S), ("ingested_at", TS), *_RUN_PARTS),
                        ["batch_code", "attempt"]),
    "published_charge_traits": (_schema(("item_id", S), ("char_type", S), ("effective_date", TS),
                                        ("char_value", S), *_RUN_PARTS), ["batch_code", "attempt"]),
    "published_line_traits": (_schema(("item_id", S), ("char_type", S), ("char_val", S), ("adhoc_char_val", S),
                                      *_RUN_PARTS), ["batch_code", "attempt"]),
    "staging": (_schema(
        ("txn_id", S), ("sub_account_type", S), ("status", S), ("ingested_at", TS), ("party_id", S),
        ("division", S), ("currency", S), ("product_id", S), ("quantity", LONG), ("price", MONEY),
        ("recurring_id", S), ("recurring_rate", MONEY), ("frequency", S), ("cancel_flag", S),
        ("valid_from", TS), ("valid_to", TS), ("adhoc_flag", S), ("fast_payment_flag", S),
        ("individual_flag", S), ("release_reserve_flag", S), ("release_waf_flag", S), ("case_id", S),
        ("narrative", S), ("event_id", S), ("source_type", S), ("source_id", S), ("debt_date", TS),
        ("retry_count", INT), ("first_failure", DATE), ("ingest_date", DATE), ("delivery", S)),
        ["ingest_date", "delivery"]),
    "accounts": (_schema(("party_id", S), ("division", S), ("currency", S), ("sub_account_type", S),
                         ("bill_cycle", S), ("account_id", S), ("sub_account_id", S)), []),
}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job state, ``spark.checkpoint.dir``.

    A local session that names none uses its SQL warehouse folder; on a cluster that is an error.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root


#: Rows in one stored file. A file is read by one task, and Spark deals files out by bytes: many equal
#: rows take so few of these that a single task would get millions.
FILE_ROWS = 50_000


def stored(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """``df`` written once to a new folder under the shared root and read back.

    What several later steps use is thus computed once, survives the loss of any executor, and
    is read column by column. With ``by``, rows are dealt out by that column to as many files as
    a shuffle has partitions, for rows that are few but mean much work.
    """
    if by:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), by)
    path = os.path.join(shared_root(df.sparkSession), "chargeflow", f"{label}-{uuid.uuid4().hex}")
    df.write.option("maxRecordsPerFile", FILE_ROWS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """A folder holding the engine's tables (see ``TABLES``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A new, empty warehouse under the cluster's shared folder."""
        return cls(spark, os.path.join(shared_root(spark), "chargeflow", f"{label}-{uuid.uuid4().hex}"))

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def schema(self, table: str) -> T.StructType:
        return TABLES[table][0]

    def exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def read(self, table: str) -> DataFrame:
        """The stored table with its declared schema; empty if never written."""
        schema = self.schema(table)
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def read_run(self, table: str, batch_code: str, attempt: int) -> DataFrame:
        """What one attempt stored in ``table``; only its partition is read."""
        batch, number = TABLES[table][1][:2]
        return self.read(table).filter((F.col(batch) == batch_code) & (F.col(number) == attempt))

    def write(self, df: DataFrame, table: str, mode: str = "overwrite", by: tuple[str, ...] = ()) -> None:
        """Write ``df`` to ``table``.

        Partitioned tables use dynamic partition overwrite: only the partitions present in
        ``df`` are replaced. ``rebalance`` evens out file sizes before the write; rows equal in
        ``by`` go to the same files, as far as these don't get too large.
        """
        schema, parts = TABLES[table]
        ordered = df.select(*[f.name for f in schema.fields])
        writer = ordered.hint("rebalance", *by).write
        if parts:
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
        else:
            writer = writer.mode(mode)
        writer.parquet(self.path(table))

    def run_path(self, table: str, batch_code: str, attempt: int) -> str:
        """The folder of what one attempt stored in ``table``."""
        batch, number = TABLES[table][1][:2]
        return f"{self.path(table)}/{batch}={quote(batch_code, safe=' ()!,;@&$')}/{number}={int(attempt)}"

    def write_run(self, df: DataFrame, table: str, batch_code: str, attempt: int, even: bool = True,
                  **counts: Column) -> dict[str, int]:
        """Replace the rows that one attempt stored in ``table``, also by none at all.

        Rows are shuffled for files of even size unless ``even`` is false: those of stored files
        keep the sizes that they have.

        Returns ``rows``, their number, and the aggregates asked for as ``counts``, all taken
        while the rows are written. They are observed in the last stage, where Spark counts
        each task once even if tasks are run again.
        """
        schema, parts = TABLES[table]
        rows = df.select(*[f.name for f in schema.fields if f.name not in parts[:2]])
        rows = rows.hint("rebalance", *parts[2:]) if even else rows
        seen = Observation()
        rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in counts.items()])
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").option("maxRecordsPerFile", FILE_ROWS)
        if parts[2:]:
            writer = writer.partitionBy(*parts[2:])
        writer.parquet(self.run_path(table, batch_code, attempt))
        return seen.get

    def append(self, df: DataFrame, table: str) -> None:
        schema, _ = TABLES[table]
        df.select(*[f.name for f in schema.fields]).coalesce(1).write.mode("append").parquet(self.path(table))
