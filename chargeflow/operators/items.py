"""Billable items and their lines.

A one-off charge or a due subscription period becomes one item with exactly one line.
Items carry the run's grouping text; ids are derived from content, so a rerun of the
same input gives the same ids whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.context import RunContext
from chargeflow.functions.columns import (
    EXACT_AMOUNT, ROUNDED_AMOUNT, clean, clean_sql, hashed_id_sql, md5_prefix_number, name_ref, sql_text, ts,
)

ITEM_COLUMNS = [
    "txn_id", "party_id", "lcp", "division", "sub_account_type", "account_id", "sub_account_id",
    "currency", "status", "product_id", "product_class", "quantity", "amount", "adhoc_flag",
    "fast_payment_flag", "individual_flag", "release_reserve_flag", "release_waf_flag", "narrative",
    "case_id", "case_flag", "debt_date", "source_type", "source_id", "event_id", "frequency", "cutoff",
    "accrued_at", "hash_string",
]
# Carried beside each item until its line is built.
LINE_FIELDS = ["kind", "line_type", "line_price"]
LINE_COLUMNS = ["line_id", "item_id", "line_type", "amount", "price", "currency", "quantity"]
FLAG_COLUMNS = ["adhoc_flag", "fast_payment_flag", "individual_flag", "release_reserve_flag", "release_waf_flag"]
STAMP_COLUMNS = ["batch_code", "attempt", "ingested_at", "created_at", "archive_flag"]

#: Where items carry their content key, if they do.
CONTENT_KEY = "content_key"
#: Copies of one repeated item that are numbered at once.
COPY_BLOCK = 10_000

RECURRING_SOURCE = "REC_CHG"
EVENT_SOURCE = "EVENT"
RECURRING_HASH = "###"


def _released_sql() -> str:
    return " OR ".join(f"coalesce(upper({clean_sql(name_ref(c))}) = 'Y', false)"
                       for c in ("release_reserve_flag", "release_waf_flag"))


def case_flag() -> F.Column:
    """The case id (or N) when a release flag is Y in any case, else N."""
    return F.expr(f"CASE WHEN {_released_sql()} THEN coalesce(case_id, 'N') ELSE 'N' END")


_HASH_PARTS = ["adhoc_flag", "narrative", "release_reserve_flag", "release_waf_flag", "fast_payment_flag", "case_flag"]


def hash_string() -> F.Column:
    """Grouping text: the six grouping values concatenated, nulls skipped, before defaults."""
    return F.expr(_hash_string_sql())


def _hash_string_sql() -> str:
    refs = ", ".join(name_ref(p) for p in _HASH_PARTS)
    return f"CASE WHEN coalesce({refs}) IS NULL THEN CAST(NULL AS STRING) ELSE concat_ws('', {refs}) END"


def one_off_items(priced: DataFrame, ctx: RunContext) -> DataFrame:
    """Items of priced one-off charges: ``ACTIVE``, accrued on D, no frequency or cutoff.

    A non-null event id makes the source (``EVENT``, event id). The line price of a
    one-off is its unrounded total. Built as one SQL projection.
    """
    accrued = ctx.logical_date.strftime("%Y-%m-%d %H:%M:%S")
    df = priced.withColumn("case_flag", case_flag())
    return df.selectExpr(
        "txn_id", "party_id", "lcp", "division", "sub_account_type", "account_id", "sub_account_id",
        "currency", "'ACTIVE' AS status", "product_id", "product_class", "quantity",
        "CAST(amount AS DECIMAL(22,2)) AS amount", *FLAG_COLUMNS, "narrative", "case_id", "case_flag", "debt_date",
        f"CASE WHEN event_id IS NOT NULL THEN '{EVENT_SOURCE}' ELSE source_type END AS source_type",
        "CASE WHEN event_id IS NOT NULL THEN event_id ELSE source_id END AS source_id",
        "event_id", "CAST(NULL AS STRING) AS frequency", "CAST(NULL AS TIMESTAMP_NTZ) AS cutoff",
        f"CAST('{accrued}' AS TIMESTAMP_NTZ) AS accrued_at",
        f"{_hash_string_sql()} AS hash_string",
        "'one_off' AS kind", "line_type", "CAST(exact_amount AS DECIMAL(38,18)) AS line_price",
    )


def recurring_items(priced: DataFrame) -> DataFrame:
    """Items of priced subscription occurrences, accrued on their cutoff.

    Flags, narrative and case flag are N; the line price is the unit price. Built as
    one SQL projection.
    """
    return priced.selectExpr(
        "txn_id", "party_id", "lcp", "division", "sub_account_type", "account_id", "sub_account_id",
        "currency", "status", "product_id", "product_class", "quantity",
        "CAST(amount AS DECIMAL(22,2)) AS amount", *[f"'N' AS {c}" for c in FLAG_COLUMNS], "'N' AS narrative",
        "CAST(NULL AS STRING) AS case_id", "'N' AS case_flag", "CAST(NULL AS TIMESTAMP_NTZ) AS debt_date",
        f"'{RECURRING_SOURCE}' AS source_type", "source_id", "CAST(NULL AS STRING) AS event_id",
        "frequency", "cutoff", "cutoff AS accrued_at", f"'{RECURRING_HASH}' AS hash_string",
        "'occurrence' AS kind", "line_type", "CAST(price AS DECIMAL(38,18)) AS line_price",
    )


def bill_items(one_off: DataFrame, recurring: DataFrame) -> DataFrame:
    """All items of a run: one-offs, then occurrences; duplicates kept."""
    return one_off.unionByName(recurring)


def content_key() -> F.Column:
    """A number that equal items share, and now and then different ones too."""
    return F.xxhash64(*ITEM_COLUMNS, *LINE_FIELDS)


def _key_of(items: DataFrame) -> F.Column:
    return F.col(CONTENT_KEY) if CONTENT_KEY in items.columns else content_key()


def repeated_contents(items: DataFrame) -> DataFrame:
    """The content key of every item that may have copies, once each."""
    return items.groupBy(_key_of(items).alias("__content")).count().filter("count > 1").select("__content")


def assign_ids(items: DataFrame, ctx: RunContext, repeated: DataFrame | None = None) -> DataFrame:
    """Give each item an ``item_id`` and ``line_id`` with no coordination between tasks.

    Ids are SHA-256 digests of the run, the item's whole content and its copy number
    among identical rows, so repeated input rows still get distinct ids, a rerun of the
    same input gets the same ids, and other runs never collide. Only items in ``repeated``
    (:func:`repeated_contents`, taken from ``items`` if not given) are grouped by their whole
    content, which a task would hold in memory; all others are the first copy of their own.
    Identical rows are counted with a partial aggregation (a hot group collapses map-side)
    and expanded back in blocks of ``COPY_BLOCK``, so every copy is kept and none of the
    arrays grows with the number of copies alone.
    """
    cols = ITEM_COLUMNS + LINE_FIELDS
    repeated = repeated_contents(items) if repeated is None else repeated
    keyed = items.select(*cols, _key_of(items).alias("__content"))
    single = keyed.join(repeated, "__content", "left_anti").select(*cols, F.lit(1).cast("bigint").alias("__copy"))
    counted = keyed.join(repeated, "__content", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    blocks = counted.withColumn("__from", F.expr(f"explode(sequence(1L, __copies, {COPY_BLOCK}L))"))
    expanded = blocks.withColumn("__copy", F.expr(f"explode(sequence(__from, least(__copies, __from + {COPY_BLOCK - 1})))"))
    # The usual JSON form of a timestamp ends at milliseconds.
    content = ("to_json(struct(" + ", ".join(name_ref(c) for c in cols)
               + "), map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))")
    parts = [sql_text(ctx.batch_code), str(int(ctx.attempt)), content, "`__copy`"]
    return single.unionByName(expanded.select(*cols, "__copy")).select(
        hashed_id_sql("U", *parts).alias("item_id"),
        hashed_id_sql("L", *parts).alias("line_id"),
        *cols,
    )


def item_lines(items_with_ids: DataFrame) -> DataFrame:
    """Exactly one line per item: type, rounded amount, price, currency and quantity."""
    return items_with_ids.select(
        "line_id", "item_id", "line_type", F.col("amount").cast(ROUNDED_AMOUNT).alias("amount"),
        F.col("line_price").cast(EXACT_AMOUNT).alias("price"), "currency", "quantity",
    )


def lines_of_stored(items: DataFrame) -> DataFrame:
    """The lines of stored items, stamped alike: as :func:`item_lines`, a null quantity counting as 1.

    Both ids are one digest under different letters.
    """
    return items.select(
        F.expr("concat('L', substring(item_id, 2))").alias("line_id"), "item_id", "line_type", F.col("line_amount").alias("amount"),
        F.col("line_price").alias("price"), "currency", F.coalesce("quantity", F.lit(1).cast("bigint")).alias("quantity"),
        "ingested_at", "archive_flag",
    )


def group_hash() -> F.Column:
    """Grouping number: 0 when the six grouping values (null flags and the trimmed
    narrative defaulted to N) are all exactly N, else a number from the grouping text."""
    values = [F.coalesce(c, F.lit("N")) for c in (
        F.col("adhoc_flag"), clean("narrative"), F.col("release_reserve_flag"), F.col("release_waf_flag"),
        F.col("fast_payment_flag"), F.col("case_flag"))]
    all_n = None
    for v in values:
        cond = v == F.lit("N")
        all_n = cond if all_n is None else all_n & cond
    return F.when(all_n, F.lit(0).cast("bigint")).otherwise(md5_prefix_number("hash_string"))


def grouping_keys(items: DataFrame) -> DataFrame:
    """Grouping text and number of each one-off item."""
    return items.select("txn_id", "hash_string", group_hash().alias("group_hash"))


def stamp_outputs(items: DataFrame, ctx: RunContext) -> DataFrame:
    """Storage defaults and run stamps: null flags, narrative and case flag become N, a null
    amount 0; batch, attempt, ingest and creation time, archive flag Y. The grouping
    text keeps its value from before the defaults."""
    defaults = {c: F.coalesce(F.col(c), F.lit("N")) for c in FLAG_COLUMNS + ["narrative", "case_flag"]}
    defaults["amount"] = F.coalesce(F.col("amount"), F.lit(0).cast(ROUNDED_AMOUNT)).cast(ROUNDED_AMOUNT)
    return items.withColumns(defaults).withColumns({
        "batch_code": F.lit(ctx.batch_code),
        "attempt": F.lit(ctx.attempt),
        "ingested_at": ts(ctx.started_at),
        "created_at": ts(ctx.started_at),
        "archive_flag": F.lit("Y"),
    })
