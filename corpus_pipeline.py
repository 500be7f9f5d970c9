"""From raw documents to packed training sequences, in stages that are each written and read again.

Every stage takes (spark, docs, folder), where ``docs`` has the columns of ``documents``, and
works on all that the one before kept. The last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm import decontamination, language_id, ngram_join, packing, secret_scan
from chargeflow.llm.queries import held_out, table, tokenizer
from chargeflow.llm.shared import stored

#: Least probability of the predicted language for a document to stay.
MIN_SCORE = 0.5


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the models know; those without letters or a clear language go."""
    words = tokenizer("byte_bpe_multi_50k.tiktoken")
    languages, chances = language_id.train(docs.where(~held_out()), words)
    found = language_id.identify(docs, languages, chances, words)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_SCORE)).select("row.*")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each id and text. Only rows whose id and text repeat are shuffled whole."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    # Stored, so that its size is known before the join is planned: mostly it is empty.
    repeated = stored(keyed.groupBy("_key").count().where("count > 1").select("_key"), "repeats")
    once = keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return keyed.join(repeated, "_key", "left_anti").unionByName(once).select(*docs.columns)


def deduplicated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Of rows with one id and text, one stays. Different texts are expected to have different ids:
    where one of them is a near copy, all rows of its id go.
    """
    docs = without_repeats(docs)
    found = ngram_join.near_duplicates(docs)
    return docs.join(found.where("doc_id <> component_id").select("doc_id").hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    leaks = decontamination.find_leaks(docs, table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def redacted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with live-looking secrets masked."""
    return secret_scan.redact(docs, secret_scan.find_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as pieces of training sequences, with their token ids."""
    return packing.pack(docs, tokenizer("byte_bpe_50k.json"), keep=False)


STAGES = [("language", identified), ("near copies", deduplicated), ("benchmarks", decontaminated),
          ("secrets", redacted), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
