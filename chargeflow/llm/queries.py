"""Each operation applied to a whole table of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm import (decontamination, language_id, licences, nearest, ngram_join, packing, secret_scan,
                            token_files, url_rules, vector_join, warc)

#: Hosts and path prefixes of the sample rules, with their verdicts.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """The path of a public tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document's shingle set and the component of near copies that it belongs to."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    manifest = warc.write_archives(table(spark, folder, "pages"))
    return warc.read_archives(manifest, payloads=False).drop("payload")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind, all spans, a digest of those found by pattern."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "opaque")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of each page's URL under the sample rules."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is a copy of, and the licence notices among its lines."""
    return licences.find_licences(table(spark, folder, "documents"), licences.known_licences(spark))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of benchmark items, with the place and extent of each."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1024 ids, related ones together."""
    return packing.pack(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokens=False)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in order of id and list what is read back from them."""
    index = token_files.write_token_files(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(index)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near copies of each vector, its component, and whether it stands for it."""
    found = vector_join.linked_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, by inner product."""
    return nearest.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def held_out(id: str = "doc_id"):
    """The third of the documents that no language model learns from."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by models of the labelled documents that aren't held out."""
    docs, words = table(spark, folder, "documents"), tokenizer("byte_bpe_multi_50k.tiktoken")
    languages, chances = language_id.train(docs.where(~held_out()), words)
    return (language_id.identify(docs.select("doc_id", "text"), languages, chances, words)
            .select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score"))
