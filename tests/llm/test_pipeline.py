"""The stages in order over a small table: unwanted documents go, the others stay whole."""

import os

from chargeflow.llm.shared import stored
from corpus_pipeline import STAGES, deduplicated, run
from tests.conftest import sf_dir


def test_each_stage_keeps_the_columns_and_clean_documents(spark):
    folder = sf_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0]
    assert docs.select("doc_id").distinct().count() == sizes[-1]


def test_run_packs_all_that_is_left(spark):
    pieces = run(spark, sf_dir("sf0.001"))
    assert pieces.selectExpr("max(offset + length)").first()[0] == 1024


def test_repeated_rows_and_extra_columns(spark):
    rows = [(1, "a b c d e f g", 1), (1, "a b c d e f g", 1), (1, "other words", 2), (2, None, 3), (2, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _hash int")
    kept = deduplicated(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c d e f g", 1), (1, "other words", 2), (2, None, 3)]
    assert deduplicated(spark, docs.limit(0), "").count() == 0
