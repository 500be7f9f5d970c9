"""Languages of held-out texts, and the sum over segmentations against all of them one by one."""

import os

import numpy as np
from pyspark.sql import functions as F

from chargeflow.llm.language_id import Segmenter, identify, train
from chargeflow.llm.queries import held_out
from tests.conftest import sf_dir

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_sum_over_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba", b"c"]
    chances = np.array([[0.3, 0.1], [0.2, 0.2], [0.1, 0.3], [0.1, 0.1], [0.2, 0.2], [0.1, 0.1]])

    def total(word, k):
        return 1.0 if not word else sum(chances[i, k] * total(word[len(p):], k) for i, p in enumerate(pieces) if word.startswith(p))

    text = b"abab c, ABA"
    segmenter = Segmenter(pieces)
    starts, stops, word, _ = segmenter.words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    sums = segmenter.forward(starts, stops, chances)
    assert np.allclose(sums[word], [[total(w, k) for k in (0, 1)] for w in (b"abab", b"c", b"aba")])


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "documents.parquet"))
    languages, chances = train(docs.where(~held_out()), WORDS)
    found = identify(docs.where(held_out()), languages, chances, WORDS)
    right, rows = found.agg(F.count_if(F.col("row.lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.95 * rows


def test_odd_texts(spark):
    rows = [(1, "the house and the tree", "en"), (2, "das Haus und der Baum", "de"), (3, None, "en"), (4, "", None), (5, "12 + 3 = !", "en"),
            (6, "x" * 100_000, None), (7, "日本語", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    languages, chances = train(docs.where("doc_id < 5"), WORDS)
    result = identify(docs, languages, chances, WORDS).collect()
    found = {r.row.doc_id: (r.lang_pred, r.score) for r in result}
    assert {tuple(r.row) for r in result} == {(*r, 0.5) for r in rows}
    assert languages == ["de", "en"] and [found[i][0] for i in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= s <= 1 for _, s in found.values()) and found[6][0] in languages and found[7][0] in languages
    nothing = train(docs.limit(0), WORDS)
    assert {r.lang_pred for r in identify(docs, *nothing, WORDS).collect()} == {"und"}
