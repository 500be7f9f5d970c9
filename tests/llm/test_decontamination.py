"""Benchmark passages are found exactly, with replaced words, and nowhere else."""

import random

from chargeflow.llm.decontamination import find_leaks


def test_planted_passages(spark):
    pick = random.Random(3)
    words = lambda n: [f"v{pick.randrange(5000)}" for _ in range(n)]
    items = {i: words(40) for i in range(20)} | {20: words(9), 21: ["too", "short"]}
    texts = {i: words(300) for i in range(60)}
    leaks = set()
    for i in range(0, 20):
        passage = list(items[i]) if i % 2 else [w if k % 9 else "other" for k, w in enumerate(items[i])]
        texts[i][50:50] = passage[5:] if i % 3 else passage
        leaks.add((i, i))
    texts[30][200:200] = items[20]
    leaks.add((30, 20))
    texts[31][7:7] = items[4][:10]  # too little of an item
    texts[32][0:0] = ["too", "short"]
    rows = [(i, ", ".join(t).upper(), i) for i, t in texts.items()] + [(90, None, 0), (91, "", 0), (92, "a b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, entry int")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(50, None), (51, "")], "item_id long, text string")
    found = find_leaks(docs, tests).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaks and len(found) == len(leaks)
    assert next((r.start, r.words, r.equal_words) for r in found if r.doc_id == 3) == (50, 40, 40)
    assert find_leaks(docs.limit(0), tests).count() == find_leaks(docs, tests.limit(0)).count() == 0


def test_case_and_punctuation_of_any_script(spark):
    # Made-up passages.
    accented = " ".join(f"{a}{b}" for a in ("é", "straße", "žluť", "ñandú") for b in ("à", "ö", "ий", "ως"))
    phrases = [chr(0x4E00 + 7 * i) + chr(0x5E00 + 11 * i) for i in range(16)]
    docs = spark.createDataFrame([(1, f"Before. {accented.upper()} After."), (2, "、".join(phrases) + "。"), (3, "«" + accented.replace(" ", "» «") + "»")],
                                 "doc_id long, text string")
    tests = spark.createDataFrame([(1, accented), (2, ",".join(phrases))], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.start, r.equal_words) for r in find_leaks(docs, tests).collect())
    assert found == [(1, 1, 1, 16), (2, 2, 0, 16), (3, 1, 0, 16)]
