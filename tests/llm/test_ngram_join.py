"""Near-copy components against a comparison of all pairs."""

import itertools
import random
import re

from chargeflow.llm.graph import components
from chargeflow.llm.ngram_join import near_duplicates


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    lower = {c: c + 32 for c in range(65, 91)}
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_same_as_comparing_all_pairs(spark):
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {0: None, 1: "", 2: " \t\n", 3: "One two", 4: "one TWO", 5: "one two three", 6: "É é", 7: "é É"}
    for base in range(12):
        words = pick.choices(vocabulary, k=pick.choice([4, 6, 30, 120, 900]))
        for _ in range(pick.choice([1, 3, 14])):
            copy = list(words)
            for _ in range(pick.randint(0, 1 + len(words) // 25)):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts[len(texts) * 7 - base] = pick.choice([" ", "\n"]).join(copy)
    rows = [(i, t, "x", 0) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, grams int").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == expected(texts)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (300, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 300: 200}
