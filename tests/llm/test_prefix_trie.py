"""The trie's nodes against all prefixes of all conversations."""

from collections import Counter
from itertools import chain

from chargeflow.llm.digests import line_digests
from chargeflow.llm.prefix_trie import NODE, build_trie


def test_same_as_all_prefixes(spark):
    # Made-up turns, a letter each; None stands for an empty text, and 7 has no turns.
    told = {1: "ab", 2: "abc", 3: "abc", 4: "abd", 5: "x", 6: "", 9: "ab", 12: ["a", None], **{i: "abce" for i in range(20, 60)}}
    rows = [(c, i, "user", t and t + " two", "extra") for c, turns in told.items() for i, t in enumerate(turns)] + [(None, 0, "user", "a", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    trie = build_trie(turns, spark.createDataFrame([(c,) for c in told], "conv_id long"))
    found = {(r.depth, r.conv_id): tuple(r)[4:] for r in trie.nodes.select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()}
    told = {c: tuple(turns) for c, turns in told.items()}
    count = Counter(chain.from_iterable((t[:d] for d in range(len(t) + 1)) for t in told.values()))
    first = lambda node: min(c for c, t in told.items() if t[:len(node)] == node)
    wanted = {}
    for node in count:
        below = [n for n in count if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in count if m)]
        saved = sum((count[n] - 1) * (2 if n[-1] else 0) for n in below if n)
        children = sum(m[:-1] == node for m in count if m)
        wanted[len(node), first(node)] = (first(node[:-1]) if node else None, count[node], children, len(leaves), saved)
    assert found == wanted
    assert trie.ends.count() == len(told)
    ends = line_digests(trie.ends, NODE, ["conv_id"], "conv_id", ",", "digest")
    assert ends.count() == len(set(told.values()))


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    trie = build_trie(turns)
    assert trie.nodes.count() == trie.ends.count() == 0
