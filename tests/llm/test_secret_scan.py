"""Credentials (all made up for these tests) are found, judged by their spread, and masked."""

import hashlib
import random
import string

from chargeflow.llm.queries import document_secrets
from chargeflow.llm.secret_scan import find_secrets, redact

OWN = "Zk3vQ9xLm2Wp8RtYb5Nc7Hd4"
COPIED = "Ab1Cd2Ef3Gh4Ij5Kl6Mn7Op8"


def docs(spark):
    rows = [(1, f"é password = \"hunter22\" and {OWN}", "a"), (2, "AKIA" + "Q" * 16 + " AKIAQ token: abc", "b"),
            (3, "deadbeef" * 3 + " secret=short", None), (4, None, "c"), (5, "", "c")]
    rows += [(10 + i, f"see {COPIED}, API_KEY=example1", f"s{i}") for i in range(6)]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, kind int, spans string")


def test_spans_and_spread(spark):
    found = {r.doc_id: [(s.kind, s.start, s.stop, s.owners, s.live) for s in r.spans] for r in find_secrets(docs(spark)).collect()}
    assert found[1] == [("assign", 2, 22, 1, True), ("opaque", 28, 52, 1, True)]
    assert found[2] == [("access", 0, 20, 1, True)]
    assert found[3] == [("hex", 0, 24, 1, True)]
    assert found[4] == found[5] == []
    assert found[12] == [("assign", 30, 46, 6, False)]


def test_only_live_secrets_are_masked(spark):
    table = docs(spark)
    found = {r.doc_id: r.text for r in redact(table, find_secrets(table)).collect()}
    assert found[1] == "é [assign]\" and [opaque]"
    assert found[3] == "[hex] secret=short"
    assert found[4] is None and found[5] == ""
    assert found[10] == f"see {COPIED}, API_KEY=example1"


def test_rows_with_one_id_are_masked_each_by_its_own_secrets(spark):
    key = "AKIA" + "R" * 16
    table = spark.createDataFrame([(1, f"{key} here", "a"), (1, f"and a longer way to {key}", "b"), (1, "none", "c")],
                                  "doc_id long, text string, source string")
    assert sorted(r.text for r in redact(table, find_secrets(table)).collect()) == ["[access] here", "and a longer way to [access]", "none"]


def plain_spans(text):
    """Start, kind and end of each base span, found by walking through the text character by character."""
    found, letters = [], set(string.ascii_letters + string.digits)
    names = ("password", "passwd", "secret", "token", "api_key", "apikey")
    at = 0
    while at < len(text):
        if name := next((n for n in names if text[at:at + len(n)].lower() == n), None):
            i = at + len(name)
            i += text[i:i + 1] in ("'", '"')
            while text[i:i + 1] == " ":
                i += 1
            if text[i:i + 1] in (":", "="):
                i += 1
                while text[i:i + 1] == " ":
                    i += 1
                i += text[i:i + 1] in ("'", '"')
                stop = i
                while stop < len(text) and text[stop] in letters | set("+/_.=-"):
                    stop += 1
                if stop > i:
                    found += [(at, 0, stop)] * (stop - i >= 6)
                    at = stop
                    continue
        at += 1
    for kind, first, rest, least in ((1, "AKIA", string.ascii_uppercase + string.digits, 20), (2, "", "0123456789abcdef", 24)):
        at = 0
        while at < len(text):
            stop = at + len(first) if text.startswith(first, at) else at
            while (stop > at or not first) and stop < len(text) and text[stop] in rest:
                stop += 1
            found += [(at, kind, stop)] * (stop - at >= least)
            at = max(stop, at + 1)
    return sorted(found)


def test_listed_spans_equal_a_plain_search(spark, tmp_path):
    # Made-up credentials, whole and broken.
    parts = ["password", "Api_Key", "apikey", "TOKEN", "secret", '"', "'", " ", ":", "=", "hunter22", "abc", "AKIA", "Q1" * 8, "AKIAQ",
             "deadbeef" * 3, "0f", "é", "\n", "😀", "-", "x."]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 25))) for _ in range(800)] + [None, "", "token=" + "a1" * 100_000]
    spark.createDataFrame([(i, t, "s", None) for i, t in enumerate(texts)], "doc_id long, text string, source string, spans int").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in document_secrets(spark, str(tmp_path)).collect()}
    kinds = ("assign", "access", "hex")
    for i, text in enumerate(texts):
        spans = plain_spans(text or "")
        listed = ",".join(f"{kinds[kind]}:{start}:{stop}" for start, kind, stop in spans)
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (text, listed, found[i].spans)
        assert [found[i][f"n_{k}"] for k in kinds] == [sum(s[1] == n for s in spans) for n in range(3)]


def test_no_rows(spark):
    assert find_secrets(docs(spark).limit(0)).collect() == []
