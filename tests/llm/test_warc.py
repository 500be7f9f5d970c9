"""Archives: what is written is read back, and damage is noticed."""

import gzip
import hashlib
import io

import pytest

from chargeflow.llm.warc import read_archives, record_bytes, records_of, write_archives

LONG = "<p>ü</p>" * 30


def test_round_trip_with_revisits(spark):
    rows = [(5, "http://a/\r\n%", LONG), (3, None, LONG), (9, "http://b", LONG), (1, "u", None), (2, "u", "short"),
            (4, "u", "short"), (6, "u", "\r\n\r\nWARC/1.1\r\n" * 40), (7, "u", "x" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")
    found = {r.page_id: r for r in read_archives(write_archives(pages.repartition(3))).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.record_type == "revisit"} == {
        5: ("revisit", 3), 9: ("revisit", 3)}
    for page_id, url, html in rows:
        payload = (html or "").encode()
        record = found[page_id]
        assert (record.url, record.payload_bytes) == (url, len(payload))
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()
        assert record.payload is None if record.record_type == "revisit" else bytes(record.payload) == payload


def test_pages_with_one_id_keep_their_payloads(spark):
    other = LONG.replace("ü", "ä")
    pages = spark.createDataFrame([(1, "a", LONG), (2, "b", LONG), (2, "c", other), (2, "d", LONG), (3, "e", other), (3, "f", "")],
                                  "page_id long, url string, html string")
    found = {r.url: (r.record_type, r.refers_to, r.payload and r.payload.decode()) for r in read_archives(write_archives(pages)).collect()}
    assert found == {"a": ("response", None, LONG), "b": ("revisit", 1, None), "c": ("response", None, other),
                     "d": ("revisit", 1, None), "e": ("revisit", 2, None), "f": ("response", None, b"")}


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages)).collect() == []


def test_damage_is_an_error():
    record = record_bytes(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    assert [r["payload"] for r in records_of(io.BytesIO(gzip.compress(record) * 2))] == [b"payload"] * 2
    # Made-up damage: a changed payload, and a file that ends early.
    with pytest.raises(ValueError, match="digest"):
        list(records_of(io.BytesIO(gzip.compress(record.replace(b"payload\r\n", b"pAyload\r\n")))))
    with pytest.raises(ValueError, match="ends within"):
        list(records_of(io.BytesIO(gzip.compress(record)[:-30])))
