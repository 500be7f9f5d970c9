"""Find credentials in texts and tell live-looking ones from examples that everybody copies.

How far a value has spread decides: the same value under many owners is a documentation
example or test fixture, one that stays with few owners looks live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.shared import stored, tidy

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "opaque")
SPAN = "kind int, start int, stop int, value bigint"
FOUND = f"id bigint, text_hash bigint, repository string, owner string, spans array<struct<{SPAN.replace(' ', ':').replace(',:', ',')}>>"


def looks_random(value: str, bits: float = 3.5) -> bool:
    """Has digits and both cases of letters, and at least ``bits`` of entropy a character."""
    if not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    shares = (n / len(value) for n in Counter(value).values())
    return -sum(p * math.log2(p) for p in shares) >= bits


def spans_of(text: str) -> list[tuple[int, int, int, str]]:
    """(kind, start, stop, value) of all candidates, by start, then kind.

    ``opaque`` candidates are long random-looking strings that no stronger pattern covers.
    """
    found = [(0, m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(1, m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(2, m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    known = [(start, stop) for _, start, stop, _ in found]
    for m in OPAQUE.finditer(text):
        if looks_random(m[0]) and not any(m.start() < stop and start < m.end() for start, stop in known):
            found.append((3, m.start(), m.end(), m[0]))
    return sorted(found, key=lambda x: (x[1], x[0]))


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", repository: str = "source",
                 owner: str = "source", max_owners: int = 3) -> DataFrame:
    """One row per row of ``docs``: id, text_hash (of its text) and spans by start, then kind.

    A span has kind, start, stop (code points, end exclusive), repositories and owners (how
    many different ones hold its value) and live (at most ``max_owners`` owners). Opaque
    strings are reported only if live; the other kinds always. Null text has no spans, a
    null repository or owner counts as one more of its kind.
    """
    kinds = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("value", pa.int64())])

    @tidy
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "stop": b, "value": int.from_bytes(
                hashlib.sha256(v.encode()).digest()[:8], "big", signed=True)} for k, a, b, v in spans_of(t or "")]
                for t in batch.column("text").to_pylist()]
            kept = ["id", "text_hash", "repository", "owner"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(spans, pa.list_(kinds))], names=[*kept, "spans"])

    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"),
                        F.coalesce(F.col(repository), F.lit("")).alias("repository"),
                        F.coalesce(F.col(owner), F.lit("")).alias("owner"))
    found = stored(texts.mapInArrow(scan, FOUND).withColumn("row", F.monotonically_increasing_id()), "secrets")

    spans = found.select("row", "repository", "owner", F.inline("spans"))
    spread = (spans.select("value", "repository", "owner").distinct().groupBy("value")
              .agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")))
    judged = (spans.join(spread, "value").withColumn("live", F.col("owners") <= max_owners)
              .where(F.col("live") | (F.col("kind") < KINDS.index("opaque"))))
    per_row = judged.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind", "stop", "repositories", "owners", "live"))).alias("spans"))
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    named = F.transform("spans", lambda s: F.struct(
        kind(s).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"),
        s["repositories"].alias("repositories"), s["owners"].alias("owners"), s["live"].alias("live")))
    return (found.select("row", "id", "text_hash").join(per_row, "row", "left")
            .select(F.col("id").alias(id), "text_hash", F.coalesce(named, F.array()).alias("spans")))


def redact(docs: DataFrame, secrets: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each live-looking secret of ``find_secrets`` replaced by ``[kind]``.

    Other text, all other columns and all rows stay as they are. Of rows with one id, each is
    masked by what was found in its own text.
    """
    live = secrets.select(F.col(id).alias("_id"), F.col("text_hash").alias("_hash"), F.filter("spans", lambda s: s["live"]).alias("_spans"))
    live = live.where(F.size("_spans") > 0).dropDuplicates(["_id", "_hash"]).hint("merge")
    # Text before each span that starts past the end of those before it, then the kind's mark.
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda acc, s: F.when(s["start"] >= acc["at"], F.struct(
        F.concat(acc["done"], F.col(text).substr(acc["at"] + 1, s["start"] - acc["at"]),
                 F.lit("["), s["kind"], F.lit("]")).alias("done"), s["stop"].alias("at"))).otherwise(
        F.struct(acc["done"].alias("done"), F.greatest(acc["at"], s["stop"]).alias("at")))
    masked = F.aggregate("_spans", start, step, lambda acc: F.concat(
        acc["done"], F.col(text).substr(acc["at"] + 1, F.length(text))))
    return (docs.join(live, (docs[id] == F.col("_id")) & (F.xxhash64(docs[text]) == F.col("_hash")), "left")
            .withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(masked))
            .select(*docs.columns))
