"""Web archives (WARC 1.1): one gzip member per record, written and read by Spark tasks.

A page's payload is stored once: of pages with equal payloads, the one with the smallest
id holds it as a ``response`` record and the others point to it with ``revisit`` records.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.shared import file_system, shared_folder, stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, records bigint, bytes bigint"
RECORD = ("page_id bigint, url string, record_type string, payload binary, payload_bytes bigint, "
          "payload_digest string, refers_to bigint")
READ_BYTES = 1 << 18
BATCH_BYTES = 1 << 24


def payload_digest() -> Column:
    return F.sha2(F.encode(F.coalesce("html", F.lit("")), "UTF-8"), 256)


def payload_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """(page_id, digest, refers_to) of each page whose payload a page with a smaller id has too.

    Payloads under ``min_bytes`` are never shared. Only digests are shuffled.
    """
    digests = pages.select("page_id", payload_digest().alias("digest"), F.octet_length("html").alias("n"))
    digests = digests.where((F.col("n") >= min_bytes) & F.col("page_id").isNotNull()).drop("n")
    firsts = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    return (digests.join(firsts, "digest").where("page_id > refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record; a revisit (``refers_to`` given) has no payload of its own."""
    digest = hashlib.sha256(payload).hexdigest()
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    block = b""
    if refers_to is None:
        block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                 f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, min_bytes: int = 100,
                   date: str = "1970-01-01T00:00:00Z", level: int = 4) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the manifest.

    The manifest (path, records, bytes) lists the finished files; a retried task writes a
    new file, and only the file of the attempt that succeeded is listed. Null html is an
    empty payload. Columns besides the three are ignored; no pages give no files. Rows with
    equal page ids have a record each, and each payload is stored whatever its page's id is.
    """
    folder = folder or shared_folder(pages.sparkSession, "archives")
    rows = pages.select("page_id", "url", "html", payload_digest().alias("digest"))
    rows = rows.join(payload_revisits(pages, min_bytes), ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path, out, records = None, "", None, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in
                                                       ("page_id", "url", "html", "refers_to")), strict=True):
                if out is None:
                    system, path = file_system(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path, compression=None)
                member = zlib.compressobj(level, wbits=31)
                record = record_bytes(page_id, url, (html or "").encode(), refers_to, date)
                out.write(member.compress(record) + member.flush())
                records += 1
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"],
                                              "records": [records], "bytes": [size]})

    return stored(rows.mapInArrow(write, MANIFEST), "manifest")


class _Members:
    """Bytes of a stream of gzip members, decompressed as they are asked for."""

    def __init__(self, stream):
        self.stream, self.member, self.raw, self.ready = stream, zlib.decompressobj(wbits=31), b"", bytearray()

    def more(self) -> bool:
        """Decompress a further piece; False at the end of the file."""
        if self.member.eof:
            self.raw, self.member = self.member.unused_data, zlib.decompressobj(wbits=31)
        self.raw = self.raw or self.stream.read(READ_BYTES)
        if not self.raw:
            return False
        self.ready += self.member.decompress(self.raw, READ_BYTES)
        self.raw = self.member.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes | None:
        """The bytes before ``mark``, which is taken too; None at a clean end of the file."""
        start = 0
        while (at := self.ready.find(mark, start)) < 0:
            start = max(0, len(self.ready) - len(mark) + 1)
            if not self.more():
                if self.ready:
                    raise ValueError("the archive ends within a record")
                return None
        found = bytes(self.ready[:at])
        del self.ready[: at + len(mark)]
        return found

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self.more():
                raise ValueError("the archive ends within a record")
        found = bytes(self.ready[:size])
        del self.ready[:size]
        return found


def records_of(stream) -> Iterator[dict]:
    """Read an archive in order, a record at a time; raises ValueError where it is damaged."""
    members = _Members(stream)
    while (head := members.until(b"\r\n\r\n")) is not None:
        version, *lines = head.decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        block = members.take(int(fields["content-length"]))
        if members.take(4) != b"\r\n\r\n":
            raise ValueError("a record doesn't end where its length says")
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        payload = None
        if fields["warc-type"] == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            if hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
        number = lambda name: int(v) if (v := fields.get(name, "").strip("<>").rpartition(":")[2]) else None
        url = fields.get("warc-target-uri")
        yield {"page_id": number("warc-record-id"), "record_type": fields["warc-type"], "payload": payload,
               "url": url and url.replace("%0D", "\r").replace("%0A", "\n").replace("%25", "%"),
               "payload_bytes": int(fields["x-payload-length"]), "payload_digest": digest,
               "refers_to": number("warc-refers-to")}


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the files that ``manifest`` lists, each checked against its digest.

    ``payloads=False`` leaves the payload column null; the payloads are verified all the same.
    """
    names = [field.split()[0] for field in RECORD.split(", ")]
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            system, inner = file_system(path)
            with system.open_input_stream(inner, compression=None) as stream:
                rows, size = [], 0
                for record in records_of(stream):
                    record["payload"] = record["payload"] if payloads else None
                    rows.append(record)
                    size += len(record["payload"] or b"") + 200
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("path").repartition(parts).mapInArrow(read, RECORD).select(*names)
