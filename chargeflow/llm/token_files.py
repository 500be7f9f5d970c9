"""Token ids in compact binary files: patched frame-of-reference blocks.

A block holds up to 4096 ids. Its smallest id is subtracted, the rest is packed at a bit
width that covers most of them, and the few larger ones stand in an exception list. An
index of block starts at the end of each file gives access to any range of ids.

Layout, little-endian: ``PFOR1\\n``, the blocks, the index (a uint64 offset for each block),
then uint64 number of ids, uint64 number of blocks. A block: uint32 minimum, uint16 count - 1,
uint8 width, uint16 exceptions, the packed bits, uint16 positions and uint32 values.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.shared import file_system, shared_folder, stored
from chargeflow.llm.tokens import word_encoder

MAGIC = b"PFOR1\n"
BLOCK = 4096
HEAD = struct.Struct("<IHBH")
TAIL = struct.Struct("<QQ")


def pack_block(ids: np.ndarray, percentile: float = 95.0) -> bytes:
    """One block of 1 to 4096 ids (uint32), packed at the width of the given percentile."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype(np.uint32)
    width = int(np.percentile(rest, percentile, method="higher")).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = (rest[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return (HEAD.pack(low, len(ids) - 1, width, len(over)) + np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()
            + over.astype("<u2").tobytes() + rest[over].astype("<u4").tobytes())


def unpack_block(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that begins at ``at``."""
    low, last, width, exceptions = HEAD.unpack_from(data, at)
    count, at = last + 1, at + HEAD.size
    size = (count * width + 7) // 8
    rest = np.zeros(count, np.uint32)
    if width:
        bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width, bitorder="little")
        rest = (bits.reshape(count, width).astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(1, dtype=np.uint32)
    at += size
    where = np.frombuffer(data, "<u2", exceptions, at)
    rest[where] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return rest + np.uint32(low)


class TokenWriter:
    """Writes ids to a stream, block by block."""

    def __init__(self, stream, percentile: float = 95.0):
        self.stream, self.percentile = stream, percentile
        self.starts: list[int] = []
        self.waiting: list[np.ndarray] = []
        self.held = self.ids = 0
        stream.write(MAGIC)
        self.at = len(MAGIC)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        self.ids += len(ids)
        if self.held >= 16 * BLOCK:
            self._flush(self.held // BLOCK * BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.uint32)
        for i in range(0, count, BLOCK):
            block = pack_block(ids[i:min(i + BLOCK, count)], self.percentile)
            self.starts.append(self.at)
            self.stream.write(block)
            self.at += len(block)
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._flush(self.held)
        self.stream.write(np.array(self.starts, "<u8").tobytes() + TAIL.pack(self.ids, len(self.starts)))
        self.stream.close()


class TokenReader:
    """Reads ranges of ids from a seekable file, through its index of block starts."""

    def __init__(self, file, size: int):
        self.file = file
        file.seek(size - TAIL.size)
        self.ids, blocks = TAIL.unpack(file.read(TAIL.size))
        end = size - TAIL.size - 8 * blocks
        file.seek(end)
        self.starts = np.append(np.frombuffer(file.read(8 * blocks), "<u8"), np.uint64(end)).astype(np.int64)

    def read(self, start: int, count: int) -> np.ndarray:
        if not count:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, (start + count - 1) // BLOCK
        self.file.seek(int(self.starts[first]))
        data = self.file.read(int(self.starts[last + 1] - self.starts[first]))
        ids = [unpack_block(data, int(self.starts[b] - self.starts[first])) for b in range(first, last + 1)]
        return np.concatenate(ids)[start - first * BLOCK:start - first * BLOCK + count]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text",
                      folder: str | None = None, percentile: float = 95.0) -> DataFrame:
    """Encode texts and write their ids, each followed by ``end_id``, in ascending id order.

    Returns the index of documents: id, path, part, first (ids before it in its file) and
    count. Files are ordered by ``part``, and no two share an id range. Null text is empty;
    rows with equal ids stay together, in any order; null ids come first.
    """
    folder = folder or shared_folder(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get()
        encoder, writer, path = word_encoder(tokenizer, end_id), None, ""
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                path = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.pfor"
                system, inner = file_system(path)
                system.create_dir(inner.rpartition("/")[0], recursive=True)
                writer = TokenWriter(system.open_output_stream(inner), percentile)
            first, counts = writer.ids, []
            for ids in encoder.encode(batch.column("text")):
                writer.add(ids)
                counts.append(len(ids))
            counts = np.array(counts, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([path] * len(counts)), pa.array([task.partitionId()] * len(counts), pa.int32()),
                 pa.array(first + np.cumsum(counts) - counts), pa.array(counts)],
                names=["id", "path", "part", "first", "count"])
        if writer is not None:
            writer.close()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
               .repartitionByRange(parts, "id").sortWithinPartitions("id"))
    index = ordered.mapInArrow(write, "id bigint, path string, part int, first bigint, count bigint")
    return stored(index, "token-index").withColumnRenamed("id", id)


def read_token_files(index: DataFrame, id: str = "doc_id") -> DataFrame:
    """Read every document of the index back: id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, over all files. Sizes of files are
    summed on the driver, a row for each file; ids are read where the tasks run.
    """
    spark = index.sparkSession
    files = index.groupBy("part", "path").agg(F.sum("count").alias("ids")).orderBy("part").collect()
    before = np.cumsum([0] + [f.ids for f in files])
    starts = spark.createDataFrame([(f.path, int(n)) for f, n in zip(files, before, strict=False)],
                                   "path string, before bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            sums = []
            for name, first, count in zip(*(batch.column(c).to_pylist() for c in ("path", "first", "count")), strict=True):
                if name != path:
                    system, inner = file_system(name)
                    path, reader = name, TokenReader(system.open_input_file(inner), system.get_file_info(inner).size)
                sums.append(zlib.crc32(reader.read(first, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("start"), batch.column("count"),
                                              pa.array(sums, pa.int64())], names=["id", "start", "n_tokens", "ids_crc32"])

    rows = index.join(starts, "path").select(F.col(id).alias("id"), "path", "first", "count",
                                             (F.col("before") + F.col("first")).alias("start"))
    return (rows.mapInArrow(read, "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
            .withColumnRenamed("id", id))
