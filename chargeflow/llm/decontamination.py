"""Find passages of benchmarks in texts, also where some words were replaced.

Spaced seeds are windows of words of which a fixed mask ignores some. Windows of a text and
of a benchmark item with equal hashes under a mask are hits; around each hit the two are
then compared word by word. Case and punctuation never count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.shared import stored, tidy
from chargeflow.llm.words import NOT_WORD, STEP, WordHasher, mixed

#: Words that count (1) and words that are ignored (0) in a window.
MASKS = ("11101011", "11011101", "1111011")
#: The bits of a fixed 2 MB map that tells most windows without a hit apart before the join.
MAP_BITS = 24


def comparable(text: Column) -> Column:
    """Letters, marks and digits of any script in one case, with spaces for all else; empty for null.

    Sharp s becomes ss, as it does in capitals.
    """
    words = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{M}\p{N}]+", " ")
    return F.replace(F.lower(words), F.lit("ß"), F.lit("ss"))


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the window that begins at each word, as far as a whole window fits."""
    count = len(words) - len(mask) + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, len(mask) * 256 + int(mask, 2), np.uint64)
    for i, kept in enumerate(mask):
        if kept == "1":
            total = (total + words[i:i + count]) * np.uint64(STEP)
    return mixed(total)


def longest_overlap(text: np.ndarray, item: np.ndarray, shift: int, penalty: int = 3) -> tuple[int, int, int]:
    """(start in text, words, equal words) of the best stretch with ``item`` laid at ``shift``.

    Each equal word counts 1, each other one ``-penalty``, so replaced words are borne while
    at least ``penalty`` times as many around them agree.
    """
    a, b = max(0, shift), min(len(text), shift + len(item))
    same = text[a:b] == item[a - shift:b - shift]
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -penalty))])
    rise = sums - np.minimum.accumulate(sums)
    stop = int(rise.argmax())
    start = stop - int(np.argmin(sums[:stop + 1][::-1]))
    return a + start, stop - start, int(same[start:stop].sum())


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for the hashes whose top bits ``table`` (see :func:`bit_map`) has."""
    slot = hashes >> np.uint64(64 - MAP_BITS)
    return table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0


def bit_map(hashes: DataFrame) -> np.ndarray:
    """Which of the 2^24 values of their top bits the hashes (one bigint column) have, a bit for each.

    At most 2^18 rows reach the driver, however many hashes there are.
    """
    slot = F.expr(f"shiftrightunsigned({hashes.columns[0]}, {64 - MAP_BITS})")
    words = (hashes.select(slot.alias("slot")).groupBy(F.expr("cast(slot div 64 as int)").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).collect())
    table = np.zeros(1 << MAP_BITS - 6, np.int64)
    table[[w.word for w in words]] = [w.bits for w in words]
    return table.view(np.uint8)


def _benchmark_seeds(benchmark: DataFrame, item: str, text: str, masks: tuple[str, ...]) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_WORD)
        for batch in batches:
            rows = []
            for first, hashes, counts in hasher.groups(batch.column("text")):
                for i, words in enumerate(np.split(hashes, np.cumsum(counts)[:-1]), first):
                    found = [(seeds(words, m), np.arange(len(words) - len(m) + 1)) for m in masks if len(words) >= len(m)]
                    rows.append({"item": batch.column("item")[i].as_py(), "words": words.astype(np.int64),
                                 "seeds": [{"seed": int(s), "at": int(a)} for ss, at in found
                                           for s, a in zip(ss.astype(np.int64), at, strict=True)]})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("item", pa.int64()), ("words", pa.list_(pa.int64())),
                ("seeds", pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())])))]))

    items = benchmark.select(F.col(item).cast("long").alias("item"), comparable(F.col(text)).alias("text"))
    return stored(items.mapInArrow(hashed, "item bigint, words array<bigint>, seeds array<struct<seed:bigint,at:int>>")
                  .withColumn("entry", F.monotonically_increasing_id()), "benchmark-seeds")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", min_words: int = 13, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """One row per (text, benchmark item) that overlap: id, item, start, words, equal_words.

    An overlap has at least ``min_words`` equal words, or all of an item with fewer (no
    fewer than the shortest mask, since shorter phrases occur everywhere). ``start`` counts
    words. Null and empty texts and items overlap with nothing.
    """
    items = _benchmark_seeds(benchmark, item, item_text, masks)
    known = items.select("entry", F.inline("seeds"))
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(bit_map(known.select("seed")))

    @tidy
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, table = WordHasher(NOT_WORD), shared.value
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for first, hashes, counts in hasher.groups(batch.column("text")):
                ends = np.cumsum(counts)
                for mask in masks:
                    found = seeds(hashes, mask)
                    at = np.flatnonzero(marked(table, found))
                    owner = np.searchsorted(ends, at, "right")
                    keep = at + len(mask) <= ends[owner]
                    at, owner = at[keep], owner[keep]
                    if len(at):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[first + owner]), pa.array(found[at].astype(np.int64)),
                             pa.array((at - ends[owner] + counts[owner]).astype(np.int32))], names=["id", "seed", "place"])

    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    shifts = (texts.select("id", comparable(F.col("text")).alias("text")).mapInArrow(hits, "id bigint, seed bigint, place int").join(known, "seed")
              .select("id", "entry", (F.col("place") - F.col("at")).alias("shift")).distinct())
    shifts = stored(shifts.join(items.select("entry", "item", "words"), "entry")
                    .groupBy("id", "entry", "item", "words").agg(F.collect_set("shift").alias("shifts")), "seed-hits")

    @tidy
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_WORD)
        for batch in batches:
            rows, columns = [], {c: batch.column(c) for c in ("id", "item", "words", "shifts")}
            for first, hashes, counts in hasher.groups(batch.column("text")):
                for i, words in enumerate(np.split(hashes, np.cumsum(counts)[:-1]), first):
                    own = columns["words"][i].values.to_numpy().astype(np.uint64)
                    best = max((longest_overlap(words, own, s) for s in columns["shifts"][i].as_py()), key=lambda x: x[2])
                    if best[2] >= min(min_words, len(own)):
                        rows.append((columns["id"][i].as_py(), columns["item"][i].as_py(), *best))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()), strict=True)],
                    names=["id", "item", "start", "words", "equal_words"])

    # The texts with hits, and few others, are told apart before any text is shuffled.
    wanted = context.broadcast(bit_map(shifts.select(F.xxhash64("id").alias("hash"))))

    def with_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            yield batch.filter(pa.array(marked(wanted.value, hashes)))

    texts = texts.withColumn("hash", F.xxhash64("id")).mapInArrow(with_hits, "id bigint, text string, hash bigint")
    found = texts.join(shifts, "id").select("id", comparable(F.col("text")).alias("text"), "item", "words", "shifts").mapInArrow(
        verify, "id bigint, item bigint, start int, words int, equal_words int")
    return found.withColumnRenamed("id", id).withColumnRenamed("item", item)
