"""Order texts so that related ones are near each other, by their most characteristic words.

A word weighs as much as in BM25. The words of all texts are counted in a table of a fixed
size; words that share a slot there count as one, which changes nothing but the order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.shared import stored, tidy
from chargeflow.llm.words import NOT_WORD, WordHasher

SLOT_BITS = 20
#: Finest difference between two weights.
GRAIN = 1 / 1024


def word_counts(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, slot, times) of the different words of each text."""
    both = np.repeat(np.arange(len(counts)) << SLOT_BITS, counts) | (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    both.sort()
    first = np.flatnonzero(np.diff(both, prepend=-1))
    return both[first] >> SLOT_BITS, both[first] & ((1 << SLOT_BITS) - 1), np.diff(first, append=len(both))


def topic_keys(hashes: np.ndarray, counts: np.ndarray, rarity: np.ndarray, mean: float, k1: float = 1.2, b: float = 0.75) -> np.ndarray:
    """The three weightiest words of each text in one number, the weightiest first; 0 for none.

    Words with a ``rarity`` of 0 relate a text to no other and don't count.
    """
    text, slot, times = word_counts(hashes, counts)
    weight = rarity[slot] * times * (k1 + 1) / (times + k1 * (1 - b + b * counts[text] / mean))
    text, slot, weight = (x[weight > 0] for x in (text, slot, weight))
    ranked = np.sort((text << 40) | ((1 << 20) - 1 - np.minimum(weight / GRAIN, (1 << 20) - 1).astype(np.int64) << SLOT_BITS) | slot)
    stops = np.searchsorted(ranked >> 40, np.arange(len(counts)), "right")
    starts, keys = np.append(0, stops[:-1]), np.zeros(len(counts), np.int64)
    for i in range(3):
        has = starts + i < stops
        keys[has] |= (ranked[starts[has] + i] & ((1 << SLOT_BITS) - 1)) << SLOT_BITS * (2 - i)
    return keys


def by_topic(docs: DataFrame, least: int = 1000) -> DataFrame:
    """``docs`` (id bigint, text string) in ranges of related texts, sorted within each.

    Only words of at least ``least`` texts, or a tenth of all, count: groups by rarer ones are
    small and would lie among unrelated texts. Texts with equal words are told apart by id, so
    that no range must hold all of them.
    """
    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, texts, words = WordHasher(NOT_WORD), np.zeros(1 << SLOT_BITS, np.int64), 0, 0
        for batch in batches:
            texts += batch.num_rows
            for _, hashes, counts in hasher.groups(batch.column("text")):
                words += len(hashes)
                held += np.bincount(word_counts(hashes, counts)[1], minlength=len(held))
        slots = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(slots, [-1, -2])), pa.array(np.append(held[slots], [texts, words]))], names=["slot", "held"])

    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    found = docs.select("text").mapInArrow(count, "slot bigint, held bigint").groupBy("slot").agg(F.sum("held").alias("held")).toArrow()
    slots, held = (found.column(c).to_numpy() for c in ("slot", "held"))
    texts, words = (int(held[slots == s].sum()) for s in (-1, -2))
    shared = (slots >= 0) & (held >= max(2, min(least, texts // 10)))
    rarity = np.zeros(1 << SLOT_BITS, np.float32)
    rarity[slots[shared]] = np.log(1 + (texts - held[shared] + 0.5) / (held[shared] + 0.5))
    table, mean = docs.sparkSession.sparkContext.broadcast(rarity), max(1, words) / max(1, texts)

    @tidy
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_WORD)
        for batch in batches:
            keys = [topic_keys(hashes, counts, table.value, mean) for _, hashes, counts in hasher.groups(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*keys, np.empty(0, np.int64)]))], names=["id", "text", "topic"])

    order = [F.col("topic"), F.xxhash64("id")]
    # Stored, so that finding the ranges reads two numbers a text.
    texts = stored(docs.mapInArrow(keyed, "id bigint, text string, topic bigint"), "topics")
    return texts.repartitionByRange(*order).sortWithinPartitions(*order).drop("topic")
