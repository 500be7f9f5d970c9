"""Pack texts into sequences of a fixed length, related texts together.

Texts are first ordered by their most characteristic words. Each shard of them has a BM25 inverted index of its token ids. A seed document's sequence is
filled with the unused documents that match it best; the last one is cut where the sequence
is full, and its rest stays in the index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.shared import tidy
from chargeflow.llm.tokens import WordEncoder, word_encoder
from chargeflow.llm.topics import by_topic

PIECE = ("id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
         "offset bigint, tokens array<int>")


#: A term in more than this share of a shard's documents is scored by a matrix product, others by their lists.
COMMON = 1 / 8
#: Scores that are worked out at once.
SCORES = 1 << 22


class Index:
    """BM25 scores of a shard's documents for the terms of any of them."""

    def __init__(self, docs: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        sizes = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs)), sizes)
        both, times = np.unique(np.concatenate(docs).astype(np.int64) * len(docs) + owner, return_counts=True)
        term, self.doc = both // len(docs), both % len(docs)
        _, first, number, held = np.unique(term, return_index=True, return_inverse=True, return_counts=True)
        self.first, self.held = first, held
        rarity = np.log(1 + (len(docs) - held + 0.5) / (held + 0.5))
        self.weight = (rarity[number] * times * (k1 + 1) / (times + k1 * (1 - b + b * sizes[self.doc] / sizes.mean()))).astype(np.float32)
        common = held > len(docs) * COMMON
        self.common = np.zeros((len(docs), int(common.sum())), np.float32)
        dense = common[number]
        self.common[self.doc[dense], (np.cumsum(common) - 1)[number[dense]]] = self.weight[dense]
        rare = np.flatnonzero(~dense)
        rare = rare[np.argsort(self.doc[rare], kind="stable")]
        self.terms, self.ends = number[rare], np.cumsum(np.bincount(self.doc[rare], minlength=len(docs)))
        self.size, self.step = len(docs), max(1, SCORES // len(docs))
        self.at, self.block = -1, np.empty(0)

    def scores(self, doc: int) -> np.ndarray:
        """How well each document matches the terms of ``doc``."""
        terms = self.terms[self.ends[doc - 1] if doc else 0:self.ends[doc]]
        held = self.held[terms]
        at = np.arange(held.sum()) + np.repeat(self.first[terms] - np.cumsum(held) + held, held)
        if self.at != doc // self.step:
            # Seeds come in order, so the next ones will need the rest of the block.
            self.at = doc // self.step
            self.block = (self.common[self.at * self.step:(self.at + 1) * self.step] > 0).astype(np.float32) @ self.common.T
        return np.bincount(self.doc[at], self.weight[at], self.size) + self.block[doc % self.step]


def fill(sizes: np.ndarray, neighbours, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length); every id is used once.

    ``neighbours(doc)`` scores all documents. All sequences but the last are full.
    """
    start = np.zeros(len(sizes), np.int64)
    for doc in range(len(sizes)):
        while sizes[doc] - start[doc] >= window:
            yield [(doc, int(start[doc]), window)]
            start[doc] += window
    left, seed = sizes - start, 0
    sequence, room = [], window
    while True:
        while seed < len(sizes) and not left[seed]:
            seed += 1
        if seed == len(sizes):
            break
        room, sequence = window - int(left[seed]), [(seed, int(start[seed]), int(left[seed]))]
        left[seed] = 0
        if room:
            unused = np.flatnonzero(left)
            ranked = unused[np.argsort(-neighbours(seed)[unused], kind="stable")]
            # As many of the best as the window takes.
            for doc in ranked[:int(np.searchsorted(np.cumsum(left[ranked]), room)) + 1].tolist():
                length = min(room, int(left[doc]))
                sequence.append((doc, int(start[doc]), length))
                start[doc] += length
                left[doc] -= length
                room -= length
        yield sequence


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, window: int = 1024, id: str = "doc_id", text: str = "text",
         shard_tokens: int = 1_000_000, tokens: bool = True, keep: bool = True) -> DataFrame:
    """Pieces of documents in sequences of at most ``window`` ids, each document ended by ``end_id``.

    One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset and, if
    ``tokens``, its ids. Null text is an empty document. A shard holds related documents
    of about ``shard_tokens`` ids; only its last sequence may be short. Documents with equal ids
    are packed each for itself. With ``keep``, a worker keeps the tokenizer and the words it has
    met for its next task, about 250 MB; it changes nothing but speed.
    """
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, number = (word_encoder if keep else WordEncoder)(tokenizer, end_id), TaskContext.get().partitionId() << 32
        ids, shard, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal number
            sizes, rows = np.array([len(d) for d in shard]), []
            for sequence in fill(sizes, Index(shard).scores, window):
                offset = 0
                for doc, start, length in sequence:
                    piece = shard[doc][start:start + length]
                    rows.append((ids[doc], start, length, zlib.crc32(piece), len(shard[doc]), number, offset,
                                 piece.astype(np.int32) if tokens else None))
                    offset += length
                number += 1
            kinds = [pa.int64()] * 7 + [pa.list_(pa.int32())]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                              names=[f.split()[0] for f in PIECE.split(", ")])

        for batch in batches:
            for name, found in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                ids.append(name)
                shard.append(found)
                held += len(found)
                if held >= shard_tokens:
                    yield packed()
                    ids, shard, held = [], [], 0
        if shard:
            yield packed()

    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    pieces = by_topic(texts).mapInArrow(run, PIECE)
    return (pieces if tokens else pieces.drop("tokens")).withColumnRenamed("id", id)
