"""Identify languages by unigram piece models, summed over all segmentations of a word.

The pieces are those of a fixed public vocabulary; each language has its own probabilities
for them. A word's probability is the sum over every way to cut it into pieces, found by the
forward algorithm on many words at once. Each different word of a batch is scored once.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.llm.shared import tidy
from chargeflow.llm.words import NOT_WORD, WordHasher, pieces

#: Longest piece that is used, and where longer words are cut, in bytes.
PIECE_BYTES, WORD_BYTES = 12, 40
SLOT_BITS = 20
#: Words scored at once.
WORDS = 20_000
#: A word character of any script; whether it is a letter is for ``str.isalpha`` to say.
WORD = re.compile(r"[^\W\d_]")


def vocabulary(path: str) -> list[bytes]:
    """The distinct pieces of a rank file (base64 piece and rank a line), in lower case A-Z, without outer spaces."""
    with open(path, "rb") as lines:
        words = {base64.b64decode(line.split()[0]).strip(b" ").lower() for line in lines if line.strip()}
    return sorted(w for w in words | {bytes([b]) for b in range(256)} if 0 < len(w) <= PIECE_BYTES)


class Segmenter:
    """Sums over the segmentations of words into the pieces of a vocabulary."""

    def __init__(self, words: list[bytes]):
        self.hasher = WordHasher(NOT_WORD)
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([0, *map(len, words)])
        self.hasher.spans(data, np.array([0, len(data)]))
        found = self.hasher.hashes(ends[:-1], ends[1:])
        order = np.argsort(found)
        self.known, self.piece = found[order], order.astype(np.int32)
        # Most lookups end at a free slot; the others are searched for.
        self.taken = np.zeros(1 << SLOT_BITS, bool)
        self.taken[found >> np.uint64(64 - SLOT_BITS)] = True
        self.size = len(words)

    def lookup(self, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which ranges are pieces, the number of each such piece)."""
        hashes = self.hasher.hashes(starts, stops)
        maybe = np.flatnonzero(self.taken[hashes >> np.uint64(64 - SLOT_BITS)])
        at = np.minimum(np.searchsorted(self.known, hashes[maybe]), len(self.known) - 1)
        right = self.known[at] == hashes[maybe]
        return maybe[right], self.piece[at[right]]

    def words(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(starts, stops of the different words, longest first, the word at each place, text of each place)."""
        starts, stops, counts = self.hasher.spans(data, ends)
        owner = np.repeat(np.arange(len(counts)), counts)
        pieces_ = np.maximum(1, -(-(stops - starts) // WORD_BYTES))
        if len(pieces_) and pieces_.max() > 1:
            which = np.repeat(np.arange(len(starts)), pieces_)
            part = np.arange(len(which)) - np.repeat(np.cumsum(pieces_) - pieces_, pieces_)
            starts = starts[which] + part * WORD_BYTES
            stops, owner = np.minimum(stops[which], starts + WORD_BYTES), owner[which]
        _, first, word = np.unique(self.hasher.hashes(starts, stops), return_index=True, return_inverse=True)
        order = np.argsort(starts[first] - stops[first], kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return starts[first][order], stops[first][order], rank[word], owner

    def steps(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(from, to, words, pieces): the words that have a piece between two places, by ascending ``from``."""
        sizes = stops - starts
        for i in range(int(sizes.max(initial=0))):
            for j in range(i + 1, min(i + PIECE_BYTES, int(sizes[0])) + 1):
                count = int(np.searchsorted(-sizes, -j, "right"))
                which, piece = self.lookup(starts[:count] + i, starts[:count] + j)
                if len(which):
                    yield i, j, which, piece

    def forward(self, starts: np.ndarray, stops: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """The probability of each word (rows) under each language (columns of ``chances``)."""
        if len(starts) > WORDS:
            return np.concatenate([self.forward(starts[i:i + WORDS], stops[i:i + WORDS], chances)
                                   for i in range(0, len(starts), WORDS)])
        sums = np.zeros((WORD_BYTES + 1, len(starts), chances.shape[1]))
        sums[0] = 1
        for i, j, which, piece in self.steps(starts, stops):
            sums[j, which] += sums[i, which] * chances[piece]
        return sums[stops - starts, np.arange(len(starts))]

    def expected(self, starts: np.ndarray, stops: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece (rows) is expected in words seen ``counts`` times per language (columns).

        Before anything is known of a language, every piece is as likely as any other.
        """
        if len(starts) > WORDS:
            return sum(self.expected(starts[i:i + WORDS], stops[i:i + WORDS], counts[i:i + WORDS])
                       for i in range(0, len(starts), WORDS))
        steps, chance = list(self.steps(starts, stops)), 1 / self.size
        sizes, places = stops - starts, np.arange(len(starts))
        ahead, behind = np.zeros((2, WORD_BYTES + 1, len(starts)))
        ahead[0], behind[sizes, places] = 1, 1
        for i, j, which, _ in steps:
            ahead[j, which] += ahead[i, which] * chance
        for i, j, which, _ in reversed(steps):
            behind[i, which] += behind[j, which] * chance
        out = np.zeros((self.size, counts.shape[1]))
        for i, j, which, piece in steps:
            share = ahead[i, which] * behind[j, which] * chance / behind[0, which]
            for k in range(counts.shape[1]):
                out[:, k] += np.bincount(piece, share * counts[which, k], self.size)
        return out


def train(labelled: DataFrame, vocabulary_file: str, text: str = "text", lang: str = "lang",
          smoothing: float = 0.1) -> tuple[list[str], np.ndarray]:
    """(languages, chances): the probability of each piece (rows) in each language (columns).

    Learns from every row whose text and language aren't null. What reaches the driver is a
    number for each piece and language, however many texts there are.
    """
    words = vocabulary(vocabulary_file)
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    if not languages:
        return [], np.zeros((len(words), 0))

    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter, total = Segmenter(words), np.zeros((len(words), len(languages)))
        for batch in batches:
            label = np.searchsorted(languages, batch.column("lang").to_pylist())
            for first, data, ends in pieces(batch.column("text")):
                starts, stops, word, owner = segmenter.words(data, ends)
                counts = np.bincount(word * len(languages) + label[first + owner],
                                     minlength=len(starts) * len(languages)).reshape(-1, len(languages))
                total += segmenter.expected(starts, stops, counts)
        piece, language = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(total[piece, language])],
                                         names=["piece", "language", "times"])

    found = (rows.mapInArrow(count, "piece bigint, language bigint, times double")
             .groupBy("piece", "language").agg(F.sum("times").alias("times")).toPandas())
    total = np.full((len(words), len(languages)), smoothing)
    total[found.piece, found.language] += found.times
    return languages, total / total.sum(0)


def identify(docs: DataFrame, languages: list[str], chances: np.ndarray, vocabulary_file: str,
             text: str = "text") -> DataFrame:
    """One row per row of ``docs``: row (all its columns), lang_pred, score (its probability among the languages).

    ``und`` with score 0 for null text, text without a letter, and where no language is known.
    Rows keep their columns on the way, so that no join has to bring them back together.
    """
    words = vocabulary(vocabulary_file)
    model = docs.sparkSession.sparkContext.broadcast(chances)

    @tidy
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(words)
        for batch in batches:
            likely, texts = np.zeros((batch.num_rows, len(languages))), batch.column("row").field(place).fill_null("")
            for first, data, ends in pieces(texts):
                starts, stops, word, owner = segmenter.words(data, ends)
                logs = np.log(np.maximum(segmenter.forward(starts, stops, model.value), 1e-300))
                for k in range(len(languages)):
                    likely[first:first + len(ends) - 1, k] += np.bincount(owner, logs[word, k], len(ends) - 1)
            likely = np.exp(likely - likely.max(1, keepdims=True)) if languages else likely
            letters = np.array([bool(languages) and any(m[0].isalpha() for m in WORD.finditer(t.as_py())) for t in texts], bool)
            best = likely.argmax(1) if languages else np.zeros(batch.num_rows, int)
            sure = likely.max(1) / likely.sum(1) if languages else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([languages[b] if l else "und" for b, l in zip(best, letters, strict=True)], pa.string()),
                 pa.array(np.where(letters, sure, 0.0))], names=["row", "lang_pred", "score"])

    place, rows = docs.columns.index(text), docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(score, T.StructType([*rows.schema]).add("lang_pred", "string").add("score", "double"))
