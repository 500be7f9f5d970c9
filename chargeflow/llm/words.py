"""Hashes of words and word shingles of many texts at once, on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd 64-bit multipliers; any others give other hashes of the same quality.
STEP = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)
BYTES = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ^ np.uint64(0x2545F4914F6CDD1D)
LOWER = np.arange(256)
LOWER[65:91] += 32
VALUES = BYTES[LOWER]
#: Space and U+0009 to U+000D part words.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: For words without their punctuation: every ASCII character but letters and digits parts them.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
PIECE = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over all bits of the result."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, where each text ends, after a 0) of successive groups of whole texts of about 1 MB."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + PIECE, "right")) - 1)
        yield at, data[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to


class WordHasher:
    """Hashes the words of texts; A-Z and a-z count as equal, the bytes in ``gaps`` part words."""

    def __init__(self, gaps: np.ndarray = SPACE) -> None:
        self.size, self.gaps = 0, gaps

    def _grow(self, size: int) -> None:
        if size > self.size:
            self.size = max(size, PIECE + PIECE // 4)
            self.up = _powers(STEP, self.size + 1)
            self.down = _powers(pow(STEP, -1, 1 << 64), self.size + 1)

    def groups(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first text, hashes, word count of each text) of successive groups of texts of about 1 MB."""
        for at, data, ends in pieces(texts):
            starts, stops, counts = self.spans(data, ends)
            yield at, self.hashes(starts, stops), counts

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges of the data that ``spans`` saw last; equal bytes have equal hashes."""
        return mixed((self.total[stops] - self.total[starts]) * self.down[starts])

    def spans(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, stops, word count of each text) of the words of texts that end at ``ends[1:]``."""
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~self.gaps[data]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        cuts = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
        first[cuts] |= inside[1:-1][cuts]
        last[cuts - 1] |= inside[1:-1][cuts - 1]
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        self._grow(len(data))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[data] * self.up[:len(data)], out=self.total[1:])
        return starts, stops, np.diff(np.searchsorted(starts, ends))


def shingle_sets(hashes: np.ndarray, counts: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, number for each text): distinct shingle hashes, ascending within each text.

    A text with fewer words than a shingle has its whole sequence as the only one.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    weights = _powers(STEP ^ 0x5A5A5A5A5A5A5A5A | 1, words + 1)[1:]
    padded = np.append(hashes, np.zeros(words, np.uint64))
    sums = sum((padded[i:i + len(hashes)] * weights[i] for i in range(words)), np.zeros(len(hashes), np.uint64))
    short = np.flatnonzero((counts > 0) & (counts < words))
    for i in short:
        own = hashes[starts[i]:ends[i]]
        sums[starts[i]] = (own * weights[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), sizes)
    offset = np.cumsum(sizes) - sizes
    out = mixed(sums[starts[owner] + np.arange(len(owner)) - offset[owner]])
    for a, b in zip(offset, offset + sizes, strict=True):
        out[a:b].sort()
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[keep], np.bincount(owner[keep], minlength=len(counts))
