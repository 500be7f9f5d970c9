"""Nearest neighbours by inner product: blocks of queries meet blocks of vectors.

Each pair of blocks is multiplied as 8-bit codes. The length of what rounding took off bounds
how far such a product is from the true one, so that only pairs which can still be among the
nearest are computed again from the original numbers. Each query keeps a heap of its best.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.llm.shared import stored

#: Products of 8-bit codes over so many dimensions are exact in 32-bit floats.
SPAN = 1024
TILE = 2048


class Coded:
    """Vectors as 8-bit codes, with each one's scale, length and length of its rounding error."""

    def __init__(self, rows: np.ndarray) -> None:
        self.scale = np.abs(rows).max(axis=1) / 127
        codes = np.rint(rows / self.scale[:, None])
        self.codes = codes.astype(np.int8)
        self.length = np.linalg.norm(rows, axis=1)
        # A little more than the error, for what doubles themselves round off.
        self.error = np.linalg.norm(rows - codes * self.scale[:, None], axis=1) + self.length * 1e-12


def products(a: Coded, b: Coded, own: slice, other: slice) -> tuple[np.ndarray, np.ndarray]:
    """(estimates, bounds) of the inner products of two tiles: each true one is within its bound."""
    total = np.zeros((len(a.codes[own]), len(b.codes[other])))
    for at in range(0, a.codes.shape[1], SPAN):
        part = slice(at, at + SPAN)
        total += a.codes[own, part].astype(np.float32) @ b.codes[other, part].astype(np.float32).T
    total *= a.scale[own, None]
    total *= b.scale[other]
    bounds = np.stack([a.length[own] + a.error[own], a.error[own]], 1) @ np.stack([b.error[other], b.length[other]])
    return total, bounds


def repeats(rows: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """True where at least ``most`` equal rows have smaller ids."""
    _, group = np.unique(np.ascontiguousarray(rows + 0.0).view(f"V{rows.shape[1] * 8}").ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    first = np.searchsorted(group[order], group[order])
    out = np.zeros(len(ids), bool)
    out[order] = np.arange(len(ids)) - first >= most
    return out


def best_of_blocks(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                   count: int) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """(query id, its ``count`` best pairs of score and negative id) for the queries that have any."""
    # Of equal vectors only the smallest ids can be among the best; one more, since a query may be one of them.
    some = ~repeats(rows, ids, count + 1)
    rows, ids = rows[some], ids[some]
    a, b = Coded(queries), Coded(rows)
    for at in range(0, len(queries), TILE):
        own = slice(at, at + TILE)
        size = len(query_ids[own])
        # The count-th best lower bound of each query so far: nothing that stays below it is needed.
        lower, found = np.full((size, count), -np.inf), []
        for to in range(0, len(rows), TILE):
            other = slice(to, to + TILE)
            estimate, bound = products(a, b, own, other)
            self_ = query_ids[own, None] == ids[other]
            least = np.where(self_, -np.inf, estimate - bound)
            lower = np.partition(np.hstack([lower, least]), -count, axis=1)[:, -count:]
            most = estimate + bound
            x, y = np.nonzero((most >= lower.min(axis=1)[:, None]) & ~self_)
            found.append((x, y + to, most[x, y]))
        x, y, most = (np.concatenate(c) for c in zip(*found, strict=True))
        left = most >= lower.min(axis=1)[x]
        heaps: list[list[tuple[float, int]]] = [[] for _ in range(size)]
        x, y = x[left], y[left]
        for part in range(0, len(x), TILE * 8):
            i, j = x[part:part + TILE * 8], y[part:part + TILE * 8]
            scores = np.einsum("ij,ij->i", queries[own][i], rows[j])
            for query, score, id in zip(i.tolist(), scores.tolist(), ids[j].tolist(), strict=True):
                push = heapq.heappush if len(heaps[query]) < count else heapq.heappushpop
                push(heaps[query], (score, -id))
        yield from ((id, heap) for id, heap in zip(query_ids[own].tolist(), heaps, strict=True) if heap)


def vectors_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(vectors, ids) of rows whose ``vector`` holds doubles of equal number."""
    data = b"".join(table.column("vector").to_pylist())
    return np.frombuffer(data).reshape(table.num_rows, -1), table.column("id").to_numpy()


def nearest(vectors: DataFrame, queries: Column, count: int = 20, id: str = "vec_id", vector: str = "embedding",
            query_block: int = 65_536, row_block: int = 32_768) -> DataFrame:
    """The ``count`` rows with the largest inner products for each row where ``queries`` holds.

    One row per query and neighbour: query_id, rank (from 1), the neighbour's id and score, the
    inner product in double precision; of equal scores the smaller id comes first. All other
    rows are candidates, so the result is exact, and there are fewer than ``count`` only where
    there are fewer candidates. Rows take no part if the id is null or the vector is null, empty,
    zero, holds null or non-finite components or has a squared length beyond the range of
    doubles. Vectors of different lengths aren't compared. Of several rows with one id, the
    vector that sorts first counts.

    A task holds about one block of queries and one of rows, whatever the size of the table.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column("vector"):
                row = np.array(value.as_py() or [], np.float64)
                with np.errstate(over="ignore", under="ignore", invalid="ignore"):
                    square = row @ row
                out.append(row.tobytes() if np.isfinite(square) and square > 1e-300 else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("query"), pa.array(out, pa.binary())],
                                             names=["id", "query", "vector"])

    named = vectors.select(F.col(id).cast("long").alias("id"), F.coalesce(queries, F.lit(False)).alias("query"),
                           F.col(vector).alias("vector"))
    rows = (named.where("id is not null").mapInArrow(clean, "id bigint, query boolean, vector binary")
            .where("vector is not null").groupBy("id").agg(F.max("query").alias("query"), F.min("vector").alias("vector"))
            .withColumn("size", F.length("vector")))
    rows = stored(rows, "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    q, r = (max(1, -(-number // block)) for number, block in ((asked, query_block), (total, row_block)))
    mine = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks).cast("long"))
    every = lambda blocks: F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))
    left = rows.where("query").select("size", mine(q).alias("q"), every(r).alias("r"), "id", "vector")
    right = rows.select("size", every(q).alias("q"), mine(r).alias("r"), "id", "vector")

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if queries.num_rows and rows.num_rows:
            (a, query_ids), (b, ids) = vectors_of(queries), vectors_of(rows)
            out = [(query, -id, score) for query, heap in best_of_blocks(a, query_ids, b, ids, count) for score, id in heap]
        kinds = {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    keys = ["size", "q", "r"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id), "score"))
