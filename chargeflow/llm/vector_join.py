"""Exact cosine join of vectors: subspaces find the candidates, full vectors decide.

Unit vectors at a cosine of ``c`` or more have a squared distance of at most 2 - 2c. After a
rotation that spreads it over all dimensions, the dimensions are split into blocks; by the
pigeonhole principle, a linked pair stays within its share of that distance in one block at
least. Each block is joined by ranges of its first dimension. A pair is counted in the first
block that finds it, and decided by the vectors as they were before the rotation; tasks return
sums and spanning links, never pairs.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.graph import components
from chargeflow.llm.shared import stored

TILE = 1024


@lru_cache(4)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of ``size`` dimensions."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each a[i] and b[i]; ``root`` names each node's group by its first node."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (higher := root[root]).tobytes() != root.tobytes():
            root = higher
    return root


def link_tiles(home_units: np.ndarray, guest_units: np.ndarray, block: int, blocks: int,
               cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs (home, guest) that ``block`` is the first to find, tile by tile."""
    turn = rotation(home_units.shape[1])
    # Row by row, so that a vector is the same to the last bit in every task.
    home, guests = (np.stack([unit @ turn for unit in units]) for units in (home_units, guest_units))
    budget = (2 - 2 * cosine) / blocks + 1e-9
    cuts = np.linspace(0, home.shape[1], blocks + 1).astype(int)
    own = slice(cuts[block], cuts[block + 1])
    near = lambda a, b, part: ((a[:, part] - b[:, part]) ** 2).sum(1) <= budget
    for i, j in itertools.product(range(0, len(home), TILE), range(0, len(guests), TILE)):
        a, b = home[i:i + TILE, own].astype(np.float32), guests[j:j + TILE, own].astype(np.float32)
        # |a - b|^2 <= budget, as a bound on the product a.b
        least = ((a * a).sum(1)[:, None] + (b * b).sum(1) - np.float32(budget + 1e-5)) / 2
        x, y = np.nonzero(a @ b.T >= least)
        x, y = x + i, y + j
        found = near(home[x], guests[y], own)
        x, y = x[found], y[found]
        found = np.einsum("ij,ij->i", home_units[x], guest_units[y]) >= cosine
        x, y = x[found], y[found]
        for before in range(block):
            if len(x):
                found = ~near(home[x], guests[y], slice(cuts[before], cuts[before + 1]))
                x, y = x[found], y[found]
        if len(x):
            yield x, y


Cell = tuple[int, int, int]


class Deal:
    """Which tasks get a vector, given how many vectors each cell holds.

    The vectors at home in a cell meet its guests: those at home there or in the next cell.
    Both are cut into chunks of about ``chunk``, and each task gets one chunk of either.
    """

    def __init__(self, held: dict[Cell, int], chunk: int) -> None:
        parts = lambda count: -(-count // chunk)
        self.homes = {cell: parts(count) for cell, count in held.items()}
        self.guests = {(*at, cell): parts(count + held.get((*at, cell + 1), 0)) for (*at, cell), count in held.items()}

    def tasks(self, cell: Cell, node: int) -> Iterator[tuple[int, int, int, int, int, int]]:
        """(dimensions, block, cell, chunk at home, chunk of guests, role): 0 at home, 1 guest, 2 guest from the next cell."""
        for other in range(self.guests[cell]):
            yield *cell, node % self.homes[cell], other, 0
        for role, place in ((1, cell), (2, (*cell[:2], cell[2] - 1))):
            for other in range(self.homes.get(place, 0)):
                yield *place, other, node % self.guests[place], role


def linked_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", cosine: float = 0.9,
                   blocks: int = 4, chunk: int = 100_000) -> DataFrame:
    """One row per id of ``vectors``: id, n_links, component_id.

    ``n_links`` counts the other rows at a cosine of ``cosine`` or more, ``component_id`` is
    the smallest id that links reach. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of different lengths. Equal
    vectors are compared once. Of rows with one id, a single vector that can link counts, the
    same in each run.
    Vectors are counted by cell first. A cell of up to ``chunk`` vectors is one task's; a fuller
    one is dealt out in pairs of chunks, so that a task holds at most about two of them.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, units = [], []
            for value in batch.column("vector"):
                row = np.array(value.as_py() or [], np.float64)
                norm = np.linalg.norm(row / (np.abs(row).max() or 1)) * np.abs(row).max() if len(row) and np.isfinite(row).all() else 0
                marks.append(hashlib.blake2b(row.tobytes(), digest_size=16).digest() if norm else None)
                units.append((row / norm).tobytes() if norm else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks, pa.binary()), pa.array(units, pa.binary())],
                                             names=["id", "digest", "unit"])

    rows = stored(vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
                  .mapInArrow(digests, "id bigint, digest binary, unit binary")
                  .groupBy("id").agg(F.max(F.struct("digest", "unit")).alias("vector")).select("id", "vector.*"), "vectors")
    classes = rows.where("digest is not null").groupBy("digest").agg(F.min("id").alias("class"), F.count("*").alias("copies"))
    classes = stored(classes, "classes")

    def cells(unit: bytes) -> Iterator[Cell]:
        """(dimensions, block, cell) of a vector in each block."""
        row = np.frombuffer(unit)
        size, parts = len(row), min(blocks, len(row))
        width = ((2 - 2 * cosine) / parts) ** 0.5 * (1 + 1e-6) + 1e-9
        for block, first in enumerate(np.linspace(0, size, parts + 1).astype(int)[:-1]):
            yield size, block, int(np.floor(row @ rotation(size)[:, first] / width))

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter(cell for batch in batches for unit in batch.column("unit").to_pylist() for cell in cells(unit))
        columns = zip(*((*cell, n) for cell, n in held.items()), strict=True) if held else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["size", "block", "cell", "held"])

    unique = stored(rows.join(classes, "digest").where("id = class").select("class", "copies", "unit"), "units")
    # A few cells for each block and length of vector, however many vectors there are.
    counted = (unique.select("unit").mapInArrow(count_cells, "size bigint, block bigint, cell bigint, held bigint")
               .groupBy("size", "block", "cell").agg(F.sum("held").alias("held")).collect())
    plan = Deal({(c.size, c.block, c.cell): c.held for c in counted}, chunk)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(*task, node, copies, unit)
                   for node, copies, unit in zip(*(batch.column(c).to_pylist() for c in ("class", "copies", "unit")), strict=True)
                   for cell in cells(unit) for task in plan.tasks(cell, node)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)] if out else
                                             [pa.array([], pa.int64())] * 8 + [pa.array([], pa.binary())], names=names)

    names = ["size", "block", "cell", "chunk", "other", "role", "node", "copies", "unit"]

    def compare(key: tuple[pa.Scalar, ...], group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, block = key[0].as_py(), key[1].as_py()
        table = pa.Table.from_batches(list(group)).combine_chunks()
        role, node, copies = (table.column(c).to_numpy() for c in ("role", "node", "copies"))
        units = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(-1, size)
        home, guests = np.flatnonzero(role == 0), np.flatnonzero(role > 0)
        if not len(home) or not len(guests):
            return
        names_, place = np.unique(node, return_inverse=True)
        links, root = np.zeros(len(names_), np.int64), np.arange(len(names_))
        for x, y in link_tiles(units[home], units[guests], block, min(blocks, size), cosine):
            x, y = home[x], guests[y]
            once = (role[y] == 2) | (node[x] < node[y])
            x, y = x[once], y[once]
            links += np.bincount(place[x], copies[y], len(links)).astype(np.int64)
            links += np.bincount(place[y], copies[x], len(links)).astype(np.int64)
            root = merge(root, place[x], place[y])
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(names_[some]), pa.array(links[some]), pa.array(names_[root[some]])],
                                         names=["node", "links", "root"])

    found = stored(unique.mapInArrow(deal, ", ".join(f"{c} bigint" for c in names[:-1]) + ", unit binary")
                   .groupBy(*names[:5]).applyInArrow(compare, "node bigint, links bigint, root bigint"), "vector-links")
    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    per_class = (classes.join(counts, F.col("class") == counts["node"], "left").drop("node")
                 .join(joined, F.col("class") == joined["node"], "left")
                 .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "class").alias("component")))
    return (rows.select("id", "digest").join(per_class, "digest", "left")
            .select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))
