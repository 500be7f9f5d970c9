"""Exact near-duplicate join on word shingles, over vertical fragments of the n-gram order.

All n-grams have one global order: by how many texts hold them, then by hash. The hash range
is cut into fragments, and a task counts the texts of each n-gram in its fragment. Texts with
too many n-grams of their own can't resemble any other and drop out there. Of the rest,
only those that share one of their rarest n-grams are compared: the overlap of a pair is
counted for each fragment by itself and summed. Texts already joined into one
component aren't compared again, so a large group of copies costs a comparison for each
member, not for each pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.graph import components
from chargeflow.llm.shared import stored, tidy
from chargeflow.llm.words import WordHasher, shingle_sets

#: Bytes kept of an n-gram's hash: two of a text's n-grams agree by chance once in 10^14 pairs.
WIDTH = 6
BLOCKS = "part int, batch bigint, grams binary, texts binary, counts binary, head binary"
SETS = "id bigint, grams int, digest binary, own int, shared array<bigint>"
#: Fragments of the order in which overlaps are counted.
OVERLAPS = 4
#: N-grams that a task sorts at once.
BATCH_GRAMS = 1_000_000
TEXT = np.dtype([("id", "<i8"), ("grams", "<i4"), ("digest", "V16"), ("first", "?")])


def _packed(grams: np.ndarray) -> bytes:
    """Ascending hashes byte by byte, highest first: the first bytes repeat and compress well."""
    return np.ascontiguousarray(grams.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - WIDTH:].T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(WIDTH, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, 8 - WIDTH:] = planes.T
    return out.view(">u8").ravel().astype(np.uint64)


@tidy
def _blocks(batches: Iterator[pa.RecordBatch], parts: int, words: int) -> Iterator[pa.RecordBatch]:
    """Cut the shingles of each batch of texts into a block for each fragment.

    A block has each n-gram once, however many texts of the batch hold it; the texts of
    repeated ones travel with the batch's head row, beside the fragments.
    """
    from pyspark import TaskContext

    hasher, number = WordHasher(), TaskContext.get().partitionId() << 32
    schema = pa.schema([("part", pa.int32()), ("batch", pa.int64()), *((c, pa.binary()) for c in ("grams", "texts", "counts", "head"))])
    edges = np.array([(1 << 8 * WIDTH) * part // parts for part in range(1, parts)], np.uint64)

    def cut(head: np.ndarray, grams: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(grams, kind="stable")
        grams, owners = grams[order], owners[order]
        start = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
        count = np.diff(np.append(start, len(grams)))
        many = np.repeat(count > 1, count)
        rows = [{"part": number % parts, "batch": number, "head": head.tobytes(), "grams": _packed(grams[many]),
                 "texts": owners[many].tobytes(), "counts": None}]
        each, first, count = grams[start], owners[start], np.minimum(count, 65535).astype(np.uint16)
        cuts = np.concatenate([[0], np.searchsorted(each, edges), [len(each)]])
        for part in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(cuts[part], cuts[part + 1])
            rows.append({"part": part, "batch": number, "head": None, "grams": _packed(each[own]),
                         "texts": first[own].tobytes(), "counts": count[own].tobytes()})
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    for batch in batches:
        ids = batch.column("id").to_numpy()
        heads, grams, owners, seen, held = [], [], [], {}, 0
        for first, hashes, counts in hasher.groups(batch.column("text")):
            sets, sizes = shingle_sets(hashes, counts, words)
            sets >>= np.uint64(64 - 8 * WIDTH)
            head = np.zeros(len(sizes), TEXT)
            head["id"], head["grams"] = ids[first:first + len(sizes)], sizes
            ends = np.cumsum(sizes)
            for i, (a, b) in enumerate(zip(ends - sizes, ends, strict=True)):
                digest = hashlib.blake2b(sets[a:b].tobytes(), digest_size=16).digest()
                head["digest"][i] = np.void(digest)
                # Of equal sets, the text with the smallest id brings its n-grams.
                if b > a and (digest not in seen or seen[digest] > head["id"][i]):
                    seen[digest], head["first"][i] = head["id"][i], True
            keep = np.repeat(head["first"], sizes)
            grams.append(sets[keep])
            owners.append((np.repeat(np.arange(len(sizes)), sizes)[keep] + held).astype(np.uint16))
            heads.append(head)
            held += len(head)
            if sum(map(len, grams)) >= BATCH_GRAMS or held > 30_000 or first + len(sizes) == len(ids):
                yield cut(np.concatenate(heads), np.concatenate(grams), np.concatenate(owners))
                number += 1
                heads, grams, owners, seen, held = [], [], [], {}, 0


@tidy
def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the texts of each n-gram over all blocks of a fragment; return each block's shared ones."""
    blocks = []
    for batch in batches:
        heads = batch.filter(pc.is_valid(batch.column("head")))
        if heads.num_rows:
            yield heads
        blocks.append(batch.filter(pc.is_null(batch.column("head"))))
    blocks = [row for batch in blocks for row in batch.to_pylist()]
    if not blocks:
        return
    grams = np.concatenate([_unpacked(b["grams"]) for b in blocks])
    counts = np.concatenate([np.frombuffer(b["counts"], np.uint16) for b in blocks])
    order = np.argsort(grams, kind="stable")
    new = np.ones(len(grams), bool)
    new[1:] = grams[order][1:] != grams[order][:-1]
    group = np.cumsum(new) - 1
    total = np.empty(len(grams), np.int64)
    total[order] = np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new))[group]
    # Frequencies in steps of an eighth of a doubling: any order is right, rare before common is fast.
    level = np.minimum(255, 8 * np.log2(total)).astype(np.uint8)
    at = 0
    for block in blocks:
        texts = np.frombuffer(block["texts"], np.uint16)
        own = slice(at, at + len(texts))
        at += len(texts)
        shared = total[own] > 1
        if shared.any():
            yield pa.RecordBatch.from_pylist([{**block, "grams": _packed(grams[own][shared]), "texts": texts[shared].tobytes(),
                                               "counts": level[own][shared].tobytes()}], schema=batch.schema)


def _sets(blocks: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Put the shared n-grams of a batch's texts together again, rarest first."""
    head, grams, texts, levels = None, [], [], []
    for row in (row for batch in blocks for row in batch.to_pylist()):
        if row["head"] is not None:
            head = np.frombuffer(row["head"], TEXT)
            repeated, holders = _unpacked(row["grams"]), np.frombuffer(row["texts"], np.uint16)
        else:
            grams.append(_unpacked(row["grams"]))
            texts.append(np.frombuffer(row["texts"], np.uint16))
            levels.append(np.frombuffer(row["counts"], np.uint8))
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    grams, texts, levels = join(grams, np.uint64), join(texts, np.uint16), join(levels, np.uint8)
    if len(repeated):
        order = np.argsort(grams)
        at = order[np.searchsorted(grams, repeated, sorter=order)]
        once = np.ones(len(grams), bool)
        once[at] = False
        grams, texts, levels = (np.concatenate([a[once], b]) for a, b in
                                ((grams, repeated), (texts, holders), (levels, levels[at])))
    own = head["grams"] - np.bincount(texts, minlength=len(head))
    alive = head["first"] & (own * 100 <= (100 - least) * head["grams"])
    keep = alive[texts]
    order = np.lexsort((grams[keep], levels[keep], texts[keep]))
    sizes = np.bincount(texts[keep], minlength=len(head))
    shared = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32(), mask=np.append(~alive, False)),
                                      pa.array(grams[keep][order].astype(np.int64)))
    for at in range(0, len(head), 2000):
        part = slice(at, at + 2000)
        yield pa.RecordBatch.from_arrays(
            [pa.array(head["id"][part]), pa.array(head["grams"][part]), pa.array([x.tobytes() for x in head["digest"][part]], pa.binary()),
             pa.array(own[part].astype(np.int32)), shared.slice(at, 2000)], names=["id", "grams", "digest", "own", "shared"])


def shared_grams(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per text: id, grams (size of its set), digest of the set, own, shared.

    ``own`` counts the n-grams that no other set has; ``shared`` lists the others in the
    global order. It is null for texts that can't reach the similarity with any other set,
    and for all but the first of equal sets in a batch.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def gather(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sets(blocks, percent)

    return stored(texts.mapInArrow(lambda b: _blocks(b, parts, words), BLOCKS)
                  .repartitionById(parts, "part").mapInArrow(_tally, BLOCKS)
                  .groupBy("batch").applyInArrow(gather, SETS), "shared-grams")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and places of a common n-gram leave room for the similarity."""
    room = F.least(F.col(f"{a}.grams") - F.col(f"{a}.place"), F.col(f"{b}.grams") - F.col(f"{b}.place"))
    return room * (100 + percent) >= percent * (F.col(f"{a}.grams") + F.col(f"{b}.grams"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that reach the similarity: overlaps by fragment, summed per pair."""
    cut = 8 * WIDTH - OVERLAPS.bit_length() + 1
    fragments = sets.select("id", "grams", F.posexplode(F.array(*(
        F.expr(f"filter(shared, x -> shiftright(x, {cut}) = {k})") for k in range(OVERLAPS)))).alias("fragment", "part"))
    left = fragments.select(F.col("id").alias("a"), F.col("grams").alias("grams_a"), "fragment", F.col("part").alias("part_a"))
    right = fragments.select(F.col("id").alias("b"), F.col("grams").alias("grams_b"), "fragment", F.col("part").alias("part_b"))
    overlap = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "grams_a", "grams_b", F.size(F.array_intersect("part_a", "part_b")).alias("overlap"))
               .groupBy("a", "b", "grams_a", "grams_b").agg(F.sum("overlap").alias("overlap")))
    return overlap.where((100 + percent) * F.col("overlap") >= percent * (F.col("grams_a") + F.col("grams_b"))).select("a", "b")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id.

    Two texts link when their sets of distinct ``words``-word shingles have at least
    ``percent`` percent of their union in common. ``component_id`` is the smallest id that
    links reach, its own included. Texts without words, null among them, link with nothing;
    shorter ones have their whole word sequence as the only shingle. Ids are expected to be
    unique: of different texts with one id, only one is compared with others.
    """
    found = shared_grams(docs, id, text, words, percent)
    alike = found.where("grams > 0").groupBy("digest").agg(F.min("id").alias("class"))
    sets = (found.where("shared is not null").join(alike, "digest").where("id = class")
            .dropDuplicates(["id"]).select("id", "grams", "own", "shared"))
    sets = stored(sets, "sets")

    # The rarest n-grams of each text, of which a similar text must have one.
    size = F.floor((100 - percent) * F.col("grams") / 100) + 1 - F.col("own")
    rare = stored(sets.where(size > 0).select("id", "grams", "own", F.posexplode(F.slice("shared", F.lit(1), size.cast("int"))).alias("at", "gram"))
                  .select("gram", F.struct("own", "id", "grams", (F.col("own") + F.col("at")).alias("place")).alias("x")), "rare-grams")
    links = done = None
    labelled = rare.withColumn("label", F.col("x.id"))
    while True:
        # Each text meets the most typical one with its n-gram that it isn't joined with yet.
        groups = labelled.groupBy("gram").agg(F.min(F.struct("x", "label")).alias("lead"), F.max("label").alias("most"),
                                              F.min("label").alias("least")).where("least < most")
        pairs = (labelled.join(groups, "gram").where("label <> lead.label").select("x", F.col("lead.x").alias("y"))
                 .where(_may_link("x", "y", percent))
                 .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
        pairs = stored(pairs if done is None else pairs.join(done, ["a", "b"], "left_anti"), "pairs")
        last = pairs.isEmpty()
        if last:
            # What is left: texts with a rare n-gram in common, of different components, never compared.
            active = labelled.join(groups.select("gram"), "gram")
            other = active.select("gram", F.col("x").alias("y"), F.col("label").alias("label_y"))
            pairs = (active.join(other, "gram").where("label < label_y").where(_may_link("x", "y", percent))
                     .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
            pairs = stored(pairs if done is None else pairs.join(done, ["a", "b"], "left_anti"), "pairs")
        new = stored(_linked(pairs, sets, percent), "links")
        done = pairs if done is None else done.unionByName(pairs)
        links = new if links is None else links.unionByName(new)
        joined = stored(components(links), "components")
        if last:
            break
        labelled = (rare.join(joined, F.col("x.id") == F.col("node"), "left")
                    .select("gram", "x", F.coalesce("component", F.col("x.id")).alias("label")))

    classes = alike.join(joined, F.col("class") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "class").alias("component"))
    return (found.select("id", "grams", "digest").join(classes, "digest", "left")
            .select(F.col("id").alias(id), F.col("grams").cast("long").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
