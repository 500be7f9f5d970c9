"""Prefix trie of conversations, as a table of its nodes.

Equal conversations are first collapsed into one weighted sequence. Sequences that are no
proper prefix of another are the leaves; the prefixes of all sequences, summed by weight, are
the nodes. A prefix is known by its depth and a 128-bit hash, so texts are read once and never
shuffled, and a very common beginning is only ever a row with a large count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.llm.shared import stored

#: What names a node: its depth and both halves of the hash of its turns.
NODE = ["depth", "a", "b"]


class Trie(NamedTuple):
    """``nodes``: one row per node; ``ends``: the node at which each conversation ends (``NODE``, conv_id)."""

    nodes: DataFrame
    ends: DataFrame


def prefixes(turns: DataFrame, id: str, turn: str, role: str, text: str) -> DataFrame:
    """Each turn as the prefix that it completes: conv_id, node, the parent's hash, words of the turn."""
    content = f"coalesce(`{role}`, ''), coalesce(`{text}`, '')"
    rows = turns.where(F.col(id).isNotNull()).selectExpr(
        f"cast(`{id}` as bigint) AS conv_id", f"`{turn}` AS turn", f"xxhash64(1, {content}) AS x", f"xxhash64(2, {content}) AS y",
        rf"cast(regexp_count(coalesce(`{text}`, ''), r'[^\x20\x09-\x0D]+') as bigint) AS words")
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    # Hashes of (place, turn) are combined by exclusive or, which a running window can do.
    hashed = placed.withColumns({c: F.xxhash64("depth", c) for c in ("x", "y")})
    hashed = hashed.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)})
    return hashed.select("conv_id", *NODE, F.col("a").bitwiseXOR(F.col("x")).alias("up_a"),
                         F.col("b").bitwiseXOR(F.col("y")).alias("up_b"), "words")


def build_trie(turns: DataFrame, ids: DataFrame | None = None, id: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text") -> Trie:
    """The trie of all conversations in ``turns``; ``ids`` may name more, which have no turns.

    Turns are ordered by ``turn``, null first; of equal ones the order is arbitrary but the same
    for equal contents. A null role or text is an empty one. Rows without an id are left out.
    Without any conversation there is no node, not even the root.

    Columns of ``nodes``, besides ``NODE``: conv_id, the smallest conversation that begins with
    the node; parent_conv_id, the same of its parent (null at the root); n_convs, how many begin
    with it; n_children; n_leaves, the childless nodes in its subtree, itself included;
    saved_tokens, the words that its subtree needn't hold again since conversations share them.
    The turns of one conversation pass through one task as a stream, which spills to disk.
    """
    rows = stored(prefixes(turns, id, turn, role, text), "prefixes")
    ends = rows.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    if ids is not None:
        zero = F.lit(0).cast("long")
        more = ids.select(F.col(id).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        ends = more.join(ends, "conv_id", "full").select("conv_id", *(F.coalesce(c, zero).alias(c) for c in NODE))
    ends = stored(ends, "ends")
    sequences = stored(ends.groupBy(*NODE).agg(F.min("conv_id").alias("first"), F.count("*").alias("weight")), "sequences")

    # The path of each distinct sequence, root included, as its smallest conversation has it.
    own = rows.join(sequences.select("first", "weight", F.col("depth").alias("length")), F.col("conv_id") == F.col("first"))
    roots = sequences.selectExpr("0L AS depth", "0L AS a", "0L AS b", "0L AS up_a", "0L AS up_b", "0L AS words", "first",
                                 "weight", "depth AS length")
    paths = stored(own.select(roots.columns).unionByName(roots), "paths")
    inner = paths.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select(F.col("first").alias("leaf"))
    paths = stored(paths.join(leaves, F.col("first") == F.col("leaf"), "left"), "leaf-paths")

    nodes = stored(paths.groupBy(*NODE).agg(
        F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"), F.min("first").alias("conv_id"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.min("leaf").alias("leaf"),
        ((F.sum("weight") - 1) * F.max("words")).alias("saved")), "nodes")

    # What a node saves is booked once, on the path of its smallest leaf. There the nodes booked
    # are always the last ones, so a running sum from the leaf up gives what lies below each node.
    booked = nodes.select("leaf", "depth", "saved")
    upwards = Window.partitionBy("leaf").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = (paths.where("leaf is not null").select("leaf", *NODE).join(booked, ["leaf", "depth"], "left")
             .withColumn("saved", F.sum(F.coalesce("saved", F.lit(0))).over(upwards))
             .groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens")))
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b"))
                .agg(F.count("*").alias("n_children")))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    # One parent may have most of the nodes: adaptive execution splits such a partition.
    found = (nodes.join(parents, ["depth", "up_a", "up_b"], "left").join(children, NODE, "left").join(below, NODE)
             .select(*NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
                     "n_leaves", "saved_tokens"))
    return Trie(found, ends)
