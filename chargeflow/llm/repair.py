"""Repair of the structure of conversations by the cheapest edits.

A conversation should be an optional system turn followed by pairs of a user's and an
assistant's turn. Every way to get there is a path through a small graph: a step per row, a
node per role that may come next. Each edge weighs one whole number, whose high digits are the
cost of its edits and whose low digits, at the row's own place, are their letters. The least sum
is thus the cheapest repair and, of several, the one whose letters come first; nothing else is
compared or remembered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.llm.shared import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Letters of the edits in ASCII order; as a digit, each is its place from 1, and 0 is no edit.
LETTERS = "DIKR"
BASE = len(LETTERS) + 1
#: A row has at most two insertions before it and one edit of its own.
WIDTH = 3
#: Rows whose letters one number holds.
BLOCK = 64
SLOT, SPAN = BASE ** WIDTH, BASE ** (WIDTH * BLOCK)
#: States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (EMPTY, ASSISTANT)


def due(state: int) -> str:
    """The role that a turn after ``state`` has."""
    return "a" if state == USER else "u"


def after(state: int) -> int:
    return ASSISTANT if state == USER else USER


@lru_cache(4096)
def edges(initial: str, fault: str | None) -> tuple[tuple[int, int, int, int], ...]:
    """(from, to, cost, letters) of all edits of a row with this role initial and fault.

    An empty ``initial`` stands for the end, where turns may only be inserted.
    """
    found = []
    for start in range(4):
        state, slot, cost = start, "", 0
        for _ in range(WIDTH):
            extra = TRUNCATED if fault == "truncated" else 0
            if initial == "":
                found.append((start, state, cost, slot))
            else:
                found.append((start, state, cost + DELETE, slot + "D"))
                if fault not in ("blank", "duplicate"):
                    found.append((start, after(state), cost + REROLE + extra, slot + "R"))
                    if initial == due(state):
                        found.append((start, after(state), cost + KEEP + extra, slot + "K"))
                    if initial == "s" and state == EMPTY:
                        found.append((start, SYSTEM, cost + KEEP + extra, slot + "K"))
            state, slot, cost = after(state), slot + "I", cost + INSERT
    number = lambda slot: sum((LETTERS.index(c) + 1) * BASE ** (WIDTH - 1 - i) for i, c in enumerate(slot))
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for start, state, cost, slot in found:
        best[start, state] = min(best.get((start, state), (cost, number(slot))), (cost, number(slot)))
    return tuple((*ends, *weight) for ends, weight in best.items())


class Repairs:
    """The cheapest repairs of the rows so far, one for each state that they can end in."""

    def __init__(self) -> None:
        # Per state: (cost * 4 + place among the states by letters) * SPAN + letters of the current block.
        self.least: list[int | None] = [0, None, None, None]
        self.blocks: list[tuple[list[int], list[int | None], int]] = []
        self.order, self.rows = [EMPTY], 0

    def add(self, initial: str, fault: str | None) -> None:
        self.rows += 1
        unit = SPAN // SLOT ** (self.rows)
        new: list[int | None] = [None] * 4
        for start, state, cost, slot in edges(initial, fault):
            if (old := self.least[start]) is not None:
                weight = old + cost * 4 * SPAN + slot * unit
                if new[state] is None or weight < new[state]:
                    new[state] = weight
        self.least = new
        if self.rows == BLOCK:
            self.close()

    def close(self) -> None:
        """Put the block's letters aside; only their order counts from now on, so numbers stay short."""
        self.blocks.append((self.order, self.least, self.rows))
        self.order = sorted((s for s in range(4) if self.least[s] is not None), key=lambda s: self.least[s] % (4 * SPAN))
        self.least = [None if w is None else (w // (4 * SPAN) * 4 + self.order.index(s)) * SPAN for s, w in enumerate(self.least)]
        self.rows = 0

    def finish(self) -> tuple[int, list[str]]:
        """The least cost and the letters for each row, then those for the end."""
        self.add("", None)
        if self.rows:
            self.close()
        state = min((s for s in ENDS if self.least[s] is not None), key=lambda s: self.least[s])
        cost, slots = self.least[state] // (4 * SPAN), []
        for order, least, rows in reversed(self.blocks):
            number, letters = least[state], []
            for row in range(1, rows + 1):
                slot = number // (SPAN // SLOT ** row) % SLOT
                digits = [slot // BASE ** i % BASE for i in reversed(range(WIDTH))]
                letters.append("".join(LETTERS[d - 1] for d in digits if d))
            slots.append(letters)
            state = order[number // SPAN % 4]
        return cost, [letters for block in reversed(slots) for letters in block]


def roles(slots: list[str], initials: str) -> Iterator[str]:
    """For each row, the role initials of the turns that stand in its place after the repair."""
    state = EMPTY
    for at, slot in enumerate(slots):
        out = ""
        for letter in slot.replace("D", ""):
            system = letter == "K" and initials[at] == "s"
            out, state = out + ("s" if system else due(state)), SYSTEM if system else after(state)
        yield out


class Repaired(NamedTuple):
    """``conversations``: one row each; ``turns``: conv_id, place, part, role and text after the repair."""

    conversations: DataFrame
    turns: DataFrame


def repair(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repaired:
    r"""Find the faults of each conversation and the cheapest edits that mend its structure.

    Turns are ordered by ``turn``, null first, then by role and text; null roles and texts are
    empty. A turn's first fault counts: ``blank`` (nothing but spaces), ``duplicate`` (role and
    text stood earlier in the conversation), ``truncated`` (its last character that is no space
    isn't one of ``.!?``). Blank and repeated turns are deleted; others are kept, get the role
    that is due, or are deleted; empty turns may be inserted. Rows without an id are left out.

    Columns of ``conversations``: conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated, illegal (neighbours whose roles can't follow each other),
    cost, audit (the letters of all edits in order: Keep, Rerole, Delete, Insert).
    Texts stay in Spark's own operators; only role initials and faults pass through Python, about
    one byte held for each turn of the conversation at hand.
    """
    rows = turns.where(F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        *(F.coalesce(F.col(old), F.lit("")).alias(new) for old, new in ((role, "role"), (text, "text"))))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    place = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text", "copy")
    fault = F.expr(r"""CASE WHEN text NOT RLIKE r'[^\x20\x09-\x0D]' THEN 'blank' WHEN copy > 1 THEN 'duplicate'
                       WHEN text NOT RLIKE r'[.!?][\x20\x09-\x0D]*\z' THEN 'truncated' END""")
    initial = F.substring("role", 1, 1)
    placed = rows.withColumn("copy", F.row_number().over(same)).withColumns({
        "place": F.row_number().over(place).cast("long"), "before": F.lag(initial).over(place), "fault": fault,
        "initial": F.when(initial.isin("s", "u", "a"), initial).otherwise("?")})
    placed = stored(placed.withColumn("illegal", ~F.concat("before", initial).isin("su", "ua", "au")).drop("copy", "before"), "turns")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def mended() -> Iterator[pa.RecordBatch]:
            cost, slots = repairs.finish()
            new = list(roles(slots, "".join(initials)))
            for at in range(0, len(slots), 10_000):
                some, last = slots[at:at + 10_000], at + 10_000 >= len(slots)
                size = len(some)
                yield pa.RecordBatch.from_arrays([
                    pa.array([current] * size, pa.int64()), pa.array(range(at + 1, at + size + 1), pa.int64()), pa.array(some, pa.string()),
                    pa.array(new[at:at + size], pa.string()), pa.array([None] * (size - 1) + [cost if last else None], pa.int64()),
                    pa.array([None] * (size - 1) + ["".join(slots) if last else None], pa.string())], names=names)

        current = None
        for batch in batches:
            for conversation, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "initial", "fault")), strict=True):
                if conversation != current:
                    if current is not None:
                        yield from mended()
                    current, repairs, initials = conversation, Repairs(), []
                repairs.add(initial, fault)
                initials.append(initial)
        if current is not None:
            yield from mended()

    names = ["conv_id", "place", "edits", "roles", "cost", "audit"]
    edits = stored(placed.select("conv_id", "place", "initial", "fault").repartition("conv_id").sortWithinPartitions("conv_id", "place")
                   .mapInArrow(edit, "conv_id bigint, place bigint, edits string, roles string, cost bigint, audit string"), "edits")

    count = lambda kind: F.count_if(F.col("fault") == kind).alias(kind)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    found = placed.groupBy("conv_id").agg(gaps.alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
                                          F.count_if("illegal").alias("illegal"))
    # Of the turns in a row's place, only the last can be the row itself.
    parts = edits.where("roles <> ''").selectExpr("conv_id", "place", "edits", "roles", "posexplode(split(roles, '')) AS (part, letter)")
    own = F.expr("part = length(roles) - 1 AND edits RLIKE '[KR]$'")
    named = F.expr("CASE letter WHEN 'u' THEN 'user' WHEN 'a' THEN 'assistant' END")
    mended = parts.join(placed.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "place", "part", F.when(own & F.col("edits").endswith("K"), F.col("role")).otherwise(named).alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"))
    return Repaired(found.join(edits.where("cost is not null").select("conv_id", "cost", "audit"), "conv_id"), mended)
