"""Repaired conversations against a search over all edits."""

import heapq
import random

import pytest

from chargeflow.llm.repair import Repairs, repair, roles


def cheapest(rows):
    """(cost, letters) of the first repair that a search by cost, then by letters, comes to."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, state = heapq.heappop(queue)
        if at == len(rows) and state in ("", "a"):
            return cost, audit
        if (at, state) in done:
            continue
        done.add((at, state))
        due = "a" if state == "u" else "u"
        heapq.heappush(queue, (cost + 3, audit + "I", at, due))
        if at < len(rows):
            role, fault = rows[at]
            more = 3 if fault else 0
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, state))
            if fault in (None, "truncated"):
                heapq.heappush(queue, (cost + 3 + more, audit + "R", at + 1, due))
                if role == due or (role, state) == ("s", ""):
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, role))


@pytest.mark.parametrize("size", [0, 1, 2, 5, 9, 63, 64, 65, 128, 300])
def test_same_as_a_search(size):
    pick = random.Random(size)
    for _ in range(60 if size < 60 else 8):
        rows = [(pick.choice("suuaa?"), pick.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(size)]
        repairs = Repairs()
        for row in rows:
            repairs.add(*row)
        cost, slots = repairs.finish()
        assert (cost, "".join(slots)) == cheapest(rows)
        assert len(slots) == size + 1
        after = "".join(roles(slots, "".join(role for role, _ in rows)))
        assert after.removeprefix("s") == "ua" * (len(after) // 2)


def test_turns_after_the_repair(spark):
    # Made-up chat turns with faults.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 2, "user", "It is."), (1, 5, "user", "And how"),
            (2, None, None, None), (3, 0, "assistant", " \n"), (4, 0, "user", "One."), (None, 0, "user", "Lost."), (5, 1, "user", "x. " * 50_000),
            (5, 2, "assistant", "Yes! ")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int").repartition(4)
    found = repair(turns)
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {r.conv_id: tuple(r[n] for n in names) for r in found.conversations.collect()} == {
        1: (2, 0, 1, 1, 3, 11, "KKDRD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 0, 0, 3, "KI"),
        5: (0, 0, 0, 0, 0, 0, "KK")}
    after = [tuple(r) for r in found.turns.where("conv_id < 5").orderBy("conv_id", "place", "part").select("conv_id", "role", "text").collect()]
    assert after == [(1, "system", "Be brief."), (1, "user", "Why?"), (1, "assistant", "It is."), (4, "user", "One."), (4, "assistant", "")]


def test_no_turns(spark):
    found = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.conversations.count() == found.turns.count() == 0
