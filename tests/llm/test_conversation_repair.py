"""Conversation repairs against a search through all edits. All chat turns here are made up."""

import heapq
import random

from demandlens.llm.conversation_repair import COST, TRUNCATED_COST, cheapest_edits, repair

KIND = "conv_id long, turn long, role string, text string, step string"


def _cheapest_by_search(turns):
    """Cost and least edit string by a search ordered by (cost, edits), with role letters written out."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        fits = lambda role: role in {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in "ua":
            if fits(role):
                heapq.heappush(heap, (cost + 3, edits + "I", at, role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                if fits(initial) and initial:
                    heapq.heappush(heap, (cost + more, edits + "K", at + 1, initial))
                for role in "ua":
                    if fits(role):
                        heapq.heappush(heap, (cost + more + 3, edits + "R", at + 1, role))
    raise AssertionError("no repair")


def test_edits_are_the_cheapest_and_the_least_of_these():
    rng = random.Random(8)
    for n in [0, 1, 2, 3, *(rng.randrange(4, 14) for _ in range(3000))]:
        letters = rng.choice(["ua", "sua", "u", "uuuus", "suaxx"])
        turns = [(rng.choice(letters), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(n)]
        found = list(cheapest_edits((role, fault, (role, fault)) for role, fault in turns))
        cost = sum(COST[e] + (TRUNCATED_COST if e != "D" and row and row[1] == "truncated" else 0) for e, _, row in found)
        assert (cost, "".join(e for e, _, _ in found)) == _cheapest_by_search(turns), turns
        roles = "".join((new or row[0])[0] for e, new, row in found if e != "D")
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"
        assert [row for e, _, row in found if e != "I"] == turns


def test_edits_come_before_a_long_conversation_ends():
    read = 0

    def turns():
        nonlocal read
        for i in range(100_000):
            read += 1
            yield ("ua"[i % 2], "", ("ua"[i % 2], i))

    found = cheapest_edits(turns())
    for _ in range(1000):
        next(found)
    assert read < 1100


def test_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello?", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi", "x"),
        (2, None, None, None, "x"), (2, 5, "user", "Are you there?", "x"), (None, 1, "assistant", " \n", "x"),
    ]
    got = {}
    for r in sorted(repair(spark.createDataFrame(turns, KIND)).collect(), key=lambda r: (r.conv_id or 0, r.step)):
        got.setdefault(r.conv_id, []).append((r.edit, r.turn, r.fault, r.role, r.text))
    assert got[1] == [
        ("K", 0, "", "system", "Be brief."), ("K", 1, "", "user", "Hello?"), ("D", 1, "duplicate", None, None), ("K", 2, "truncated", "assistant", "Hi"),
    ]
    assert got[2] == [("D", None, "blank", None, None), ("K", 5, "", "user", "Are you there?"), ("I", None, None, "assistant", "")]
    assert got[None] == [("D", 1, "blank", None, None)]
    assert repair(spark.createDataFrame([], KIND)).count() == 0
