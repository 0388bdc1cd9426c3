"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Turns are kept, given another role, deleted or inserted. A Viterbi search reads
the turns once. It keeps the cheapest way to each state (what the last turn was), as a tree of
edits with reference counts. Once all ways still open share their first edits, those are
written out and forgotten, so memory holds only the unresolved end of a conversation.

Of equally cheap ways the one with the least edit string wins (D < I < K < R). Two ways to
different states never are prefixes of each other, so the order of their whole strings is
known from the order of what they extend, and a tie costs no walk through the tree.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from demandlens.llm.store import grouped_rows, partitions

START, SYSTEM, USER, ASSISTANT = range(4)  # what the last turn was
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
COST = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3  # for keeping a turn that breaks off
NEVER_WINS = 7  # a way that costs more than this above the cheapest can be completed no better
OUTPUT_ROWS = 5000

BLANK = r"\A[\x20\x09-\x0D]*\z"
COMPLETE = r"[.!?][\x20\x09-\x0D]*\z"


def _insertions(state: int) -> Iterator[tuple[int, str]]:
    """States within two inserted turns, with the edits that lead there."""
    for n in range(3):
        yield state, "I" * n
        state = NEXT[state][1]


@lru_cache(maxsize=100_000)
def _step(ways: tuple[tuple[int, int], ...], initial: str, fault: str) -> tuple[int, tuple, tuple]:
    """Extend all ways by one turn, whose role starts with ``initial``.

    ``ways`` are (state, cost), in the order of their edit strings. Returns the cost of the
    cheapest new way; the new ways likewise, with costs above that; and for each the way it
    extends and its edits.
    """
    best: dict[int, tuple] = {}
    for order, (state, cost) in enumerate(ways):
        for at, inserted in _insertions(state):
            ends = {"D": at}
            if fault not in ("blank", "duplicate"):
                ends |= {"R": NEXT[at][1]} | ({"K": AFTER[initial][at]} if at in AFTER.get(initial, {}) else {})
            for edit, end in ends.items():
                total = cost + len(inserted) * COST["I"] + COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
                way = (total, order, inserted + edit)
                best[end] = min(way, best.get(end, way))
    least = min(best.values())[0]
    kept = sorted((order, edits, end, total - least) for end, (total, order, edits) in best.items() if total <= least + NEVER_WINS)
    return least, tuple((end, cost) for _, _, end, cost in kept), tuple((order, edits) for order, edits, _, _ in kept)


class _Node:
    """The edits for one turn at the end of one way; ``uses`` counts the ways that extend it."""

    __slots__ = ("parent", "state", "edits", "uses", "live")

    def __init__(self, parent: _Node | None, state: int, edits: str):
        self.parent, self.state, self.edits, self.uses, self.live = parent, state, edits, 0, True
        if parent:
            parent.uses += 1


def _written(state: int, edits: str, turn: tuple) -> Iterator[tuple[str, str | None, tuple]]:
    """(edit, new role, turn) of each edit; inserted turns have none."""
    for edit in edits:
        role = NEXT[state][0]
        if edit in "IR":
            yield edit, role, turn if edit == "R" else ()
            state = NEXT[state][1]
        else:
            yield edit, None, turn


def cheapest_edits(turns: Iterable[tuple[str, str, tuple]]) -> Iterator[tuple[str, str | None, tuple]]:
    """Edits that repair one conversation, given as (first letter of the role, fault, turn).

    Yields (edit, new role, turn) in order. K and D leave the role as it is (None); an
    inserted turn is (). Edits come as soon as no later turn can change them.
    """
    ways: tuple = ((START, 0),)
    ends: list[_Node | None] = [None]
    pending: deque[tuple[tuple, list[_Node]]] = deque()
    for initial, fault, turn in turns:
        before = ways
        _, ways, how = _step(before, initial, fault)
        old, ends = ends, [_Node(ends[i], before[i][0], edits) for i, edits in how]
        pending.append((turn, ends))
        for node in old:
            while node and not node.uses:
                node.live = False
                node = node.parent
                if node:
                    node.uses -= 1
        while len(pending) > 1:
            alive = [n for n in pending[0][1] if n.live]
            if len(alive) > 1:
                break
            yield from _written(alive[0].state, alive[0].edits, pending.popleft()[0])
            for node in pending[0][1]:
                node.parent = None
    last = []
    for order, (state, cost) in enumerate(ways):
        for at, inserted in _insertions(state):
            if at in (START, ASSISTANT):
                last.append((cost + len(inserted) * COST["I"], order, inserted, state))
    _, order, inserted, state = min(last)
    node, path = ends[order], []
    while node:
        path.append(node)
        node = node.parent
    for node, (turn, _) in zip(reversed(path), pending):
        yield from _written(node.state, node.edits, turn)
    yield from _written(state, inserted, ())


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with each turn's first ``fault``, each conversation in order.

    Blank: only white space. Duplicate: an earlier turn has the same role and text. Truncated:
    does not end in a full stop, exclamation or question mark. Null role and text are empty.
    Turns are ordered by number (null first), then by role and text. A conversation lies in
    one partition, which later steps read as a stream.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.select("conv_id", F.col("turn").cast("long"), text("role"), text("text")).repartition(partitions(turns.sparkSession), "conv_id")
    seen = F.expr("row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1")
    fault = F.when(F.col("text").rlike(BLANK), "blank").when(F.col("_seen"), "duplicate").when(~F.col("text").rlike(COMPLETE), "truncated")
    return rows.withColumn("_seen", seen).sortWithinPartitions("conv_id", "turn", "role", "text", "_seen").select(
        "conv_id", "turn", "role", "text", fault.otherwise("").alias("fault")
    )


def repair(turns: DataFrame) -> DataFrame:
    """The edits that turn each conversation into a well-formed one, in order.

    ``turns`` has (conv_id, turn, role, text); see ``with_faults`` for order and faults. Keeping
    a turn costs 0, another role or an inserted empty turn 3, a deletion 4, and a truncated
    turn that stays another 3. Blank and duplicate turns must go.

    Returns one row for each edit: conv_id; step, from 0; edit (K, R, D or I); turn, old_role
    and fault as found (null for inserted turns); role and text as repaired (null for deleted
    turns). Repeated rows are duplicates. Rows without conv_id are one conversation. Other
    columns are ignored. A conversation is one stream in one task, however long, whose memory
    holds only what later turns can still change.
    """
    def run(batches):
        def edits():
            for conv_id, rows in grouped_rows(batches, "conv_id", "turn", "role", "text", "fault"):
                found = cheapest_edits((row[2][:1], row[4], row) for row in rows)
                for step, (edit, role, row) in enumerate(found):
                    _, turn, old, text, fault = row or (None, None, None, "", None)
                    new = (None, None) if edit == "D" else (role or old, text)
                    yield conv_id, step, edit, turn, old, fault, *new

        rows, names = edits(), [f.name for f in schema]
        for first in rows:
            some = [first, *(row for _, row in zip(range(OUTPUT_ROWS), rows))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], names)

    found = with_faults(turns)
    schema = pa.schema([
        ("conv_id", to_arrow_type(found.schema["conv_id"].dataType)), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
        ("old_role", pa.string()), ("fault", pa.string()), ("role", pa.string()), ("text", pa.string()),
    ])
    kind = "step long, edit string, turn long, old_role string, fault string, role string, text string"
    return found.mapInArrow(run, f"conv_id {found.schema['conv_id'].dataType.simpleString()}, {kind}")
