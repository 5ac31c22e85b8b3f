"""Repair the turn structure of conversations at the least cost, by the method of the four Russians.

A well-formed conversation is empty, or an optional system turn and then user
and assistant turns in alternation, the assistant's last.  Turns are kept,
given another role, deleted or inserted.  The cheapest way to finish a
conversation from some turn on is a vector of four numbers, one for each state
of that rule.  Less its smallest number, only a few such vectors exist, so for
every vector and every block of ``BLOCK`` turns the result is worked out once.
A conversation is then read from its end, a block per lookup.  To read off the
edits, blocks are expanded one after the other into the vectors between their
turns, and at each turn the first edit in the alphabet that keeps the cost is
taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns that one lookup works off.
BLOCK = 3
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}

#: States: nothing yet, after system, after user, after assistant.  A conversation may end in the first and last.
_NEXT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
_NEVER = 1 << 20
#: What a turn can be to the rule: one that must go, or its role's initial (``-`` for others), whole or truncated.
_KINDS = ["x", *(initial + end for initial in "sua-" for end in (".", "~"))]

_FOLLOWING = {("s", "u"), ("u", "a"), ("a", "u")}
_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")

Vector = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Vector:
    """Lower each state's cost by inserting turns before what follows."""
    for _ in range(3):  # no state is more than three inserted turns from any other that it can reach
        for state in range(4):
            for initial in "ua":
                after = _NEXT[initial][state]
                if after is not None:
                    costs[state] = min(costs[state], INSERT + costs[after])
    return tuple(costs)


_END = _with_inserts([0, _NEVER, _NEVER, 0])


def _edits(kind: str, after: Vector, state: int) -> Iterator[tuple[str, str, int, int]]:
    """The ways to treat one turn in a state: letter, role initial that comes out, next state and whole cost."""
    yield "D", "", state, DELETE + after[state]
    if kind == "x":
        return
    more = TRUNCATED if kind[1] == "~" else 0
    if kind[0] != "-" and (to := _NEXT[kind[0]][state]) is not None:
        yield "K", kind[0], to, more + after[to]
    for initial in "ua":
        if (to := _NEXT[initial][state]) is not None:
            yield "R", initial, to, REROLE + more + after[to]


def before(kind: str, after: Vector) -> Vector:
    """Cheapest costs from each state ahead of a turn, given those behind it."""
    return _with_inserts([min(cost for *_, cost in _edits(kind, after, state)) for state in range(4)])


def _normal(costs: Vector) -> tuple[Vector, int]:
    least = min(costs)
    return tuple(c - least for c in costs), least


@cache
def block_table() -> dict[tuple[Vector, tuple[str, ...]], tuple[Vector, int]]:
    """For each normalised vector behind a block and each block: the normalised vector ahead of it, and what was taken off."""
    single, waiting = {}, [_normal(_END)[0]]
    while waiting:
        vector = waiting.pop()
        for kind in _KINDS:
            if (vector, (kind,)) not in single:
                single[vector, (kind,)] = ahead = _normal(before(kind, vector))
                waiting.append(ahead[0])
    table = single
    for _ in range(BLOCK - 1):
        longer = {}
        for (behind, block), (middle, cost) in table.items():
            for kind in _KINDS:
                ahead, more = single[middle, (kind,)]
                longer[behind, (kind, *block)] = ahead, cost + more
        table = longer
    return table


def cheapest_edits(kinds: list[str]) -> tuple[int, str, str]:
    """Least cost, the edits' letters and the role initials that come out (``-`` where a turn is deleted).

    Of equally cheap edits the ones least in ASCII order are taken.
    """
    table = block_table()
    odd = len(kinds) % BLOCK
    starts = list(range(odd, len(kinds), BLOCK))
    behind = [_normal(_END)]
    for at in reversed(starts):
        vector, cost = behind[-1]
        vector, more = table[vector, tuple(kinds[at : at + BLOCK])]
        behind.append((vector, cost + more))
    behind.reverse()  # behind[i] lies ahead of block i; the last one is the end

    letters, initials, state, total = [], [], 0, None
    for at, end, (vector, cost) in zip([0, *starts], [*starts, len(kinds)], [behind[0], *behind[1:]]):
        vectors = [tuple(c + cost for c in vector)]
        for kind in reversed(kinds[at:end]):
            vectors.append(before(kind, vectors[-1]))
        vectors.reverse()
        total = vectors[0][0] if total is None else total
        for kind, ahead, after in zip(kinds[at:end], vectors, vectors[1:]):
            state = _treat(kind, ahead, after, state, letters, initials)
    while _END[state]:
        state = _insert(_END, state, letters, initials)
    return total, "".join(letters), "".join(initials)


def _insert(costs: Vector, state: int, letters: list[str], initials: list[str]) -> int | None:
    """Insert a turn if that is one of the cheapest ways on; gives the next state."""
    for initial in "ua":
        to = _NEXT[initial][state]
        if to is not None and INSERT + costs[to] == costs[state]:
            letters.append("I")
            initials.append(initial)
            return to
    return None


def _treat(kind: str, ahead: Vector, after: Vector, state: int, letters: list[str], initials: list[str]) -> int:
    """Take the edits for one turn, turns inserted before it included; gives the next state."""
    while True:
        fitting = [(letter, initial, to) for letter, initial, to, cost in _edits(kind, after, state) if cost == ahead[state]]
        if not (fitting and fitting[0][0] == "D") and (to := _insert(ahead, state, letters, initials)) is not None:
            state = to
            continue
        letter, initial, to = fitting[0]
        letters.append(letter)
        initials.append(initial or "-")
        return to


def examine(turns: list[dict]) -> dict:
    """Faults, cheapest edits and repaired text of one conversation, its turns in order."""
    seen, kinds = set(), []
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for t in turns:
        role, text = t["role"], t["text"]
        last = _LAST.search(text)
        if last is None:
            fault, kind = "blank", "x"
        elif (role, text) in seen:
            fault, kind = "duplicate", "x"
        else:
            fault = None if last[1] in ".!?" else "truncated"
            kind = (role[:1] if role[:1] in _NEXT else "-") + ("~" if fault else ".")
        if fault:
            counts[fault] += 1
        seen.add((role, text))
        kinds.append(kind)
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    cost, audit, initials = cheapest_edits(kinds)
    left = iter(turns)
    repaired = []
    for letter, initial in zip(audit, initials):
        turn = {"text": ""} if letter == "I" else next(left)
        if letter != "D":
            role = turn["role"] if letter == "K" else ROLES[initial]
            repaired.append(f"{role}:{turn['text']}")
    pairs = zip(turns, turns[1:])
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **counts,
        "illegal": sum((a["role"][:1], b["role"][:1]) not in _FOLLOWING for a, b in pairs),
        "cost": cost,
        "audit": audit,
        "repaired": "\n".join(repaired),
    }


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    Takes (conv_id, turn, role, text) and ignores other columns.  Turns are
    ordered by number, null first, then role and text; a null role or text
    becomes one space, rows without conv_id don't count.  ``conversations`` may
    name ids that get a row even without turns.  A conversation is one record
    here, as a document is, so its turns are held together in memory.

    Returns conv_id; gaps, the turn numbers missing between the first and last;
    how many turns are blank, duplicate (role and text came before) and
    truncated (no ``.``, ``!`` or ``?`` at the end), by the first that applies;
    illegal, the neighbouring turns whose roles cannot follow each other; cost
    and audit, the letters of the edits Keep, Rerole, Delete and Insert; and
    repaired, the turns that result as ``role:text`` lines.
    """
    row = F.struct("turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", row.alias("row"))
    if conversations is not None:
        missing = conversations.select("conv_id").where("conv_id IS NOT NULL").select("conv_id", F.lit(None).cast(rows.schema["row"].dataType).alias("row"))
        rows = rows.unionByName(missing)
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, 256):
                few = part.slice(at, 256)
                found = [examine(turns) for turns in few.column(1).to_pylist()]
                columns = [pa.array([f[c] for f in found], pa.int64()) for c in _COUNTS]
                columns += [pa.array([f[c] for f in found], pa.string()) for c in ("audit", "repaired")]
                yield pa.RecordBatch.from_arrays([few.column(0).cast(pa.int64()), *columns], names=["conv_id", *_COUNTS, "audit", "repaired"])

    return whole.mapInArrow(run, "conv_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", audit string, repaired string")
