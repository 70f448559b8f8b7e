"""Cheapest repair of a conversation's structure.

A sound conversation is an optional system turn, then one or more pairs of a user and an assistant
turn, or nothing at all.  Turns may be kept, given another role, deleted, or inserted, at a cost.
The repairs are the paths through a lattice whose nodes are (turns used, role reached) and whose
arcs are edits with small whole costs.

An auction finds the cheapest path.  Every node has a price, a lower bound of the cost from there
to the end.  The path grows from its first node to whichever next node asks the least; where all
ask more than the node's own price, the price rises to the least of them and the path shrinks by a
node.  When the path arrives, the prices of its nodes are exact, so the arcs on which price equals
cost plus next price are those of the cheapest repairs, and taking the first such edit in
alphabetical order at each node gives the alphabetically first of them.  Long conversations are
settled in blocks from the last to the first, which keeps the work in proportion to their length.

Defined results for odd input: NULL roles and texts count as one space, so they are no role and no
text; NULL turn numbers come first; rows that share a turn number are ordered by role and text; an
empty table gives an empty result.  A conversation becomes one row, so one task holds all of it.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The role that must follow each one.
NEXT = (USER, USER, ASSISTANT, USER)
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
BLOCK = 8
LEGAL = {"su", "ua", "au"}

REPAIR = (
    "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired array<struct<role: string, text: string>>"
)
REPAIR_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)

_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


def fault(role: str, text: str, seen: set) -> str | None:
    """First fault of a turn: blank, duplicate or truncated; ``seen`` has the turns before it."""
    last = _LAST.search(text)
    if not last:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if last[1] in ".!?" else "truncated"


class Lattice:
    """Nodes are ``(i, state)``: the first ``i`` turns are used up and ``state`` is the last role."""

    def __init__(self, initials: str, faults: list[str | None]):
        self.initials, self.faults, self.n = initials, faults, len(faults)
        self.price: list[list[int]] = [[0] * 4 for _ in range(self.n + 1)]

    def arcs(self, i: int, state: int) -> list[tuple[str, int, tuple[int, int]]]:
        """Edits open at a node in alphabetical order, with their cost and the node they lead to."""
        follower = NEXT[state]
        found = [(INSERT, COST[INSERT], (i, follower))]
        if i == self.n:
            return found
        found.insert(0, (DELETE, COST[DELETE], (i + 1, state)))
        if self.faults[i] in ("blank", "duplicate"):
            return found
        extra = TRUNCATED_COST if self.faults[i] == "truncated" else 0
        kept = {"u": USER, "a": ASSISTANT, "s": SYSTEM}.get(self.initials[i])
        if kept == follower or (kept == SYSTEM and state == START):
            found.append((KEEP, COST[KEEP] + extra, (i + 1, kept)))
        return found + [(REROLE, COST[REROLE] + extra, (i + 1, follower))]

    def settle(self, origin: tuple[int, int], end: int) -> None:
        """Raise prices until the path from ``origin`` reaches a node with an exact price.

        Those are the nodes of ``end``, or past the last turn the two states in which a
        conversation may stop.
        """
        path = [origin]
        while True:
            i, state = path[-1]
            if (i == end and i > origin[0]) or (i == self.n and state in (START, ASSISTANT)):
                return
            asked = [(cost + self.price[j][s], (j, s)) for _, cost, (j, s) in self.arcs(i, state)]
            least = min(cost for cost, _ in asked)
            if self.price[i][state] < least:
                self.price[i][state] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(next(node for cost, node in asked if cost == least))

    def solve(self) -> tuple[int, str]:
        """Cost and edits of the cheapest repair."""
        for state in range(4):
            self.settle((self.n, state), self.n)
        end = self.n
        while end:
            begin = (end - 1) // BLOCK * BLOCK
            floor = min(self.price[end])
            for i in range(begin, end):
                self.price[i] = [floor] * 4
            for state in range(4) if begin else (START,):
                self.settle((begin, state), end)
            end = begin
        edits, (i, state) = [], (0, START)
        while not (i == self.n and state in (START, ASSISTANT)):
            edit, (i, state) = next((e, (j, s)) for e, cost, (j, s) in self.arcs(i, state) if cost + self.price[j][s] == self.price[i][state])
            edits.append(edit)
        return self.price[0][START], "".join(edits)


def repaired_turns(turns: list[tuple[str, str]], audit: str) -> list[dict]:
    """The turns after the edits that ``audit`` lists."""
    state, left, out = START, iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        state = SYSTEM if edit == KEEP and role[:1] == "s" else NEXT[state]
        out.append({"role": role if edit == KEEP else ROLES[state], "text": text})
    return out


def repair(turns: list[tuple[str, str]]) -> dict:
    """Faults and cheapest repair of one conversation, given as ``(role, text)`` in order."""
    seen: set = set()
    faults = []
    for role, text in turns:
        faults.append(fault(role, text, seen))
        seen.add((role, text))
    initials = [role[:1] for role, _ in turns]
    cost, audit = Lattice("".join(i or " " for i in initials), faults).solve()
    return {
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": repaired_turns(turns, audit),
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``; other columns are not used.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by
    their first fault, ``illegal`` neighbours whose roles may not follow each other.  ``audit`` has
    the initial of each edit (Delete, Insert, Keep, Rerole) of the cheapest repair, ``cost`` its
    cost, and ``repaired`` the resulting turns.
    """

    @F.arrow_udf(REPAIR)
    def repaired(conversations: pa.Array) -> pa.Array:
        return pa.array([repair([(t["role"], t["text"]) for t in c]) for c in conversations.to_pylist()], REPAIR_TYPE)

    space = F.lit(" ")
    turn = F.struct(F.col("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.array_distinct(F.array_compact("turns.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("bigint")
    return gathered.select("conv_id", gaps.alias("gaps"), repaired("turns").alias("found")).select("conv_id", "gaps", "found.*")
