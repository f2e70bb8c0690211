"""Repair of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn and then user and assistant in turns,
the assistant last. Each turn can be kept, given another role or deleted, and empty turns can be
inserted. The edits of one conversation form a lattice of how many turns are done and whose
turn it is. Two searches, from both ends of the lattice, meet at the cheapest edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FINE, REMOVE, TRUNCATED = range(3)
RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
ROLES = {2: "user", 3: "assistant"}
#: White space of the rules: blank, tab and line breaks of ASCII.
_BLANKS = " \t\n\x0b\f\r"

#: Places in a conversation: nothing yet, after the system, a user or an assistant turn.
_PLACES = range(4)
_NEXT = (2, 2, 3, 2)
_KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}


def _edges(initial: str, state: int) -> list[tuple[str, int, int, int]]:
    """(letter, cost, place before, place after) of each way to deal with one turn."""
    found = [("D", DELETE, q, q) for q in _PLACES]
    if state != REMOVE:
        more = UNFINISHED if state == TRUNCATED else 0
        found += [("K", more, q, _KEPT[initial, q]) for q in _PLACES if (initial, q) in _KEPT]
        found += [("R", RELABEL + more, q, _NEXT[q]) for q in _PLACES]
    return found


_TURN = {(initial, state): _edges(initial, state) for initial in ("s", "u", "a", "") for state in (FINE, REMOVE, TRUNCATED)}
_ADDED = [("I", INSERT, q, _NEXT[q]) for q in _PLACES]
_ON = {key: [[e for e in edges if e[2] == q] for q in _PLACES] for key, edges in {**_TURN, None: _ADDED}.items()}
_BACK = {key: [[e for e in edges if e[3] == q] for q in _PLACES] for key, edges in {**_TURN, None: _ADDED}.items()}

Node = tuple[int, int]


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, audit and result of the cheapest edits of turns given as (role initial, state).

    The audit has the initial of each edit in order: Keep, Rerole, Delete, Insert; of equally cheap
    ones the first in ASCII order counts. The result names for each turn left its number in
    `turns` (None: inserted) and its new role (None: as it was).
    """
    end = len(turns)
    keys = [(initial if initial in ("s", "u", "a") else "", state) for initial, state in turns]

    def onward(node: Node) -> Iterator[tuple[str, int, Node]]:
        at, place = node
        yield from ((letter, cost, (at, to)) for letter, cost, _, to in _ON[None][place])
        if at < end:
            yield from ((letter, cost, (at + 1, to)) for letter, cost, _, to in _ON[keys[at]][place])

    def backward(node: Node) -> Iterator[tuple[str, int, Node]]:
        at, place = node
        yield from ((letter, cost, (at, of)) for letter, cost, of, _ in _BACK[None][place])
        if at:
            yield from ((letter, cost, (at - 1, of)) for letter, cost, of, _ in _BACK[keys[at - 1]][place])

    start = (0, 0)
    done, left = {start: 0}, {(end, 0): 0, (end, 3): 0}
    sides = [([(0, start)], done, left, onward), ([(0, node) for node in left], left, done, backward)]
    best = 0 if start in left else float("inf")
    while sides[0][0] and sides[1][0] and sides[0][0][0][0] + sides[1][0][0][0] <= best:
        heap, costs, others, near = min(sides, key=lambda side: side[0][0][0])
        cost, node = heappop(heap)
        if cost > costs[node]:
            continue
        for _, more, other in near(node):
            if cost + more < costs.get(other, float("inf")):
                costs[other] = cost + more
                heappush(heap, (cost + more, other))
            if other in others:
                best = min(best, cost + more + others[other])
    # From where the searches crossed at the least cost, carry the cost that is left back to the start.
    crossed = [node for node in done if done[node] + left.get(node, float("inf")) == best]
    seen = set(crossed)
    while crossed:
        node = crossed.pop()
        for _, more, before in backward(node):
            if before not in seen and done.get(before, float("inf")) + more + left[node] == best:
                left[before] = left[node] + more
                seen.add(before)
                crossed.append(before)
    node, audit, result = start, [], []
    while left[node] or node[0] < end:
        letter, _, after = min(step for step in onward(node) if left.get(step[2], float("inf")) + step[1] == left[node])
        audit.append(letter)
        if letter != "D":
            result.append((None if letter == "I" else node[0], ROLES[after[1]] if letter in "IR" else None))
        node = after
    return int(best), "".join(audit), result


def inspect(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each.

    Args:
        turns: `conv_id`, `turn`, `role` and `text`. A null role or text counts as one space. Turns
            are ordered by `turn`, nulls first, then by role and text. Rows without `conv_id` are left out.

    Returns:
        conv_id, turn, role, text, row (from 0), fault (`blank`: nothing but white space; `duplicate`:
        role and text occurred before; `truncated`: does not end with a full stop, question or
        exclamation mark; else null) and illegal (may its role not follow the one before?).
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("row")
    initial = F.substring("role", 1, 1)
    follows = F.concat(F.lag(initial).over(in_order), initial)
    ending = F.rtrim("text", F.lit(_BLANKS))
    clean = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    numbered = clean.withColumns({
        "row": F.row_number().over(in_order) - 1, "illegal": F.coalesce(~follows.isin("su", "ua", "au"), F.lit(False)),
    })
    return numbered.withColumn(
        "fault",
        F.when(ending == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated"),
    )


def plan_repairs(inspected: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation: one row with its faults, cost, audit and edits.

    Only a letter and a number for each turn are brought together, never its text."""
    state = F.when(F.col("fault").isNull(), FINE).when(F.col("fault") == "truncated", TRUNCATED).otherwise(REMOVE)
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    short = F.struct("row", F.substring("role", 1, 1).alias("initial"), state.alias("state"))
    found = inspected.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"), *faults, F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(short)).alias("turns"),
    )
    kept = found.drop("turns").schema
    edits = pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))

    def run(batches):
        for batch in batches:
            made = [cheapest_edits([(t["initial"], t["state"]) for t in turns]) for turns in batch["turns"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[name] for name in kept.names), pa.array([cost for cost, _, _ in made], pa.int64()),
                    pa.array([audit for _, audit, _ in made], pa.string()),
                    pa.array([[{"row": row, "role": role} for row, role in result] for _, _, result in made], edits),
                ],
                names=[*kept.names, "cost", "audit", "edits"],
            )

    added = "cost bigint, audit string, edits array<struct<row: int, role: string>>"
    return found.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", " + added)


def repaired_turns(inspected: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after repair: conv_id, place (from 0), role and text; an inserted turn has an empty text."""
    steps = plans.select("conv_id", F.posexplode("edits").alias("place", "edit")).select(
        "conv_id", "place", "edit.row", F.col("edit.role").alias("new_role")
    )
    return steps.join(inspected.select("conv_id", "row", "role", "text"), ["conv_id", "row"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
