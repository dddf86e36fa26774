"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn; none of its turns is blank, said before or cut short.  Turns can
be kept, deleted or given another role, and empty turns inserted, each at its
price.  Of the cheapest ways the one whose letters come first in ASCII order is
taken.

Which edits are cheapest depends on all that follows, so costs are worked out
from the end backwards.  A conversation can be very long: only the costs at every
so many turns (the square root of their number) are kept, and those between are
worked out again, block by block, while walking forward.  Of its turns a task
holds one letter each, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 2, 3, 2, 1
BLANK = " \t\n\x0b\f\r"

# States by the role of the last turn: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# The one that a new or renamed turn leads to, and the roles that a kept turn may have.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 40
# Costs of what is left to do in each state after the last turn.
AT_END = (0, 2 * INSERT, INSERT, 0)


def _steps(turn: str, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, new state) of the edits of a turn, in ASCII order.

    ``turn`` is the first letter of its role, in upper case if it is cut short,
    or ``!`` if it has to go.
    """
    steps = [("D", DELETE, state)]
    if turn != "!":
        short = CUT_SHORT * turn.isupper()
        if state in KEPT.get(turn.lower(), {}):
            steps.append(("K", KEEP + short, KEPT[turn.lower()][state]))
        steps.append(("R", REROLE + short, NEXT[state]))
    return steps


@lru_cache(maxsize=1 << 16)
def _before(turn: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs before a turn from those after it, less their smallest, and that one."""
    plain = [min(cost + after[new] for _, cost, new in _steps(turn, state)) for state in range(4)]
    costs = []
    for state in range(4):
        best, inserted, reached = plain[state], 0, state
        for _ in range(2):
            inserted, reached = inserted + INSERT, NEXT[reached]
            best = min(best, inserted + plain[reached])
        costs.append(best)
    least = min(costs)
    return tuple(c - least for c in costs), least


def _walk(turns: str, costs: list[tuple[int, ...]], state: int) -> Iterator[tuple[str, int]]:
    """The edits up to and with each turn's own, and the state after it.

    ``costs`` are those before each turn and after the last, each up to a constant.
    """
    for turn, here, after in zip(turns, costs, costs[1:]):
        edits = ""
        least = _before(turn, after)[1]
        while True:
            steps = _steps(turn, state)
            tight = [(letter, new) for letter, cost, new in steps if cost + after[new] - least == here[state]]
            if here[NEXT[state]] + INSERT == here[state]:
                tight.append(("I", None))
            letter, new = min(tight, key=lambda step: step[0])
            edits += letter
            if letter != "I":
                state = new
                break
            state = NEXT[state]
        yield edits, state


def cheapest_edits(turns: str) -> Iterator[tuple[str, int]]:
    """Edits of a conversation whose turns are the letters of ``turns``.

    Yields, for every turn, the letters of the turns inserted before it and of
    its own edit, with the state after it; then those inserted at the end.
    """
    block = max(1, isqrt(len(turns)))
    checkpoints, costs = [], AT_END
    for at in range(len(turns) - 1, -1, -1):
        if (at + 1) % block == 0 or at == len(turns) - 1:
            checkpoints.append(costs)  # costs after the last turn of each block
        costs = _before(turns[at], costs)[0]
    state = START
    for start in range(0, len(turns), block):
        part = turns[start:start + block]
        costs = [checkpoints.pop()]
        for turn in reversed(part):
            costs.append(_before(turn, costs[-1])[0])
        for edits, state in _walk(part, costs[::-1], state):
            yield edits, state
    edits = ""
    while AT_END[state]:
        edits, state = edits + "I", NEXT[state]
    yield edits, state


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "place", "edits", "state"]

    def edited(conversation: int | None, turns: str) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for place, (edits, state) in enumerate(cheapest_edits(turns), 1):
            rows.append((conversation, place, edits, state))
            if len(rows) == 1 << 16 or place > len(turns):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int32()))], names)
                rows = []

    current, held, begun = None, [], False
    for batch in batches:
        for conversation, place, turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "code"))):
            if place == 1:
                if begun:
                    yield from edited(current, "".join(held))
                current, held, begun = conversation, [], True
            held.append(turn)
    if begun:
        yield from edited(current, "".join(held))


def find_faults(conversations: DataFrame) -> DataFrame:
    """The turns of ``conversations`` (conv_id, turn, role, text) with their
    ``place`` in their conversation, from 1, and first ``fault``.

    Turns are ordered by ``turn`` (nulls first), role and text.  Null roles and
    texts are empty.  A fault is ``blank`` (nothing but white space),
    ``duplicate`` (role and text of an earlier turn), ``truncated`` (does not end
    with ``.``, ``!`` or ``?``) or null.
    """
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                 *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    said = F.rtrim("text", F.lit(BLANK))
    fault = F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate") \
        .when(~F.right(said, F.lit(1)).isin(*".!?"), "truncated")
    return turns.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")) \
        .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))) \
        .withColumn("fault", fault).drop("copy")


def repair(faults: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, one row each, from the turns
    that ``find_faults`` returns.

    ``place`` and ``step`` order the edits of a conversation; ``edit`` is K
    (keep), D (delete), R (other role) or I (insert), ``cost`` its price.
    ``role`` and ``text`` are those of the repaired turn; a deleted turn has
    its own.
    """
    faults = materialize(faults)
    initial = F.when(F.substring("role", 1, 1).isin(*KEPT), F.substring("role", 1, 1)).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "!").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    edits = faults.select("conv_id", "place", code.alias("code")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "place") \
        .mapInArrow(_edit, "conv_id long, place long, edits string, state int")
    turns = faults.withColumnsRenamed({"conv_id": "c", "place": "p"})
    steps = edits.join(turns, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("place") == F.col("p")), "left") \
        .select("*", F.posexplode(F.split("edits", "")).alias("step", "edit")).where("edit != ''")
    # Roles alternate, so the state after the last edit tells the role of each before it.
    later = F.length(F.regexp_replace(F.substring("edits", F.col("step") + 2, F.length("edits")), "D", ""))
    ends_with_user = (F.col("state") == USER) == (later % 2 == 0)
    given = F.when(ends_with_user, ROLES[USER]).otherwise(ROLES[ASSISTANT])
    price = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT) \
        .otherwise(F.when(F.col("edit") == "R", REROLE).otherwise(KEEP) + F.when(F.col("fault") == "truncated", CUT_SHORT).otherwise(0))
    return steps.select("conv_id", "place", "step", "edit", price.cast("long").alias("cost"),
                        F.when(F.col("edit").isin("I", "R"), given).otherwise(F.col("role")).alias("role"),
                        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, digest, current, cost = None, None, None, 0

    def row() -> pa.RecordBatch:
        values = [current], ["".join(audit)], [cost], [digest.hexdigest()]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(
            values, (pa.int64(), pa.string(), pa.int64(), pa.string()))], ["conv_id", "audit", "cost", "repaired_sha256"])

    for batch in batches:
        for step in batch.to_pylist():
            if audit is None or step["conv_id"] != current:
                if audit is not None:
                    yield row()
                audit, digest, current, cost, said = [], sha256(), step["conv_id"], 0, False
            audit.append(step["edit"])
            cost += step["cost"]
            if step["edit"] != "D":
                digest.update(f"{said * chr(10)}{step['role']}:{step['text']}".encode())
                said = True
    if audit is not None:
        yield row()


def summarise(faults: DataFrame, edits: DataFrame) -> DataFrame:
    """What was wrong with every conversation and what its repair did.

    From the results of ``find_faults`` and ``repair``: ``conv_id``; ``gaps``,
    the turn numbers missing between the first and the last; the number of
    turns of each fault; ``illegal``, neighbours whose roles may not follow one
    another; ``cost`` and ``audit``, the price and letters of all edits; and
    ``repaired_sha256``, of the repaired turns as ``role:text``, joined by line
    ends.
    """
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place")), initial)
    counts = faults.withColumn("pair", pair).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"))
    digests = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step") \
        .mapInArrow(_digest, "conv_id long, audit string, cost long, repaired_sha256 string")
    return counts.join(digests.withColumnRenamed("conv_id", "c"), F.col("conv_id").eqNullSafe(F.col("c"))) \
        .select(*counts.columns, "cost", "audit", "repaired_sha256")
