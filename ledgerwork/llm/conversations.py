"""Repairing the structure of conversations at the least cost.

A sound conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant. Turns that are blank, repeated or cut
short, and roles out of order, are repaired by four edits, named by their initials:

    D  delete a turn                                    costs 2
    I  insert an empty turn of the user or assistant    costs 5
    K  keep a turn                                      costs 0
    R  give a turn the role of user or assistant        costs 1

Blank and repeated turns must go; a turn that is cut short and stays costs 5 more.
Each conversation's cheapest edits are found by branch and bound from one letter per
turn. The turns are then edited as a sorted stream, so no task ever holds the texts
of a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, RENAME, CUT_SHORT = 2, 5, 1, 5
# What is written so far: nothing, a system turn, up to a user's, up to an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that an inserted or renamed turn must have there, and what is written after it.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}
# A turn's letter is its role's initial, OTHER for any other role, in upper case if
# the turn is cut short; GONE stands for a turn that must go.
OTHER, GONE = "o", "x"
# White space of ASCII.
SPACES = " \t\n\x0b\x0c\r"


def _edits(letter: str | None, state: int) -> list[tuple[str, int, int, int]]:
    """Possible edits before the next turn (None: there is none): initial, cost, turns used, state after it."""
    role, after = NEXT[state]
    found = [("I", INSERT, 0, after)]
    if letter is not None:
        found.append(("D", DELETE, 1, state))
        if letter != GONE:
            extra = CUT_SHORT if letter.isupper() else 0
            if letter.lower() == role:
                found.append(("K", extra, 1, after))
            elif letter.lower() == "s" and state == START:
                found.append(("K", extra, 1, SYSTEM))
            found.append(("R", RENAME + extra, 1, after))
    return found


def _suffix_bounds(turns: str) -> list[list[float]]:
    """The least that the turns from each place on can cost, for each state there."""
    bounds = [[inf] * 4 for _ in range(len(turns) + 1)]
    bounds[-1][START] = bounds[-1][ASSISTANT] = 0
    for at in range(len(turns), -1, -1):
        # Two passes, since up to two turns may be inserted in one place.
        for state in (*range(4), *range(4)):
            letter = turns[at] if at < len(turns) else None
            for _, cost, used, after in _edits(letter, state):
                bounds[at][state] = min(bounds[at][state], cost + bounds[at + used][after])
    return bounds


@lru_cache(maxsize=100_000)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and audit (the edits' initials in order) of the cheapest repair, ties to the first audit in ASCII order.

    Depth first: the branch with the lowest bound comes next, the first initial
    among equals. So a later branch must be cheaper than the best repair found, and
    cheaper than what led to the same place before, or it is cut off.
    """
    bounds = _suffix_bounds(turns)
    best: tuple[float, tuple | None] = (inf, None)
    reached: dict[tuple[int, int], int] = {}
    stack: list[tuple[int, int, int, tuple | None]] = [(0, START, 0, None)]
    while stack:
        at, state, cost, trail = stack.pop()
        if cost + bounds[at][state] >= best[0] or cost >= reached.get((at, state), inf):
            continue
        reached[at, state] = cost
        if at == len(turns) and state in (START, ASSISTANT):
            best = cost, trail
            continue
        letter = turns[at] if at < len(turns) else None
        branches = [(cost + c + bounds[at + used][after], initial, at + used, after, cost + c) for initial, c, used, after in _edits(letter, state)]
        stack += [(place, after, spent, (initial, trail)) for _, initial, place, after, spent in sorted(branches, reverse=True)]
    cost, trail = best
    audit = []
    while trail:
        initial, trail = trail
        audit.append(initial)
    return int(cost), "".join(reversed(audit))


def _turns(conversations: DataFrame, id_column: str) -> DataFrame:
    """conv, turn, role, text and a mark of role and text; null roles and texts read as one space."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    mark = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return conversations.select(F.col(f"`{id_column}`").alias("conv"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"), mark.alias("mark"))


def _letter(role: Column, text: Column) -> Column:
    visible = F.rtrim(text, F.lit(SPACES))
    initial = F.substring(role, 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise(F.lit(OTHER))
    return F.when(visible == "", F.lit(GONE)).when(F.right(visible, F.lit(1)).isin(".", "!", "?"), letter).otherwise(F.upper(letter))


def plan_repairs(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of every conversation: id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    conversations has the columns turn, role and text. Turns count in the order of
    turn, nulls first, those with equal numbers in a fixed order. A turn has one
    fault at most: blank (nothing but white space), duplicate (role and text of an
    earlier turn) or truncated (not ending in . ! or ?). gaps counts the missing
    turn numbers, illegal the neighbours whose roles may not follow each other.
    Null roles and texts read as one space; null ids are one conversation.
    """
    initial = F.substring("role", 1, 1)
    turns = _turns(conversations, id_column).select("conv", F.struct("turn", "mark", initial.alias("initial"), _letter(F.col("role"), F.col("text")).alias("letter")).alias("turn"))
    gathered = turns.groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def plan(turns: list[dict]) -> tuple:
        seen: set[str] = set()
        letters, faults = [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        for t in turns:
            letter = t["letter"]
            if letter == GONE:
                faults["blank"] += 1
            elif t["mark"] in seen:
                faults["duplicate"] += 1
                letter = GONE
            elif letter.isupper():
                faults["truncated"] += 1
            seen.add(t["mark"])
            letters.append(letter)
        numbers = {t["turn"] for t in turns} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a["initial"] + b["initial"] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        return gaps, *faults.values(), illegal, *cheapest_repair("".join(letters))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plans = [plan(turns.as_py()) for turns in batch.column("turns")]
            columns = [pa.array([p[i] for p in plans], pa.int64()) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([batch.column("conv"), *columns, pa.array([p[-1] for p in plans], pa.string())], ["conv", *names, "audit"])

    kind = conversations.schema[id_column].dataType.simpleString()
    return gathered.mapInArrow(run, f"conv {kind}, {', '.join(f'{n} bigint' for n in names)}, audit string").withColumnRenamed("conv", id_column)


def apply_repairs(conversations: DataFrame, plans: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The repaired conversations: id, place (from 0), role and text of every turn.

    plans has the id and audit that plan_repairs() gave for the same rows. The turns
    of a conversation lie together, in order, in one partition. Conversations
    that lose all turns have no rows.
    """
    audits = plans.select(F.col(f"`{id_column}`").alias("conv"), F.lit(0).alias("kind"), F.col("audit").alias("text"))
    turns = _turns(conversations, id_column).withColumn("kind", F.lit(1))
    # The audit of a conversation comes right before its turns.
    lines = turns.unionByName(audits, allowMissingColumns=True).repartition("conv").sortWithinPartitions("conv", "kind", "turn", "mark")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, place, state = None, "", 0, 0, START
        for batch in batches:
            out: list[tuple] = []

            def write(role: str | None, text: str) -> None:
                nonlocal place, state
                following, after = NEXT[state]
                if role is None:
                    role = ROLES[following]
                state = SYSTEM if role[:1] == "s" else after
                out.append((conv, place, role, text))
                place += 1

            def insert() -> None:
                nonlocal at
                while audit[at : at + 1] == "I":
                    write(None, "")
                    at += 1

            for key, kind, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "kind", "role", "text"))):
                if kind == 0:
                    conv, audit, at, place, state = key, text, 0, 0, START
                else:
                    if audit[at] != "D":
                        write(role if audit[at] == "K" else None, text)
                    at += 1
                insert()
            yield pa.RecordBatch.from_pylist([dict(zip(("conv", "place", "role", "text"), row)) for row in out], schema=pa.schema([("conv", batch.schema.field("conv").type), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]))

    kind = conversations.schema[id_column].dataType.simpleString()
    columns = lines.select("conv", "kind", "role", "text")
    return columns.mapInArrow(edit, f"conv {kind}, place bigint, role string, text string").withColumnRenamed("conv", id_column)
