"""Cheapest repair of conversations whose turns are damaged or out of order.

A sound conversation is empty, or an optional system turn and then pairs of user
and assistant turns. Blank and repeated turns must go. All other turns may stay,
change their role or go, and empty turns may come in between, at the prices below.

How a turn can be treated depends on what the sound turns so far end with: nothing,
a system, a user or an assistant turn. Its prices between these four states form a
matrix, and a run of equal turns is a power of that matrix where costs add up and the
cheapest way counts. Powers of two are kept, so a run takes as many steps as its
length has bits. A second pass reads the single edits off, run by run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.llm.tables import stored
from probewatch.llm.turns import number_turns

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after a turn that the rule allows next; a system turn only comes first.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LETTERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
IMPOSSIBLE = 1 << 40

# One letter per turn: its role's initial (o: any other), capital if it is truncated; x: must go.
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
NOT_SPACE = r"[^\x20\x09-\x0D]"
STRETCH_BITS = 16
LEGAL_PAIRS = ("su", "ua", "au")

Costs = tuple[int, ...]


def _allowed(state: int, letter: str) -> int | None:
    """The state after keeping a turn, or None if it may not follow."""
    after = LETTERS.get(letter.lower())
    return after if after == NEXT[state] or (after, state) == (SYSTEM, START) else None


@lru_cache(maxsize=None)
def _choices(letter: str, state: int) -> tuple[tuple[str, int, int], ...]:
    """(edit, price, next state) of all that can be done with a turn in a state."""
    choices = [("D", DELETE_COST, state)]
    if letter != "x":
        extra = TRUNCATED_COST * letter.isupper()
        if (after := _allowed(state, letter)) is not None:
            choices.append(("K", extra, after))
        choices.append(("R", REROLE_COST + extra, NEXT[state]))
    return tuple(choices)


def _after_inserts(costs: Costs) -> Costs:
    """Cheapest cost from each state when turns may be inserted first."""
    once = tuple(min(costs[s], INSERT_COST + costs[NEXT[s]]) for s in range(4))
    return once if once == costs else _after_inserts(once)


END = _after_inserts((0, IMPOSSIBLE, IMPOSSIBLE, 0))


@lru_cache(maxsize=None)
def _power(letter: str, bits: int) -> np.ndarray:
    """Prices between states over ``2 ** bits`` turns of one kind."""
    if bits:
        half = _power(letter, bits - 1)
        return (half[:, :, None] + half[None, :, :]).min(axis=1)
    columns = []
    for goal in range(4):
        to_goal = tuple(0 if s == goal else IMPOSSIBLE for s in range(4))
        columns.append(_after_inserts(tuple(
            min(price + to_goal[after] for _, price, after in _choices(letter, s)) for s in range(4))))
    return np.minimum(np.array(columns).T, IMPOSSIBLE)


def _before(letter: str, length: int, costs: Costs) -> Costs:
    """Cheapest cost from each state before a run, given the costs after it."""
    for bits in range(length.bit_length()):
        if length >> bits & 1:
            costs = tuple((_power(letter, bits) + np.array(costs)).min(axis=1).tolist())
    return costs


def _unroll(letter: str, length: int, state: int, costs: Costs, edits: list[str]) -> int:
    """Append the edits of a run, the first in ASCII order where several are cheapest; the state after it."""
    if length > 1:
        later = 1 << (length - 1).bit_length() - 1
        state = _unroll(letter, length - later, state, _before(letter, later, costs), edits)
        return _unroll(letter, later, state, costs, edits)
    here = _before(letter, 1, costs)
    while True:
        left = here[state]
        options = [(edit, after) for edit, price, after in _choices(letter, state) if price + costs[after] == left]
        if INSERT_COST + here[NEXT[state]] == left:
            options.append(("I", NEXT[state]))
        edit, state = min(options)
        edits.append(edit)
        if edit != "I":
            return state


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits (Delete, Insert, Keep, Rerole) for turns given by their letters."""
    runs = [(letter, len(list(run))) for letter, run in groupby(turns)]
    ahead = [END]
    for letter, length in reversed(runs):
        ahead.append(_before(letter, length, ahead[-1]))
    edits, state = [], START
    for (letter, length), costs in zip(runs, reversed(ahead[:-1])):
        state = _unroll(letter, length, state, costs, edits)
    while state not in (START, ASSISTANT):
        edits.append("I")
        state = NEXT[state]
    return ahead[-1][START], "".join(edits)


# Short conversations are often damaged alike.
SHORT = 64
_cheapest_short = lru_cache(maxsize=1 << 14)(cheapest_edits)


def edited_turns(turns: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """(place from 1, new role) of every turn that remains; no place: inserted, no role: as it was."""
    place, state = 0, START
    for edit in edits:
        place += edit != "I"
        if edit == "K":
            state = _allowed(state, turns[place - 1])
            yield place, None
        elif edit != "D":
            state = NEXT[state]
            yield (None if edit == "I" else place), ROLES[state]


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` has
    the ``conv_id`` of all conversations, also those without turns. The report counts
    ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns (the
    first that applies) and ``illegal`` neighbours, and has the ``cost`` and the initials
    of the edits (``audit``). The repaired turns have ``conv_id``, ``line`` (from 0),
    ``role`` and ``text``.

    Turns go by number, nulls first, then by role and text. Null roles and texts count
    as empty, and rows without a ``conv_id`` are left out. A task holds one letter per
    turn of a conversation, as its audit does, and never its texts.
    """
    texts = stored(turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.monotonically_increasing_id()), "turns")
    letters = stored(_letters(texts), "turn-letters")

    stretch = F.shiftright("place", STRETCH_BITS).alias("stretch")
    by_place = F.array_sort(F.collect_list(F.struct("place", "letter", "initial")))
    counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    stretches = letters.groupBy("conv_id", stretch).agg(by_place.alias("rows"), *counts).select(
        "conv_id", BLANK, DUPLICATE, TRUNCATED, F.struct(
            "stretch", F.array_join("rows.letter", "").alias("letters"),
            F.array_join("rows.initial", "").alias("initials")).alias("part"))
    whole = stretches.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("part")).alias("parts"), *[F.sum(c).alias(c) for c in (BLANK, DUPLICATE, TRUNCATED)])
    audits = stored(whole.select("conv_id", BLANK, DUPLICATE, TRUNCATED, F.array_join("parts.letters", "").alias("letters"),
                                 F.array_join("parts.initials", "").alias("initials"))
                    .mapInArrow(_audit, AUDIT_SCHEMA), "audits")

    numbers = letters.where("turn is not null").groupBy("conv_id", "turn").count()
    gaps = numbers.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    report = (conversations.select("conv_id").where("conv_id is not null").distinct()
              .join(audits.drop("letters"), "conv_id", "left").join(gaps, "conv_id", "left")
              .select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in
                                   ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")],
                      F.coalesce("audit", F.lit("")).alias("audit")))

    edited = audits.mapInArrow(_edited, "conv_id long, place long, line long, new_role string")
    lines = (edited.join(letters.select("conv_id", "place", "row"), ["conv_id", "place"], "left")
             .select("conv_id", "line", "new_role", "row"))
    kept = lines.where("row is not null").join(texts.drop("conv_id"), "row").select(
        "conv_id", "line", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = lines.where("row is null").select("conv_id", "line", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, kept.union(inserted)


def _letters(texts: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, first fault and letter."""
    last = F.regexp_extract("text", rf"(?s)({NOT_SPACE})[\x20\x09-\x0D]*\z", 1)
    light = texts.select("conv_id", "turn", "row", "role", F.xxhash64(F.lit(1), "role", "text").alias("x"),
                         F.xxhash64(F.lit(2), "text", "role").alias("y"), last.alias("last"))
    again = F.row_number().over(Window.partitionBy("conv_id", "x", "y").orderBy("place")) > 1
    fault = (F.when(F.col("last") == "", BLANK).when(again, DUPLICATE)
             .when(~F.col("last").isin(".", "!", "?"), TRUNCATED))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*LETTERS), initial).otherwise("o")
    letter = (F.when(F.col("fault").isin(BLANK, DUPLICATE), "x").when(F.col("fault") == TRUNCATED, F.upper("initial"))
              .otherwise(F.col("initial")))
    return (number_turns(light, ("role", "x", "y")).withColumn("fault", fault).withColumn("initial", initial)
            .select("conv_id", "turn", "row", "place", "fault", "initial", letter.alias("letter")))


AUDIT_SCHEMA = ("conv_id long, letters string, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string")


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(_cheapest_short if len(letters) <= SHORT else cheapest_edits)(letters) for letters in batch.column("letters").to_pylist()]
        illegal = [sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))
                   for roles in batch.column("initials").to_pylist()]
        yield pa.record_batch(
            [*(batch.column(c) for c in ("conv_id", "letters", BLANK, DUPLICATE, TRUNCATED)), pa.array(illegal, pa.int64()),
             pa.array([cost for cost, _ in found], pa.int64()), pa.array([edits for _, edits in found], pa.string())],
            names=["conv_id", "letters", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for conv_id, letters, edits in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "letters", "audit"))):
            turns = list(edited_turns(letters, edits))
            yield pa.record_batch({
                "conv_id": pa.array([conv_id] * len(turns), pa.int64()), "place": pa.array([p for p, _ in turns], pa.int64()),
                "line": pa.array(range(len(turns)), pa.int64()), "new_role": pa.array([r for _, r in turns], pa.string())})
