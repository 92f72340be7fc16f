"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Turns may be kept, given the other role or
deleted, and empty turns inserted. Blank turns and repeats must go; keeping a
turn that breaks off costs extra.

The edits of one turn are a min-plus transition between four states (nothing
yet, after a system, user or assistant turn). Equal neighbouring turns form a
run, which is passed by the binary powers of its transition, worked out once for
all conversations. That gives the cost of finishing from each run's ends; the
edits are then chosen from the front, alphabetically first among the cheapest.

Only marks, not texts, are needed to choose edits: one short entry per turn of a
conversation comes together, like the list of its edits. Texts stream past in
order afterwards, so a conversation of any length passes through little memory.

Turns are taken by number, those without one first; equal numbers by role and a
digest of the text. Null roles and texts count as empty. A missing conversation
id is an id of its own. Equal rows are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollrate.functions.stage import stage
from rollrate.llm.columns import quoted

RETURNED = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
KEEP, REROLE, DELETE, INSERT, BREAKS_OFF = 0, 3, 4, 3, 3

WHITE = " \t\n\x0b\f\r"

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# The turn that may follow in each state, by insertion or by a change of role.
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = {USER: "u", ASSISTANT: "a"}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}

# Cost of finishing after the last turn, by state.
AT_END = (0, 2 * INSERT, INSERT, 0)

# Turns of a run whose costs are held at once while edits are chosen.
AT_ONCE = 1024

Costs = tuple[int, ...]
Runs = tuple[tuple[str, int], ...]


# -- edits of one conversation -------------------------------------------


@cache
def edits(mark: str) -> list[tuple[str, int, int, int]]:
    """(letter, state before, state after, cost) of a turn's edits. A mark is
    ``x`` for a turn that must go, else the role's initial, then ``-`` for a
    text that breaks off."""
    found = [("D", state, state, DELETE) for state in STATES]
    if mark != "x":
        extra = BREAKS_OFF if mark.endswith("-") else 0
        for state, following in FOLLOWING.items():
            found.append(("R", state, following, REROLE + extra))
            if mark[0] == INITIALS[following]:
                found.append(("K", state, following, KEEP + extra))
        if mark[0] == "s":
            found.append(("K", START, SYSTEM, KEEP + extra))
    return found


@cache
def power(mark: str, k: int) -> tuple[Costs, ...]:
    """Least costs between states over 2^k turns of one mark, insertions before
    each included."""
    if k:
        half = power(mark, k - 1)
        return tuple(tuple(min(row[m] + half[m][to] for m in STATES) for to in STATES) for row in half)
    costs = [[10**9] * len(STATES) for _ in STATES]
    for start in STATES:
        state, spent = start, 0
        for _ in STATES:
            for _, before, after, cost in edits(mark):
                if before == state:
                    costs[start][after] = min(costs[start][after], spent + cost)
            state, spent = FOLLOWING[state], spent + INSERT
    return tuple(map(tuple, costs))


def ahead(mark: str, turns: int, end: Costs) -> Costs:
    """Costs of finishing before ``turns`` equal turns, given those after them."""
    for k in range(turns.bit_length()):
        if turns >> k & 1:
            end = tuple(min(map(int.__add__, row, end)) for row in power(mark, k))
    return end


def along(mark: str, turns: int, end: Costs) -> Iterator[tuple[Costs, Costs]]:
    """For each turn of a run, the costs of finishing before and after it."""
    while turns:
        size = min(turns, AT_ONCE)
        costs = [ahead(mark, turns - size, end)]
        for _ in range(size):
            costs.append(ahead(mark, 1, costs[-1]))
        costs.reverse()
        yield from zip(costs, costs[1:], strict=False)
        turns -= size


@lru_cache(10_000)
def cheapest(runs: Runs) -> tuple[int, str]:
    """Least cost, and the letters of the alphabetically first such edits."""
    ends = [AT_END]
    for mark, turns in reversed(runs):
        ends.append(ahead(mark, turns, ends[-1]))
    cost, state, letters = ends.pop()[START], START, []
    for mark, turns in runs:
        for here, after in along(mark, turns, ends.pop()):
            letter = "I"
            while letter == "I":
                options = [(name, to) for name, at, to, price in edits(mark) if at == state and price + after[to] == here[state]]
                if INSERT + here[FOLLOWING[state]] == here[state]:
                    options.append(("I", FOLLOWING[state]))
                letter, state = min(options)
                letters.append(letter)
    while AT_END[state]:
        letters.append("I")
        state = FOLLOWING[state]
    return cost, "".join(letters)


# -- conversations on Spark ----------------------------------------------


def repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation (``key``, see :func:`key_of`): missing turn numbers
    between the first and last (``gaps``), turns by first fault (``blank``,
    ``duplicate``, ``truncated``), neighbours whose roles may not follow each
    other (``illegal``), and the cheapest edits: ``cost`` and ``audit``, a
    letter each for keep, rerole, delete and insert."""
    rows = _ordered_columns(turns, conversation, turn, role, text)
    ending = F.rtrim("text", F.lit(WHITE))
    marks = {"blank": ending == "", "broken": ~F.right(ending, F.lit(1)).isin(".", "!", "?")}
    # Copies within a turn number are counted, so that the rest are all different.
    counted = rows.select(*ORDER, *[c.alias(n) for n, c in marks.items()]).groupBy(*ORDER, *marks).agg(F.count(F.lit(1)).alias("copies"))
    counted = stage(counted, "turns")
    first = counted.groupBy("key", "role", "digest").agg(F.min(F.struct("numbered", "number")).alias("first"))
    first = first.select("key", "role", "digest", "first.*", F.lit(True).alias("new"))
    marked = counted.join(first, [*ORDER], "left").withColumn("new", F.col("new").isNotNull())
    return marked.repartition("key").sortWithinPartitions(*ORDER).mapInPandas(_planned, f"key string, {RETURNED}")


def repaired_turns(turns: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of the repaired conversations in order: ``key``, ``place``,
    ``role``, ``text`` and ``edit``, after the ``plans`` of :func:`repairs`."""
    rows = _ordered_columns(turns, conversation, turn, role, text)
    both = rows.unionByName(plans.select("key", "audit"), allowMissingColumns=True)
    # A conversation's plan comes right before its turns.
    ordered = both.repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), *ORDER[1:])
    return ordered.select("key", "role", "text", "audit").mapInPandas(_rewritten, "key string, place long, role string, text string, edit string")


def repair_report(conversations: DataFrame, turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Every id of ``conversations`` with the faults and cheapest edits of its
    ``turns``, and ``repaired_sha256``, the digest of the repaired ``role:text``
    lines. Ids without turns have no faults and an empty text."""
    plans = stage(repairs(turns, conversation), "repairs")
    lines = repaired_turns(turns, plans, conversation).mapInPandas(_digests, "key string, repaired_sha256 string")
    name = quoted(conversation)
    ids = conversations.select(name).distinct().withColumn("key", key_of(F.col(name)))
    empty = {column.split()[0]: "" if column.endswith("string") else 0 for column in RETURNED.split(", ")}
    found = ids.join(plans, "key", "left").join(lines, "key", "left").drop("key")
    return found.fillna(empty | {"repaired_sha256": sha256().hexdigest()}, subset=[*empty, "repaired_sha256"])


def key_of(conversation: Column) -> Column:
    """The id as text that is never null."""
    return F.coalesce(F.concat(F.lit("="), conversation.cast("string")), F.lit(""))


ORDER = ["key", "numbered", "number", "role", "digest"]


def _ordered_columns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    number = F.col(quoted(turn)).cast("long")
    said = F.coalesce(F.col(quoted(text)).cast("string"), F.lit(""))
    return turns.select(
        key_of(F.col(quoted(conversation))).alias("key"),
        number.isNotNull().alias("numbered"),
        F.coalesce(number, F.lit(0)).alias("number"),
        F.coalesce(F.col(quoted(role)).cast("string"), F.lit("")).alias("role"),
        F.sha2(said, 256).alias("digest"),
        said.alias("text"),
    )


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator:
    for batch in batches:
        yield from batch.itertuples(index=False)


def _planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = []
    for key, turns in groupby(_rows(batches), key=lambda row: row.key):
        found.append((key, *_plan(turns)))
        if len(found) == 10_000:
            yield _frame(found, "key", *_names(RETURNED))
            found = []
    yield _frame(found, "key", *_names(RETURNED))


def _plan(turns: Iterator) -> tuple:
    blank = duplicate = truncated = illegal = numbers = 0
    lowest = highest = last = None
    runs: list[list] = []
    for turn in turns:
        if turn.numbered:
            numbers += turn.number != highest
            lowest = turn.number if lowest is None else lowest
            highest = turn.number
        initial = turn.role[:1]
        illegal += turn.copies - 1 + (last is not None and last + initial not in LEGAL)
        last = initial
        kept = int(turn.new and not turn.blank)
        if turn.blank:
            blank += turn.copies
        else:
            duplicate += turn.copies - kept
            truncated += kept and turn.broken
        known = initial if initial and initial in "sua" else "?"
        for mark, count in ((known + "-" * turn.broken, kept), ("x", turn.copies - kept)):
            if count and runs and runs[-1][0] == mark:
                runs[-1][1] += count
            elif count:
                runs.append([mark, count])
    gaps = highest - lowest + 1 - numbers if numbers else 0
    return gaps, blank, duplicate, truncated, illegal, *cheapest(tuple((mark, int(count)) for mark, count in runs))


def _rewritten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ("key", "place", "role", "text", "edit")
    for batch in _bounded(_edited(_rows(batches))):
        yield _frame(batch, *names)


def _edited(rows: Iterator) -> Iterator[tuple]:
    audit, at, place, state = "", 0, 0, START
    for row in rows:
        if row.audit is not None:
            audit, at, place, state = row.audit, 0, 0, START
        else:
            letter = audit[at]
            at += 1
            if letter != "D":
                state = SYSTEM if letter == "K" and row.role[:1] == "s" else FOLLOWING[state]
                yield row.key, place, row.role if letter == "K" else ROLES[state], row.text, letter
                place += 1
        while audit[at : at + 1] == "I":
            at, state = at + 1, FOLLOWING[state]
            yield row.key, place, ROLES[state], "", "I"
            place += 1


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    yield from (_frame(found, "key", "repaired_sha256") for found in _bounded(_hashed(_rows(batches))))


def _hashed(rows: Iterator) -> Iterator[tuple]:
    for key, turns in groupby(rows, key=lambda row: row.key):
        digest = sha256()
        for turn in turns:
            digest.update(f"{'' if turn.place == 0 else chr(10)}{turn.role}:{turn.text}".encode())
        yield key, digest.hexdigest()


def _bounded(rows: Iterator[tuple], most: int = 2_000) -> Iterator[list[tuple]]:
    found = []
    for row in rows:
        found.append(row)
        if len(found) == most:
            yield found
            found = []
    yield found


def _frame(rows: list[tuple], *names: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=list(names))


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]
