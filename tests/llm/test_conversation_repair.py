"""Conversation repair against plain enumeration; all turns are made up."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from rollrate.llm.conversation_repair import AT_ONCE, cheapest, repair_report, repaired_turns, repairs

TURNS = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def enumerated(marks, inserts=3):
    """Least (cost, letters) over all edits with up to ``inserts`` turns added
    at each place."""
    best = None
    chains = ["".join(c) for n in range(inserts + 1) for c in product("ua", repeat=n)]

    def walk(k, roles, letters, cost):
        nonlocal best
        if best and cost > best[0]:
            return
        for chain in chains:
            spent, said, done = cost + 3 * len(chain), roles + chain, letters + "I" * len(chain)
            if k == len(marks):
                if SOUND.fullmatch(said):
                    best = min(best or (spent, done), (spent, done))
                continue
            walk(k + 1, said, done + "D", spent + 4)
            if marks[k] != "x":
                extra = 3 if marks[k].endswith("-") else 0
                walk(k + 1, said + marks[k][0], done + "K", spent + extra)
                for role in "ua":
                    walk(k + 1, said + role, done + "R", spent + 3 + extra)

    walk(0, "", "", 0)
    return best


def runs(marks):
    found = []
    for mark in marks:
        if found and found[-1][0] == mark:
            found[-1] = (mark, found[-1][1] + 1)
        else:
            found.append((mark, 1))
    return tuple(found)


def test_cheapest_edits_equal_enumeration():
    symbols = ["x", "s", "u", "a", "?", "s-", "u-", "a-", "?-"]
    for n in range(3):
        for marks in product(symbols, repeat=n):
            assert cheapest(runs(marks)) == enumerated(marks, 2), marks
    pick = random.Random(4)
    for _ in range(60):
        marks = pick.choices(symbols, k=3)
        assert cheapest(runs(marks)) == enumerated(marks, 2), marks


def test_long_runs():
    turns = 2 * AT_ONCE + 5
    cost, audit = cheapest((("u", turns),))
    # One of two turns changes its role; the odd one needs an answer or goes.
    assert cost == 3 * (turns // 2) + 3
    assert sorted(set(audit)) == ["I", "K", "R"] and len(audit) == turns + 1


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "assistant", "broken off"), (2, 5, "user", " \t"),
        (3, None, "assistant", "First."), (3, 7, None, None), (3, 8, "tool", "x!"),
        (None, 1, "user", "No id."), (None, 2, "assistant", "ß."),
        (4, 1, "user", ""),
    ]
    return spark.createDataFrame([(*r, "clash") for r in rows], f"{TURNS}, audit string")


def test_report(spark, turns):
    ids = turns.select("conv_id", "audit").union(spark.createDataFrame([(9, "x")], "conv_id long, audit string"))
    found = {r.conv_id: r for r in repair_report(ids, turns).collect()}
    digest = {k: sha256(v.encode()).hexdigest() for k, v in {1: "system:Be kind.\nuser:Hello?\nassistant:Hi.", None: "user:No id.\nassistant:ß.", 0: ""}.items()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert {k: [r[n] for n in names] for k, r in found.items() if k in (1, 4, 9, None)} == {
        1: [0, 0, 0, 0, 0, 0, "KKK", digest[1]],
        None: [0, 0, 0, 0, 0, 0, "KK", digest[None]],
        4: [0, 1, 0, 0, 0, 4, "D", digest[0]],
        9: [0, 0, 0, 0, 0, 0, "", digest[0]],
    }
    assert [found[2][n] for n in names[:-1]] == [3, 1, 1, 1, 1, 11, "KDKD"]
    # The assistant's first turn needs a question; the tool's turn takes the user's place or goes.
    assert [found[3][n] for n in names[:5]] == [0, 1, 0, 0, 2]
    assert (found[3].cost, found[3].audit) == enumerated(["a", "x", "?"])


def test_repaired_turns_are_sound(spark, turns):
    found = repaired_turns(turns, repairs(turns)).sort("key", "place").collect()
    for key in {r.key for r in found}:
        said = [r for r in found if r.key == key]
        assert SOUND.fullmatch("".join(r.role[0] for r in said)) and [r.place for r in said] == list(range(len(said)))
    assert repair_report(turns.limit(0), turns.limit(0)).count() == 0
