"""Conversation repair against a search over all edits; the turns are made up for the tests."""

from __future__ import annotations

import random
from functools import cache

import pytest

from curvematch.llm.turn_repair import paths, repair_conversations


def searched(roles: str, faults: str) -> tuple[int, str]:
    """Least (cost, audit) by trying every edit at every turn."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(roles) and last in ("", "a") else []
        if inserted < 3:
            found += [(c + 5, "I" + a) for r in follows[last] if r != "s" for c, a in [best(i, r, inserted + 1)]]
        if i < len(roles):
            c, a = best(i + 1, last, 0)
            found.append((c + 2, "D" + a))
            if faults[i] in ".t":
                for r in follows[last]:
                    if r == roles[i] or r != "s":
                        c, a = best(i + 1, r, 0)
                        found.append((c + (r != roles[i]) + 5 * (faults[i] == "t"), ("K" if r == roles[i] else "R") + a))
        return min(found, default=(10**6, ""))

    return best(0, "", 0)


def whole(roles: str, faults: str, piece: int) -> tuple[int, str]:
    ways = {"-": (0, "")}
    for k in range(0, len(roles), piece):
        found = {}
        for before, last, cost, audit in paths(roles[k:k + piece], faults[k:k + piece], k == 0):
            if before in ways:
                way = ways[before][0] + cost, ways[before][1] + audit
                found[last] = min(found.get(last, way), way)
        ways = found
    return min(ways[end] for end in "-a" if end in ways)


@pytest.mark.parametrize("piece", [1, 3, 100])
def test_cheapest_repair(piece):
    draw = random.Random(piece)
    for _ in range(1500):
        n = draw.randint(1, 12)
        roles = "".join(draw.choice("suuuaaax") for _ in range(n)) if draw.random() < 0.5 else ("s" * draw.randint(0, 1) + "ua" * n)[:n]
        faults = "".join(draw.choice("......tbd") for _ in range(n))
        assert whole(roles, faults, piece) == searched(roles, faults), (roles, faults)


def test_repaired_turns(spark):
    talks = {
        1: [(0, "user", "Hi."), (1, "assistant", "Hello!"), (2, "user", "Bye."), (2, "user", "Bye."), (4, "assistant", "Bye?")],
        2: [(0, "system", "Be kind."), (1, "user", "So."), (2, "user", "No."), (None, "tool", None), (3, "user", " ")],
        3: [(None, None, None)],
        4: [(k, ["user", "assistant"][k % 2], f"Turn {k}.") for k in range(40) if k != 17],
    }
    rows = [(c, *t, "x") for c, turns in talks.items() for t in turns] + [(None, 1, "user", "Lost.", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    for piece in (7, 512):
        found = repair_conversations(table, piece)
        reports = {r.conv_id: tuple(r)[1:] for r in found.reports.collect()}
        assert reports == {1: (1, 0, 1, 0, 1, 2, "KKKDK"), 2: (0, 2, 0, 0, 3, 5, "DKKRD"), 3: (0, 1, 0, 0, 0, 2, "D"),
                           4: (1, 0, 0, 0, 1, 2, reports[4][-1])}
        turns = {}
        for r in found.turns.orderBy("conv_id", "position").collect():
            turns.setdefault(r.conv_id, []).append((r.role, r.text))
        assert turns[1] == [("user", "Hi."), ("assistant", "Hello!"), ("user", "Bye."), ("assistant", "Bye?")]
        assert turns[2] == [("system", "Be kind."), ("user", "So."), ("assistant", "No.")]
        assert 3 not in turns and [r for r, _ in turns[4]] == ["user", "assistant"] * (len(turns[4]) // 2)
    nothing = repair_conversations(table.limit(0))
    assert nothing.reports.count() == nothing.turns.count() == 0
