"""Conversation repair against a plain search over all targets.  All turns are made up for the tests."""

from __future__ import annotations

import random

import pytest

from tradewell.llm import turn_repair


def plain_repair(turns):
    """Least (cost, audit) over every target sequence, keeping the whole audit in each cell."""
    rows = [turns[k:k + 2] for k in range(0, len(turns), 2)]
    best = (10**9, "")
    for pairs in range(len(rows) + 2):
        for target in {"ua" * pairs, "s" + "ua" * pairs if pairs else ""}:
            cell = {(0, 0): (0, "")}
            for i in range(len(rows) + 1):
                for j in range(len(target) + 1):
                    came = [cell[i, j]] if (i, j) in cell else []
                    if i and (i - 1, j) in cell:
                        came.append((cell[i - 1, j][0] + 4, cell[i - 1, j][1] + "D"))
                    if j and target[j - 1] != "s" and (i, j - 1) in cell:
                        came.append((cell[i, j - 1][0] + 3, cell[i, j - 1][1] + "I"))
                    if i and j and (i - 1, j - 1) in cell and rows[i - 1][1] in ".t":
                        cost, audit = cell[i - 1, j - 1]
                        cost += 3 * (rows[i - 1][1] == "t")
                        if rows[i - 1][0] == target[j - 1]:
                            came.append((cost, audit + "K"))
                        elif target[j - 1] != "s":
                            came.append((cost + 3, audit + "R"))
                    if came:
                        cell[i, j] = min(came)
            best = min(best, cell.get((len(rows), len(target)), best))
    return best


@pytest.mark.parametrize("window", [16, 3, 1])
def test_repair_is_the_cheapest(monkeypatch, window):
    monkeypatch.setattr(turn_repair, "WINDOW", window)
    turn_repair._ways.cache_clear()
    rng = random.Random(window)
    for _ in range(400):
        turns = "".join(rng.choice("uuaas-") + rng.choice("....tbd") for _ in range(rng.randrange(1, 11)))
        cost, edits = turn_repair.repair(turns)
        assert (cost, "".join(edits).translate(turn_repair._AUDITED)) == plain_repair(turns), turns


def test_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 4, "user", "So?"),  # a missing answer and two missing numbers
        (2, 1, "assistant", "b."), (2, None, "user", "a."), (2, 1, "assistant", "b."), (2, 2, "user", None),
        (3, 0, "system", "Be kind."),
        (None, 0, None, "x"), (None, 1, "assistant", "Fine"),
    ]
    conversations = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, seq int")
    audits, turns = turn_repair.repaired(conversations)
    got = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
    assert got == {1: (2, 0, 0, 0, 0, 3, "KKKI"), 2: (0, 1, 1, 0, 1, 8, "KKDD"), 3: (0, 0, 0, 0, 0, 4, "D"),
                   None: (0, 0, 0, 2, 1, 8, "DD")}
    text = {}
    for r in sorted(turns.collect(), key=lambda r: r["position"]):
        text.setdefault(r["conv_id"], []).append((r["position"], r["role"], r["text"]))
    assert text[1] == [(0, "user", "Hi."), (1, "assistant", "Yes!"), (2, "user", "So?"), (3, "assistant", "")]
    assert text[2] == [(0, "user", "a."), (1, "assistant", "b.")] and 3 not in text
    assert [t.count() for t in turn_repair.repaired(conversations.limit(0))] == [0, 0]


def test_a_long_conversation(spark):
    # One conversation far longer than a block, whose answers are missing now and then.
    rows = [(7, k, "user" if k % 2 == 0 else "assistant", f"{k}.") for k in range(5000) if k % 1001 != 1000]
    audits, turns = turn_repair.repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    (audit,) = audits.collect()
    assert audit["gaps"] == 4 and audit["cost"] == 12 and audit["audit"].count("I") == 4
    roles = [r["role"] for r in turns.orderBy("position").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2) and len(roles) == 5000
