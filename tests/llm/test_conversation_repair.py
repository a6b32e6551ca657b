"""Repairs of conversations against a search of all edits. All messages are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from tickcast.llm import conversation_repair as repair


def cheapest(messages):
    """(cost, audit) over every order of edits, with up to three messages put in at one place."""

    @cache
    def rest(i, state, put_in):
        following = "a" if state == "u" else "u"
        ways = [(0, "")] if i == len(messages) and state in ("", "a") else []
        add = lambda cost, letter, after: ways.append((cost + after[0], letter + after[1]))
        if put_in < 3:
            add(3, "I", rest(i, following, put_in + 1))
        if i < len(messages):
            initial, fault = messages[i]
            add(4, "D", rest(i + 1, state, 0))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if initial == following or (initial, state) == ("s", ""):
                    add(extra, "K", rest(i + 1, initial, 0))
                add(3 + extra, "R", rest(i + 1, following, 0))
        return min(ways, default=(10**9, ""))

    return rest(0, "", 0)


def test_blocks_give_the_cheapest_repair():
    rng = random.Random(5)
    for _ in range(3000):
        n = rng.randint(1, 9)
        messages = [(rng.choice("suuuaaa?"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(n)]
        cuts = [0, *sorted(rng.sample(range(1, n), rng.randint(0, min(3, n - 1)))), n]
        options = [repair.block_options(messages[a:b]) for a, b in zip(cuts, cuts[1:])]
        cost, audit = 0, ""
        for ways, (before, after, ending) in zip(options, repair.choose([[way[:4] for way in ways] for ways in options])):
            way = next(way for way in ways if way[:2] == (before, after))
            cost, audit = cost + way[2] + 3 * ending, audit + way[4] + "I" * ending
        assert (cost, audit) == cheapest(tuple(messages)), messages


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", None), (1, None, "system", "Be kind."),
        (2, 0, "user", " \n"), (3, 0, None, "Lost"), (None, 5, "assistant", "Well."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, at string")
    found = {r.conv_id: tuple(r)[1:-1] for r in repair.repair_report(turns).collect()}
    #                    gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found[1] == (2, 1, 1, 0, 1, 8, "KKKDD")
    assert found[2] == (0, 1, 0, 0, 0, 4, "D")
    assert found[3] == (0, 0, 0, 1, 0, 4, "D")
    assert found[None] == (0, 0, 0, 0, 0, 3, "IK")
    assert repair.repair_report(turns.limit(0)).count() == 0


def test_long_conversation_of_one_speaker(spark):
    n = 1500
    turns = spark.range(n, numPartitions=3).selectExpr("7L conv_id", "id turn", "'user' role", "concat('Line ', id, '.') text")
    report = repair.repair_report(turns).first()
    assert report.cost == 3 * n // 2 and report.audit == "KR" * (n // 2)
    text = "\n".join(f"{'user' if i % 2 == 0 else 'assistant'}:Line {i}." for i in range(n))
    assert report.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
