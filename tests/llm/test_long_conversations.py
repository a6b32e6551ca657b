"""Conversations that are cut into parts. All dialogues are made up for the test."""

from __future__ import annotations

import re

import pytest

from tickcast.llm import perspectives


@pytest.mark.parametrize("turn", [lambda i: i, lambda i: None, lambda i: 3, lambda i: 1000 * i])
def test_parts_are_the_whole_dialogue(spark, monkeypatch, turn):
    monkeypatch.setattr(perspectives, "PART_MESSAGES", 10)
    speaker = lambda i: "eve" if i == 0 else "ann" if i % 2 else "bob"
    rows = [(c, turn(i), speaker(i), f"m{i}") for c in (1, None) for i in range(40)] + [(2, 900, "ann", "short"), (2, 5000, "bob", "too")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = perspectives.perspectives(turns).collect()
    assert {(r.part, r.n_turns) for r in found if r.conv_id == 2} == {(0, 2)}
    for c in (1, None):
        for participant in ("ann", "bob", "eve"):
            views = sorted((r for r in found if r.conv_id == c and r.participant == participant), key=lambda r: r.part)
            assert [(r.part, r.n_turns) for r in views] == [(p, 10) for p in range(4)]
            assert sorted(re.findall(r"m\d+", "".join(r.text for r in views))) == sorted(f"m{i}" for i in range(40))
            trained = [r.text[m["start"] : m["start"] + m["length"]] for r in views for m in r.masks]
            assert sorted(trained) == sorted(f"m{i}<|end|>\n" for i in range(40) if speaker(i) == participant)
