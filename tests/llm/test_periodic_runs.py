"""Runs of repeated words against a search of every period. All words are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from tickcast.llm import periodic_runs


def all_runs(words, min_words=24, min_periods=3):
    found = {}
    for q in range(len(words) // min_periods, 0, -1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_words, min_periods * q):
                found[(i, j + q - i)] = q  # the smallest period of a stretch comes last
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def loops(rng, kinds, length):
    words = []
    while len(words) < length:
        words += [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(1, 30))] * rng.choice([1, 1, 2, 3, 4, 9])
        words += words[-rng.randint(1, 9):]
    return words


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(1)
    n_runs = 0
    for kinds in (1, 2, 3, 5, 20):
        for length in (10, 40, 90, 250):
            for _ in range(15):
                words = loops(rng, kinds, length)
                want = all_runs(words)
                n_runs += len(want)
                assert [tuple(r) for r in periodic_runs.find_runs(words).tolist()] == want
    assert n_runs > 100


def test_one_word_repeated_very_often():
    assert periodic_runs.find_runs([b"a"] * 100_000).tolist() == [[0, 100_000, 1]]


def test_grammar_gives_back_the_words():
    words = np.array([int(w) for w in loops(random.Random(2), 4, 200)])
    covered = np.zeros(len(words), bool)
    for places, cut, size in periodic_runs.grammar(words):
        assert 0 < cut < size
        for place in places:
            assert (words[place : place + size] == words[places[0] : places[0] + size]).all()
        covered |= size == len(words)
    assert covered.all()


def test_documents(spark):
    loop = "to be or not "
    rows = [(1, "so: " + loop * 9 + "end", "x"), (2, None, "x"), (3, "", "x"), (4, "no loop here", "x"), (4, "no loop here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[1].runs] == [(1, 36, 4)] and found[1].collapsed == "so: to be or not end" and found[1].n_words == 38
    assert all(found[i].runs == [] for i in (2, 3, 4)) and found[2].collapsed == found[3].collapsed == ""
    report = periodic_runs.run_report(docs).orderBy("doc_id").collect()
    assert len(report) == 5 and tuple(report[0])[1:6] == (1, 1, 36, 4, 9000) and report[1].start is None
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
