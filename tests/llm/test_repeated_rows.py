"""Near-duplicate and passage removal on rows with repeated and missing ids. All texts are made up for the test."""

from __future__ import annotations

import random

from tickcast.llm import simhash, suffix_dedup


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(5)
    a, b, c, d, e = (" ".join(str(rng.random()) for _ in range(60)) for _ in range(5))
    rows = [(1, a), (1, a), (2, a), (3, b), (2, c), (None, d), (None, d), (None, b), (None, e), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string").repartition(3)
    found = simhash.drop_near_duplicates(docs)
    key = lambda r: (str(r[0]), str(r[1]))
    assert found.columns == docs.columns
    assert sorted([(r.doc_id, r.text) for r in found.collect()], key=key) == sorted([(1, a), (3, b), (2, c), (None, d), (None, e), (None, None)], key=key)


def test_repeated_rows_lose_their_passages(spark):
    rng = random.Random(6)
    a, b, c = (" ".join(str(rng.random()) for _ in range(60)) for _ in range(3))
    rows = [(1, a)] * 5 + [(None, b)] * 3 + [(0, c), (2, "end"), (None, None), (None, None)]
    found = suffix_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    kept = sorted((str(r.doc_id), bytes(r.kept).decode()) for r in found)
    assert kept == sorted([("1", "")] * 5 + [("None", "")] * 5 + [("0", c), ("2", "end")])
