"""The learnt quality score on held-out texts. All texts are made up for the tests."""

from __future__ import annotations

import random

from tickcast.llm import quality_classifier


def made_texts(n):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    for i in range(n):
        chosen = [rng.choice(words) for _ in range(rng.randint(20, 200))]
        good = rng.random() < 0.7
        if not good:
            chosen = rng.choice([lambda: [w + "$$" for w in chosen], lambda: chosen[:5] + chosen[5:6] * 60])()
        yield i, " ".join(chosen), int(good)


def test_held_out_texts(spark):
    rows = list(made_texts(400))
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 4] + [(None, 1), (1, None), (99_999, 0)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_classifier.score(docs, quality_classifier.fit(docs, labels)).collect()}
    good = [scores[i] for i, _, y in rows if i % 4 == 0 and y]
    bad = [scores[i] for i, _, y in rows if i % 4 == 0 and not y]
    ordered = sum(g > b for g in good for b in bad) / (len(good) * len(bad))
    assert ordered > 0.98 and all(0 <= s <= 1 for s in scores.values())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "good text"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality_classifier.score(docs, quality_classifier.fit(docs, labels)).collect()} == {0.5}
    one = spark.createDataFrame([(3, 0)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, one)
    scores = quality_classifier.score(docs, model).collect()
    assert scores[0].score == scores[1].score and scores[3].score < 0.5
    assert (model == quality_classifier.fit(docs, one)).all()
    assert quality_classifier.score(docs.limit(0), model).count() == 0
