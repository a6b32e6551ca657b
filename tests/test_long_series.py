"""One long series must not fill a task: its rows stay where they lie when its split, scalers and weights are joined."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tickcast.operators import training
from tickcast.plans.training import fit_and_score_linear

KEYS = ["coin_id", "vs_currency"]


@pytest.fixture
def rows(spark):
    """One series, on a session that broadcasts nothing unless it is told to, as with tables over the size limit."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    start = datetime(2025, 1, 1)
    data = [(i, "a", "usd", start + timedelta(minutes=20 * i), [float(i % 7), float(i)], float(i % 7 + i)) for i in range(60)]
    yield spark.createDataFrame(data, "tick_id long, coin_id string, vs_currency string, timestamp timestamp, features array<double>, label double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _joins_that_move_rows(df) -> int:
    return df._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin")


def test_rows_are_joined_by_hour_and_not_by_series(rows):
    split = training.with_split(rows)
    assert _joins_that_move_rows(split) == 1  # with the counts of each series and hour
    assert _joins_that_move_rows(training.shuffled_split(rows)) == 1
    assert {(r.n, r.n_train) for r in split.select("n", "n_train").distinct().collect()} == {(60, 48)}


@pytest.mark.parametrize("model", training.LINEAR_MODELS, ids=lambda m: m[0])
def test_linear_models_are_taken_to_the_rows(rows, model):
    split = training.with_split(rows)
    _, _, scored = fit_and_score_linear(split, KEYS, 2, [model])
    assert _joins_that_move_rows(scored) == _joins_that_move_rows(split)
    assert all(abs(r.prediction - r.label) < 3 for r in scored.where("split = 'train'").collect())
