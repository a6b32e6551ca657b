"""Cross-validation folds against the rule for a plain list, and linear fits whose statistics do not outgrow their rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickcast.operators import training

ROWS = "tick_id long, coin_id string, vs_currency string, timestamp timestamp, features array<double>, label double"


def _series(coin: str, n: int, first_id: int) -> list[tuple]:
    """Rows in falling order of their ids, two to each instant."""
    start = datetime(2025, 1, 1)
    return [(first_id - i, coin, "usd", start + timedelta(hours=i // 2), [float(i % 7), float(i)], float(i % 7 + i)) for i in range(n)]


def test_folds_follow_the_order_of_each_series(spark):
    lengths = {"a": 5, "b": 6, "c": 47}
    data = [row for k, (coin, n) in enumerate(lengths.items()) for row in _series(coin, n, 1000 * (k + 1))]
    got = {(r.coin_id, r.fold, r.tick_id): r.split for r in training.cv_rows(spark.createDataFrame(data, ROWS)).collect()}
    want = {}
    for coin, n in lengths.items():
        ids = [r[0] for r in sorted((r for r in data if r[1] == coin), key=lambda r: (r[3], r[0]))]
        t = n // 6
        for fold in range(5 if t else 0):
            start = n - (5 - fold) * t
            want |= {(coin, fold, i): "train" for i in ids[:start]} | {(coin, fold, i): "test" for i in ids[start:start + t]}
    assert got == want


def test_folds_leave_wide_rows_in_place(spark):
    rows = spark.createDataFrame(_series("a", 60, 100), ROWS)
    assert "Exchange hashpartitioning" not in training.cv_rows(rows)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("partitions", [1, 6])
def test_each_partition_hands_on_one_row_for_a_series(spark, partitions):
    rows = spark.createDataFrame(_series("a", 60, 100), ROWS).withColumn("z", F.col("features")).repartition(partitions)
    types = {"coin_id": "string", "vs_currency": "string"}
    stats = training.gram_stats(rows, list(types), 2, types)
    assert stats.count() == partitions
    fitted = training.fit_linear(stats, list(types), 2, types, [training.RIDGE]).first()
    x, y = np.array([[i % 7, i] for i in range(60)], float), np.array([i % 7 + i for i in range(60)], float)
    centred = x - x.mean(0)
    assert np.allclose(fitted.weights, np.linalg.solve(centred.T @ centred + np.eye(2), centred.T @ (y - y.mean())))
