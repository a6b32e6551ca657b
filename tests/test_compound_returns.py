"""Price indexes from one-step returns: values against a plain loop, and features made only once."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import exp

import pytest
from pyspark.sql import functions as F

from tickcast.operators.bars import compound_returns


def test_indexes_follow_the_returns_and_features_are_made_once(spark):
    start, made = datetime(2025, 1, 1), spark.sparkContext.accumulator(0)

    @F.udf("double")
    def change(i: int) -> float:
        made.add(1)
        return (i % 5 - 2) / 100

    ticks = [(i, "ab"[i % 2], "usd", start + timedelta(minutes=25 * i)) for i in range(40)]
    features = spark.createDataFrame(ticks, "tick_id long, coin_id string, vs_currency string, timestamp timestamp").withColumn(
        "price_pct_change_1h", change.asNondeterministic()("tick_id"))
    found = {r.tick_id: r for r in compound_returns(features).collect()}
    assert len(found) == 40 and made.value == 40
    for first in (0, 1):
        product, total = 1.0, 0.0
        for i in range(first, 40, 2):
            r = (i % 5 - 2) / 100
            product, total = product * (1 + r), total + r
            assert found[i].r == r
            assert (found[i].index_simple, found[i].index_log) == (pytest.approx(100 * product), pytest.approx(100 * exp(total)))
