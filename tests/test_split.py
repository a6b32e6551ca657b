"""The chronological split found without moving the inputs, and the scale of constant inputs."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from tickcast.operators import training


def test_split_without_positions_equals_the_full_one(spark):
    start = datetime(2025, 1, 1)
    data = [(i, coin, "usd", start + timedelta(minutes=i * 7 % n // 2), [float(i)]) for coin, n in (("a", 1), ("b", 9), ("c", 40)) for i in range(n)]
    rows = spark.createDataFrame(data, "tick_id long, coin_id string, vs_currency string, timestamp timestamp, features array<double>")
    columns = ["coin_id", "tick_id", "n", "n_train", "split", "features"]
    full, light = (sorted(map(tuple, split(rows).select(*columns).collect())) for split in (training.with_split, training.with_split_only))
    assert full == light and len(full) == 50
    moved = training.with_split_only(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in moved


def test_constant_input_has_scale_one_however_it_is_spread(spark):
    parts = [spark.range(n).coalesce(1).selectExpr("'a' AS g", "array(3.0D, double(id)) AS features") for n in (49, 98, 103, 107, 161)]
    scaler = training.fit_scaler(reduce(DataFrame.unionByName, parts), ["g"], 2).first()
    assert scaler["sd"][0] == 1.0 and scaler["sd"][1] > 1
