"""Forecast settlement against a search of every tick for every open forecast."""

from __future__ import annotations

import math

import pytest

from tickcast.operators.settlement import forecast_settlement
from tickcast.sources.tables import SCHEMAS, read_table


def missing(x):
    return x is None or math.isnan(x)


def search(forecast, ticks):
    if not missing(forecast["actual"]):
        return forecast["actual"], None
    start = forecast["target_ts"]
    found = [t for t in ticks if t["coin_id"] == forecast["coin_id"] and t["vs_currency"] == "usd" and not missing(t["price"])
             and t["price"] >= 0 and 0 <= (t["timestamp"] - start).total_seconds() < 3600]
    if not found:
        return None, None
    first = min(t["timestamp"] for t in found)
    best = max((t for t in found if t["timestamp"] == first), key=lambda t: (t["extraction_time"], t["tick_id"]))
    return best["price"], first


def check(predictions, ticks):
    stored = ticks.collect()
    want = {p["prediction_id"]: search(p, stored) for p in predictions.collect()}
    got = forecast_settlement(predictions, ticks).collect()
    assert len(got) == len(want)
    assert {r["prediction_id"]: (r["actual"], r["observed_at"]) for r in got} == want
    for r in got:
        assert (r["error"] is None) == (r["actual"] is None or missing(r["prediction"]))
        assert r["error"] is None or r["error"] == r["actual"] - r["prediction"]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_settlement_of_the_tables(spark, request, folder):
    d = request.getfixturevalue(folder)
    check(read_table(spark, d, "predictions"), read_table(spark, d, "price_ticks"))


def test_settlement_at_the_edges_of_the_hour(spark):
    from datetime import datetime as t
    nan = float("nan")
    # made-up ticks: the edges of an hour, unusable prices, equal times and a stored copy
    ticks = [(1, "a", "usd", t(2025, 1, 1, 10, 30), nan, None, None, t(2025, 1, 2)),
             (2, "a", "usd", t(2025, 1, 1, 10, 30), 5.0, None, None, t(2025, 1, 2)),
             (3, "a", "usd", t(2025, 1, 1, 10, 30), 6.0, None, None, t(2025, 1, 2)),
             (3, "a", "usd", t(2025, 1, 1, 10, 30), 6.0, None, None, t(2025, 1, 2)),
             (4, "a", "usd", t(2025, 1, 1, 10, 10), -1.0, None, None, t(2025, 1, 2)),
             (5, "a", "eur", t(2025, 1, 1, 10, 5), 9.0, None, None, t(2025, 1, 2)),
             (6, "a", "usd", t(2025, 1, 1, 12, 0), 0.0, None, None, t(2025, 1, 2)),
             (7, "A", "usd", t(2025, 1, 1, 14, 0), 8.0, None, None, t(2025, 1, 2))]
    targets = [t(2025, 1, 1, 10, 30), t(2025, 1, 1, 9, 30), t(2025, 1, 1, 9, 30, 1), t(2025, 1, 1, 11, 0),
               t(2025, 1, 1, 11, 30), t(2025, 1, 1, 14, 0)]
    forecasts = [(i, i, 0, t(2025, 1, 1), "a", "m", 1, at, nan if i == 3 else 1.0, nan) for i, at in enumerate(targets)]
    check(spark.createDataFrame(forecasts, SCHEMAS["predictions"]), spark.createDataFrame(ticks, SCHEMAS["price_ticks"]))
