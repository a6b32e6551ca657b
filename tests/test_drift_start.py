"""Running drift statistics of features that start with repeated values, against exact arithmetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal, getcontext

from tickcast.operators.drift import ewma_trace, score_trace


def test_constant_start_has_no_spread(spark):
    getcontext().prec = 60
    series = {"a": [3.0, 3.0, 3.0, 4.0, 3.0, 9.0], "b": [0.1] * 8, "c": [0.1, 0.1, 0.3, 0.1], "d": [5.0]}
    t0 = datetime(2025, 3, 3)
    rows = [(i, t0 + timedelta(seconds=i), f, v) for f, values in series.items() for i, v in enumerate(values)]
    ranges = spark.createDataFrame([], "feature string, lo double, hi double")
    values = spark.createDataFrame(rows, "request_id long, ts timestamp, feature string, value double")
    found = {(r.feature, r.seq): r for r in score_trace(ewma_trace(values), ranges).collect()}
    for f, own in series.items():
        mean, var = Decimal(own[0]), Decimal(0)
        for k, v in enumerate(map(Decimal, own), 1):
            z = abs(v - mean) / var.sqrt() if var else None
            got = found[f, k]
            assert (got.z is None) == (z is None) and (z is None or abs(got.z - float(z)) < 1e-6 * max(1, float(z)))
            assert got.ood == (z is not None and z > 3)
            change = v - mean
            mean, var = mean + Decimal("0.01") * change, Decimal("0.99") * var + Decimal("0.01") * change**2


def test_saved_constant_state_stays_without_spread(spark):
    t0 = datetime(2025, 3, 3)
    values = spark.createDataFrame([(1, t0, "a", 3.0), (2, t0, "a", 4.0), (3, t0, "b", 1.0)], "request_id long, ts timestamp, feature string, value double")
    start = spark.createDataFrame([("a", 3.0, 0.0), ("b", 2.0, 4.0)], "feature string, mean double, var double")
    found = {(r.feature, r.seq): r for r in ewma_trace(values, start).collect()}
    assert found["a", 1].var_after == 0 and found["a", 2].var_before == 0 and found["a", 2].mean_before == 3.0
    assert found["b", 1].var_before == 4.0
