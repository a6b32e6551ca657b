"""Operators checked against brute-force versions on small inputs the tests build."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from helpers import to_pandas
from tickcast.operators import drift
from tickcast.operators import training as T
from tickcast.operators.ordering import add_positions, hour_bucket
from tickcast.plans.training import GROUP_TYPES, fit_and_score_linear
from tickcast.sources.tables import read_table


def serial_scan(x: np.ndarray, init: float | None, decay: float = 0.99, gain: float = 0.01) -> np.ndarray:
    s = init if init is not None else 0.0
    out = []
    for v in x:
        s = decay * s + gain * v
        out.append(s)
    return np.array(out)


def test_decayed_scan_block_edges_equal_serial_scan(spark):
    rng = np.random.default_rng(3)
    rows = []
    for key, n in (("a", 50), ("b", 7), ("c", 1)):
        xs = rng.normal(10, 3, n)
        rows += [(key, i + 1, float(x)) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "k string, seq long, x double")
    # blocks of 4 positions; 0.99**4000 is below double precision relative to the state
    got = to_pandas(drift.decayed_scan(df, ["k"], "seq", "x", "x", "m", block=4, horizon=4000)).sort_values(["k", "seq"])
    for key, g in got.groupby("k"):
        want = serial_scan(g["x"].to_numpy(), g["x"].iloc[0])
        assert np.allclose(g["m_after"].to_numpy(), want, rtol=1e-12, atol=1e-9)


def test_ewma_stats_equal_serial_recurrence(spark, odd):
    api = read_table(spark, odd, "api_requests")
    got = to_pandas(drift.ewma_stats(api))
    vals = to_pandas(drift.feature_values(api)).sort_values(["feature", "ts", "request_id"])
    want = []
    for f, g in vals.groupby("feature"):
        mean = var = None
        for rid, x in zip(g["request_id"], g["value"]):
            if mean is None:
                mean, var = x, 0.0
            else:
                var = 0.99 * var + 0.01 * (x - mean) ** 2
                mean = 0.99 * mean + 0.01 * x
            want.append((rid, f, mean, np.sqrt(var)))
    want = pd.DataFrame(want, columns=["request_id", "feature", "mean", "std"])
    m = got.merge(want, on=["request_id", "feature"], suffixes=("", "_w"))
    assert len(m) == len(want) == len(got)
    assert np.allclose(m["mean"], m["mean_w"], rtol=1e-9)
    assert np.allclose(m["std"], m["std_w"], rtol=1e-7, atol=1e-9)


def test_positions_are_exact_with_ties_and_copies(spark):
    # made-up rows: two series, repeated times broken by id
    rows = [("x", 5, "2025-01-01 00:00:00"), ("x", 3, "2025-01-01 00:00:00"), ("x", 9, "2025-01-01 03:00:00"),
            ("y", 1, "2025-01-02 10:00:00"), ("x", 4, "2025-01-01 01:59:59")]
    df = spark.createDataFrame(rows, "k string, id long, ts string").selectExpr("k", "id", "to_timestamp(ts) AS ts")
    got = to_pandas(add_positions(df, ["k"], ["ts", "id"], hour_bucket("ts"), "seq")).sort_values(["k", "seq"])
    assert got["id"].tolist() == [3, 5, 4, 9, 1]
    assert got["seq"].tolist() == [1, 2, 3, 4, 1]


def _ridge_numpy(X, y, alpha):
    mu, sd = X.mean(0), X.std(0)
    sd[sd == 0] = 1.0
    Z = (X - mu) / sd
    zc, yc = Z - Z.mean(0), y - y.mean()
    w = np.linalg.solve(zc.T @ zc + alpha * np.eye(X.shape[1]), zc.T @ yc)
    return y.mean() - Z.mean(0) @ w, w, mu, sd


@pytest.mark.parametrize("partitions", [1, 5])
def test_ridge_from_gram_partials_equals_closed_form(spark, partitions):
    rng = np.random.default_rng(11)
    rows = []
    truth = {}
    for key in ("s1", "s2"):
        X = rng.normal(size=(60, 3))
        X[:, 2] = 4.0  # a constant input gets scale 1
        y = X @ np.array([1.5, -2.0, 0.0]) + rng.normal(0, 0.1, 60) + 7
        truth[key] = (X, y)
        rows += [(key, "usd", int(i), "train", [float(v) for v in X[i]], float(y[i])) for i in range(60)]
    df = spark.createDataFrame(rows, "coin_id string, vs_currency string, tick_id long, split string, "
                                     "features array<double>, label double").repartition(partitions)
    scaler, coefs, _ = fit_and_score_linear(df, ["coin_id", "vs_currency"], 3, [T.RIDGE])
    c = to_pandas(coefs.join(scaler, ["coin_id", "vs_currency"]))
    for _, r in c.iterrows():
        b, w, mu, sd = _ridge_numpy(*truth[r["coin_id"]], alpha=1.0)
        assert np.allclose(r["weights"], w, rtol=1e-8)
        assert np.isclose(r["intercept"], b, rtol=1e-10)
        assert np.allclose(r["mu"], mu) and np.allclose(r["sd"], sd)


def _assert_optimal(Z, y, w, alpha):
    """The gradient equals the penalty's slope on used inputs and stays below it on the others."""
    grad = Z.T @ (y - Z @ w) / len(y)
    used = w != 0
    assert np.allclose(grad[used], alpha * np.sign(w[used]), atol=1e-6 * alpha)
    assert np.all(np.abs(grad[~used]) <= alpha * (1 + 1e-6))


def test_sparse_weights_satisfy_optimality():
    rng = np.random.default_rng(5)
    n, alpha = 80, 0.1
    Z = rng.normal(size=(n, 4))
    y = Z @ np.array([2.0, 0.0, -1.0, 0.05]) + rng.normal(0, 0.2, n)
    Z, y = Z - Z.mean(0), y - y.mean()
    _assert_optimal(Z, y, T.sparse_weights(Z.T @ Z, Z.T @ y, n * alpha, 0.0), alpha)


def test_sparse_weights_of_a_price_and_its_lags():
    """Nearly equal inputs, an exact difference of two others, a repeated and a constant input."""
    rng = np.random.default_rng(6)
    n, alpha = 300, 0.1
    price = 60_000 + np.cumsum(rng.normal(0, 200, n + 30))
    X = np.stack([price[30 - k:n + 30 - k] for k in range(1, 25)], axis=1)
    X = np.column_stack([X, X[:, 0] - X[:, 1], X[:, 3], np.full(n, 7.0)])
    sd = X.std(0)
    Z = (X - X.mean(0)) / np.where(sd == 0, 1.0, sd)
    y = price[30:] - price[30:].mean()
    w = T.sparse_weights(Z.T @ Z, Z.T @ y, n * alpha, 0.0)
    _assert_optimal(Z, y, w, alpha)
    with pytest.raises(ArithmeticError):
        T.sparse_weights(Z.T @ Z, Z.T @ y, n * alpha, 0.0, max_steps=2)
