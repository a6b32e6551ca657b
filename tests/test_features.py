"""The feature table against an independent row-wise version in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from helpers import assert_same, to_pandas
from tickcast.plans import tables as jobs
from tickcast.plans.training import newest_inputs
from tickcast.operators.features import input_columns
from tickcast.sources.tables import read_table


def ratio(a, b):
    return a / b.where(b != 0)


def series_features(g: pd.DataFrame) -> pd.DataFrame:
    """All derived columns of one series in time order."""
    g = g.sort_values(["timestamp", "tick_id"]).reset_index(drop=True)
    p, v, cap = g["price"], g["volume"], g["market_cap"]
    for k in (1, 3, 6, 12, 24):
        g[f"price_lag_{k}h"], g[f"volume_lag_{k}h"] = p.shift(k), v.shift(k)
        g[f"price_change_{k}h"] = p - p.shift(k)
        g[f"price_pct_change_{k}h"] = ratio(p, p.shift(k)) - 1
    for n in (6, 12, 24):
        r = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.full(n - 1, np.nan), p]), n)
        rv = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.full(n - 1, np.nan), v]), n)
        rc = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.full(n - 1, np.nan), cap]), n)
        g[f"price_rolling_mean_{n}h"], g[f"price_rolling_std_{n}h"] = r.mean(1), r.std(1, ddof=1)
        g[f"price_rolling_min_{n}h"], g[f"price_rolling_max_{n}h"] = r.min(1), r.max(1)
        g[f"volume_rolling_mean_{n}h"], g[f"volume_rolling_std_{n}h"] = rv.mean(1), rv.std(1, ddof=1)
        g[f"market_cap_rolling_mean_{n}h"] = rc.mean(1)
        g[f"volatility_{n}h"] = ratio(g[f"price_rolling_std_{n}h"], g[f"price_rolling_mean_{n}h"])
        g[f"price_position_{n}h"] = ratio(p - g[f"price_rolling_min_{n}h"],
                                          g[f"price_rolling_max_{n}h"] - g[f"price_rolling_min_{n}h"])
    for k in (12, 24):
        g[f"momentum_{k}h"] = ratio(p, p.shift(k)) - 1
    g["volume_ratio_24h"] = ratio(v, g["volume_rolling_mean_24h"])
    g["pv_momentum"] = g["price_pct_change_1h"] * g["volume_ratio_24h"]
    t = g["timestamp"].dt
    g["hour"], g["day_of_week"], g["day_of_month"], g["month"] = t.hour, t.dayofweek, t.day, t.month
    g["week_of_year"] = t.isocalendar().week.astype(int)
    g["is_weekend"], g["is_night"] = (t.dayofweek >= 5).astype(int), (t.hour <= 5).astype(int)
    g["is_trading_hours"] = ((t.hour >= 9) & (t.hour <= 16)).astype(int)
    g["hour_sin"], g["hour_cos"] = np.sin(2 * np.pi * t.hour / 24), np.cos(2 * np.pi * t.hour / 24)
    g["dow_sin"], g["dow_cos"] = np.sin(2 * np.pi * t.dayofweek / 7), np.cos(2 * np.pi * t.dayofweek / 7)
    g["target_price_1h"] = p.shift(-1)
    g["target_pct_change_1h"] = 1 - ratio(p, p.shift(-1))
    g["target_direction_1h"] = (p.shift(-1) > p).astype(int)
    return g


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def expected(spark, folder):
    ticks = to_pandas(read_table(spark, folder, "price_ticks")).drop_duplicates("tick_id")
    return pd.concat([series_features(g) for _, g in ticks.groupby(["coin_id", "vs_currency"])])


def test_feature_table_equals_pandas(spark, folder, expected):
    got = to_pandas(jobs.feature_table(spark, folder))
    assert len(got.columns) == 74 and set(got.columns) == set(expected.columns)
    assert len(got)
    assert_same(got, expected.dropna()[list(got.columns)], ["tick_id"], rtol=1e-6, atol=1e-6)


def test_newest_inputs_need_no_later_tick(spark, folder, expected):
    inputs = input_columns(jobs.feature_table(spark, folder))
    got = to_pandas(newest_inputs(read_table(spark, folder, "price_ticks"), inputs))
    want = expected.dropna(subset=inputs).groupby(["coin_id", "vs_currency"]).tail(1)
    assert dict(zip(got["tick_id"], got["price"])) == dict(zip(want["tick_id"], want["price"]))
    features = got.set_index("tick_id")["features"]
    for _, row in want.iterrows():
        assert np.allclose(features[row["tick_id"]], row[inputs].astype(float), rtol=1e-6, atol=1e-6)
