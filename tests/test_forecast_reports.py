"""Forecast, drift and request reports against loops over the same rows in order."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tickcast.plans import tables as jobs
from tickcast.sources.tables import read_table

sign = lambda x: (x > 0) - (x < 0)


@pytest.fixture(scope="module")
def forecasts(spark, small):
    groups = defaultdict(list)
    for r in read_table(spark, small, "predictions").orderBy("ts", "prediction_id").collect():
        if r.actual is not None and not math.isnan(r.prediction):
            groups[r.coin_id, r.model_name].append(r)
    return groups


def test_residuals_and_directions(spark, small, forecasts):
    found = {r.prediction_id: (r.idx, r.e) for r in jobs.residual_series(spark, small).collect()}
    assert found == {r.prediction_id: (i, r.actual - r.prediction) for rs in forecasts.values() for i, r in enumerate(rs)}
    for r in jobs.directional_accuracy(spark, small).collect():
        rs = forecasts[r.coin_id, r.model_name]
        same = [sign(b.actual - a.actual) == sign(b.prediction - a.prediction) for a, b in zip(rs, rs[1:])]
        assert r.pairs == len(same) and r.directional_accuracy == (pytest.approx(100 * np.mean(same)) if same else None)


def test_histogram_and_price_bands(spark, small, forecasts):
    bins, bands = defaultdict(dict), defaultdict(dict)
    for r in jobs.residual_histogram(spark, small).collect():
        bins[r.coin_id, r.model_name][r.bin] = r["count"]
    for r in jobs.error_by_price_bin(spark, small).collect():
        bands[r.coin_id, r.model_name][r.bin] = (r["count"], r.mean_abs_error)
    for key, rs in forecasts.items():
        errors, prices = np.array([r.actual - r.prediction for r in rs]), np.array([r.actual for r in rs])
        assert sum(bins[key].values()) == len(rs) and len(bins[key]) == 50
        if len(rs) > 1:
            edges = np.linspace(errors.min(), errors.max(), 51)
            assert bins[key][0] == pytest.approx((errors < edges[1]).sum(), abs=1) and bins[key][49] == pytest.approx((errors >= edges[49]).sum(), abs=1)
            total = sum(n * e for n, e in bands[key].values() if n)
            assert sum(n for n, _ in bands[key].values()) == len(rs) and total == pytest.approx(abs(errors).sum())
            top = prices.max() - (prices.max() - prices.min()) / 10
            assert bands[key][max(bands[key])][0] == pytest.approx((prices > top).sum(), abs=1)


def test_drift_follows_the_requests_in_order(spark, odd):
    ranges = {r.feature: (r.lo, r.hi) for r in read_table(spark, odd, "feature_ranges").collect()}
    served = {r.request_id: r for r in read_table(spark, odd, "api_requests").where("endpoint = '/predict' and status_code = 200 and features is not null").collect()}
    state, counts, flags, seen, out = {}, defaultdict(lambda: [0, 0]), {}, 0, 0
    for r in sorted(served.values(), key=lambda r: (r.ts, r.request_id)):
        values = {f: x for f, x in r.features.items() if x is not None and x == x}
        for f, x in values.items():
            lo, hi = ranges.get(f, (-math.inf, math.inf))
            mean, var = state.get(f, (x, 0.0))
            ood = not lo <= x <= hi or var > 0 and abs(x - mean) / math.sqrt(var) > 3
            # Written so that a repeated value leaves the mean exactly as it is.
            state[f] = (mean + 0.01 * (x - mean), 0.99 * var + 0.01 * (x - mean) ** 2) if f in state else (x, 0.0)
            counts[f][0] += 1
            counts[f][1] += ood
            seen, out = seen + 1, out + ood
        if values:
            flags[r.request_id] = (seen, out, int(out / seen > 0.1))
    assert {r.request_id: (r.values_so_far, r.ood_so_far, r.drift) for r in jobs.drift_flag(spark, odd).collect()} == flags
    for r in jobs.drift_status(spark, odd).collect():
        assert [r.total_count, r.ood_count] == counts[r.feature]
        assert (r.mean, r.std) == pytest.approx((state[r.feature][0], math.sqrt(state[r.feature][1])), rel=1e-6, abs=1e-6)
    shares = {r.feature: r.ood_ratio for r in jobs.ood_ratio(spark, odd).collect()}
    assert shares.pop(None) == pytest.approx(np.mean(list(shares.values())))
    assert shares == {f: o / n for f, (n, o) in counts.items()}


def test_requests_in_flight(spark, small):
    changes = defaultdict(int)
    for r in {r.request_id: r for r in read_table(spark, small, "api_requests").collect()}.values():
        changes[r.instance, r.ts] += 1
        changes[r.instance, r.ts + timedelta(microseconds=round(r.duration_s * 1e6))] -= 1
    want, level = {}, defaultdict(int)
    for instance, at in sorted(changes):
        level[instance] += changes[instance, at]
        want[instance, at] = level[instance]
    assert {(r.instance, r.t): r.in_flight for r in jobs.active_requests(spark, small).collect()} == want


def test_prediction_stats(spark, small):
    rows = defaultdict(list)
    for r in read_table(spark, small, "predictions").collect():
        if not math.isnan(r.prediction):
            rows[r.model_name].append(r)
    for r in jobs.prediction_stats(spark, small).collect():
        mine = rows.pop(r.model_name)
        assert r["count"] == len(mine) == r.bucket_counts[-1] and r.sum == pytest.approx(sum(x.prediction for x in mine))
        assert r.last_value == max(mine, key=lambda x: (x.ts, x.prediction_id)).prediction
        assert r.bucket_counts[0] == sum(x.prediction <= 50_000 for x in mine)
    assert not rows
