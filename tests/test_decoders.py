"""Decoded API replies against Python's json module, and the quality report against pandas."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from tickcast.plans import tables as jobs
from tickcast.sources.tables import read_table


def loads(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def test_market_chart_points(spark, small):
    want = {}
    for r in read_table(spark, small, "market_payloads").collect():
        v = loads(r.body)
        lists = [v.get(n) for n in ("prices", "market_caps", "total_volumes")] if isinstance(v, dict) else [None]
        if all(isinstance(x, list) for x in lists) and len({len(x) for x in lists}) == 1:
            for i, (p, c, w) in enumerate(zip(*lists)):
                want[r.payload_id, i] = (int(p[0]), p[1], c[1], w[1], r.coin_id, r.requested_at)
    found = jobs.market_chart_ingest(spark, small).selectExpr("*", "unix_millis(timestamp) ms").collect()
    assert {(r.payload_id, r.position): (r.ms, r.price, r.market_cap, r.volume, r.coin_id, r.extraction_time) for r in found} == want
    assert len(found) == len(want) > 0


def test_spot_quotes(spark, small):
    want = {}
    for r in read_table(spark, small, "spot_quotes").collect():
        reply = loads(r.body) or {}
        for coin in set(r.ids.split(",")) & set(reply):
            q = reply[coin]
            want[r.quote_id, coin] = tuple(q.get(n) for n in ("usd", "usd_market_cap", "usd_24h_vol", "usd_24h_change", "last_updated_at"))
    found = jobs.spot_quote_decode(spark, small).selectExpr("*", "unix_seconds(last_updated_at) s").collect()
    assert {(r.quote_id, r.coin_id): (r.price, r.market_cap, r.vol_24h, r.change_24h, r.s) for r in found} == want and want


def test_asset_info(spark, small):
    bodies = {r.info_id: loads(r.body) for r in read_table(spark, small, "asset_info").collect()}
    found = jobs.asset_info_decode(spark, small).collect()
    assert len(found) == len(bodies) > 0
    for r in found:
        v = bodies[r.info_id]
        market = v.get("market_data") or {}
        assert (r.symbol, r.name, r.categories) == (v["symbol"], v["name"], v.get("categories") or [])
        assert r.price_usd == (market.get("current_price") or {}).get("usd") and r.total_supply == market.get("total_supply")
        assert r.description_chars == len(v["description"]["en"])


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_quality_report_and_stats(spark, request, folder):
    d = request.getfixturevalue(folder)
    ticks = read_table(spark, d, "price_ticks").toPandas()
    report = {(r.coin_id, r.vs_currency, r.check_name): (r.passed, r.failing_rows) for r in jobs.raw_quality_gate(spark, d).collect()}
    stats = {(r.coin_id, r.vs_currency): r for r in jobs.dataset_stats(spark, d).collect()}
    groups = ticks.groupby(["coin_id", "vs_currency"], dropna=False)
    assert len(report) == 6 * groups.ngroups and len(stats) == groups.ngroups + 1
    for key, g in groups:
        measures = g[["price", "market_cap", "volume"]]
        copies = len(g) - g.timestamp.nunique()
        assert report[*key, "nulls"] == (bool((measures.isna().mean() <= 0.01).all()), measures.isna().sum().sum())
        assert report[*key, "row_count"] == (len(g) >= 100, 0) and report[*key, "schema"] == (True, 0)
        assert report[*key, "value_ranges"] == (not (measures < 0).any().any(), (measures < 0).sum().sum())
        assert report[*key, "duplicates"] == (copies == 0, copies)
        as_of = jobs.AS_OF.replace(tzinfo=g.timestamp.dt.tz)
        assert report[*key, "freshness"] == (as_of - g.timestamp.max() <= timedelta(hours=24), 0)
        assert (stats[key].row_count, stats[key].distinct_timestamps) == (len(g), g.timestamp.nunique())
    assert stats[None, None].row_count == len(ticks)
