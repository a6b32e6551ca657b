"""Streaming jobs equal their batch counterparts after late rows, copies and a restart.

The request and prediction tables are cut into three files: the first run of a
stream sees one of them, a restart from the same checkpoint sees the other two
(one micro-batch per file). The later files hold rows older than the first
file's (late arrivals) and copies of rows already processed.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import assert_same, to_pandas
from tickcast.plans import tables as jobs
from tickcast.plans.training import save_bundle, score_maps
from tickcast.sources.tables import read_table, table_path
from tickcast.streaming import jobs as streams


def _cut(src: str, dst: str, name: str, parts: int = 3, seed: int = 7) -> list[pa.Table]:
    t = pq.read_table(table_path(src, name))
    rng = np.random.default_rng(seed)
    order = rng.permutation(t.num_rows)
    cuts = np.array_split(order, parts)
    pieces = [t.take(pa.array(np.sort(c))) for c in cuts]
    # copies of already-landed rows arrive again with the last file
    pieces[-1] = pa.concat_tables([pieces[-1], pieces[0].slice(0, min(25, pieces[0].num_rows))])
    os.makedirs(os.path.join(dst, f"{name}.parquet"), exist_ok=True)
    return pieces


def _land(dst: str, name: str, piece: pa.Table, i: int) -> None:
    pq.write_table(piece, os.path.join(dst, f"{name}.parquet", f"part-{i}.parquet"))


@pytest.fixture()
def landing(tmp_path, small):
    dst = str(tmp_path / "tables")
    os.makedirs(dst)
    pq.write_table(pq.read_table(table_path(small, "feature_ranges")), table_path(dst, "feature_ranges"))
    return small, dst, str(tmp_path / "run")


def _two_runs(run, dst, name, pieces, job, **kw):
    ckpt, out = os.path.join(run, "checkpoint"), os.path.join(run, "out")
    _land(dst, name, pieces[0], 0)
    job(ckpt, out, **kw)
    for i, p in enumerate(pieces[1:], start=1):
        _land(dst, name, p, i)
    return job(ckpt, out, **kw)


CASES = {
    "stream_latency_quantiles": ("api_requests", jobs.latency_quantiles, ["window_start"]),
    "stream_silence_detection": ("predictions", jobs.silence_detection, ["silence_start"]),
    "stream_latency_alerts": ("api_requests", jobs.latency_alert_episodes, ["active_at"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch(spark, landing, name):
    src, dst, run = landing
    table, batch_job, key = CASES[name]
    pieces = _cut(src, dst, table)
    stream_job = getattr(streams, name)
    got = _two_runs(run, dst, table, pieces,
                    lambda c, o, **kw: stream_job(spark, dst, checkpoint=c, out=o, files_per_trigger=1))
    want = batch_job(spark, dst)
    assert_same(to_pandas(got), to_pandas(want), key)


def test_stream_drift_monitor_equals_drift_status(spark, landing):
    src, dst, run = landing
    pieces = _cut(src, dst, "api_requests")
    got = _two_runs(run, dst, "api_requests", pieces,
                    lambda c, o: streams.stream_drift_monitor(spark, dst, checkpoint=c, out=o, files_per_trigger=1))
    cols = ["feature", "total_count", "ood_count", "ood_ratio", "mean", "std", "last_value"]
    want = jobs.drift_status(spark, dst).select(*cols)
    assert_same(to_pandas(got), to_pandas(want), ["feature"], rtol=1e-9, atol=1e-9)


def test_stream_request_counts_equal_hourly_counts(spark, landing):
    src, dst, run = landing
    pieces = _cut(src, dst, "api_requests")
    got = _two_runs(run, dst, "api_requests", pieces,
                    lambda c, o: streams.stream_request_counts(spark, dst, checkpoint=c, out=o, files_per_trigger=1))
    df = pq.read_table(table_path(src, "api_requests")).to_pandas().drop_duplicates("request_id")
    df["hour"] = df["ts"].dt.tz_convert("UTC").dt.tz_localize(None).dt.floor("h")
    df["status"] = np.where(df["status_code"] < 400, "success", "error")
    want = df.groupby(["hour", "endpoint", "status"], as_index=False).agg(
        requests=("request_id", "size"), max_duration_s=("duration_s", "max"))
    want["requests"] = want["requests"].astype("int64")
    assert_same(to_pandas(got), want, ["hour", "endpoint", "status"])


def test_stream_scoring_one_row_per_request_and_model_swap(spark, landing):
    src, dst, run = landing
    pieces = _cut(src, dst, "api_requests")
    model_dir = os.path.join(run, "model")
    # a made-up two-input model; the second bundle replaces it between runs
    first = {"model_name": "m1", "features": ["price_lag_1h", "hour"], "mu": [1.0, 2.0], "sd": [2.0, 4.0],
             "weights": [0.5, -1.0], "intercept": 3.0}
    second = dict(first, model_name="m2", intercept=-7.0)
    save_bundle(spark, first, model_dir)
    ckpt, out = os.path.join(run, "checkpoint"), os.path.join(run, "out")
    _land(dst, "api_requests", pieces[0], 0)
    streams.stream_scoring(spark, dst, checkpoint=ckpt, out=out, model_dir=model_dir, files_per_trigger=1)
    save_bundle(spark, second, model_dir)
    for i, p in enumerate(pieces[1:], start=1):
        _land(dst, "api_requests", p, i)
    got = to_pandas(streams.stream_scoring(spark, dst, checkpoint=ckpt, out=out, model_dir=model_dir,
                                           files_per_trigger=1))
    assert got["request_id"].is_unique
    api = read_table(spark, dst, "api_requests")
    served = api.where("endpoint = '/predict' AND status_code = 200 AND features IS NOT NULL").dropDuplicates(
        ["request_id"])
    assert len(got) == served.count()
    first_ids = set(pd.Series(pieces[0].column("request_id").to_pylist()))
    for bundle in (first, second):
        rows = got[got["model_name"] == bundle["model_name"]]
        want = to_pandas(served.select("request_id", score_maps(served["features"], bundle).alias("want")))
        m = rows.merge(want, on="request_id")
        assert len(m) == len(rows)
        assert np.allclose(m["prediction"], m["want"])
    assert set(got.loc[got["model_name"] == "m1", "request_id"]) <= first_ids


def test_stream_drift_monitor_in_time_order_continues_state(spark, landing):
    src, dst, run = landing
    t = pq.read_table(table_path(src, "api_requests")).sort_by([("ts", "ascending"), ("request_id", "ascending")])
    n = t.num_rows
    pieces = [t.slice(0, n // 3), t.slice(n // 3, n // 3), t.slice(2 * (n // 3))]
    os.makedirs(os.path.join(dst, "api_requests.parquet"), exist_ok=True)
    got = _two_runs(run, dst, "api_requests", pieces,
                    lambda c, o: streams.stream_drift_monitor(spark, dst, checkpoint=c, out=o, files_per_trigger=1))
    cols = ["feature", "total_count", "ood_count", "ood_ratio", "mean", "std", "last_value"]
    want = jobs.drift_status(spark, dst).select(*cols)
    assert_same(to_pandas(got), to_pandas(want), ["feature"], rtol=1e-9, atol=1e-9)
    flags = to_pandas(spark.read.parquet(os.path.join(run, "out", "flags")).drop("batch_id"))
    want_flags = to_pandas(jobs.drift_flag(spark, dst))
    assert_same(flags[list(want_flags.columns)], want_flags, ["request_id"])


def test_stream_price_history_keeps_the_newest_fetch_in_folders_named_by_uri(spark, landing):
    src, dst, run = landing
    pieces = _cut(src, dst, "price_ticks")
    got = _two_runs(f"file:{run}", dst, "price_ticks", pieces, lambda c, o: streams.stream_price_history(
        spark, f"file:{dst}", checkpoint=c, out=o, files_per_trigger=1))
    point = ["coin_id", "vs_currency", "timestamp"]
    ticks = pq.read_table(table_path(src, "price_ticks")).to_pandas()
    want = ticks.sort_values(["extraction_time", "tick_id"]).drop_duplicates(point, keep="last")
    assert_same(to_pandas(got), want, point)


def test_stream_counts_in_folders_named_by_uri(spark, landing):
    src, dst, run = landing
    pieces = _cut(src, dst, "api_requests")
    _two_runs(f"file:{run}", dst, "api_requests", pieces, lambda c, o: streams.stream_request_counts(
        spark, f"file:{dst}", checkpoint=c, out=o, files_per_trigger=1))
    plain = streams.stream_request_counts(spark, dst)
    again = streams.stream_request_counts(spark, f"file:{dst}", checkpoint=f"file:{run}/checkpoint", out=f"file:{run}/out")
    assert plain.count() and not plain.exceptAll(again).count() and not again.exceptAll(plain).count()


def test_late_values_change_states_only_until_enough_follow():
    hourly = {hour: 5 for hour in range(1, 9)}
    assert streams.spans_to_redo([3], hourly, agreement=8) == [(3, 6)]
    assert streams.spans_to_redo([3, 5, 9], hourly, agreement=8) == [(3, 8), (9, None)]
    assert streams.spans_to_redo([8], hourly, agreement=8) == [(8, None)]
    assert streams.spans_to_redo([], hourly) == []
