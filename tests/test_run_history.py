"""Run history reports against plain Python over the same runs."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tickcast.plans import tables as jobs
from tickcast.sources.tables import read_table


def value(run, name):
    found = run.metrics.get(name)
    return found if found == found else None


@pytest.fixture(scope="module")
def history(spark, medium):
    """Training runs of each experiment, newest first."""
    runs = defaultdict(list)
    for r in read_table(spark, medium, "runs").where("model_type is not null").collect():
        runs[r.experiment].append(r)
    return {e: sorted(rs, key=lambda r: (r.start_time, r.run_id), reverse=True) for e, rs in runs.items()}


def best(runs, top=1):
    """The lowest rmse first, missing ones last, the newer on a tie."""
    order = sorted(range(len(runs)), key=lambda i: (value(runs[i], "rmse") is None, value(runs[i], "rmse") or 0, i))
    return [runs[i] for i in order[:top]]


def baseline(runs):
    known = [r for r in runs[1:20] if value(r, "rmse") is not None]
    return best(known)[0] if known else None


def test_recent_and_best_runs(spark, medium, history):
    recent = {(r.experiment, r.recency): r for r in jobs.recent_runs(spark, medium).collect()}
    assert {k: r.run_id for k, r in recent.items()} == {(e, i): r.run_id for e, rs in history.items() for i, r in enumerate(rs[:20], 1)}
    for e, rs in history.items():
        assert [tuple(p) for p in recent[e, 1].params] == sorted(rs[0].params.items())
        assert recent[e, 1].mae == value(rs[0], "mae")
    found = {(r.experiment, r["rank"]): r.run_id for r in jobs.best_runs(spark, medium).collect()}
    assert found == {(e, i): r.run_id for e, rs in history.items() for i, r in enumerate(best(rs[:20], 3), 1)}
    lookup = {r.experiment: r.run_id for r in jobs.best_run_lookup(spark, medium).collect()}
    assert lookup == {e: best(rs)[0].run_id for e, rs in history.items() if value(best(rs)[0], "rmse") is not None}


def test_status_against_the_baseline(spark, medium, history):
    bases = {e: baseline(rs) for e, rs in history.items()}
    assert {r.experiment: r.run_id for r in jobs.baseline_run(spark, medium).collect()} == {e: b.run_id for e, b in bases.items() if b}
    labels = set()
    for r in jobs.run_status(spark, medium).collect():
        rmse, base = value(history[r.experiment][r.recency - 1], "rmse"), bases[r.experiment]
        want = None if rmse is None else "Improved" if not base or rmse < 0.95 * base.metrics["rmse"] else "Degraded" if rmse > 1.05 * base.metrics["rmse"] else "Similar"
        assert r.status == want
        labels.add(want)
    assert len(labels) >= 3


def test_improvement_and_recommendation(spark, medium, history):
    improvement = {r.experiment: r for r in jobs.improvement_analysis(spark, medium).collect()}
    advice = {r.experiment: r for r in jobs.deploy_recommendation(spark, medium).collect()}
    assert set(advice) == set(history)
    for e, rs in history.items():
        base, rmse = baseline(rs), value(rs[0], "rmse")
        if not base:
            assert e not in improvement and advice[e].recommendation == "FIRST RUN"
            continue
        r, old = improvement[e], value(base, "rmse")
        change = None if rmse is None else 100 * (rmse - old) / old
        assert r.rmse_change_pct == (None if change is None else pytest.approx(change))
        assert r.rmse_verdict == ("degraded" if change is None or change > 5 else "improved" if change < -5 else "stable")
        r2 = (value(rs[0], "r2") or 0) - (value(base, "r2") or 0)
        assert r.r2_change == pytest.approx(r2) and r.r2_verdict == ("improved" if r2 > 0.01 else "decreased" if r2 < -0.01 else "stable")
        if change is not None:
            assert advice[e].recommendation == ("DEPLOY" if change < -5 else "APPROVE" if change < 0 else "REVIEW" if change < 5 else "REJECT")


def test_release_gate(spark, medium, history):
    found = {r.experiment: r for r in jobs.release_gate(spark, medium).collect()}
    assert set(found) == set(history)
    for e, rs in history.items():
        rmse, r2 = value(rs[0], "rmse"), value(rs[0], "r2")
        known = [value(r, "rmse") for r in rs[1:10] if value(r, "rmse") is not None]
        worse = rmse is not None and known and min(known) and 100 * (rmse - min(known)) / min(known) > 10
        assert found[e].best_previous_rmse == min(known, default=None)
        assert found[e].passed == (rmse is not None and r2 is not None and rmse <= 500 and r2 >= 0.7 and not worse)
