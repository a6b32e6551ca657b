"""Training runs, their saved models, and what is computed with them."""

from __future__ import annotations

import numpy as np
import pandas as pd

from helpers import to_pandas
from tickcast.plans import training
from tickcast.session import folder_names
from tickcast.sources.tables import read_table

KEYS = ["coin_id", "vs_currency"]


def test_saved_models_predict_as_fitted(spark, small):
    report = to_pandas(training.model_training(spark, small))
    best = report[report["is_best"]].set_index(KEYS)
    assert len(best) == report.groupby(KEYS).ngroups
    assert (best["test_rmse"] == report.groupby(KEYS)["test_rmse"].min().reindex(best.index)).all()
    rows, _, out_dir = training.latest_training(spark, small)
    got = to_pandas(training.model_bundle_roundtrip(spark, small))
    assert (got["predicted_before"] == got["predicted_after"]).all()
    test = to_pandas(rows.where("split = 'test' AND n >= 10").select("tick_id", "label"))
    scored = got.merge(test, on="tick_id")
    assert len(scored) == len(got) == len(test)
    rmse = ((scored["predicted_after"] - scored["label"]) ** 2).groupby([scored[k] for k in KEYS]).mean() ** 0.5
    assert np.allclose(rmse, best["test_rmse"].reindex(rmse.index))
    forecasts = to_pandas(training.next_hour_forecast(spark, small))
    assert len(forecasts) == len(best) and forecasts["forecast"].notna().all()
    evaluation = to_pandas(training.holdout_evaluation(spark, small)).set_index(KEYS)
    assert np.allclose(evaluation["rmse"], best["test_rmse"].reindex(evaluation.index))
    assert "runs" in folder_names(spark, out_dir)
    kinds = spark.read.parquet(f"{out_dir}/runs").selectExpr("tags['run_kind'] AS kind").distinct().collect()
    assert {k[0] for k in kinds} == {"training", "evaluation"}


def test_serving_skew_compares_served_and_training_means(spark, odd):
    got = to_pandas(training.training_serving_skew(spark, odd)).set_index("feature")
    assert len(got) == 66
    api = read_table(spark, odd, "api_requests").where("endpoint = '/predict' AND status_code = 200 AND features IS NOT NULL")
    served: dict[str, list[float]] = {}
    for _, row in pd.DataFrame(api.select("request_id", "features").collect()).drop_duplicates(0).iterrows():
        for name, value in row[1].items():
            if value is not None and value == value:
                served.setdefault(name, []).append(value)
    for name, r in got.iterrows():
        values = served.get(name, [])
        assert r["served_count"] == len(values)
        if values:
            shift = (np.mean(values) - r["train_mean"]) / r["train_scale"]
            assert np.isclose(r["shift"], shift) and r["skewed"] == (abs(shift) > 3)
        else:
            assert pd.isna(r["served_mean"]) and pd.isna(r["shift"]) and r["skewed"] is None
