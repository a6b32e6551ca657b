"""Jobs over a folder of landed tables, one function per report or derived table.

Each function takes the session and the folder holding the tables and returns
a DataFrame; nothing is collected except small verdicts where a job must
decide (a gate) or a scalar bound (an evaluation range).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickcast.operators import bars, coverage, drift, features, metrics, profiling, quality, registry, runs, settlement, telemetry
from tickcast.plans import release
from tickcast.session import shared_dir, written_copy
from tickcast.sources import payloads, snapshots
from tickcast.sources.logs import append_new, content_id, log_of, read_log
from tickcast.sources.tables import read_table, table_path


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _errors(spark, d):
    return metrics.forecast_errors(_t(spark, d, "predictions"))


# drift of scoring features
def ood_range_check(spark, d):
    return drift.ood_range_check(_t(spark, d, "api_requests"), _t(spark, d, "feature_ranges"))


def ewma_stats(spark, d):
    return drift.ewma_stats(_t(spark, d, "api_requests"))


def ood_zscore(spark, d):
    return drift.ood_zscore(_t(spark, d, "api_requests"), _t(spark, d, "feature_ranges"))


def ood_ratio(spark, d):
    return drift.ood_ratio(_t(spark, d, "api_requests"), _t(spark, d, "feature_ranges"))


def drift_flag(spark, d):
    return drift.drift_flag(_t(spark, d, "api_requests"), _t(spark, d, "feature_ranges"))


def drift_status(spark, d):
    return drift.drift_status(_t(spark, d, "api_requests"), _t(spark, d, "feature_ranges"))


# forecast evaluation
def regression_metrics(spark, d):
    return metrics.regression_metrics(_errors(spark, d))


def mape_nonzero(spark, d):
    return metrics.mape_nonzero(_errors(spark, d))


def error_distribution(spark, d):
    return metrics.error_distribution(_errors(spark, d))


def directional_accuracy(spark, d):
    return metrics.directional_accuracy(_errors(spark, d))


def residual_series(spark, d):
    return metrics.residual_series(_errors(spark, d))


def residual_histogram(spark, d):
    return metrics.residual_histogram(_errors(spark, d))


def error_by_price_bin(spark, d):
    return metrics.error_by_price_bin(_errors(spark, d))


def model_leaderboard(spark, d):
    return metrics.model_leaderboard(_errors(spark, d))


def served_forecast_accuracy(spark, d):
    return metrics.served_forecast_accuracy(_errors(spark, d))


def forecast_settlement(spark, d):
    return settlement.forecast_settlement(_t(spark, d, "predictions"), _t(spark, d, "price_ticks"))


# run history
def recent_runs(spark, d):
    return runs.recent_runs(_t(spark, d, "runs"))


def best_runs(spark, d):
    return runs.best_runs(_t(spark, d, "runs"))


def baseline_run(spark, d):
    return runs.baseline_run(_t(spark, d, "runs"))


def run_status(spark, d):
    return runs.run_status(_t(spark, d, "runs"))


def improvement_analysis(spark, d):
    return runs.improvement_analysis(_t(spark, d, "runs"))


def deploy_recommendation(spark, d):
    return runs.deploy_recommendation(_t(spark, d, "runs"))


def release_gate(spark, d):
    return runs.release_gate(_t(spark, d, "runs"))


def best_run_lookup(spark, d):
    return runs.best_run_lookup(_t(spark, d, "runs"))


def training_report(spark, d):
    return runs.training_report(_t(spark, d, "runs"))


# registry
def version_stages(spark, d):
    return registry.version_stages(_t(spark, d, "stage_events"))


def latest_version_by_stage(spark, d):
    return registry.latest_version_by_stage(_t(spark, d, "stage_events"))


def compare_versions(spark, d):
    return registry.compare_versions(_t(spark, d, "stage_events"), _t(spark, d, "runs"))


def model_catalog(spark, d):
    return registry.model_catalog(_t(spark, d, "stage_events"))


def model_promotion(spark, d):
    """The decision per model; promoted versions get a Production event in the stage log, once for each decision."""
    decided = written_copy(registry.model_promotion(_t(spark, d, "stage_events"), _t(spark, d, "runs")), "promotions")
    release.append_promotions(spark, d, decided, f"decision-{content_id(decided)}")
    return decided


# sources
def market_chart_ingest(spark, d):
    """The decoded points, written by coin; payloads that can't be decoded are written with the reason."""
    landed = _t(spark, d, "market_payloads")
    parsed, content = payloads.market_chart_parsed(landed), content_id(landed)
    written = lambda rows, name, by_coin: snapshots.write_snapshot(rows, log_of(spark, d, name), "landed", content, by_coin=by_coin)
    written(payloads.market_chart_quarantine(parsed), "quarantine", False)
    return written(payloads.market_chart_points(parsed), "market-points", True)


def spot_quote_decode(spark, d):
    return payloads.spot_quote_decode(_t(spark, d, "spot_quotes"))


def asset_info_decode(spark, d):
    return payloads.asset_info_decode(_t(spark, d, "asset_info"))


def alert_webhook_history(spark, d):
    """The latest notifications of the alert log, to which those that are new are appended first."""
    received = payloads.alert_notifications(_t(spark, d, "alert_payloads"))
    log = log_of(spark, d, "alerts")
    append_new(received, log, ["payload_id"])
    known = read_log(spark, log, received.schema)
    return payloads.alert_webhook_history(received if known is None else known)


# quality and profiles of price ticks
AS_OF = datetime(2025, 6, 1, tzinfo=timezone.utc)


def raw_quality_gate(spark, d):
    """The written quality report; runs that go on from it stop when no series passes."""
    return written_copy(quality.quality_report(_t(spark, d, "price_ticks"), as_of=AS_OF), "quality-report")


def quality_gate_filter(spark, d):
    """Every stored row of the series that pass all error-level checks; fails with the report when none does.

    The table is read with its own columns, so that a missing one is noticed.
    """
    ticks = spark.read.parquet(table_path(d, "feed_ticks"))
    report = written_copy(quality.quality_report(ticks, as_of=AS_OF), "quality-report")
    quality.require_any_pass(report)
    return quality.gate(ticks, report)


def refetch_plan(spark, d, as_of: datetime = AS_OF):
    """The hours missing from every price series as ranges, each with the fetch that would fill it."""
    return coverage.refetch_plan(_t(spark, d, "price_ticks"), as_of)


def dataset_stats(spark, d):
    return profiling.dataset_stats(_t(spark, d, "price_ticks"))


def numeric_profile(spark, d):
    return profiling.numeric_profile(_t(spark, d, "price_ticks"))


def approx_numeric_profile(spark, d):
    return profiling.approx_numeric_profile(_t(spark, d, "price_ticks"))


def approx_distinct_counts(spark, d):
    return profiling.approx_distinct_counts(_t(spark, d, "price_ticks"))


def value_distribution(spark, d):
    return profiling.value_distribution(_t(spark, d, "price_ticks"))


def feature_table(spark, d):
    return features.feature_build(_t(spark, d, "price_ticks"))


def column_profile(spark, d):
    return profiling.column_profile(feature_table(spark, d))


def partial_window_stats(spark, d):
    return bars.partial_window_stats(_t(spark, d, "price_ticks"))


def hourly_bars(spark, d):
    return bars.hourly_bars(_t(spark, d, "price_ticks"))


def bar_features(spark, d):
    return bars.bar_features(bars.hourly_bars(_t(spark, d, "price_ticks")))


def compound_returns(spark, d):
    return bars.compound_returns(feature_table(spark, d))


# telemetry
def request_counts(spark, d):
    return telemetry.request_counts(_t(spark, d, "api_requests"))


def latency_histogram(spark, d):
    return telemetry.latency_histogram(_t(spark, d, "api_requests"))


def active_requests(spark, d):
    return telemetry.active_requests(_t(spark, d, "api_requests"))


def prediction_stats(spark, d):
    return telemetry.prediction_stats(_t(spark, d, "predictions"))


def sliding_rate(spark, d):
    return telemetry.sliding_rate(_t(spark, d, "api_requests"))


def latency_quantiles(spark, d):
    return telemetry.latency_quantiles(_t(spark, d, "api_requests"))


def error_rate(spark, d):
    return telemetry.error_rate(_t(spark, d, "api_requests"))


def silence_detection(spark, d):
    return telemetry.silence_detection(_t(spark, d, "predictions"))


def gauge_summary(spark, d):
    return telemetry.gauge_summary(_t(spark, d, "predictions"))


def alert_rule_evaluation(spark, d):
    from tickcast.operators.alerts import evaluate_rules
    return evaluate_rules(_t(spark, d, "api_requests"), _t(spark, d, "predictions"), _t(spark, d, "feature_ranges"))


def latency_alert_episodes(spark, d):
    return telemetry.latency_alert_episodes(_t(spark, d, "api_requests"))


# snapshots
def latest_snapshot_scan(spark, d):
    return snapshots.latest_snapshot_scan(_t(spark, d, "price_ticks"))


def head_sample(spark, d):
    """The first rows in time order, also written as one CSV file under the shared folder."""
    sample = written_copy(snapshots.head_sample(_t(spark, d, "price_ticks")), "head-sample")
    snapshots.write_sample_csv(sample.orderBy("timestamp", "tick_id"), shared_dir(spark, "head-sample-csv"))
    return sample


def snapshot_fingerprint(spark, d):
    """One row per daily snapshot, also appended to a manifest when the snapshot is new or has changed."""
    found = written_copy(snapshots.snapshot_fingerprint(_t(spark, d, "price_ticks")), "fingerprints")
    append_new(found, log_of(spark, d, "snapshot-manifest"), ["snapshot_date", "content_hash"])
    return found
