"""Streaming jobs over the request and prediction logs.

Each job reads its table folder as a file stream and runs until the data that is
there now has been processed (``availableNow``); the same code runs as a
continuous query with a processing-time trigger. Results do not depend on how
rows are cut into micro-batches or on restarts:

* a row arriving late still lands in its window: each micro-batch writes the
  partial aggregates of its own rows, and a read merges them;
* requests are stored in order of time, and only the hours that a micro-batch
  touches are searched for copies of its rows, so no ids are kept in state;
* per-batch outputs are written to folders keyed by batch id, so a replayed
  batch overwrites its own output instead of repeating it.

Every function takes the session and the tables folder, plus optional
checkpoint and output folders; with none given, each run gets fresh ones under
the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.functions.columns import MICROS_PER_SECOND, utc_hour
from tickcast.functions.histogram import LATENCY_BOUNDS, bucket_quantile
from tickcast.operators import drift, telemetry
from tickcast.session import folder_names, shared_dir, written_copy
from tickcast.sources.logs import append_new
from tickcast.sources.tables import read_table
from tickcast.streaming.state import (
    batch_dir, hour_of, read_batches, read_stream, run_available, store_new, stored, write_batch,
)

HIGH_LATENCY_S = 0.5
HIGH_LATENCY_FOR_S = 120


def _folders(spark: SparkSession, name: str, checkpoint: str | None, out: str | None) -> tuple[str, str]:
    root = None if checkpoint and out else shared_dir(spark, name)
    return checkpoint or os.path.join(root, "checkpoint"), out or os.path.join(root, "out")


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "append"):
    return (df.writeStream.outputMode(mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if folder_names(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _summarise_requests(spark: SparkSession, tables_dir: str, columns: list[str], checkpoint: str, out: str,
                        files_per_trigger: int | None, summary: Callable[[DataFrame], DataFrame], after: Callable[[int], None] | None = None) -> str:
    """Write ``summary`` of the new requests of each micro-batch and return the folder of these partial tables."""
    parts = os.path.join(out, "parts")

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(summary(store_new(df, os.path.join(out, "requests"), batch_id)), parts, batch_id)
        if after:
            after(batch_id)

    requests = read_stream(spark, tables_dir, "api_requests", files_per_trigger).select("request_id", "ts", *columns)
    run_available(_start(requests, sink, checkpoint))
    return parts


def _merged_buckets(parts: DataFrame, *keys: str) -> DataFrame:
    """Partial bucket counts ``_c`` added up for each key."""
    total = F.array(*[F.sum(F.col("_c")[i]) for i in range(len(LATENCY_BOUNDS))])
    return parts.groupBy(*keys).agg(total.alias("_c"))


# ---- request counters ------------------------------------------------------------------------

COUNTS_SCHEMA = "hour timestamp, endpoint string, status string, requests bigint, max_duration_s double"


def hourly_requests(requests: DataFrame) -> DataFrame:
    return requests.groupBy(utc_hour("ts").alias("hour"), "endpoint", telemetry.status_class().alias("status")).agg(
        F.count(F.lit(1)).alias("requests"), F.max("duration_s").alias("max_duration_s"))


def stream_request_counts(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                          out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Hourly request counts per endpoint and status class, maintained on the request stream."""
    checkpoint, out = _folders(spark, "stream-request-counts", checkpoint, out)
    parts = _summarise_requests(spark, tables_dir, ["endpoint", "status_code", "duration_s"], checkpoint, out, files_per_trigger, hourly_requests)
    return read_batches(spark, parts, COUNTS_SCHEMA).groupBy("hour", "endpoint", "status").agg(
        F.sum("requests").alias("requests"), F.max("max_duration_s").alias("max_duration_s"))


# ---- latency percentiles --------------------------------------------------------------------

WINDOW_COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, _c array<bigint>"


def stream_latency_quantiles(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                             out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Sliding 5-minute p50/p95/p99 of /predict latency from bucket counts maintained on the request stream."""
    checkpoint, out = _folders(spark, "stream-latency-quantiles", checkpoint, out)
    counts = lambda requests: telemetry.latency_window_counts(requests).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "_c")
    parts = _summarise_requests(spark, tables_dir, ["endpoint", "duration_s"], checkpoint, out, files_per_trigger, counts)
    merged = _merged_buckets(read_batches(spark, parts, WINDOW_COUNTS_SCHEMA), "window_start", "window_end")
    return merged.select("window_start", "window_end", *telemetry.quantile_columns())


# ---- silences of the prediction stream ------------------------------------------------------

BUCKETS_SCHEMA = "bucket timestamp, first_ts timestamp, last_ts timestamp"
SILENCE_SCHEMA = "silence_start timestamp, silence_end timestamp, gap_s double"


def stream_silence_detection(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                             out: str | None = None, files_per_trigger: int | None = None, as_of: datetime | None = None) -> DataFrame:
    """Gaps of over 25 minutes in served predictions, refreshed after every micro-batch.

    The state is the first and last prediction time per 10-minute bucket; each
    batch rewrites the bucket table and the silences found from it, so a gap is
    reported in the batch whose events close it. A silence that no event has
    ended yet is reported too: a run at ``as_of``, with or without new events,
    appends it to the log ``out/open``, once for each silence.
    """
    checkpoint, out = _folders(spark, "stream-silence", checkpoint, out)
    served = telemetry.served_predictions(read_stream(spark, tables_dir, "predictions", files_per_trigger))
    state = telemetry.silence_buckets(served)
    buckets_path = os.path.join(out, "buckets")
    silences_path = os.path.join(out, "silences")

    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(buckets_path)
        b = df.sparkSession.read.schema(BUCKETS_SCHEMA).parquet(buckets_path)
        telemetry.silences_from_buckets(b).write.mode("overwrite").parquet(silences_path)

    run_available(_start(state, sink, checkpoint, "complete"))
    last = _read_or_empty(spark, buckets_path, BUCKETS_SCHEMA).agg(F.max("last_ts").alias("silence_start"))
    if as_of is not None:
        still = last.withColumn("reported_at", F.lit(as_of).cast("timestamp")).where(
            F.unix_micros("reported_at") - F.unix_micros("silence_start") > telemetry.MAX_SILENCE_S * MICROS_PER_SECOND)
        append_new(still, os.path.join(out, "open"), ["silence_start"])
    return _read_or_empty(spark, silences_path, SILENCE_SCHEMA)


# ---- high-latency alert rule ----------------------------------------------------------------

TICK_COUNTS_SCHEMA = "tick_us bigint, _c array<bigint>"
EPISODE_SCHEMA = "active_at timestamp, fired_at timestamp, resolved_at timestamp, severity string"


def episodes_from_tick_counts(counts: DataFrame, threshold_s: float = HIGH_LATENCY_S,
                              for_s: int = HIGH_LATENCY_FOR_S, q: float = 0.95) -> DataFrame:
    """Alert episodes from per-tick bucket counts; the last tick evaluated follows the newest one."""
    last = counts.agg(F.max("tick_us")).first()[0]
    last_tick = None if last is None else last + telemetry.TICK_S * MICROS_PER_SECOND
    true_ticks = counts.where(bucket_quantile(F.col("_c"), q) > threshold_s)
    return telemetry.episodes_from_true_ticks(true_ticks, last_tick, for_s, "warning")


def stream_latency_alerts(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                          out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The high-latency rule on the request stream; episode changes go to an alert sink.

    The alert sink (``out/alerts``) gets, per micro-batch, the episodes that
    are new or whose firing or resolution time changed in that batch.
    """
    checkpoint, out = _folders(spark, "stream-latency-alerts", checkpoint, out)
    episodes_root = os.path.join(out, "episodes")
    alerts_root = os.path.join(out, "alerts")

    def report(batch_id: int) -> None:
        # The episodes after each batch are kept in its own folder; the newest
        # earlier folder is the set the alert sink last reported.
        parts = read_batches(spark, os.path.join(out, "parts"), TICK_COUNTS_SCHEMA)
        earlier = [i for i in _batch_ids(spark, episodes_root) if i < batch_id]
        before = (spark.read.schema(EPISODE_SCHEMA).parquet(batch_dir(episodes_root, max(earlier))) if earlier
                  else spark.createDataFrame([], EPISODE_SCHEMA))
        write_batch(episodes_from_tick_counts(_merged_buckets(parts, "tick_us")), episodes_root, batch_id)
        current = spark.read.schema(EPISODE_SCHEMA).parquet(batch_dir(episodes_root, batch_id))
        changed = current.join(before, ["active_at", "fired_at", "resolved_at", "severity"], "left_anti")
        write_batch(changed, alerts_root, batch_id)

    _summarise_requests(spark, tables_dir, ["endpoint", "duration_s"], checkpoint, out, files_per_trigger, telemetry.tick_latency_counts, report)
    ids = _batch_ids(spark, episodes_root)
    if not ids:
        return spark.createDataFrame([], EPISODE_SCHEMA)
    return spark.read.schema(EPISODE_SCHEMA).parquet(batch_dir(episodes_root, max(ids)))


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    return [int(n.split("=", 1)[1]) for n in folder_names(spark, root) if n.startswith("batch_id=")]


# ---- scoring and drift ----------------------------------------------------------------------

SCORES_SCHEMA = "request_id bigint, ts timestamp, instance string, prediction double, model_name string"


def scoring_requests(requests: DataFrame) -> DataFrame:
    return requests.where((F.col("endpoint") == "/predict") & (F.col("status_code") == 200)
                          & F.col("features").isNotNull())


def stream_scoring(spark: SparkSession, tables_dir: str, checkpoint: str | None = None, out: str | None = None,
                   model_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Score /predict requests as they arrive with the model saved in ``model_dir``.

    The model bundle is loaded again at every micro-batch, so a newly saved
    model is used from the next batch on. Each batch also writes prediction
    telemetry (``out/telemetry``) and the scored requests' features for the
    drift monitor (``out/drift_feed``). When no model folder is given, the
    ridge model of the flagship series is taken from the newest training run, or
    fitted if there is none.
    """
    from tickcast.plans.training import linear_bundle, load_bundle, save_bundle
    from tickcast.plans.training import score_maps

    checkpoint, out = _folders(spark, "stream-scoring", checkpoint, out)
    if model_dir is None:
        model_dir = os.path.join(out, "model")
        save_bundle(spark, linear_bundle(spark, tables_dir), model_dir)
    requests = scoring_requests(read_stream(spark, tables_dir, "api_requests", files_per_trigger)).select(
        "request_id", "ts", "instance", "endpoint", "status_code", "features")
    scores_root = os.path.join(out, "scores")

    def sink(df: DataFrame, batch_id: int) -> None:
        bundle = load_bundle(df.sparkSession, model_dir)
        new = store_new(df, os.path.join(out, "drift_feed"), batch_id)
        scored = new.select("request_id", "ts", "instance", score_maps(F.col("features"), bundle).alias("prediction"),
                            F.lit(bundle["model_name"]).alias("model_name"))
        write_batch(scored, scores_root, batch_id)
        done = df.sparkSession.read.schema(SCORES_SCHEMA).parquet(batch_dir(scores_root, batch_id))
        write_batch(done.select("request_id", "ts", "model_name", "prediction"), os.path.join(out, "telemetry"), batch_id)

    run_available(_start(requests, sink, checkpoint))
    return read_batches(spark, scores_root, SCORES_SCHEMA)


HOURS_SCHEMA = ("hour bigint, feature string, total_count bigint, ood_count bigint, mean double, var double, last_value double")
#: After so many values an earlier one weighs less than the last bit of a running mean or variance.
AGREEMENT = 4096


def hour_states(scored: DataFrame) -> DataFrame:
    """Per feature and hour: its values, how many are out of distribution, and the running state after the last."""
    last = F.max_by(F.struct(F.col("mean_after").alias("mean"), F.col("var_after").alias("var"), F.col("value").alias("last_value")), "seq")
    return scored.groupBy(hour_of("ts").alias("hour"), "feature").agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if("ood").alias("ood_count"), last.alias("_l")
    ).select("hour", "feature", "total_count", "ood_count", "_l.*")


def _known_hours(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame:
    """The newest state of each feature and hour, of all batches or those before one."""
    if not folder_names(spark, root):
        return spark.createDataFrame([], HOURS_SCHEMA)
    rows = spark.read.schema(HOURS_SCHEMA + ", batch_id bigint").parquet(root)
    rows = rows if before_batch is None else rows.where(F.col("batch_id") < before_batch)
    state = F.struct("total_count", "ood_count", "mean", "var", "last_value")
    return rows.groupBy("hour", "feature").agg(F.max_by(state, "batch_id").alias("_s")).select("hour", "feature", "_s.*")


def spans_to_redo(touched: list[int], values: dict[int, int], agreement: int = AGREEMENT) -> list[tuple[int, int | None]]:
    """(first hour, hour to stop before) of the stretches in which new values in the ``touched`` hours change running states.

    ``values`` counts, for each hour, the values of the feature that has fewest.
    A stretch ends once ``agreement`` values follow its last touched hour.
    """
    spans: list[tuple[int, int | None]] = []
    since = agreement  # values since the last touched hour
    for hour in sorted({*values, *touched}):
        if since >= agreement and spans and spans[-1][1] is None:
            spans[-1] = (spans[-1][0], hour)
        if hour not in touched:
            since += values[hour]
            continue
        if not spans or spans[-1][1] is not None:
            spans.append((hour, None))
        since = 0
    return spans


def stream_drift_monitor(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                         out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Per-feature running mean, spread and out-of-distribution share of scoring features.

    After every micro-batch the state of each feature at the end of each hour is
    written beside the checkpoint (``out/hours``), so a restart with the same
    checkpoint resumes it and a new checkpoint folder starts fresh. Values are
    placed by (ts, request_id) whatever their arrival order: a batch goes on from
    the state before the first hour it touches, and a late value costs the hours
    from its own on until enough values have followed for the old states to hold
    again. Each batch also writes the drift flag of its own requests
    (``out/flags``) for alerting.
    """
    checkpoint, out = _folders(spark, "stream-drift", checkpoint, out)
    ranges = read_table(spark, tables_dir, "feature_ranges")
    requests = scoring_requests(read_stream(spark, tables_dir, "api_requests", files_per_trigger)).select(
        "request_id", "ts", "endpoint", "status_code", "features")
    req_root, hours_root = os.path.join(out, "requests"), os.path.join(out, "hours")

    def sink(df: DataFrame, batch_id: int) -> None:
        mine = store_new(df, req_root, batch_id)
        touched = [r[0] for r in mine.select(hour_of("ts")).distinct().collect()]
        known = _known_hours(spark, hours_root, batch_id)
        n_features = known.select("feature").distinct().count()
        fewest = F.when(F.count(F.lit(1)) == n_features, F.min("total_count")).otherwise(0)
        values = dict(map(tuple, known.groupBy("hour").agg(fewest).collect()))  # one number for each hour
        for start, end in spans_to_redo(touched, values):
            # The spans before this one are written by now, so their values count.
            before = _known_hours(spark, hours_root, batch_id + 1).where(F.col("hour") < start).groupBy("feature").agg(
                F.max_by(F.struct("mean", "var"), "hour").alias("_s"), F.sum("total_count").alias("n"), F.sum("ood_count").alias("o"))
            last = end or max([*touched, *values]) + 1
            rows = stored(spark, req_root, df.schema, range(start // 24, last // 24 + 1)).where(
                (F.col("hour") >= start) & (F.col("hour") < last) & (F.col("batch_id") <= batch_id))
            scored = drift.score_trace(drift.ewma_trace(drift.feature_values(rows), before.select("feature", "_s.*")), ranges)
            scored = written_copy(scored, "drift-span")
            hour_states(scored).write.mode("overwrite").parquet(os.path.join(batch_dir(hours_root, batch_id), f"span={start}"))
            n, o = (x or 0 for x in before.agg(F.sum("n"), F.sum("o")).first())
            flags = drift.drift_flag_from(scored, n, o).join(mine.select("request_id"), "request_id", "left_semi")
            flags.write.mode("overwrite").parquet(os.path.join(batch_dir(os.path.join(out, "flags"), batch_id), f"span={start}"))

    run_available(_start(requests, sink, checkpoint))
    return _known_hours(spark, hours_root).groupBy("feature").agg(
        F.sum("total_count").alias("total_count"), F.sum("ood_count").alias("ood_count"),
        F.max_by(F.struct("mean", "var", "last_value"), "hour").alias("_l"),
    ).select("feature", "total_count", "ood_count", (F.col("ood_count") / F.col("total_count")).alias("ood_ratio"),
             "_l.mean", F.sqrt("_l.var").alias("std"), "_l.last_value")


# ---- price history ----------------------------------------------------------------------------

def newest_fetch(ticks: DataFrame) -> DataFrame:
    """Per series and time, the whole row that was fetched last; the higher ``tick_id`` on a tie."""
    point = ["coin_id", "vs_currency", "timestamp"]
    row = F.struct(*[F.col(c) for c in ticks.columns])
    return ticks.groupBy(*point).agg(F.max_by(row, F.struct("extraction_time", "tick_id")).alias("_r")).select("_r.*")


def stream_price_history(spark: SparkSession, tables_dir: str, checkpoint: str | None = None, out: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """One current price per series and time from ticks that land on a stream, later fetches replacing earlier ones.

    Each micro-batch adds its own newest fetches to the written history, and a
    read picks the newest among them. So a revision costs what its batch holds,
    it may come any time later, and no state has to be kept for it.
    """
    checkpoint, out = _folders(spark, "stream-price-history", checkpoint, out)
    ticks = read_stream(spark, tables_dir, "price_ticks", files_per_trigger)
    history = os.path.join(out, "history")
    run_available(_start(ticks, lambda df, batch_id: write_batch(newest_fetch(df), history, batch_id), checkpoint))
    return newest_fetch(read_batches(spark, history, ticks.schema))
