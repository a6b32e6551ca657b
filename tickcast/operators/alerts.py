"""The monitoring rules evaluated over the telemetry tables.

A rule is a boolean signal evaluated at regular ticks (multiples of its
evaluation interval since the epoch), optionally per label (a feature, a
model). An episode is a maximal run of consecutive true ticks of one rule and
label: it is pending from its first tick, fires once it has been true for the
rule's ``for`` duration, and resolves at the first false tick after it.

Signals come in three shapes, none of which sorts whole event tables:

* windowed counts over ``(T - range, T]``: every event is copied to the
  ``range / interval`` ticks that cover it, then grouped per tick;
* absence rules ("no events in the window"): the tick spine minus the ticks
  that saw an event;
* gauges (the latest value of a running quantity): each change of the gauge
  holds until the next one, so it becomes an interval of ticks.

Tick tables are bounded by the time span times the number of labels, not by
the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.columns import MICROS_PER_SECOND
from tickcast.functions.histogram import LATENCY_BOUNDS, bucket_quantile, cumulative_counts
from tickcast.operators import drift, telemetry

EPISODE_COLUMNS = ["rule", "label", "severity", "active_at", "fired_at", "resolved_at", "state"]

# The default rules: name, evaluation interval (s), for (s), severity.
RULES = (
    ("HighInferenceLatency", 30, 120, "warning"),
    ("CriticalInferenceLatency", 30, 60, "critical"),
    ("HighErrorRate", 30, 300, "warning"),
    ("PredictionServiceDown", 30, 60, "critical"),
    ("DataDriftDetected", 60, 300, "warning"),
    ("HighOODRatio", 60, 600, "warning"),
    ("OODSpike", 60, 300, "warning"),
    ("NoPredictions", 60, 900, "info"),
    ("UnusualPredictions", 60, 300, "warning"),
    ("MeanOODRatioHigh", 60, 600, "warning"),
)

ERROR_RATE_LIMIT = 0.05
SERVICE_DOWN_S = 60
OOD_RATIO_LIMIT = 0.15
OOD_SPIKE_PER_S = 10.0
PREDICTION_CENTRE = 95000.0
PREDICTION_SPREAD = 25000.0


def ceil_tick(micros: Column, step_s: int) -> Column:
    t = F.lit(step_s * MICROS_PER_SECOND)
    return (F.ceil(micros / t) * t).cast("long")


def covering_ticks(events: DataFrame, ts: str, step_s: int, range_s: int) -> DataFrame:
    """Each event once per tick T whose window (T - range, T] contains it, as ``tick_us``."""
    n = max(range_s // step_s, 1)
    first = ceil_tick(F.unix_micros(F.col(ts)), step_s)
    k = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    return events.withColumn("_k", k).withColumn(
        "tick_us", first + F.col("_k") * F.lit(step_s * MICROS_PER_SECOND)).drop("_k")


def spine(spark, first_us: int, last_us: int, step_s: int) -> DataFrame:
    """All ticks from ``first_us`` to ``last_us`` (multiples of the step), one row each."""
    step = step_s * MICROS_PER_SECOND
    lo = -(-first_us // step)
    hi = -(-last_us // step)
    return spark.range(lo, hi + 1).select((F.col("id") * F.lit(step)).alias("tick_us"))


def episodes(true_ticks: DataFrame, labels: Sequence[str], last_tick_us: int, step_s: int, for_s: int) -> DataFrame:
    """Runs of consecutive true ticks per label with their pending, firing and resolving ticks."""
    labels = list(labels)
    step = step_s * MICROS_PER_SECOND
    w = Window.partitionBy(*labels).orderBy("tick_us") if labels else Window.orderBy("tick_us")
    isl = true_ticks.select(*labels, "tick_us").distinct().withColumn(
        "_grp", F.col("tick_us") / F.lit(step) - F.row_number().over(w)
    ).groupBy(*labels, "_grp").agg(F.min("tick_us").alias("_a"), F.max("tick_us").alias("_z"))
    hold = F.lit(for_s * MICROS_PER_SECOND)
    fired = F.when(F.col("_z") >= F.col("_a") + hold, F.timestamp_micros(F.col("_a") + hold))
    resolved = F.when(F.col("_z") + F.lit(step) <= F.lit(last_tick_us), F.timestamp_micros(F.col("_z") + F.lit(step)))
    return isl.select(*labels, F.timestamp_micros("_a").alias("active_at"), fired.alias("fired_at"),
                      resolved.alias("resolved_at"))


def _finish(ep: DataFrame, rule: tuple, label: Column | None = None) -> DataFrame:
    name, _, _, severity = rule
    state = (F.when(F.col("resolved_at").isNotNull() & F.col("fired_at").isNotNull(), F.lit("resolved"))
             .when(F.col("resolved_at").isNotNull(), F.lit("inactive"))
             .when(F.col("fired_at").isNotNull(), F.lit("firing")).otherwise(F.lit("pending")))
    return ep.select(F.lit(name).alias("rule"), (label if label is not None else F.lit(None).cast("string")).alias("label"),
                     F.lit(severity).alias("severity"), "active_at", "fired_at", "resolved_at", state.alias("state"))


def _gauge_ticks(changes: DataFrame, labels: Sequence[str], value: str, step_s: int, last_tick_us: int) -> DataFrame:
    """Ticks at which a gauge holds ``value``: each change holds until the label's next change.

    ``changes`` has one row per label and tick (the gauge's value at that tick).
    """
    labels = list(labels)
    step = step_s * MICROS_PER_SECOND
    w = Window.partitionBy(*labels).orderBy("tick_us") if labels else Window.orderBy("tick_us")
    nxt = F.coalesce(F.lead("tick_us").over(w), F.lit(last_tick_us + step))
    iv = changes.withColumn("_end", nxt - F.lit(step))
    return iv.select(*labels, value, F.explode(F.sequence("tick_us", "_end", F.lit(step))).alias("tick_us"))


def evaluate_rules(api: DataFrame, predictions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Episodes of all ten rules over the request log, the prediction log and feature ranges."""
    spark = api.sparkSession
    req = telemetry.distinct_requests(api)
    served = telemetry.served_predictions(predictions)
    b = req.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    pb = served.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    starts = [x for x in (b[0], pb[0]) if x is not None]
    ends = [x for x in (b[1], pb[1]) if x is not None]
    if not starts:
        return spark.createDataFrame([], ", ".join(
            ["rule string", "label string", "severity string", "active_at timestamp", "fired_at timestamp",
             "resolved_at timestamp", "state string"]))
    first_us, last_event_us = min(starts), max(ends)
    out = []

    def last_tick(step_s: int, range_s: int) -> int:
        step = step_s * MICROS_PER_SECOND
        return -(-(last_event_us + range_s * MICROS_PER_SECOND) // step) * step

    # 1-2: latency quantiles of /predict over 5 minutes
    predict = req.where(F.col("endpoint") == "/predict")
    lat = covering_ticks(predict.select("ts", "duration_s"), "ts", 30, 300).groupBy("tick_us").agg(
        cumulative_counts(F.col("duration_s"), LATENCY_BOUNDS).alias("_c"))
    for rule, q, limit in ((RULES[0], 0.95, 0.5), (RULES[1], 0.99, 1.0)):
        t = lat.where(bucket_quantile(F.col("_c"), q) > limit)
        out.append(_finish(episodes(t, [], last_tick(30, 300), 30, rule[2]), rule))

    # 3: error share of all requests over 5 minutes
    err = covering_ticks(req.select("ts", "status_code"), "ts", 30, 300).groupBy("tick_us").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("status_code") >= 400).alias("_e"))
    t = err.where(F.col("_e") / F.col("_n") > ERROR_RATE_LIMIT)
    out.append(_finish(episodes(t, [], last_tick(30, 300), 30, RULES[2][2]), RULES[2]))

    # 4: no request of any kind (no sign of life) within the last minute
    ticks30 = spine(spark, first_us, last_tick(30, SERVICE_DOWN_S), 30)
    alive = covering_ticks(req.select("ts"), "ts", 30, SERVICE_DOWN_S).select("tick_us").distinct()
    t = ticks30.join(alive, "tick_us", "left_anti")
    out.append(_finish(episodes(t, [], last_tick(30, SERVICE_DOWN_S), 30, RULES[3][2]), RULES[3]))

    # 5: the latest drift flag (over a tenth of all values so far out of distribution)
    scored = drift.scored_values(req, ranges)
    end60 = last_tick(60, 600)
    flags = drift.drift_flag_from(scored).withColumn("tick_us", ceil_tick(F.unix_micros("ts"), 60))
    flag_at = flags.groupBy("tick_us").agg(F.max_by("drift", F.struct("ts", "request_id")).alias("drift"))
    t = _gauge_ticks(flag_at, [], "drift", 60, end60).where(F.col("drift") == 1)
    out.append(_finish(episodes(t, [], end60, 60, RULES[4][2]), RULES[4]))

    # 6 and 10: each feature's out-of-distribution share so far, and the mean of the shares
    per = scored.withColumn("tick_us", ceil_tick(F.unix_micros("ts"), 60)).groupBy("feature", "tick_us").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("ood").alias("_o"))
    cum = Window.partitionBy("feature").orderBy("tick_us").rowsBetween(Window.unboundedPreceding, 0)
    ratio = per.select("feature", "tick_us", (F.sum("_o").over(cum) / F.sum("_n").over(cum)).alias("ratio"))
    held = _gauge_ticks(ratio, ["feature"], "ratio", 60, end60)
    t = held.where(F.col("ratio") > OOD_RATIO_LIMIT)
    out.append(_finish(episodes(t, ["feature"], end60, 60, RULES[5][2]), RULES[5], F.col("feature")))
    mean = held.groupBy("tick_us").agg(F.avg("ratio").alias("_m"))
    t = mean.where(F.col("_m") > OOD_RATIO_LIMIT)
    out.append(_finish(episodes(t, [], end60, 60, RULES[9][2]), RULES[9]))

    # 7: out-of-distribution values per second over 5 minutes
    spikes = covering_ticks(scored.where("ood").select("ts"), "ts", 60, 300).groupBy("tick_us").agg(
        F.count(F.lit(1)).alias("_o"))
    t = spikes.where(F.col("_o") / F.lit(300.0) > OOD_SPIKE_PER_S)
    out.append(_finish(episodes(t, [], last_tick(60, 300), 60, RULES[6][2]), RULES[6]))

    # 8: no served prediction within the last 10 minutes
    if pb[0] is not None:
        ticks60 = spine(spark, pb[0], last_tick(60, 600), 60)
        seen = covering_ticks(served.select("ts"), "ts", 60, 600).select("tick_us").distinct()
        t = ticks60.join(seen, "tick_us", "left_anti")
        out.append(_finish(episodes(t, [], last_tick(60, 600), 60, RULES[7][2]), RULES[7]))

    # 9: the latest prediction per model far from the expected price level
    p = served.where(~F.isnan("prediction")).withColumn("tick_us", ceil_tick(F.unix_micros("ts"), 60))
    last = p.groupBy("model_name", "tick_us").agg(F.max_by("prediction", F.struct("ts", "prediction_id")).alias("_p"))
    held = _gauge_ticks(last, ["model_name"], "_p", 60, end60)
    t = held.where(F.abs(F.col("_p") - F.lit(PREDICTION_CENTRE)) > PREDICTION_SPREAD)
    out.append(_finish(episodes(t, ["model_name"], end60, 60, RULES[8][2]), RULES[8], F.col("model_name")))

    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res
