"""Feature drift of scoring requests: ranges, running EWMA statistics, z-scores and ratios.

Each feature's values form one ordered sequence (by request time, then id).
The running state follows

    first value: mean = x, var = 0
    then:        var = 0.99*var + 0.01*(x - previous mean)^2;  mean = 0.99*previous mean + 0.01*x

Both updates are linear recurrences, so the scan is done in parallel blocks
(:func:`decayed_scan`): every block of positions is summarised as
``state -> a*state + b``, each block's incoming state is the decayed sum of the
summaries before it, and every row is then finished inside its block. Decay
weights older than ``horizon`` values are 0.99**150000, which is exactly 0.0 in
double precision, so only the blocks within that horizon are combined; the
result equals a serial scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.operators.ordering import broadcast_if_small, ranked, running_sums
from tickcast.session import cut_lineage

DECAY = 0.99
GAIN = 0.01
BLOCK = 4096
Z_LIMIT = 3.0
DRIFT_SHARE = 0.1


def feature_values(api: DataFrame) -> DataFrame:
    """(request_id, ts, feature, value) for served /predict requests; NaN and NULL values skipped."""
    r = api.where((F.col("endpoint") == "/predict") & (F.col("status_code") == 200) & F.col("features").isNotNull())
    r = r.dropDuplicates(["request_id"])
    v = r.select("request_id", "ts", F.explode("features").alias("feature", "value"))
    return v.where(F.col("value").isNotNull() & ~F.isnan("value"))


def decayed_scan(
    df: DataFrame, keys: Sequence[str], seq: str, x: str, init: str | None, name: str,
    decay: float = DECAY, gain: float = GAIN, block: int = BLOCK, horizon: int | None = None,
) -> DataFrame:
    """Add ``{name}_after`` and ``{name}_before`` for ``s_t = decay*s_(t-1) + gain*x_t``.

    ``seq`` is the 1-based contiguous position within ``keys``; the state before
    position 1 is the column ``init`` of that key's first row (or 0).
    """
    keys = list(keys)
    d = F.lit(decay)
    if horizon is None:  # a weight below e^-745 is 0 in double precision
        horizon = ceil(745 / -log(decay))
    j = F.pmod(F.col(seq) - 1, F.lit(block))
    b = df.withColumn("_k", F.floor((F.col(seq) - 1) / F.lit(block))).withColumn("_j", j)
    b = b.withColumn("_term", F.col(x) * F.pow(d, -F.col("_j")))
    summary = b.groupBy(*keys, "_k").agg(F.count(F.lit(1)).alias("_len"), F.sum("_term").alias("_s"))
    summary = summary.select(*keys, "_k", (F.lit(gain) * F.pow(d, F.col("_len") - 1) * F.col("_s")).alias("_bk"))
    reach = horizon // block + 1
    contrib = summary.select(*keys, F.col("_k").alias("_src"), "_bk",
                             F.explode(F.sequence(F.lit(1), F.lit(reach))).alias("_dk"))
    incoming = contrib.select(
        *keys, (F.col("_src") + F.col("_dk")).alias("_k"),
        (F.pow(d, (F.col("_dk") - 1) * F.lit(block)) * F.col("_bk")).alias("_w"),
    ).groupBy(*keys, "_k").agg(F.sum("_w").alias("_in_sum"))
    if init is not None:
        first = df.where(F.col(seq) == 1).select(*keys, F.col(init).alias("_init"))
        b = b.join(first, keys, "left")
    else:
        b = b.withColumn("_init", F.lit(0.0))
    b = b.join(incoming, [*keys, "_k"], "left")
    m_in = F.pow(d, F.col("_k") * F.lit(block)) * F.coalesce("_init", F.lit(0.0)) + F.coalesce("_in_sum", F.lit(0.0))
    w = Window.partitionBy(*keys, "_k").orderBy(seq)
    s_incl = F.sum("_term").over(w.rowsBetween(Window.unboundedPreceding, 0))
    s_excl = F.coalesce(F.sum("_term").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    b = b.withColumn("_m_in", m_in)
    after = F.pow(d, F.col("_j") + 1) * F.col("_m_in") + F.lit(gain) * F.pow(d, F.col("_j")) * s_incl
    before = F.pow(d, F.col("_j")) * F.col("_m_in") + F.lit(gain) * F.pow(d, F.col("_j") - 1) * s_excl
    return b.withColumn(f"{name}_after", after).withColumn(f"{name}_before", before).drop(
        "_k", "_j", "_term", "_init", "_in_sum", "_m_in"
    )


def ewma_trace(values: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Every value with its position and the running mean and variance before and after it.

    ``start`` (feature, mean, var) continues each listed feature's recurrence
    from a saved state instead of starting it at its first value.
    """
    pos = ranked(values, ["feature"], ["ts", "request_id"])
    if start is None:
        pos = pos.withColumn("_m0", F.col("value")).withColumn("_v0", F.lit(0.0))
    else:
        st = start.select("feature", F.col("mean").alias("_sm"), F.col("var").alias("_sv"))
        pos = pos.join(broadcast_if_small(st), "feature", "left").select(
            *pos.columns, F.coalesce("_sm", "value").alias("_m0"), F.coalesce("_sv", F.lit(0.0)).alias("_v0"))
    pos = cut_lineage(pos)
    # While a feature only repeats its first value, the mean is that value and the
    # variance exactly 0; the scan's rounding must not turn it into a tiny spread.
    first = pos.where("seq = 1").select("feature", F.col("_m0").alias("_first"), F.col("_v0").alias("_first_var"))
    changed = pos.join(first, "feature").where("_first_var > 0 or value <> _first").groupBy("feature").agg(
        F.min(F.when(F.col("_first_var") > 0, 0).otherwise(F.col("seq"))).alias("_changed"))
    pos = cut_lineage(pos.join(first.drop("_first_var").join(changed, "feature", "left"), "feature"))
    still = {"before": F.coalesce(F.col("seq") <= F.col("_changed"), F.lit(True)),
             "after": F.coalesce(F.col("seq") < F.col("_changed"), F.lit(True))}
    m = decayed_scan(pos, ["feature"], "seq", "value", "_m0", "mean")
    for when, holds in still.items():
        m = m.withColumn(f"mean_{when}", F.when(holds, F.col("_first")).otherwise(F.col(f"mean_{when}")))
    m = cut_lineage(m.withColumn("_d", (F.col("value") - F.col("mean_before")) ** 2))
    v = decayed_scan(m, ["feature"], "seq", "_d", "_v0", "var").drop("_m0", "_v0")
    for when, holds in still.items():
        v = v.withColumn(f"var_{when}", F.when(holds, 0.0).otherwise(F.greatest(f"var_{when}", F.lit(0.0))))
    return v.drop("_d", "_first", "_changed")


def with_ranges(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """Attach each feature's [lo, hi] (NULL when unlisted) and the out-of-range flag."""
    r = broadcast_if_small(ranges.select("feature", "lo", "hi"))
    j = values.join(r, "feature", "left")
    oor = F.coalesce((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")), F.lit(False))
    return j.withColumn("out_of_range", oor)


def ood_range_check(api: DataFrame, ranges: DataFrame) -> DataFrame:
    v = with_ranges(feature_values(api), ranges)
    return v.select("request_id", "feature", "value", "lo", "hi", "out_of_range")


def ewma_stats(api: DataFrame) -> DataFrame:
    t = ewma_trace(feature_values(api))
    return t.select("request_id", "feature", "value", "seq", F.col("mean_after").alias("mean"),
                    F.sqrt("var_after").alias("std"))


def scored_values(api: DataFrame, ranges: DataFrame) -> DataFrame:
    """Values with running state, z-score against the state before them, and the OOD flag."""
    return score_trace(ewma_trace(feature_values(api)), ranges)


def score_trace(trace: DataFrame, ranges: DataFrame) -> DataFrame:
    """Range check, z-score against the state before each value, and the OOD flag."""
    t = with_ranges(trace, ranges)
    std_before = F.sqrt("var_before")
    z = F.when(std_before > 0, F.abs(F.col("value") - F.col("mean_before")) / std_before)
    t = t.withColumn("z", z)
    return t.withColumn("ood", F.col("out_of_range") | F.coalesce(F.col("z") > Z_LIMIT, F.lit(False)))


def ood_zscore(api: DataFrame, ranges: DataFrame) -> DataFrame:
    return scored_values(api, ranges).select("request_id", "feature", "value", "z", "out_of_range", "ood")


def ood_ratio_from(scored: DataFrame) -> DataFrame:
    per = scored.groupBy("feature").agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if("ood").alias("ood_count")
    ).withColumn("ood_ratio", F.col("ood_count") / F.col("total_count"))
    total = per.agg(
        F.lit(None).cast("string").alias("feature"), F.sum("total_count").alias("total_count"),
        F.sum("ood_count").alias("ood_count"), F.avg("ood_ratio").alias("ood_ratio"),
    ).where(F.col("total_count").isNotNull())
    return per.unionByName(total)


def ood_ratio(api: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per feature OOD share, plus a NULL-feature row with totals and the mean of the shares."""
    return ood_ratio_from(scored_values(api, ranges))


def drift_flag_from(scored: DataFrame, values_before: int = 0, ood_before: int = 0) -> DataFrame:
    """The flag after each request, going on from the counts of the values before ``scored``."""
    per_req = scored.groupBy("request_id", "ts").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("ood").alias("_o")
    )
    s = running_sums(per_req, [], ["ts", "request_id"], {"values_so_far": "_n", "ood_so_far": "_o"})
    s = s.select("request_id", "ts", (F.col("values_so_far") + values_before).alias("values_so_far"), (F.col("ood_so_far") + ood_before).alias("ood_so_far"))
    return s.select(
        "request_id", "ts", F.col("values_so_far").cast("long"), F.col("ood_so_far").cast("long"),
        F.when(F.col("ood_so_far") / F.col("values_so_far") > DRIFT_SHARE, 1).otherwise(0).cast("int").alias("drift"),
    )


def drift_flag(api: DataFrame, ranges: DataFrame) -> DataFrame:
    """After each request: 1 when over a tenth of all values so far were OOD."""
    return drift_flag_from(scored_values(api, ranges))


def drift_status_from(scored: DataFrame) -> DataFrame:
    return scored.groupBy("feature").agg(
        F.max_by(F.struct(F.col("value").alias("last_value"), F.col("mean_after").alias("mean"),
                          F.sqrt("var_after").alias("std")), "seq").alias("_l"),
        F.count(F.lit(1)).alias("total_count"), F.count_if("ood").alias("ood_count"),
    ).select("feature", "_l.last_value", "_l.mean", "_l.std", "total_count", "ood_count",
             (F.col("ood_count") / F.col("total_count")).alias("ood_ratio"))


def drift_status(api: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per feature: last value, final mean and std, total and OOD counts and share."""
    return drift_status_from(scored_values(api, ranges))
