"""Hourly bars, bar-derived columns, partial trailing windows and compounded return indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.columns import safe_div, utc_hour
from tickcast.operators.features import clean_ticks
from tickcast.operators.ordering import add_positions, block_window, blocked, hour_bucket, running_sum_and_product
from tickcast.session import written_copy
from tickcast.spec import TICKS, SeriesSpec


def hourly_bars(ticks: DataFrame, spec: SeriesSpec = TICKS) -> DataFrame:
    """Per series and UTC hour: last, highest and lowest price, summed volume and tick count."""
    t = clean_ticks(ticks).withColumn("hour", utc_hour(spec.time))
    order = F.when(F.col("price").isNotNull(), F.struct(spec.time, spec.tiebreak))
    return t.groupBy(*spec.keys, "hour").agg(
        F.max_by("price", order).alias("close"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("ticks"),
    )


def bar_features(bars: DataFrame, keys: Sequence[str] = TICKS.keys) -> DataFrame:
    """open (previous close, own close on the first bar), range, range %, volume/price, |move|.

    Bars per series are bounded by the time span (24 a day), so one window per
    series is small whatever the tick volume.
    """
    w = Window.partitionBy(*keys).orderBy("hour")
    first = F.row_number().over(w) == 1
    b = bars.withColumn("open", F.when(first, F.col("close")).otherwise(F.lag("close").over(w)))
    rng = F.col("high") - F.col("low")
    return b.select(
        *keys, "hour", "open", "high", "low", "close", "volume", rng.alias("price_range"),
        (F.lit(100.0) * safe_div(rng, F.col("close"))).alias("price_range_pct"),
        safe_div(F.col("volume"), F.col("close")).alias("volume_price_ratio"),
        F.abs(F.col("close") - F.col("open")).alias("abs_change"),
    )


def partial_window_stats(
    ticks: DataFrame, spec: SeriesSpec = TICKS, means: Sequence[int] = (7, 14, 30), stds: Sequence[int] = (7, 14),
    block: int = 4096,
) -> DataFrame:
    """Trailing price means and sample stds over up to n rows, incomplete windows included."""
    keys = list(spec.keys)
    t = clean_ticks(ticks)
    pos = add_positions(t, keys, spec.order, hour_bucket(spec.time), "_seq")
    reach = max([*means, *stds]) - 1
    b = blocked(pos, keys, "_seq", block, reach, 0)
    w = block_window(keys, "_seq")
    cols = [F.avg("price").over(w.rowsBetween(-(n - 1), 0)).alias(f"ma_{n}") for n in means]
    cols += [F.stddev_samp("price").over(w.rowsBetween(-(n - 1), 0)).alias(f"volatility_{n}d") for n in stds]
    out = b.select("tick_id", *keys, spec.time, "price", "_halo", *cols).where(~F.col("_halo")).drop("_halo")
    return out


def compound_returns(features: DataFrame, spec: SeriesSpec = TICKS, base: float = 100.0, returns: str = "price_pct_change_1h") -> DataFrame:
    """Price indexes from one-step returns: base*prod(1+r) and base*exp(sum r) over each series' rows so far."""
    keys = list(spec.keys)
    t = features.select(*dict.fromkeys(["tick_id", *keys, spec.time, spec.tiebreak]), F.col(returns).alias("r"))
    # Written once: the returns are read twice, and making the features again costs far more than a read.
    t = written_copy(t, "returns").withColumn("_g", F.lit(1.0) + F.col("r"))
    s = running_sum_and_product(t, keys, [spec.time, spec.tiebreak], "r", "_g", hour_bucket(spec.time), "_sum", "_prod")
    return s.select("tick_id", *keys, spec.time, "r", (F.lit(base) * F.col("_prod")).alias("index_simple"),
                    (F.lit(base) * F.exp("_sum")).alias("index_log"))
