"""Observed prices for forecasts whose hour has passed.

A forecast is settled by the first usable tick at or after its target time and
less than an hour later. That tick lies in the clock hour of the target or in the
next, so each open forecast visits these two hours; within one coin and hour a
running value over the ticks, newest first, gives the first tick after each
forecast. Work grows with ticks plus forecasts, however dense either is, and a
coin that holds much of the table is spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.columns import nan_to_null

HOUR_US = 3_600_000_000


def forecast_settlement(predictions: DataFrame, ticks: DataFrame, currency: str = "usd") -> DataFrame:
    """One row per forecast with its observed price, the time of that price, and the error.

    A stored observation is kept as it is, with ``observed_at`` NULL. Negative,
    NULL and NaN prices settle nothing. Of ticks at the same time the one
    fetched last counts, then the higher ``tick_id``.
    """
    stored = nan_to_null("actual")
    forecasts = predictions.select("prediction_id", "coin_id", "target_ts", "prediction", stored.alias("stored"))
    usable = ticks.where((F.col("vs_currency") == currency) & (nan_to_null("price") >= 0))
    at = F.unix_micros("timestamp")
    points = usable.groupBy("coin_id", at.alias("at")).agg(
        F.max_by("price", F.struct("extraction_time", "tick_id")).alias("price"))
    hour = F.floor(F.col("at") / HOUR_US)
    target = F.unix_micros("target_ts")
    opened = forecasts.where(F.col("stored").isNull()).select("prediction_id", "coin_id", target.alias("at"))
    visits = opened.withColumn("hour", F.explode(F.array(hour, hour + 1)))
    mixed = points.select("coin_id", hour.alias("hour"), "at", F.struct("at", "price").alias("tick"),
                          F.lit(None).cast("long").alias("prediction_id")).unionByName(
        visits.withColumn("tick", F.lit(None).cast("struct<at:bigint,price:double>")))
    # ticks come before forecasts of the same instant, which they settle
    w = Window.partitionBy("coin_id", "hour").orderBy(F.desc("at"), F.col("prediction_id").asc_nulls_first())
    seen = mixed.withColumn("next", F.last("tick", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    settled = seen.where(F.col("prediction_id").isNotNull() & (F.col("next.at") < F.col("at") + HOUR_US)).groupBy(
        "prediction_id").agg(F.min("next").alias("tick"))
    out = forecasts.join(settled, "prediction_id", "left").withColumn("actual", F.coalesce("stored", "tick.price"))
    return out.select("prediction_id", "coin_id", "target_ts", "prediction", "actual",
                      F.timestamp_micros("tick.at").alias("observed_at"),
                      (F.col("actual") - nan_to_null("prediction")).alias("error"))
