"""Hours that a price series lacks, and the fetch that would fill them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.columns import MICROS_PER_HOUR, utc_hour


def refetch_plan(ticks: DataFrame, as_of: datetime, keys: Sequence[str] = ("coin_id", "vs_currency")) -> DataFrame:
    """Unbroken ranges of hours without a usable price, from each series' first covered hour up to ``as_of``.

    A fetch returns the latest whole days, so ``days`` is how many it must ask for
    to reach the start of the range. Rows shrink to one for each series and hour
    before they are put in order.
    """
    end = F.lit(as_of).cast("timestamp")
    usable = (F.col("timestamp") < end) & ~F.isnan("price") & (F.col("price") >= 0)
    covered = ticks.where(usable).select(*keys, utc_hour("timestamp").alias("hour")).distinct()
    following = F.lead("hour").over(Window.partitionBy(*keys).orderBy("hour"))
    start, stop = F.unix_micros("hour") + MICROS_PER_HOUR, F.unix_micros(F.coalesce("following", end))
    ranges = covered.withColumn("following", following).select(*keys, start.alias("start"), stop.alias("stop")).where("start < stop")
    return ranges.select(
        *keys, F.timestamp_micros("start").alias("missing_from"), F.timestamp_micros("stop").alias("missing_to"),
        F.floor((F.col("stop") - F.col("start")) / MICROS_PER_HOUR).alias("hours"),
        F.ceil((F.unix_micros(end) - F.col("start")) / (24 * MICROS_PER_HOUR)).cast("int").alias("days"))
