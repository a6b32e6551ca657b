"""Table and column profiles: counts, time ranges, moments, quantiles, distinct values.

Measures are unpivoted to long form (series, measure, value) once, so every
profile is a single grouped aggregate whatever the number of measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.columns import nan_to_null
from tickcast.operators.ordering import same_keys
from tickcast.operators.quantiles import exact_percentiles

KEYS = ("coin_id", "vs_currency")
MEASURES = ("price", "market_cap", "volume")


def dataset_stats(ticks: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per series and for the whole table: rows, columns, distinct times, time and fetch ranges."""
    g = ticks.rollup(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("timestamp").alias("distinct_timestamps"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"),
        F.min("extraction_time").alias("first_extraction"), F.max("extraction_time").alias("last_extraction"),
        F.grouping_id().alias("_g"),
    )
    full = (1 << len(keys)) - 1
    return g.where(F.col("_g").isin(0, full)).select(
        *keys, "row_count", F.lit(len(ticks.columns)).cast("int").alias("column_count"), "distinct_timestamps",
        "min_timestamp", "max_timestamp", "first_extraction", "last_extraction",
    )


def long_measures(ticks: DataFrame, keys: Sequence[str] = KEYS, measures: Sequence[str] = MEASURES) -> DataFrame:
    """(keys, measure, value) with NaN as NULL; one row per stored row and measure."""
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), nan_to_null(m).alias("value")) for m in measures]))
    return ticks.select(*keys, stacked.alias("_m")).select(*keys, "_m.measure", "_m.value")


QUARTILES = [0.25, 0.5, 0.75]


def _moments(long: DataFrame, keys, *more) -> DataFrame:
    return long.groupBy(*keys, "measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"), *more)


def _with_quartiles(described: DataFrame, keys) -> DataFrame:
    return described.select(*keys, "measure", "count", "mean", "std", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                            F.col("_q")[2].alias("p75"), "max")


def numeric_profile(ticks: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per series and measure."""
    long = long_measures(ticks, keys)
    quartiles = exact_percentiles(long, [*keys, "measure"], "value", QUARTILES)
    joined = _moments(long, keys).alias("m").join(quartiles.alias("q"), same_keys("m", "q", [*keys, "measure"]), "left")
    return _with_quartiles(joined.select("m.*", F.col("q.percentiles").alias("_q")), keys)


def approx_numeric_profile(ticks: DataFrame, keys: Sequence[str] = KEYS, accuracy: int = 10_000) -> DataFrame:
    """As :func:`numeric_profile` with quartiles from a mergeable quantile sketch (rank error 1/accuracy)."""
    return _with_quartiles(_moments(long_measures(ticks, keys), keys, F.percentile_approx("value", QUARTILES, accuracy).alias("_q")), keys)


def approx_distinct_counts(ticks: DataFrame, keys: Sequence[str] = KEYS, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ distinct counts per series for timestamp and the measures."""
    cols = ("timestamp", *MEASURES)
    values = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.unix_micros(c).cast("double") if c == "timestamp" else nan_to_null(c)).alias("v"))
        for c in cols
    ]))
    long = ticks.select(*keys, values.alias("_c")).select(*keys, "_c.column_name", "_c.v")
    return long.groupBy(*keys, "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("v", rsd).alias("approx_distinct")
    )


def value_distribution(ticks: DataFrame, keys: Sequence[str] = KEYS, top: int = 5) -> DataFrame:
    """Distinct, zero and negative counts, bias-corrected skewness and excess kurtosis, top values."""
    long = long_measures(ticks, keys).where(F.col("value").isNotNull())
    g = list(keys) + ["measure"]
    m = long.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("value").alias("distinct"),
        F.count_if(F.abs("value") == 0).alias("zeros"), F.count_if(F.col("value") < 0).alias("negatives"),
        F.var_pop("value").alias("_m2"), F.skewness("value").alias("_g1"), F.kurtosis("value").alias("_g2"),
    )
    n = F.col("n").cast("double")
    skew = F.when((F.col("n") >= 3) & (F.col("_m2") > 0), F.sqrt(n * (n - 1)) / (n - 2) * F.col("_g1"))
    kurt = F.when(
        (F.col("n") >= 4) & (F.col("_m2") > 0),
        (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * (F.col("_g2") + 3) - 3 * (n - 1)),
    )
    counts = long.groupBy(*g, "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*g).orderBy(F.col("count").desc(), F.col("value").asc())
    tops = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top).groupBy(*g).agg(
        F.array_sort(F.collect_list(F.struct("_r", "value", "count"))).alias("_t")
    ).select(*g, F.transform("_t", lambda x: F.struct(x["value"].alias("value"), x["count"].alias("count"))).alias("top_values"))
    allm = long_measures(ticks, keys).groupBy(*g).agg(F.count(F.lit(1)).alias("_rows"))
    out = allm.join(m, g, "left").join(tops, g, "left")
    return out.select(
        *g, F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
        F.coalesce("zeros", F.lit(0)).cast("long").alias("zeros"), F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        skew.alias("skewness"), kurt.alias("kurtosis"),
        F.coalesce("top_values", F.array().cast("array<struct<value:double,count:bigint>>")).alias("top_values"),
    )


def _categories(name: str) -> list[str]:
    """Name-based categories of a feature column, in report order."""
    low = name.lower()
    cats = []
    if "lag" in low:
        cats.append("lag")
    if "rolling" in low:
        cats.append("rolling")
    if any(t in low for t in ("hour", "day", "week", "month", "is_")):
        cats.append("time")
    if any(t in low for t in ("rsi", "macd", "bb_", "ema", "sma", "momentum", "volatility")):
        cats.append("indicator")
    if name in ("timestamp", "price", "market_cap", "total_volume"):
        cats.append("base")
    return cats or ["other"]


def column_profile(table: DataFrame) -> DataFrame:
    """Per column: type, non-null and NULL counts (NaN as NULL), NULL percent, flag and categories."""
    spark = table.sparkSession
    dtypes = table.dtypes
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (c, t) in enumerate(dtypes):
        miss = F.col(c).isNull() | F.isnan(F.col(c)) if t in ("double", "float") else F.col(c).isNull()
        aggs.append(F.count_if(miss).alias(f"_n{i}"))
    agg = table.agg(*aggs)
    meta = spark.createDataFrame(
        [(i, c, t, _categories(c)) for i, (c, t) in enumerate(dtypes)],
        "i int, column_name string, data_type string, categories array<string>",
    )
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(f"_n{i}").alias("null_count")) for i in range(len(dtypes))
    ])).alias("_s")).select("_rows", "_s.i", "_s.null_count")
    j = stacked.join(F.broadcast(meta), "i")
    pct = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("null_count") / F.col("_rows"))
    return j.select(
        "column_name", "data_type", (F.col("_rows") - F.col("null_count")).alias("non_null"), "null_count",
        pct.alias("null_pct"), (pct > 5).alias("high_null"), "categories",
    )
