"""Forecast error metrics over any table of observed values and forecasts.

Input is a table with group keys, an order (time, tie-breaker), ``y`` and
``yhat``. All metrics of one group come from one ``groupBy().agg()``, which
Spark runs as a partial (map-side) aggregate followed by one shuffle on the
group keys. Direction metrics need consecutive rows; they pair each row with
its predecessor through exact positions (see :mod:`tickcast.operators.ordering`)
instead of one window task per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.columns import sign, utc_date
from tickcast.operators.ordering import previous_row, ranked, same_keys
from tickcast.operators.quantiles import exact_percentiles

# Floor of |y| in the MAPE denominator.
MAPE_EPS = 2.2e-16

PRED_KEYS = ("coin_id", "model_name")
PRED_ORDER = ("ts", "prediction_id")


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Predictions with a known actual and a real forecast, as y, yhat and e."""
    return (
        predictions.where(F.col("actual").isNotNull() & ~F.isnan("prediction"))
        .withColumn("y", F.col("actual"))
        .withColumn("yhat", F.col("prediction"))
        .withColumn("e", F.col("y") - F.col("yhat"))
    )


def _r2(sse: Column, sst: Column) -> Column:
    return F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(F.lit(1.0) - sse / sst)


def error_aggs() -> list[Column]:
    """Partial aggregates shared by the metric tables (one pass)."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("e") * F.col("e")).alias("_sse"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs("e")).alias("mae"),
        F.avg("e").alias("mean_error"),
        F.stddev_pop("e").alias("std_error"),
        F.max(F.abs("e")).alias("max_error"),
        (F.lit(100.0) * F.avg(F.abs("e") / F.greatest(F.abs("y"), F.lit(MAPE_EPS)))).alias("mape"),
    ]


def finish_metrics(agg: DataFrame) -> DataFrame:
    return (
        agg.withColumn("mse", F.col("_sse") / F.col("n"))
        .withColumn("rmse", F.sqrt("mse"))
        .withColumn("r2", _r2(F.col("_sse"), F.col("_sst")))
    )


def regression_metrics(errors: DataFrame, keys: Sequence[str] = PRED_KEYS) -> DataFrame:
    """n, rmse, mse, mae, r2 and mape per group; a constant label gives r2 1 if perfect, else 0."""
    agg = finish_metrics(errors.groupBy(*keys).agg(*error_aggs()))
    return agg.select(*keys, "n", "rmse", "mse", "mae", "r2", "mape")


def mape_nonzero(errors: DataFrame, keys: Sequence[str] = PRED_KEYS) -> DataFrame:
    """MAPE over rows whose observed value is not zero (NULL when there are none)."""
    nz = F.col("y") != 0
    return errors.groupBy(*keys).agg(
        F.count_if(nz).alias("n_nonzero"),
        (F.lit(100.0) * F.avg(F.when(nz, F.abs(F.col("e") / F.col("y"))))).alias("mape"),
    )


def error_distribution(errors: DataFrame, keys: Sequence[str] = PRED_KEYS) -> DataFrame:
    """Mean error, population std of errors, and max and median absolute error."""
    spread = errors.groupBy(*keys).agg(
        F.avg("e").alias("mean_error"), F.stddev_pop("e").alias("std_error"), F.max(F.abs("e")).alias("max_error"))
    return with_median_error(spread, errors, keys)


def with_median_error(per_group: DataFrame, errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``per_group`` with ``median_error``, the exact median of the absolute errors of each group."""
    medians = exact_percentiles(errors.withColumn("_abs", F.abs("e")), keys, "_abs", [0.5])
    return per_group.alias("g").join(medians.alias("m"), same_keys("g", "m", keys), "left").select(
        "g.*", F.col("m.percentiles")[0].alias("median_error"))


def step_matches(errors: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per consecutive pair within a group: does the forecast move with y?"""
    pos = ranked(errors.select(*keys, *order, "y", "yhat"), keys, order)
    paired = previous_row(pos, keys, "seq", ["y", "yhat"]).where(F.col("prev_y").isNotNull())
    return paired.select(
        *keys,
        (sign(F.col("y") - F.col("prev_y")) == sign(F.col("yhat") - F.col("prev_yhat"))).alias("match"),
    )


def directional_accuracy(
    errors: DataFrame, keys: Sequence[str] = PRED_KEYS, order: Sequence[str] = PRED_ORDER
) -> DataFrame:
    """Pairs and percent of consecutive steps where sign(dy) equals sign(dyhat)."""
    groups = errors.select(*keys).distinct()
    steps = step_matches(errors, keys, order).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"), (F.lit(100.0) * F.avg(F.col("match").cast("double"))).alias("directional_accuracy")
    )
    return groups.join(steps, list(keys), "left").select(
        *keys, F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "directional_accuracy"
    )


def residual_series(
    errors: DataFrame, keys: Sequence[str] = PRED_KEYS, order: Sequence[str] = PRED_ORDER
) -> DataFrame:
    """Per forecast: its 0-based position in the group, y, yhat and e."""
    pos = ranked(errors, keys, order)
    return pos.select("prediction_id", *keys, (F.col("seq") - 1).alias("idx"), "y", "yhat", "e")


def residual_histogram(errors: DataFrame, keys: Sequence[str] = PRED_KEYS, bins: int = 50) -> DataFrame:
    """Equal-width histogram of e per group, empty bins included, last bin closed."""
    rng = errors.groupBy(*keys).agg(F.min("e").alias("_lo"), F.max("e").alias("_hi"))
    flat = F.col("_lo") == F.col("_hi")
    rng = rng.select(
        *keys,
        F.when(flat, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(flat, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    binned = (
        errors.select(*keys, "e")
        .join(rng, list(keys))
        .withColumn("bin", F.least(F.floor((F.col("e") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int"))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spine = rng.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return (
        spine.join(binned, [*keys, "bin"], "left")
        .select(
            *keys,
            "bin",
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        )
    )


def error_by_price_bin(errors: DataFrame, keys: Sequence[str] = PRED_KEYS, bins: int = 10) -> DataFrame:
    """Mean |e| in equal-width, right-closed bands of y (band 1 includes the minimum)."""
    rng = errors.groupBy(*keys).agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    band = F.greatest(F.lit(1), F.least(F.lit(bins), F.ceil((F.col("y") - F.col("lo")) / F.col("w")))).cast("int")
    binned = (
        errors.select(*keys, "y", "e")
        .join(rng, list(keys))
        .withColumn("bin", F.when(F.col("w") > 0, band).otherwise(F.lit(1)))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("count"), F.avg(F.abs("e")).alias("mean_abs_error"))
    )
    spine = rng.withColumn(
        "bin", F.explode(F.when(F.col("w") > 0, F.sequence(F.lit(1), F.lit(bins))).otherwise(F.array(F.lit(1))))
    )
    return spine.join(binned, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        F.when(F.col("w") > 0, F.col("lo") + F.col("bin") * F.col("w")).otherwise(F.col("lo")).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean_abs_error",
    )


def model_leaderboard(errors: DataFrame, asset_key: str = "coin_id", model_key: str = "model_name") -> DataFrame:
    """Models per asset ranked 1..k by RMSE, ties by model name."""
    m = regression_metrics(errors, (asset_key, model_key))
    w = Window.partitionBy(asset_key).orderBy(F.col("rmse").asc(), F.col(model_key).asc())
    return m.select(asset_key, model_key, "rmse", F.row_number().over(w).cast("int").alias("rank"))


def served_forecast_accuracy(errors: DataFrame) -> DataFrame:
    """Daily n, rmse, mae, bias, mape and direction per asset, model and version (day of target_ts)."""
    keys = ("coin_id", "model_name", "model_version", "day")
    daily = errors.withColumn("day", utc_date("target_ts"))
    m = finish_metrics(daily.groupBy(*keys).agg(*error_aggs()))
    d = directional_accuracy(daily, keys, PRED_ORDER)
    return m.join(d, list(keys)).select(
        *keys, "n", "rmse", "mae", F.col("mean_error").alias("bias"), "mape", "directional_accuracy"
    )
