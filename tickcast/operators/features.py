"""The model feature table: lags, changes, trailing statistics, calendar, indicators, targets.

Rows of a series are ordered by (timestamp, tick_id) and every shift or
window counts rows, not hours. The longest frame looks 24 rows back and one row
ahead, so each series is cut into blocks of positions with a 24-row halo before
and a 1-row halo after (:func:`tickcast.operators.ordering.blocked`); one
window per (series, block) computes every column, and a hot series is spread
over many tasks. Finally rows with a NULL in any column are dropped: a series
loses its first 24 rows and its last.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.columns import nan_to_null, safe_div, utc_date, utc_hour_of_day, utc_weekday
from tickcast.operators.ordering import add_positions, block_window, blocked, hour_bucket
from tickcast.spec import TICKS, SeriesSpec

LAGS = (1, 3, 6, 12, 24)
WINDOWS = (6, 12, 24)
HORIZON = 1
BLOCK = 4096
MEASURES = ("price", "market_cap", "volume")
TICK_COLUMNS = ("tick_id", "coin_id", "vs_currency", "timestamp", "price", "market_cap", "volume", "extraction_time")


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """One row per tick_id (landed copies removed) with NaN measures as NULL."""
    t = ticks.dropDuplicates(["tick_id"])
    return t.select(*[nan_to_null(c).alias(c) if c in MEASURES else F.col(c) for c in t.columns])


def feature_columns(lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS, horizon: int = HORIZON) -> list[str]:
    """Names of the derived columns in table order."""
    cols: list[str] = []
    for k in lags:
        cols += [f"price_lag_{k}h", f"volume_lag_{k}h", f"price_change_{k}h", f"price_pct_change_{k}h"]
    for n in windows:
        cols += [f"price_rolling_mean_{n}h", f"price_rolling_std_{n}h", f"price_rolling_min_{n}h",
                 f"price_rolling_max_{n}h", f"volume_rolling_mean_{n}h", f"volume_rolling_std_{n}h",
                 f"market_cap_rolling_mean_{n}h"]
    cols += ["hour", "day_of_week", "day_of_month", "month", "week_of_year", "is_weekend", "is_night",
             "is_trading_hours", "hour_sin", "hour_cos", "dow_sin", "dow_cos"]
    cols += [f"volatility_{n}h" for n in windows]
    max_lag = max(lags) if lags else 24
    cols += [f"momentum_{m}h" for m in (12, 24) if max_lag >= m]
    cols += [f"price_position_{n}h" for n in windows]
    if windows:
        cols.append(f"volume_ratio_{max(windows)}h")
        if 1 in lags:
            cols.append("pv_momentum")
    cols += [f"target_price_{horizon}h", f"target_pct_change_{horizon}h", f"target_direction_{horizon}h"]
    return cols


def with_features(
    ticks: DataFrame,
    spec: SeriesSpec = TICKS,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    horizon: int = HORIZON,
    block: int = BLOCK,
) -> DataFrame:
    """All derived columns on every row (before the NULL filter), computed per block."""
    keys = list(spec.keys)
    reach_back = max([*lags, *windows, 24 if not lags else max(lags)]) if (lags or windows) else 0
    pos = add_positions(ticks, keys, spec.order, hour_bucket(spec.time), "_seq")
    b = blocked(pos, keys, "_seq", block, reach_back, horizon)
    w = block_window(keys, "_seq")
    p, v, cap, ts = F.col("price"), F.col("volume"), F.col("market_cap"), F.col(spec.time)

    def trailing(n):
        return w.rowsBetween(-(n - 1), 0)

    def guarded(agg, c, n):
        return F.when(F.count(c).over(trailing(n)) == n, agg(c).over(trailing(n)))

    s1 = {}
    for k in lags:
        s1[f"price_lag_{k}h"] = F.lag(p, k).over(w)
        s1[f"volume_lag_{k}h"] = F.lag(v, k).over(w)
    for n in windows:
        s1[f"price_rolling_mean_{n}h"] = guarded(F.avg, p, n)
        s1[f"price_rolling_std_{n}h"] = guarded(F.stddev_samp, p, n)
        s1[f"price_rolling_min_{n}h"] = guarded(F.min, p, n)
        s1[f"price_rolling_max_{n}h"] = guarded(F.max, p, n)
        s1[f"volume_rolling_mean_{n}h"] = guarded(F.avg, v, n)
        s1[f"volume_rolling_std_{n}h"] = guarded(F.stddev_samp, v, n)
        s1[f"market_cap_rolling_mean_{n}h"] = guarded(F.avg, cap, n)
    for m in (12, 24):
        if (max(lags) if lags else 24) >= m and m not in lags:
            s1[f"_lag_{m}"] = F.lag(p, m).over(w)
    s1["_future"] = F.lead(p, horizon).over(w)
    staged = b.select("*", *[c.alias(n) for n, c in s1.items()]).where(~F.col("_halo"))

    day = utc_date(ts)
    hour = utc_hour_of_day(ts)
    dow = utc_weekday(ts)
    s2 = {}
    for k in lags:
        s2[f"price_change_{k}h"] = p - F.col(f"price_lag_{k}h")
        s2[f"price_pct_change_{k}h"] = safe_div(p, F.col(f"price_lag_{k}h")) - 1
    s2.update({
        "hour": hour, "day_of_week": dow, "day_of_month": F.dayofmonth(day), "month": F.month(day),
        "week_of_year": F.weekofyear(day),
        "is_weekend": dow.isin(5, 6).cast("int"), "is_night": hour.between(0, 5).cast("int"),
        "is_trading_hours": hour.between(9, 16).cast("int"),
        "hour_sin": F.sin(F.lit(2 * math.pi) * hour / 24), "hour_cos": F.cos(F.lit(2 * math.pi) * hour / 24),
        "dow_sin": F.sin(F.lit(2 * math.pi) * dow / 7), "dow_cos": F.cos(F.lit(2 * math.pi) * dow / 7),
    })
    for n in windows:
        s2[f"volatility_{n}h"] = safe_div(F.col(f"price_rolling_std_{n}h"), F.col(f"price_rolling_mean_{n}h"))
    for m in (12, 24):
        if (max(lags) if lags else 24) >= m:
            lag_col = f"price_lag_{m}h" if m in lags else f"_lag_{m}"
            s2[f"momentum_{m}h"] = safe_div(p, F.col(lag_col)) - 1
    for n in windows:
        lo, hi = F.col(f"price_rolling_min_{n}h"), F.col(f"price_rolling_max_{n}h")
        s2[f"price_position_{n}h"] = safe_div(p - lo, hi - lo)
    if windows:
        big = max(windows)
        s2[f"volume_ratio_{big}h"] = safe_div(v, F.col(f"volume_rolling_mean_{big}h"))
        if 1 in lags:
            s2["pv_momentum"] = F.col("price_pct_change_1h") * F.col(f"volume_ratio_{big}h")
    fut = F.col("_future")
    s2[f"target_price_{horizon}h"] = fut
    s2[f"target_pct_change_{horizon}h"] = F.lit(1.0) - safe_div(p, fut)
    s2[f"target_direction_{horizon}h"] = F.when(fut > p, 1).otherwise(0)
    out = staged.select("*", *[c.alias(n) for n, c in s2.items()])
    return out.select(*ticks.columns, *feature_columns(lags, windows, horizon))


def feature_build(
    ticks: DataFrame,
    spec: SeriesSpec = TICKS,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    horizon: int = HORIZON,
) -> DataFrame:
    """The feature table: cleaned ticks, every derived column, rows with any NULL dropped.

    The table aliases many window expressions over the same few inputs, and
    the optimizer's constraint propagation grows combinatorially over such
    aliases (minutes for a plan that runs in seconds). It adds no pushdown
    here (the scan filters come from the caller), so it is turned off for the
    session that builds features.
    """
    ticks.sparkSession.conf.set("spark.sql.constraintPropagation.enabled", "false")
    return with_features(clean_ticks(ticks), spec, lags, windows, horizon).dropna(how="any")


def input_columns(table: DataFrame, mode: str = "all") -> list[str]:
    """Model inputs in table order: numeric columns except ids and targets ('engineered' also drops raw measures)."""
    skip = {"tick_id"}
    if mode == "engineered":
        skip |= set(MEASURES)
    elif mode != "all":
        raise ValueError(f"unknown input mode {mode!r}")
    numeric = ("double", "int", "bigint", "float", "smallint", "tinyint")
    return [c for c, t in table.dtypes if t in numeric and c not in skip and not c.startswith("target_")]


def label_column(horizon: int = HORIZON) -> str:
    return f"target_price_{horizon}h"
