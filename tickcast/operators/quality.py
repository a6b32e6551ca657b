"""Data-quality checks per price series, one aggregate pass for all of them.

Checks: required columns (error), NULL-or-NaN share (error), minimum length
(error), negative values (error), repeated timestamps (warning) and freshness
(warning). Counts are aggregated first per (series, timestamp), which also gives
the repeated-timestamp count, then per series; the report has one row per
series and check and a series passes when all its error checks pass.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUIRED = ("timestamp", "price", "volume", "market_cap")
MEASURES = ("price", "volume", "market_cap")
AS_OF = datetime(2025, 6, 1, tzinfo=timezone.utc)

REPORT_COLUMNS = ("coin_id", "vs_currency", "check_name", "severity", "passed", "failing_rows", "series_passed")


class QualityGateError(RuntimeError):
    """Raised when no series passes the gate; ``report`` is the whole quality report as a table."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def _missing(c: str):
    return F.col(c).isNull() | F.isnan(F.col(c))


def quality_report(
    ticks: DataFrame,
    keys: Sequence[str] = ("coin_id", "vs_currency"),
    null_threshold: float = 0.01,
    min_rows: int = 100,
    as_of: datetime = AS_OF,
    max_age_hours: float = 24.0,
    time_col: str = "timestamp",
) -> DataFrame:
    """One row per series and check, every stored row counted."""
    keys = list(keys)
    present = [c for c in MEASURES if c in ticks.columns]
    schema_ok = all(c in ticks.columns for c in REQUIRED)
    has_time = time_col in ticks.columns
    per_ts = ticks.groupBy(*keys, *([time_col] if has_time else [])).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(c)).alias(f"_null_{c}") for c in present],
        *[F.count_if(F.col(c) < 0).alias(f"_neg_{c}") for c in present],
    )
    s = per_ts.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ts"),
        *([F.max(time_col).alias("latest")] if has_time else [F.lit(None).cast("timestamp").alias("latest")]),
        *[F.sum(f"_null_{c}").alias(f"null_{c}") for c in present],
        *[F.sum(f"_neg_{c}").alias(f"neg_{c}") for c in present],
    )
    zero = F.lit(0).cast("long")
    null_total = sum((F.col(f"null_{c}") for c in present), zero) if present else zero
    null_fail = F.lit(True)
    if present:
        over = [F.col(f"null_{c}") / F.col("rows") > null_threshold for c in present]
        null_fail = functools.reduce(lambda a, b: a | b, over)
    neg_total = sum((F.col(f"neg_{c}") for c in present), zero) if present else zero
    age_ok = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("latest")) <= F.lit(int(max_age_hours * 3600e6))
    def check(name, severity, passed, failing):
        return F.struct(F.lit(name).alias("check_name"), F.lit(severity).alias("severity"),
                        F.coalesce(passed, F.lit(False)).alias("passed"), failing.cast("long").alias("failing_rows"))

    checks = F.array(
        check("schema", "error", F.lit(schema_ok), zero),
        check("nulls", "error", ~null_fail, null_total),
        check("row_count", "error", F.col("rows") >= min_rows, zero),
        check("value_ranges", "error", neg_total == 0, neg_total),
        check("duplicates", "warning", F.col("rows") == F.col("distinct_ts"), F.col("rows") - F.col("distinct_ts")),
        check("freshness", "warning", age_ok, zero),
    )
    rep = s.select(*keys, F.inline(checks))
    rep = rep.withColumn("passed", F.coalesce("passed", F.lit(False)))
    verdict = rep.groupBy(*keys).agg(F.bool_and(F.when(F.col("severity") == "error", F.col("passed")).otherwise(True)).alias("series_passed"))
    return rep.join(verdict, keys).select(*keys, "check_name", "severity", "passed", "failing_rows", "series_passed")


def passing_series(report: DataFrame, keys: Sequence[str] = ("coin_id", "vs_currency")) -> DataFrame:
    return report.where("series_passed").select(*keys).distinct()


def gate(ticks: DataFrame, report: DataFrame, keys: Sequence[str] = ("coin_id", "vs_currency")) -> DataFrame:
    """Keep only rows of series whose error checks all pass (a semi join on the series key)."""
    return ticks.join(passing_series(report, keys), list(keys), "left_semi").select(*ticks.columns)


def require_any_pass(report: DataFrame) -> None:
    """Stop the run with the report when no series passes."""
    if report.where("series_passed").isEmpty():
        raise QualityGateError("no series passed the quality gate", report)
