"""Declared schemas of the landed tables and a reader that applies them.

Every source is read with an explicit ``StructType`` so that a changed file
never changes the plan silently, and Parquet column pruning and filter pushdown
apply from the first operator on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I, _TS, _B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()


def _f(name, dtype):
    return T.StructField(name, dtype, True)


FEATURE_MAP = T.MapType(_S, _D, True)

SCHEMAS: dict[str, T.StructType] = {
    "price_ticks": T.StructType([
        _f("tick_id", _L), _f("coin_id", _S), _f("vs_currency", _S), _f("timestamp", _TS),
        _f("price", _D), _f("market_cap", _D), _f("volume", _D), _f("extraction_time", _TS),
    ]),
    "feed_ticks": T.StructType([
        _f("tick_id", _L), _f("coin_id", _S), _f("vs_currency", _S), _f("timestamp", _TS),
        _f("price", _D), _f("market_cap", _D), _f("volume", _D), _f("extraction_time", _TS),
    ]),
    "market_payloads": T.StructType([
        _f("payload_id", _L), _f("coin_id", _S), _f("vs_currency", _S), _f("days", _I),
        _f("requested_at", _TS), _f("body", _S),
    ]),
    "spot_quotes": T.StructType([
        _f("quote_id", _L), _f("requested_at", _TS), _f("ids", _S), _f("vs_currencies", _S), _f("body", _S),
    ]),
    "asset_info": T.StructType([
        _f("info_id", _L), _f("coin_id", _S), _f("requested_at", _TS), _f("body", _S),
    ]),
    "runs": T.StructType([
        _f("run_id", _S), _f("experiment", _S), _f("run_name", _S), _f("start_time", _TS),
        _f("end_time", _TS), _f("status", _S), _f("model_type", _S),
        _f("params", T.MapType(_S, _S, True)), _f("metrics", T.MapType(_S, _D, True)),
        _f("tags", T.MapType(_S, _S, True)),
    ]),
    "stage_events": T.StructType([
        _f("event_id", _L), _f("model_name", _S), _f("version", _I), _f("run_id", _S),
        _f("stage", _S), _f("archive_existing", _B), _f("event_time", _TS),
    ]),
    "api_requests": T.StructType([
        _f("request_id", _L), _f("ts", _TS), _f("instance", _S), _f("method", _S), _f("endpoint", _S),
        _f("status_code", _I), _f("duration_s", _D), _f("model_name", _S),
        _f("features", FEATURE_MAP), _f("instances", T.ArrayType(FEATURE_MAP, True)),
    ]),
    "predictions": T.StructType([
        _f("prediction_id", _L), _f("request_id", _L), _f("pos", _I), _f("ts", _TS), _f("coin_id", _S),
        _f("model_name", _S), _f("model_version", _I), _f("target_ts", _TS), _f("prediction", _D),
        _f("actual", _D),
    ]),
    "alert_payloads": T.StructType([
        _f("payload_id", _L), _f("received_at", _TS), _f("body", _S),
    ]),
    "feature_ranges": T.StructType([
        _f("feature", _S), _f("lo", _D), _f("hi", _D),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
