"""Building blocks shared by the streaming jobs.

Every job reads a landed table folder as a file stream, keeps its state in the
streaming checkpoint, and writes each micro-batch with ``foreachBatch`` into
folders keyed by batch id. A batch that is replayed after a failure rewrites its
own folder, so output is exactly once without a transactional sink; state that
holds a whole result (a complete-mode aggregate) is rewritten as one table.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickcast.functions.columns import MICROS_PER_HOUR
from tickcast.session import folder_names, is_file
from tickcast.sources.tables import SCHEMAS, table_path

def read_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream of its files, with the declared schema.

    A table is either a folder of part files (new files are picked up as they
    land) or a single file, which is streamed from its folder by name.
    """
    r = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(tables_dir, name)
    if is_file(spark, path):
        return r.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return r.parquet(path)


def hour_of(ts: str) -> Column:
    """The whole hours since the epoch."""
    return F.floor(F.unix_micros(ts) / MICROS_PER_HOUR).cast("long")


def store_new(df: DataFrame, root: str, batch_id: int, key: str = "request_id", ts: str = "ts") -> DataFrame:
    """Store those rows of a micro-batch whose key no earlier batch stored, one for each key, and return them.

    Rows lie in folders by day and batch, in order of time. A copy repeats its
    row's time, so only the hours that the batch touches are searched for it,
    however late it comes; nothing is held in memory or in the stream's state. A
    replayed batch leaves its own rows out of the search and writes the same ones again.
    """
    spark = df.sparkSession
    rows = df.dropDuplicates([key]).withColumn("hour", hour_of(ts)).persist()
    try:
        hours = [r[0] for r in rows.select("hour").distinct().collect()]
        days = {h // 24 for h in hours}
        known = stored(spark, root, df.schema, days)
        new = rows if known is None else rows.join(
            known.where(F.col("hour").isin(hours) & (F.col("batch_id") != batch_id)).select(key), key, "left_anti")
        placed = new.select(*df.columns, "hour", F.floor(F.col("hour") / 24).alias("day"), F.lit(batch_id).cast("long").alias("batch_id"))
        # All tasks write: a day each when the batch spans many, parts of a day when it spans few.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        part = F.pmod(F.xxhash64(key), F.lit(max(1, tasks // max(1, len(days)))))
        placed.repartition(tasks, "day", part).sortWithinPartitions("day", ts).write.partitionBy("day", "batch_id") \
            .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)
    finally:
        rows.unpersist()
    written = stored(spark, root, df.schema, days)
    return spark.createDataFrame([], df.schema) if written is None else written.where(F.col("batch_id") == batch_id).select(*df.columns)


def stored(spark: SparkSession, root: str, schema: StructType, days: Collection[int] | None = None) -> DataFrame | None:
    """Rows of :func:`store_new` with their hour and batch, of some days or all; None if there are none."""
    found = sorted(n for n in folder_names(spark, root) if n.startswith("day=") and (days is None or int(n[4:]) in days))
    if not found:
        return None
    laid_out = StructType(schema.fields + StructType.fromDDL("hour long, day long, batch_id long").fields)
    return spark.read.schema(laid_out).option("basePath", root).parquet(*[f"{root}/{n}" for n in found]).drop("day")


def batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent per-batch output: a replayed batch overwrites only its own folder."""
    df.write.mode("overwrite").parquet(batch_dir(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch folders written under ``root`` (empty with ``schema`` when none exist)."""
    if not any(n.startswith("batch_id=") for n in folder_names(spark, root)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).drop("batch_id")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
