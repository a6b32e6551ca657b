"""Snapshots of raw and feature tables, their manifest, and reads of the newest one.

A snapshot is addressed by its id and by a hash of the content it was made from.
Each attempt to write one has a folder of its own, and only finished attempts
count: a stopped run leaves nothing that a reader would use, its rerun goes on
from the finished tables, and a rerun over changed input writes a new version
beside the old one. No run deletes or rewrites another's files. The manifest row
comes last and names the version that is current.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.functions.columns import utc_date
from tickcast.session import folder_names

FORMATS = ("parquet", "csv")


class SnapshotError(RuntimeError):
    """Raised when a requested snapshot does not exist."""


def write_snapshot(df: DataFrame, out_dir: str, snapshot_id: str, content: str, fmt: str = "parquet",
                   by_coin: bool = False) -> DataFrame:
    """The written snapshot ``snapshot_id`` of ``df``; an earlier run's finished copy of the same ``content`` is reused.

    ``by_coin`` partitions the files by coin, in a column of its own: folder
    names keep neither empty ids nor the type of ids that look like numbers.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported output format {fmt!r}; use one of {FORMATS}")
    spark = df.sparkSession
    version = f"{out_dir}/snapshot_id={snapshot_id}/content={content}"
    finished = [a for a in folder_names(spark, version) if "_SUCCESS" in folder_names(spark, f"{version}/{a}")]
    path = f"{version}/{min(finished, default='attempt=' + uuid.uuid4().hex[:12])}"
    if not finished:
        writer = (df.withColumn("coin", F.col("coin_id")) if by_coin else df).write.format(fmt)
        if by_coin:
            writer = writer.partitionBy("coin")
        writer.option("header", True).save(path)
    return spark.read.schema(df.schema).format(fmt).option("header", True).load(path).select(*df.columns)


def content_hash(cols: list[str]):
    """Aggregate: a 64-bit order-independent hash of the multiset of rows.

    Each row hashes all its columns with NULL flags (so NULL, NaN and values
    differ) through ``xxhash64``; the hashes are summed exactly as decimals and
    reduced modulo 2**64, which no reordering or repartitioning can change.
    """
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    h = F.xxhash64(*parts)
    two64 = F.lit(str(2 ** 64)).cast("decimal(38,0)")
    unsigned = F.when(h < 0, h.cast("decimal(38,0)") + two64).otherwise(h.cast("decimal(38,0)"))
    total = F.sum(unsigned)
    m = F.pmod(total, two64)
    return F.when(m >= F.lit(str(2 ** 63)).cast("decimal(38,0)"), m - two64).otherwise(m).cast("long")


def snapshot_fingerprint(ticks: DataFrame, time_col: str = "extraction_time") -> DataFrame:
    """Per daily snapshot (UTC date of fetch): rows, series, time range and content hash."""
    cols = ticks.columns
    t = ticks.withColumn("snapshot_date", utc_date(time_col))
    return t.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("coin_id", "vs_currency").alias("series_count"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"),
        content_hash(cols).alias("content_hash"),
    )


def append_manifest(spark: SparkSession, manifest_dir: str, rows: DataFrame, snapshot_id: str, content: str) -> None:
    """Make ``content`` the current version of a snapshot; adds nothing when it already is."""
    if folder_names(spark, manifest_dir) and current_version(spark, manifest_dir, snapshot_id) == content:
        return
    rows.select("*", F.lit(snapshot_id).alias("snapshot_id"), F.lit(content).alias("content"),
                F.current_timestamp().alias("recorded_at")).write.mode("append").parquet(manifest_dir)


def current_version(spark: SparkSession, manifest_dir: str, snapshot_id: str) -> str | None:
    """The content hash that the newest manifest row of a snapshot names."""
    rows = spark.read.parquet(manifest_dir).where(F.col("snapshot_id") == snapshot_id)
    return rows.agg(F.max_by("content", "recorded_at")).first()[0]


def read_current(spark: SparkSession, root: str, name: str, snapshot_id: str | None = None) -> DataFrame:
    """The table ``name`` of the version that ``<root>/manifest`` names: of the newest snapshot, or of ``snapshot_id``."""
    if not folder_names(spark, f"{root}/manifest"):
        raise SnapshotError(f"no finished snapshot in {root}")
    rows = spark.read.parquet(f"{root}/manifest")
    if snapshot_id is not None:
        rows = rows.where(F.col("snapshot_id") == snapshot_id)
    newest = rows.agg(F.max(F.struct("snapshot_id", "recorded_at", "content"))).first()[0]
    if newest is None:
        raise SnapshotError(f"no finished snapshot {snapshot_id} in {root}")
    version = f"{root}/{name}/snapshot_id={newest['snapshot_id']}/content={newest['content']}"
    finished = [a for a in folder_names(spark, version) if "_SUCCESS" in folder_names(spark, f"{version}/{a}")]
    if not finished:
        raise SnapshotError(f"the manifest names a version of {name} that isn't there: {version}")
    return spark.read.parquet(f"{version}/{min(finished)}").drop("coin")  # the column that only named folders


def _day_bounds(d: date):
    start = datetime(d.year, d.month, d.day, tzinfo=timezone.utc)
    return start, start + timedelta(days=1)


def latest_snapshot_scan(ticks: DataFrame, snapshot_date: date | None = None, time_col: str = "extraction_time") -> DataFrame:
    """Every stored row of one daily snapshot: the newest, or ``snapshot_date``.

    The day is selected with a range predicate on the fetch time, which Parquet
    filter pushdown turns into row-group skipping.
    """
    if snapshot_date is None:
        newest = ticks.agg(F.max(utc_date(time_col))).first()[0]
        if newest is None:
            raise SnapshotError("no snapshot exists: the table is empty")
        snapshot_date = newest
    lo, hi = _day_bounds(snapshot_date)
    out = ticks.where((F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi)))
    if out.limit(1).count() == 0:
        raise SnapshotError(f"no snapshot for {snapshot_date}")
    return out


def head_sample(ticks: DataFrame, n: int = 100, order: tuple[str, str] = ("timestamp", "tick_id"), key: str = "tick_id") -> DataFrame:
    """The first ``n`` distinct rows in ``order``.

    A map-side top-k (``TakeOrderedAndProject``) of k rows is taken and landed
    copies removed; k doubles until it yields n distinct keys or the table ends,
    so the table is never shuffled whole.
    """
    k = n
    while True:
        top = ticks.orderBy(*order).limit(k)
        rows = top.dropDuplicates([key])
        got = rows.count()
        if got >= n or top.count() < k:
            return rows.orderBy(*order).limit(n)
        k *= 2


def write_sample_csv(sample: DataFrame, out_dir: str) -> str:
    """Write a small sample as one CSV file with a header row."""
    sample.coalesce(1).write.option("header", True).csv(out_dir)
    return out_dir
