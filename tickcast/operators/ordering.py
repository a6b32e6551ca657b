"""Positions and bounded neighbourhoods within long ordered groups.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key into one
task; when one series or feature holds a third of the table that task is the
whole job. The helpers here keep ordered work distributed:

* :func:`add_positions` gives exact 1-based row numbers per key from counts per
  (key, time bucket) and a prefix sum over that small count table; the row
  number itself runs only inside one time bucket.
* :func:`blocked` cuts each key into fixed-size blocks of positions and copies
  the few neighbouring rows a bounded frame needs into each block, so lags,
  leads and trailing windows run per block and equal the unsplit result.
* :func:`ranked` and :func:`running_sums` do the same for rows that may crowd into
  any stretch of time: tasks are ranges of the order itself, cut by their number
  of rows, so that neither a busy hour nor a single instant fills a task.
* :func:`previous_row` fetches the preceding row by an equi-join on position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.columns import MICROS_PER_HOUR
from tickcast.session import cut_lineage

#: Rows that a task of an ordered range holds at most.
RANGE_ROWS = 1_000_000


def hour_bucket(ts: str) -> Column:
    """A monotone bucket of a timestamp column: whole hours since the epoch."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_HOUR))


def add_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    name: str = "seq",
    size: str | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key in ``order``.

    ``bucket`` must be monotone in ``order`` (for example the hour of the first
    order column). Only the per-(key, bucket) count table is windowed per key.
    ``size`` names a column for the number of rows of the key, from the same table:
    a join by key alone would bring all rows of a long key into one task.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    total = [F.sum("_n").over(Window.partitionBy(*keys)).alias("_size")] if size else []
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"), *total)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c).asc() for c in order])
    placed = b.join(offsets, [*keys, "_bucket"]).withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("long"))
    return (placed.withColumn(size, F.col("_size")) if size else placed).drop("_bucket", "_offset", "_size")


def blocked(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    block_size: int,
    before: int,
    after: int,
) -> DataFrame:
    """Assign rows to blocks of ``block_size`` positions, with neighbour copies.

    Adds ``_block`` and ``_halo``. Each row appears once in its own block
    (``_halo`` false) and, if it is among the last ``before`` positions of its
    block or the first ``after``, once more in the next or previous block as a
    halo copy. A window over ``(*keys, _block)`` ordered by ``seq`` whose frame
    reaches at most ``before`` rows back and ``after`` rows ahead then equals the
    unsplit window on every non-halo row.
    """
    if before >= block_size or after >= block_size:
        raise ValueError("block_size must exceed the frame reach")
    idx = F.col(seq) - F.lit(1)
    own = F.floor(idx / F.lit(block_size))
    off = F.pmod(idx, F.lit(block_size))
    copies = F.array(
        F.struct(own.alias("b"), F.lit(False).alias("h")),
        F.when(off >= F.lit(block_size - before), F.struct((own + 1).alias("b"), F.lit(True).alias("h"))),
        F.when((off < F.lit(after)) & (own > 0), F.struct((own - 1).alias("b"), F.lit(True).alias("h"))),
    )
    return (
        df.withColumn("_copy", F.explode(F.filter(copies, lambda x: x.isNotNull())))
        .withColumn("_block", F.col("_copy.b").cast("long"))
        .withColumn("_halo", F.col("_copy.h"))
        .drop("_copy")
    )


def block_window(keys: Sequence[str], seq: str) -> Window:
    return Window.partitionBy(*keys, "_block").orderBy(seq)


def previous_row(df: DataFrame, keys: Sequence[str], seq: str, cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Left-join each row to the row one position earlier within its key."""
    prev = df.select(*keys, (F.col(seq) + 1).alias(seq), *[F.col(c).alias(prefix + c) for c in cols])
    return df.join(prev, [*keys, seq], "left")


def running_sum_and_product(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], summed: str, multiplied: str, bucket: Column,
    sum_name: str, product_name: str,
) -> DataFrame:
    """Add the running sum of one column and the running product of another per key in ``order``, inclusive.

    Computed like :func:`add_positions`: bucket totals are prefix-combined over
    the small (key, bucket) table and the running aggregates proper run within
    one bucket, so no key is ever windowed whole. ``df`` is read twice.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*keys, "_bucket").agg(F.sum(summed).alias("_s"), F.product(multiplied).alias("_p"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s"),
                            F.coalesce(F.product("_p").over(before), F.lit(1)).alias("_p"))
    within = (
        Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c).asc() for c in order])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return b.join(offsets, [*keys, "_bucket"]).select(
        *df.columns, (F.col("_s") + F.sum(summed).over(within)).alias(sum_name),
        (F.col("_p") * F.product(multiplied).over(within)).alias(product_name))


def in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str], range_rows: int | None = None) -> DataFrame:
    """``df`` sorted by keys and order over tasks of bounded size, written, with ``_at`` and ``_range``.

    ``_at`` counts up in the order of the rows, by one within each ``_range``.
    ``order`` must tell the rows of a key apart, or equal ones share a task.
    """
    # Spark finds the bounds in a sample; aiming at half the size keeps every range below it.
    ranges = max(1, ceil(2 * df.count() / (range_rows or RANGE_ROWS)))
    by = [*keys, *order]
    in_order = df.repartitionByRange(ranges, *by).sortWithinPartitions(*by)
    # The identifier holds the number of its task in the bits above the 33rd.
    return cut_lineage(in_order.withColumn("_at", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_at", 33)))


def same_keys(left: str, right: str, keys: Sequence[str]) -> Column:
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return same


def ranked(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "seq", range_rows: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key in ``order``.

    A key's rows in a range stand side by side, so their first place and the
    counts of the ranges before it give every position without another sort.
    """
    keys = list(keys)
    rows = in_ranges(df, keys, order, range_rows)
    runs = rows.groupBy(*keys, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range")) - F.col("_n")
    shifts = broadcast_if_small(runs.select(*keys, "_range", (before - F.col("_first") + 1).alias("_shift")))
    return rows.alias("r").join(shifts.alias("s"), same_keys("r", "s", [*keys, "_range"])).select(
        *[f"r.{c}" for c in df.columns], (F.col("r._at") + F.col("s._shift")).alias(name))


def running_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Mapping[str, str], range_rows: int | None = None
) -> DataFrame:
    """Add for each ``name: column`` of ``values`` the running sum of the column per key in ``order``, inclusive."""
    keys = list(keys)
    rows = in_ranges(df, keys, order, range_rows)
    totals = rows.groupBy(*keys, "_range").agg(*[F.sum(c).alias(n) for n, c in values.items()])
    to_here = Window.partitionBy(*keys).orderBy("_range")
    before = broadcast_if_small(totals.select(*keys, "_range", *[(F.sum(n).over(to_here) - F.col(n)).alias(n) for n in values]))
    within = Window.partitionBy(*[f"r.{k}" for k in keys], "r._range").orderBy("r._at").rowsBetween(Window.unboundedPreceding, 0)
    return rows.alias("r").join(before.alias("b"), same_keys("r", "b", [*keys, "_range"])).select(
        *[f"r.{c}" for c in df.columns], *[(F.col(f"b.{n}") + F.sum(f"r.{c}").over(within)).alias(n) for n, c in values.items()])


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast-hint ``df`` only after checking it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
