"""Ordered work and exact percentiles when most rows share one group, one hour or one value."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickcast.operators import ordering


@pytest.fixture(scope="module")
def busy(spark):
    """5,000 rows of which 4,500 belong to one key and one hour, half of those to a single instant."""
    return spark.range(5000, numPartitions=7).selectExpr(
        "if(id % 10 = 0, 'b', 'a') k", "timestamp_seconds(1740960000 + if(id % 2 = 0, 0, pmod(xxhash64(id), 3000))) ts", "id",
        "cast(pmod(xxhash64(id, 1), 9) as long) v")


def test_no_range_exceeds_its_rows(busy):
    sizes = [r["count"] for r in ordering.in_ranges(busy, ["k"], ["ts", "id"], range_rows=400).groupBy("_range").count().collect()]
    assert len(sizes) > 12 and max(sizes) <= 400 and sum(sizes) == 5000


def test_positions_and_sums_equal_a_window(busy):
    window = Window.partitionBy("k").orderBy("ts", "id")
    want = busy.select("id", F.row_number().over(window).cast("long").alias("seq"), F.sum("v").over(window).alias("total"))
    ranks = ordering.ranked(busy, ["k"], ["ts", "id"], range_rows=400).select("id", "seq")
    sums = ordering.running_sums(busy, ["k"], ["ts", "id"], {"total": "v"}, range_rows=400).select("id", "total")
    assert sorted(map(tuple, ranks.join(sums, "id").select("id", "seq", "total").collect())) == sorted(map(tuple, want.collect()))
    assert ordering.ranked(busy.limit(0), ["k"], ["ts", "id"]).count() == 0
