"""Fixed-bound cumulative histograms and quantiles interpolated inside their buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Latency bucket upper bounds of the scoring service, in seconds (last is +Inf).
LATENCY_BOUNDS = (0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 10.0, INF)

# Predicted-price bucket upper bounds (last is +Inf).
PREDICTION_BOUNDS = (50000.0, 60000.0, 70000.0, 80000.0, 90000.0, 95000.0, 100000.0, 105000.0, 110000.0,
                     120000.0, 150000.0, INF)


def cumulative_counts(value: Column, bounds: Sequence[float]) -> Column:
    """An aggregate: array of counts of ``value <= bound`` for each bound."""
    return F.array(*[F.count_if(value <= F.lit(b)) for b in bounds])


def bucket_quantile(counts: Column, q: float, bounds: Sequence[float] = LATENCY_BOUNDS) -> Column:
    """Quantile from cumulative bucket counts by linear interpolation within the bucket.

    The first bucket starts at 0; a rank falling in the +Inf bucket returns the
    highest finite bound.
    """
    nb = len(bounds)
    total = F.element_at(counts, nb)
    rank = F.lit(q) * total
    idx = F.array_min(F.filter(F.sequence(F.lit(0), F.lit(nb - 1)), lambda i: F.element_at(counts, i + 1) >= rank))
    b = F.array(*[F.lit(float(x)) for x in bounds])
    upper = F.element_at(b, idx + 1)
    lower = F.when(idx == 0, F.lit(0.0)).otherwise(F.element_at(b, F.greatest(idx, F.lit(1))))
    c_b = F.element_at(counts, idx + 1)
    c_prev = F.when(idx == 0, F.lit(0)).otherwise(F.element_at(counts, F.greatest(idx, F.lit(1))))
    interp = lower + (upper - lower) * (rank - c_prev) / (c_b - c_prev)
    return F.when(total > 0, F.when(idx == nb - 1, F.lit(float(bounds[-2]))).otherwise(interp))
