"""Training inputs and per-series models.

* The training matrix is one array column of inputs in table order plus the label.
* Splits come from exact per-series positions (chronological) or from a seeded
  hash rank (shuffled), both computed without windowing a series whole.
* Scalers are per-series mean and population std of each input on training rows.
* Linear models are fitted per group (series, or series and fold) from
  sufficient statistics: each partition adds up its rows' Gram matrix in NumPy, and
  one small solve per group (p x p, p = number of inputs) runs in ``applyInPandas``
  over the sum of its partial matrices. The work grows with rows only through the
  partial sums, so the rows of a series should lie together and not in every partition.
* Rows are scored by a JVM-side array expression, so metrics reuse the ordinary
  grouped aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.operators.features import input_columns, label_column
from tickcast.operators.ordering import add_positions, broadcast_if_small, hour_bucket
from tickcast.session import cut_lineage
from tickcast.spec import TICKS, SeriesSpec

KEYS = list(TICKS.keys)
TEST_SIZE = 0.2
MIN_ROWS = 10

# Linear model settings: name -> (alpha, l1 ratio, objective)
RIDGE = ("ridge", 1.0, 0.0)
LASSO = ("lasso", 0.1, 1.0)
ELASTICNET = ("elasticnet", 0.1, 0.5)
LINEAR_MODELS = (RIDGE, LASSO, ELASTICNET)


def training_matrix(features: DataFrame, mode: str = "all", spec: SeriesSpec = TICKS) -> DataFrame:
    """tick_id, series keys, time, the ordered input array (NULL -> 0.0) and the label."""
    inputs = input_columns(features, mode)
    label = label_column()
    arr = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in inputs])
    return features.where(F.col(label).isNotNull()).select(
        "tick_id", *spec.keys, spec.time, arr.alias("features"), F.col(label).alias("label")
    )


def train_fraction(test_size: float) -> Fraction:
    return 1 - Fraction(str(test_size))


def with_split(rows: DataFrame, test_size: float = TEST_SIZE, spec: SeriesSpec = TICKS) -> DataFrame:
    """Adds row_number (1-based, time order), n and split ('train' for the first floor(n*(1-test_size)))."""
    keys = list(spec.keys)
    pos = add_positions(rows, keys, spec.order, hour_bucket(spec.time), "row_number", "n")
    frac = train_fraction(test_size)
    n_train = F.expr(f"(n * {frac.numerator}) div {frac.denominator}")
    j = pos.withColumn("n_train", n_train.cast("long"))
    return j.withColumn("split", F.when(F.col("row_number") <= F.col("n_train"), F.lit("train")).otherwise(F.lit("test")))


def with_split_only(rows: DataFrame, test_size: float = TEST_SIZE, spec: SeriesSpec = TICKS) -> DataFrame:
    """:func:`with_split` without row_number, for rows with many inputs.

    Positions are found from ids and times alone. The last training row of each series
    then tells the split of every row, so the inputs are not moved.
    """
    keys, place = list(spec.keys), F.struct(*spec.order)
    ends = with_split(rows.select(*keys, *spec.order), test_size, spec).groupBy(*keys, "n", "n_train").agg(
        F.max(F.when(F.col("split") == "train", place)).alias("_last"))
    in_training = F.coalesce(place <= F.col("_last"), F.lit(False))
    return rows.join(broadcast_if_small(cut_lineage(ends)), keys).withColumn(
        "split", F.when(in_training, F.lit("train")).otherwise(F.lit("test"))).drop("_last")


def cv_rows(rows: DataFrame, folds: int = 5, spec: SeriesSpec = TICKS) -> DataFrame:
    """Expanding-window folds: fold i tests [n-(k-i)t, n-(k-1-i)t) and trains on all rows before it.

    As in :func:`with_split_only`, the rows stay where they lie: the first row of each
    test window of a series tells the folds of every row.
    """
    keys, place = list(spec.keys), F.struct(*spec.order)
    # Part 0 lies before all test windows, part i + 1 is the window of fold i.
    first = F.col("_n") - folds * F.col("_t")
    part = F.when(F.col("_row") > first, F.floor((F.col("_row") - 1 - first) / F.col("_t")) + 1).otherwise(0)
    numbered = add_positions(rows.select(*keys, *spec.order), keys, spec.order, hour_bucket(spec.time), "_row", "_n")
    numbered = numbered.where(F.col("_n") > folds).withColumn("_t", F.expr(f"_n div {folds + 1}")).withColumn("_part", part)
    starts = numbered.groupBy(*keys).agg(F.array(*[F.min(F.when(F.col("_part") == i + 1, place)) for i in range(folds)]).alias("_starts"))
    placed = rows.join(broadcast_if_small(cut_lineage(starts)), keys).withColumn("_part", F.size(F.filter("_starts", lambda s: s <= place)))
    each = placed.withColumn("fold", F.explode(F.sequence(F.greatest(F.col("_part") - 1, F.lit(0)), F.lit(folds - 1))))
    return each.withColumn("split", F.when(F.col("_part") == F.col("fold") + 1, F.lit("test")).otherwise(F.lit("train"))).drop("_starts", "_part")


def shuffled_split(rows: DataFrame, test_size: float = TEST_SIZE, seed: int = 42, spec: SeriesSpec = TICKS) -> DataFrame:
    """Exactly ceil(test_size*n) test rows per series, chosen by a seeded hash of each row's key.

    Rows are ranked by ``xxhash64(seed, tick_id)``; the rank is an exact
    position computed over hash-range buckets, so it depends only on the seed
    and the keys, never on partitioning.
    """
    keys = list(spec.keys)
    h = F.xxhash64(F.lit(seed), F.col("tick_id"))
    r = rows.withColumn("_h", h)
    pos = add_positions(r, keys, ["_h", "tick_id"], F.floor(F.col("_h") / F.lit(float(2 ** 53))), "_rank", "_rows")
    ts = Fraction(str(test_size))
    n_test = F.expr(f"(_rows * {ts.numerator} + {ts.denominator - 1}) div {ts.denominator}")
    return pos.select("tick_id", *keys, F.when(F.col("_rank") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def fit_scaler(train_rows: DataFrame, groups: Sequence[str], n_inputs: int) -> DataFrame:
    """Per group: arrays of training means and population stds (0 -> 1.0) of the inputs."""
    long = train_rows.select(*groups, F.posexplode("features").alias("i", "x"))
    s = long.groupBy(*groups, "i").agg(F.avg("x").alias("mu"), F.stddev_pop("x").alias("sd"), (F.min("x") == F.max("x")).alias("same"))
    # Adding up partitions can leave a constant input a tiny deviation instead of 0.
    s = s.withColumn("sd", F.when(F.col("same") | (F.col("sd") == 0) | F.col("sd").isNull(), F.lit(1.0)).otherwise(F.col("sd")))
    return s.groupBy(*groups).agg(F.array_sort(F.collect_list(F.struct("i", "mu", "sd"))).alias("_s")).select(
        *groups, F.transform("_s", lambda e: e["mu"]).alias("mu"), F.transform("_s", lambda e: e["sd"]).alias("sd")
    )


def scaled(features: Column, mu: Column, sd: Column) -> Column:
    return F.zip_with(F.zip_with(features, mu, lambda x, m: x - m), sd, lambda d, s: d / s)


def _gram_partials(groups: list[str], p: int):
    """mapInPandas function: per group seen in a partition, the products of inputs, label and 1 summed over its rows.

    The matrix of these sums is symmetric, so only its upper triangle is handed on, as
    one array: a row for each entry would cost far more than the rows of a short group.
    """
    upper = np.triu_indices(p + 2)

    def run(batches):
        sums: dict = {}
        for pdf in batches:
            for key, g in pdf.groupby(groups, sort=False, dropna=False):
                x = np.column_stack([np.stack(g["z"].to_numpy()), g["label"].to_numpy(dtype=float), np.ones(len(g))])
                part = (x.T @ x)[upper]
                sums[key] = sums[key] + part if key in sums else part
        for some in batched(sums.items(), 256):
            yield pd.DataFrame([[*key, part] for key, part in some], columns=[*groups, "sums"])
    return run


def gram_stats(train_scaled: DataFrame, groups: Sequence[str], p: int, group_types: dict[str, str]) -> DataFrame:
    """Partial Gram statistics, one row for each group and partition that holds rows of it."""
    groups = list(groups)
    schema = ", ".join([f"{g} {group_types[g]}" for g in groups] + ["sums array<double>"])
    return train_scaled.select(*groups, "z", "label").mapInPandas(_gram_partials(groups, p), schema)


def sparse_weights(G: np.ndarray, c: np.ndarray, l1: float, l2: float, max_steps: int = 1000) -> np.ndarray:
    """The exact minimum of w'Gw/2 - c'w + l1*|w|_1 + l2*|w|^2/2, by an active set of inputs.

    The input that breaks the optimality conditions most enters the set; the
    set's equations are then solved outright, and an input whose weight would
    change sign on the way there leaves. Prices and their lags are nearly
    collinear, which stalls coordinate-wise descent far from the minimum but
    costs this method nothing. Along directions that the data cannot tell apart,
    weights shrink until one reaches zero. Raises ArithmeticError when
    ``max_steps`` solves don't reach the minimum.
    """
    p = len(c)
    H = G + l2 * np.eye(p)
    w = np.zeros(p)
    sign = np.zeros(p)
    active: list[int] = []
    stuck: set[int] = set()
    steps = 0
    while True:
        pull = c - H @ w
        idle = [j for j in range(p) if sign[j] == 0 and H[j, j] > 0 and j not in stuck]
        enter = max(idle, key=lambda j: abs(pull[j]), default=None)
        if enter is None or abs(pull[enter]) <= l1 * (1 + 1e-9):
            break
        sign[enter] = np.sign(pull[enter])
        active.append(enter)
        moved = False
        while active:
            steps += 1
            if steps > max_steps:
                raise ArithmeticError(f"no minimum within {max_steps} steps")
            A = np.array(active)
            curvature, axes = np.linalg.eigh(H[np.ix_(A, A)])
            slope = axes.T @ ((c - H @ w)[A] - l1 * sign[A])
            flat = curvature <= curvature[-1] * 1e-13
            if np.any(np.abs(slope[flat]) > 1e-9 * l1):
                step, full = axes[:, flat] @ slope[flat], np.inf
            else:
                step, full = axes[:, ~flat] @ (slope[~flat] / curvature[~flat]), 1.0
            shrinking = sign[A] * step < 0
            reach = np.full(len(A), np.inf)
            reach[shrinking] = np.abs(w[A][shrinking] / step[shrinking])
            first = int(np.argmin(reach))
            if reach[first] >= full:
                w[A] += step
                moved = True
                break
            w[A] += reach[first] * step
            moved = moved or reach[first] > 0
            w[A[first]] = sign[A[first]] = 0.0
            active.pop(first)
        stuck = set() if moved else stuck | {enter}
    return w


def solve_linear(sums: np.ndarray, p: int, model: tuple) -> tuple[float, list[float]]:
    """Intercept and weights (on scaled inputs) of one linear model from a group's summed statistics."""
    name, alpha, rho = model
    products = np.zeros((p + 2, p + 2))
    products[np.triu_indices(p + 2)] = sums
    G = np.triu(products[:p, :p]) + np.triu(products[:p, :p], 1).T
    c, zs = products[:p, p], products[:p, p + 1]
    sy, n = products[p:, p + 1]
    zbar = zs / n
    ybar = sy / n
    Gc = G - n * np.outer(zbar, zbar)
    cc = c - n * zbar * ybar
    if name == "ridge":
        w = np.linalg.solve(Gc + alpha * np.eye(p), cc) if p else np.zeros(0)
    else:
        w = sparse_weights(Gc, cc, n * alpha * rho, n * alpha * (1 - rho))
    b = ybar - float(zbar @ w)
    return float(b), [float(x) for x in w]


COEF_SCHEMA = "model_type string, intercept double, weights array<double>, failure string"


def fit_linear(stats: DataFrame, groups: Sequence[str], p: int, group_types: dict[str, str],
               models: Sequence[tuple] = LINEAR_MODELS) -> DataFrame:
    """One coefficient row per group and linear model (a p x p solve per group).

    A fit that has no solution keeps NULL coefficients and the reason in ``failure``.
    """
    groups = list(groups)
    schema = ", ".join([f"{g} {group_types[g]}" for g in groups]) + ", " + COEF_SCHEMA

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        key = {g: pdf[g].iloc[0] for g in groups}
        sums = np.sum(pdf["sums"].to_list(), axis=0)
        for m in models:
            b = w = failure = None
            try:
                b, w = solve_linear(sums, p, m)
            except (ArithmeticError, np.linalg.LinAlgError) as e:
                failure = f"{type(e).__name__}: {e}"
            out.append({**key, "model_type": m[0], "intercept": b, "weights": w, "failure": failure})
        return pd.DataFrame(out, columns=[*groups, "model_type", "intercept", "weights", "failure"])

    return stats.groupBy(*groups).applyInPandas(solve, schema)


def linear_prediction(z: Column, intercept: Column, weights: Column) -> Column:
    return intercept + F.aggregate(F.zip_with(z, weights, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
