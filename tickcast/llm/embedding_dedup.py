"""Near-duplicate detection on embeddings with spherical k-means cells.

Vectors with equal labels are linked when their cosine reaches ``threshold``.
Spherical k-means deals them to cells; blocked products compare them within a
cell. A vector near the border of another cell visits that cell too: if two
vectors are within the angle of the threshold and lie on two sides of the plane
between two centres, then each is at most the sine of that angle away from the
plane. So no link is lost, whatever the centres are, and fitting them on a
sample of at most ``SAMPLE_ROWS`` vectors affects only the amount of work.

Equal vectors are compared once and counted as often as they occur. Large cells
are dealt to several tasks, each of which compares two parts of one.

Defined results for odd rows: vectors that are NULL, empty, zero, or hold NULL or
non-finite components, and vectors without a label, are linked to nothing;
vectors of different lengths are never compared; an empty table gives an empty
result. Columns other than vec_id, embedding and label are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.components import components
from tickcast.llm.simhash import _forest
from tickcast.session import written_copy

SAMPLE_ROWS = 20_000
MAX_CELLS = 1024
CELL_ROWS = 2048
TASK_ROWS = 4096
BLOCK = 1024


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k`` unit centres of unit vectors by cosine; the same rows give the same centres."""
    centres = rows[np.linspace(0, len(rows) - 1, k).astype(int)]
    for _ in range(rounds):
        home = (rows @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def _placed(distinct: DataFrame, centres: np.ndarray, threshold: float) -> DataFrame:
    """Each vector in its own cell, and as a visitor in every later cell that may hold a vector it is linked to."""
    reach = sqrt(1 - threshold**2) + 1e-9
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["cell"], rows["visitor"] = 0, False
            same = np.flatnonzero(rows["dims"] == centres.shape[1])
            if len(centres) == 1 or not len(same):
                yield rows
                continue
            near = unit_rows(rows["embedding"].iloc[same]) @ centres.T
            home = near.argmax(1)
            rows.iloc[same, rows.columns.get_loc("cell")] = home
            gap = near[np.arange(len(same)), home][:, None] - near
            row, cell = np.nonzero((gap <= reach * apart[home]) & (np.arange(len(centres)) > home[:, None]))
            yield pd.concat([rows, rows.iloc[same[row]].assign(cell=cell, visitor=True)])

    return distinct.mapInPandas(place, distinct.select("*").schema.add("cell", "integer").add("visitor", "boolean"))


def linked_vectors(distinct: DataFrame, threshold: float) -> DataFrame:
    """(node, links, other): the vectors linked to a node in one comparison, and a node to join it to, or NULL."""
    largest = distinct.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
    sample = distinct.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_ROWS).select("embedding", "dims").toPandas()
    if len(sample):
        sample = sample[sample["dims"] == sample["dims"].mode()[0]]
    k = max(1, min(MAX_CELLS, ceil(largest / CELL_ROWS), len(sample)))
    centres = spherical_kmeans(unit_rows(sample["embedding"]), k) if len(sample) else np.ones((1, 1))
    placed = written_copy(_placed(distinct, centres, threshold), "embedding-cells")
    cell = ["label", "dims", "cell"]
    parts = placed.groupBy(*cell).count().select(*cell, F.ceil(F.col("count") / TASK_ROWS).cast("int").alias("parts"))
    tasks = (
        placed.join(parts, cell).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("p", F.least("part", "other")).withColumn("q", F.greatest("part", "other"))
        .select("node", "copies", "embedding", "visitor", *cell, "part", "p", "q")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["node", "visitor"], ignore_index=True)
        unit, copies = unit_rows(rows["embedding"]), rows["copies"].to_numpy()
        at_home = ~rows["visitor"].to_numpy(bool)
        first, second = (np.flatnonzero(rows["part"] == rows[x]) for x in ("p", "q"))
        same = rows["p"].iloc[0] == rows["q"].iloc[0]
        links = np.zeros(len(rows), np.int64)
        ends: list[tuple[np.ndarray, np.ndarray]] = []
        for i in range(0, len(first), BLOCK):
            a = first[i : i + BLOCK]
            for j in range(i if same else 0, len(second), BLOCK):
                b = second[j : j + BLOCK]
                close = (unit[a] @ unit[b].T >= threshold) & (at_home[a][:, None] | at_home[b][None])
                if same:
                    close &= a[:, None] < b[None]
                links[a] += close @ copies[b]
                links[b] += copies[a] @ close
                x, y = np.nonzero(close)
                ends.append((a[x], b[y]))
        root = _forest(len(rows), *(np.concatenate(x) for x in zip(*ends))) if ends else np.arange(len(rows))
        node = rows["node"].to_numpy()
        found = pd.DataFrame({"node": node, "links": links, "other": node[root]})
        return found[links > 0]

    return tasks.groupBy(*cell, "p", "q").applyInPandas(compare, "node long, links long, other long")


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    ``n_links`` counts the other vectors it is linked to, ``component_id`` is the
    smallest vec_id it can reach over links, and the vector with that id is kept.
    """
    part = F.col("embedding")
    usable = (
        F.col("label").isNotNull() & (F.size(part) > 0)
        & F.forall(part, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(part, lambda x: x != 0))
    # Two hashes stand for the vector wherever equal vectors are brought together.
    value = F.when(usable, F.struct(F.xxhash64(part), F.xxhash64(F.lit(1), part)))
    keyed = vectors.select("vec_id", "label", "embedding", value.alias("value"))
    distinct = written_copy(keyed.where("value is not null").groupBy("label", "value").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    ).where("node is not null").withColumn("dims", F.size("embedding")), "distinct-vectors")
    found = written_copy(linked_vectors(distinct.drop("value"), threshold), "vector-links")
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = distinct.select("label", "value", "node", "copies").join(
        found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left").select(
        "label", "value", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return keyed.drop("embedding").join(linked, ["label", "value"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
