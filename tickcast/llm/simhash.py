"""SimHash near-duplicate detection with exact tiled comparison of fingerprints.

A document's fingerprint has 64 bits, each the majority vote of that bit in the
XXH64 hashes of its word shingles. Fingerprints that differ in at most ``radius``
bits are linked, and linked documents form groups.

Fingerprints are compared in tiles with exclusive-or and bit counts. A tile holds
fingerprints in order of their population count; where the counts of two tiles
differ by more than the radius, no pair of them can be linked and the tiles are
skipped. To keep the number of tile pairs in proportion to the corpus, the 64
bits are cut into more blocks than the radius: two fingerprints within the radius
must agree in some of the blocks, so only fingerprints that agree there meet.
This loses no link. A cell with very many distinct fingerprints is dealt to
several tasks, each of which compares two parts of it.

Defined results for odd rows: a text without words (NULL, empty, white space) has
the fingerprint 0, which is linked like any other; equal fingerprints are compared
once; documents whose id is NULL get a fingerprint but start no group of their
own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.components import components
from tickcast.llm.tables import held, released
from tickcast.session import written_copy

SEED = 42
TILE = 512
CELL_ROWS = 2048
TASK_ROWS = 8192


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; A-Z count as a-z."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[: len(words) - width]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[width - 1 :].tolist())], np.uint64)
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits) for every row; ``bits`` is the fingerprint as a signed long."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            bits = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(batches, rows.select("doc_id").schema.add("bits", "long"))


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 and links a-b, the smallest node of each one's component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) at which left[i] and right[j] differ in at most ``radius`` bits."""
    count_l, count_r = np.bitwise_count(left).astype(np.int16), np.bitwise_count(right).astype(np.int16)
    order_l, order_r = np.argsort(count_l, kind="stable"), np.argsort(count_r, kind="stable")
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for i in range(0, len(left), TILE):
        rows = order_l[i : i + TILE]
        for j in range(0, len(right), TILE):
            columns = order_r[j : j + TILE]
            if count_l[rows[0]] - count_r[columns[-1]] > radius or count_r[columns[0]] - count_l[rows[-1]] > radius:
                continue
            x, y = np.nonzero(np.bitwise_count(left[rows][:, None] ^ right[columns][None, :]) <= radius)
            found.append((rows[x], columns[y]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def links(distinct: DataFrame, radius: int, n_distinct: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one row per fingerprint: ``bits`` and ``node``, the name it
    has in the links. A task returns a spanning forest of the links it finds
    instead of every pair.
    """
    # Enough agreeing blocks that a cell keeps about CELL_ROWS fingerprints.
    wanted = max(0, ceil(log2(max(1, n_distinct) / CELL_ROWS)))
    agree = 1
    while agree < 4 and agree * (64 // (radius + agree)) < wanted:
        agree += 1
    width = 64 // (radius + agree)
    used = min(width, ceil(wanted / agree))
    block = lambda k: F.shiftrightunsigned("bits", k * width).bitwiseAND(F.lit((1 << used) - 1).cast("long"))
    cells = [
        F.struct(F.lit(c).alias("choice"), F.concat_ws("-", *[block(k).cast("string") for k in chosen]).alias("value"))
        for c, chosen in enumerate(combinations(range(radius + agree), agree))
    ]
    placed = distinct.where("node is not null").select("bits", "node", F.explode(F.array(*cells)).alias("cell"))
    parts = placed.groupBy("cell").count().select("cell", F.ceil(F.col("count") / TASK_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tasks = (
        placed.join(parts, "cell").withColumn("part", part).withColumn("other", other)
        .select("bits", "node", "cell", "part", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        bits = rows["bits"].to_numpy().view(np.uint64)
        node = rows["node"].to_numpy()
        first = np.flatnonzero(rows["part"] == rows["p"])
        second = np.flatnonzero(rows["part"] == rows["q"])
        a, b = close_pairs(bits[first], bits[second], radius)
        label = _forest(len(rows), first[a], second[b])
        linked = np.flatnonzero(label != np.arange(len(rows)))
        return pd.DataFrame({"a": node[linked], "b": node[label[linked]]})

    return tasks.groupBy("cell", "p", "q").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, bits, component_id) for every document.

    ``component_id`` is the smallest doc_id that can be reached over links, the
    document's own included.
    """
    prints = written_copy(fingerprints(docs, shingle), "fingerprints")
    distinct = written_copy(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = components(links(distinct, radius, distinct.count()))
    named = distinct.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id; its columns are unchanged.

    A row is known by its id and a hash of its text, so an id that stands for
    several texts, or none, keeps each text that is no copy. Rows without an id
    are linked like all others and stay only where no row of their group has one.
    Of rows that repeat the chosen id and text one stays.
    """
    row = lambda: F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.md5("text").alias("digest"))
    prints = written_copy(fingerprints(docs.select(row().alias("doc_id"), "text"), shingle).withColumnRenamed("doc_id", "row"), "fingerprints")
    distinct = written_copy(prints.groupBy("bits").agg(F.min("row").alias("row"), F.first("bits").alias("node")), "distinct-fingerprints")
    groups = components(links(distinct, radius, distinct.count()))
    chosen = distinct.join(groups, "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("row").alias("row"))
    # Only rows that go or are repeated are looked up, which are far fewer than all.
    counted = prints.groupBy("row").count().join(chosen.select("row", F.lit(True).alias("stays")), "row", "left")
    marked = written_copy(counted.where("stays is null or count > 1").select(F.col("row").alias("marked"), F.coalesce("stays", F.lit(False)).alias("stays")), "marked-rows")
    rows = held(docs, "doc_id", "text")
    # The rows that go grow with the corpus, so they are never broadcast.
    kept = rows.join(marked.select("marked").hint("merge"), row() == F.col("marked"), "left_anti")
    repeated = marked.where("stays").select("marked")
    if not repeated.isEmpty():
        kept = kept.unionAll(rows.join(repeated.hint("merge"), row() == F.col("marked"), "left_semi").dropDuplicates(["doc_id", "text"]))
    return released(kept, docs.columns, "doc_id", "text")
