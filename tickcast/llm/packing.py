"""Packs tokenized documents into training sequences by vector best-fit.

A sequence has several capacities at once: tokens, documents, and attention cost
(the sum of squared piece lengths, what attention within documents computes).
Pieces are placed longest first. Each goes to the open sequence that can take it
under every capacity and is left with the smallest weighted residual norm, or to
a new sequence when none can.

Documents longer than a sequence are cut into full pieces, the first of which
takes what is left over; all others stay whole. Pieces are dealt at random to
groups of some ten thousand, and each group is packed on its own: the groups'
last, half-filled sequences are all that is lost against packing everything at
once, and a task's memory doesn't depend on the size of the corpus.

Defined results for odd rows: a NULL text counts as empty; an empty document is
its end token alone; repeated rows are packed each on their own; an empty table
gives an empty one. Other columns of the pieces pass through unless they are
named like the two that packing adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.llm.tokens import encode

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 16_384
#: Weights of tokens, documents and attention cost in the residual norm.
WEIGHTS = (1.0, 0.05, 0.05)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids) with the ids as little-endian unsigned 32-bit integers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, encoded in encode(batch.column("text").to_pylist(), tokenizer, end_id):
                rows = []
                for i, ids in enumerate(encoded, at):
                    raw, first = ids.astype("<u4").tobytes(), (len(ids) - 1) % length + 1
                    bounds = [0, *range(first, len(ids) + 1, length)]
                    rows += [(i, k, a, b - a, raw[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                row, piece, start, size, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(size, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id").schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return rows.mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacities: tuple[int, int, int], weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its bin and its offset there.

    ``capacities`` are tokens, documents and attention cost. A piece that exceeds
    a capacity on its own gets a bin to itself.
    """
    lengths = np.asarray(lengths, np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    smallest = int(lengths[order[-1]]) if len(order) else 0
    limit = np.array(capacities, np.float64)[:, None]
    scale = np.array(weights)[:, None] / limit**2
    left = np.empty((3, len(lengths)))  # residual capacities of the open bins
    names = np.empty(len(lengths), np.int64)
    n_open = n_bins = 0
    for k, i in enumerate(order):
        size = int(lengths[i])
        need = np.array([[size], [1], [size * size]], np.float64)
        after = left[:, :n_open] - need
        fits = (after >= 0).all(0)
        norm = np.where(fits, (scale * after**2).sum(0), np.inf)
        at = int(norm.argmin()) if n_open else 0
        if n_open and fits[at]:
            offsets[i] = limit[0, 0] - left[0, at]
            left[:, at] = after[:, at]
        else:
            at, n_open = n_open, n_open + 1
            left[:, at], names[at] = (limit - need)[:, 0], n_bins
            n_bins += 1
        bins[i] = names[at]
        if left[0, at] < smallest or left[1, at] < 1:  # full: another open bin takes its place
            n_open -= 1
            left[:, at], names[at] = left[:, n_open], names[n_open]
    return bins, offsets


def pack(pieces: DataFrame, n_pieces: int, tokens: int = SEQUENCE_TOKENS, documents: int | None = None, attention: int | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` has doc_id, piece and length, and ``n_pieces`` is about how many
    there are. Without limits of their own, ``documents`` and ``attention`` allow
    whatever the tokens allow. Pieces are dealt to groups by their place in the
    table, so that equal or missing ids don't meet in one group.
    """
    capacities = (tokens, documents or tokens, attention or tokens * tokens)
    groups = max(1, ceil(n_pieces / GROUP_PIECES))
    rows = pieces.drop("sequence_id", "offset", "pack_group").withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def place(group: pa.Table) -> pa.Table:
        # Only lengths and keys are put in order; the ids stay in the buffers they came in.
        order = pc.sort_indices(group, [(c, "ascending") for c in ("length", "doc_id", "piece")]).to_numpy()
        bins, offsets = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        bins[order], offsets[order] = best_fit(group["length"].to_numpy()[order], capacities)
        first = group["pack_group"][0].as_py() << 32
        return group.drop_columns("pack_group").append_column("offset", pa.array(offsets)).append_column("sequence_id", pa.array(first + bins))

    schema = rows.drop("pack_group").schema.add("offset", "long").add("sequence_id", "long")
    return rows.groupBy("pack_group").applyInArrow(place, schema)
