"""Removes long passages that occur more than once, by a hash-compared suffix sort.

Every byte is removed that lies in a string of ``length`` bytes which also starts
anywhere else in the corpus. In sorted order equal strings are neighbours, so a
string is repeated exactly if it has a common extension of ``length`` bytes with
a neighbour. Common extensions are found by binary search over polynomial prefix
hashes, which makes a comparison of two suffixes in the merge sort logarithmic;
strings found equal are then compared byte by byte.

Only suffixes that may have an equal are sorted, and only with those they may
equal. Each string of ``length`` bytes has an anchor, the part of ``GRAM`` bytes
in it with the smallest hash, which depends on nothing but the string. Strings
that start one after another and share their anchor form a stretch. Equal strings
lie in stretches with equal anchors and stand at the same distance from it:

1. stretches are counted by anchor and by a hash of their content; one whose anchor
   occurs nowhere else holds no repeated string;
2. of the others, each content is cut from the texts, twice if it occurs more than
   once, and its suffixes are sorted together with those at the same distance from
   the same anchor, many anchors to a task;
3. the results go back to all stretches, and from there to the documents.

An anchor with more than ``SORT_STRETCHES`` different contents is too much for
one task; its strings are compared through aggregated 128-bit hashes instead.

Defined results for odd rows: a NULL text has no bytes; documents shorter than
``length`` stay whole; repeated rows repeat all their strings; an empty table
gives an empty result. Only doc_id and text are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.session import written_copy

LENGTH = 400
GRAM = 200
CHUNK = 1 << 20
TASK_STRETCHES = 4096
SORT_STRETCHES = 4096
BASE = 0x9E3779B97F4A7C15
POSITION_BITS = 21
#: What tells the rows of the documents apart.
ROW = ["key", "digest"]


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, and the powers of the base and of its inverse."""
    values = np.frombuffer(b"".join(hashlib.blake2b(bytes([i]), digest_size=8).digest() for i in range(256)), np.uint64)
    size = CHUNK + 4 * LENGTH
    powers = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, x, np.uint64)]), dtype=np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64))]
    return values, *powers


def prefix_hashes(raw: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Polynomial hashes, modulo 2^64, of all prefixes of the bytes."""
    values = _tables()[0]
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[raw] * powers[: len(raw)], dtype=np.uint64)])


def scattered(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def stretches(raw: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first start, number of starts, and distance of the anchor from the first start."""
    found = [(np.empty(0, np.uint64), np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)]
    _, powers, inverse = _tables()
    width = length - gram + 1
    for begin in range(0, len(raw) - length + 1, CHUNK):
        part = raw[begin : begin + CHUNK + length - 1]
        prefix = prefix_hashes(part, powers)
        n = len(part) - gram + 1
        grams = scattered((prefix[gram:] - prefix[:-gram]) * inverse[:n])
        # The lowest bits carry the position: of equal hashes the first is the smallest.
        ranked = (grams >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | np.arange(n, dtype=np.uint64)
        padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
        padded[:n] = ranked
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n_starts = len(part) - length + 1
        anchor = (np.minimum(behind[:n_starts], ahead[width - 1 : width - 1 + n_starts]) & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(np.append(first, n_starts))
        content = scattered((prefix[first + count + length - 1] - prefix[first]) * inverse[first] + count.astype(np.uint64))
        found.append((grams[anchor[first]], content, first + begin, count, anchor[first] - first))
    return tuple(np.concatenate(x) for x in zip(*found))


class Suffixes:
    """Suffixes of a buffer, compared on their first ``length`` bytes."""

    def __init__(self, raw: np.ndarray, length: int):
        self.raw, self.length = raw, length
        self.powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(raw), BASE, np.uint64)]), dtype=np.uint64)
        self.prefix = prefix_hashes(raw, self.powers)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of the suffixes at a and b, ``length`` at most."""
        known = np.zeros(len(a), np.int64)
        # Brings the hashes of both places to the same power of the base.
        to_a, to_b = self.powers[np.maximum(b - a, 0)], self.powers[np.maximum(a - b, 0)]
        step = 1 << (self.length.bit_length() - 1)
        while step:
            longer = known + step
            fits = longer <= self.length
            end = np.where(fits, longer, known)
            same = (self.prefix[a + end] - self.prefix[a + known]) * to_a == (self.prefix[b + end] - self.prefix[b + known]) * to_b
            known = np.where(fits & same, longer, known)
            step >>= 1
        return known

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether the suffix at a sorts before the one at b."""
        known = self.common(a, b)
        last = np.minimum(known, self.length - 1)
        return np.where(known == self.length, or_equal, self.raw[a + last] < self.raw[b + last])

    def sorted_within(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """``at`` with the suffixes of each group in order; ``group`` is ascending.

        A merge sort from short runs to long ones, for all groups at once: each
        suffix finds its place in the run beside its own by binary search.
        """
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(np.append(first, len(group)))
        base, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
        place = np.arange(len(at)) - base
        run = 1
        while run < sizes.max(initial=0):
            moving = np.flatnonzero(size > run)
            p, b, s = place[moving], base[moving], size[moving]
            left = (p // run) % 2 == 0
            own = p // run * run
            other = np.where(left, own + run, own - run)
            low, high = np.minimum(other, s), np.minimum(other + run, s)
            begin = low.copy()
            open_ = np.flatnonzero(low < high)
            while len(open_):
                middle = (low[open_] + high[open_]) // 2
                # Of equal suffixes those of the left run come first.
                goes = self.before(at[b[open_] + middle], at[moving[open_]], ~left[open_])
                low[open_] = np.where(goes, middle + 1, low[open_])
                high[open_] = np.where(goes, high[open_], middle)
                open_ = open_[low[open_] < high[open_]]
            target = b + np.minimum(own, other) + (p - own) + (low - begin)
            merged = at.copy()
            merged[target] = at[moving]
            at = merged
            run *= 2
        return at

    def same_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.empty(len(a), bool)
        span = np.arange(self.length)
        for k in range(0, len(a), 4096):
            found[k : k + 4096] = (self.raw[a[k : k + 4096, None] + span] == self.raw[b[k : k + 4096, None] + span]).all(1)
        return found


def repeated_starts(contents: list[bytes], anchors: np.ndarray, at: np.ndarray, n: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch, which of its starts begin a string that another stretch has as well."""
    bounds = np.cumsum([0, *map(len, contents)])
    owner = np.repeat(np.arange(len(n)), n)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    start = bounds[owner] + inside
    order = np.lexsort((at[owner] - inside, anchors[owner]))
    distance, anchor = (at[owner] - inside)[order], anchors[owner][order]
    new = np.concatenate([[True], (distance[1:] != distance[:-1]) | (anchor[1:] != anchor[:-1])])
    group = np.cumsum(new)
    shared = np.bincount(group)[group] > 1
    repeated = np.zeros(len(owner), bool)
    suffixes = Suffixes(np.frombuffer(b"".join(contents), np.uint8), length)
    group = group[shared]
    ordered = suffixes.sorted_within(start[order][shared], group)
    a, b = ordered[:-1], ordered[1:]
    near = np.flatnonzero(group[1:] == group[:-1])
    near = near[suffixes.common(a[near], b[near]) == length]
    near = near[suffixes.same_bytes(a[near], b[near])]
    place = np.searchsorted(start, np.concatenate([a[near], b[near]]))
    repeated[place] = True
    return np.split(repeated, np.cumsum(n)[:-1])


def runs(flags: np.ndarray) -> list[dict[str, int]]:
    """The runs of true flags as offset and number."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"offset": int(a), "number": int(b - a)} for a, b in zip(edges[::2], edges[1::2])]


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _all_stretches(docs: DataFrame, length: int) -> DataFrame:
    """A row for each stretch of each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = batch.slice(part, 500)
                found = [stretches(_bytes(t), length) for t in rows.column("text").to_pylist()]
                row = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
                anchor, content, start, n, at = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(row), rows.column("digest").take(row), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                     *(pa.array(x.astype(np.int32)) for x in (start, n, at))],
                    names=["key", "digest", "anchor", "content", "start", "n", "at"])

    return docs.mapInArrow(scan, "key long, digest long, anchor long, content long, start int, n int, at int")


def _cut(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(anchor, content, n, at, bytes) of the wanted stretches."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, times = None, 0
        for batch in batches:
            for key, digest, text, found in zip(*(batch.column(c) for c in ("key", "digest", "text", "stretches"))):
                row = key.as_py(), digest.as_py()
                last, times = row, times + 1 if row == last else 1
                if times > 2:  # of a row that repeats, two are enough to compare
                    continue
                raw, rows = (text.as_py() or "").encode(), found.as_py()
                yield pa.RecordBatch.from_pylist(
                    [{"anchor": r["anchor"], "content": r["content"], "n": r["n"], "at": r["at"], "bytes": raw[r["start"] : r["start"] + r["n"] + length - 1]} for r in rows],
                    schema=pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("n", pa.int32()), ("at", pa.int32()), ("bytes", pa.binary())]))

    by_doc = wanted.groupBy(*ROW).agg(F.collect_list(F.struct("anchor", "content", "start", "n", "at")).alias("stretches"))
    # All columns of the documents, so that Spark shuffles the texts once for this join and the last one.
    joined = docs.join(by_doc, ROW).sortWithinPartitions(*ROW)
    return joined.mapInArrow(cut, "anchor long, content long, n int, at int, bytes binary")


def _sorted(cut: DataFrame, n_stretches: int, length: int) -> DataFrame:
    """(anchor, content, repeated): the runs of repeated starts in each stretch, found by sorting."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = repeated_starts(rows["bytes"].to_list(), rows["anchor"].to_numpy(), rows["at"].to_numpy(), rows["n"].to_numpy(), length)
        rows = rows[["anchor", "content"]].assign(repeated=[runs(x) for x in found])
        return rows[rows["repeated"].map(len) > 0].drop_duplicates(["anchor", "content"])

    task = F.pmod("anchor", F.lit(max(1, ceil(n_stretches / TASK_STRETCHES)))).alias("task")
    return cut.groupBy(task).applyInPandas(compare, "anchor long, content long, repeated array<struct<offset:int,number:int>>")


def _counted(cut: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many contents, by counting hashes of the strings."""
    strings = cut.select("anchor", "content", "at", "bytes", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("offset"))
    text = F.substr("bytes", F.col("offset") + 1, F.lit(length))
    strings = strings.select("anchor", "content", "offset", F.xxhash64(text).alias("h"), F.xxhash64(F.lit(1), text).alias("i"))
    repeated = strings.groupBy("anchor", "h", "i").count().where("count > 1")
    return strings.join(repeated, ["anchor", "h", "i"]).groupBy("anchor", "content").agg(
        F.collect_set(F.struct("offset", F.lit(1).alias("number"))).alias("repeated"))


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every document.

    ``removed`` are the removed runs of bytes as start and length, ``kept`` the
    bytes that stay.
    """
    no_id = F.col("doc_id").isNull()
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).cast("long").alias("key"), F.xxhash64("text", no_id).alias("digest"))
    every = written_copy(_all_stretches(docs, length), "stretches")
    again = every.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = written_copy(every.join(again, "anchor"), "shared-stretches")
    place = F.struct(*ROW, "start", "n", "at")
    contents = shared.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    contents = written_copy(contents, "stretch-contents")
    varied = contents.groupBy("anchor").agg(F.count("*").alias("contents"))
    wanted = written_copy(contents.join(varied, "anchor").select(
        "anchor", "content", "contents", F.explode(F.array_distinct(F.array("first", "last"))).alias("place")
    ).select("anchor", "content", "contents", "place.*"), "stretches-to-sort")
    fits = F.col("contents") <= SORT_STRETCHES
    repeated = _sorted(_cut(docs, wanted.where(fits), length), wanted.count(), length).unionAll(
        _counted(_cut(docs, wanted.where(~fits), length), length))
    spans = (
        shared.join(repeated, ["anchor", "content"]).select(*ROW, "start", F.explode("repeated").alias("run"))
        .groupBy(*ROW).agg(F.collect_list(F.struct(
            (F.col("start") + F.col("run.offset")).alias("begin"),
            (F.col("start") + F.col("run.offset") + F.col("run.number") - 1 + length).alias("end"))).alias("spans"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), ("kept", pa.binary())])
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                raw, covered = _bytes(text.as_py()), found.as_py()
                change = np.zeros(len(raw) + 1, np.int64)
                if covered:
                    np.add.at(change, [x["begin"] for x in covered], 1)
                    np.add.at(change, [x["end"] for x in covered], -1)
                gone = np.cumsum(change[:-1]) > 0
                rows.append({"n_bytes": len(raw), "removed": [{"start": r["offset"], "length": r["number"]} for r in runs(gone)], "kept": raw[~gone].tobytes()})
            found = pa.RecordBatch.from_pylist(rows, schema=schema)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.columns], names=["doc_id", *schema.names])

    return docs.join(spans, ROW, "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, removed array<struct<start:long,length:long>>, kept binary")
