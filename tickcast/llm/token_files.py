"""Token-id files with constant-time access by document id.

Documents are encoded in ascending order of their ids into segments. A segment
holds the raw token ids back to back, where each document starts, and an index: a
minimal perfect hash maps each of its document ids to a slot of its own, which
stores a fingerprint of the id and the place of the document. A lookup computes a
slot, compares the fingerprint and reads the ids there, however many documents
the segment holds.

Files lie in ``<path>/data``, written and committed by Spark, so any store that
Spark reaches will do. ``<path>/segments`` lists the segments with their ranges of
document ids and the number of tokens before each.

Defined results for odd rows: a NULL text counts as empty, and an empty document
is its end token alone; rows that repeat a document id all have their place in
the files, and a lookup finds the first; rows without a document id come first
and can't be looked up; an empty table gives a folder without segments.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.llm.tokens import encode

MAGIC = b"TOKSEG01"
#: Bytes per id, then documents, documents without id, distinct ids, tokens, and levels of the hash.
HEADER = struct.Struct("<8s6Q")
SEGMENT_TOKENS = 2_000_000
PARTITION_BYTES = 16_000_000


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit hash of integer keys, a different one for each level."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps each of a set of distinct keys to its own number below the size of the set.

    At each level, the keys that are alone at their place in a bit array stay
    there, and the others go on to the next level. A key's number is the count of
    occupied places before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = np.split(np.cumsum(np.concatenate([np.zeros(1, np.int64), *levels])), np.cumsum([len(x) for x in levels])) if levels else []

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            size = -(-len(keys) * 3 // 2 // 64) * 64
            at = (mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; -1 for keys that are certainly not of the set, any number for the others outside it."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = (mixed(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            found[open_[hit]] = ranks[at[hit]]
            open_ = open_[~hit]
        return found


class Segment:
    """One segment, read from the bytes of a file from ``at`` on; ``end`` is where the next one starts."""

    def __init__(self, raw: bytes, at: int = 0):
        magic, width, self.n_docs, self.n_null, n_keys, self.n_tokens, n_levels = HEADER.unpack_from(raw, at)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        self._at = at + HEADER.size
        take = lambda kind, n: (np.frombuffer(raw, kind, n, self._at), setattr(self, "_at", self._at + n * np.dtype(kind).itemsize))[0]
        self.ids = take(f"<u{width}", self.n_tokens)
        self.keys = take("<i8", self.n_docs)
        self.bounds = take("<i8", self.n_docs + 1)
        self.prints = take("<u4", n_keys)
        self.places = take("<u4", n_keys)
        sizes = take("<i8", n_levels)
        self.hash = PerfectHash([np.unpackbits(take("u1", size // 8)).astype(bool) for size in sizes])
        self.end = self._at + 1  # Spark's writer ends each record with a newline

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each document id in the segment, -1 where it isn't there.

        The fingerprint turns away nearly all foreign ids, the stored id the rest.
        """
        slots = self.hash.numbers(keys)
        at = np.flatnonzero(slots >= 0)
        at = at[self.prints[slots[at]] == mixed(keys[at], 63).astype(np.uint32)]
        places = self.places[slots[at]].astype(np.int64)
        same = self.keys[places] == keys[at]
        found = np.full(len(keys), -1, np.int64)
        found[at[same]] = places[same]
        return found

    def document(self, place: int) -> np.ndarray:
        return self.ids[self.bounds[place] : self.bounds[place + 1]]


def segment_bytes(keys: list[int | None], documents: list[np.ndarray]) -> bytes:
    """The bytes of a segment of documents in ascending order of their ids, those without id first."""
    ids = np.concatenate(documents)
    width = 2 if ids.max() < 1 << 16 else 4
    n_null = sum(k is None for k in keys)
    stored = np.array([k or 0 for k in keys], np.int64)
    distinct, first = np.unique(stored[n_null:], return_index=True)
    index = PerfectHash.of(distinct)
    slots = index.numbers(distinct)
    prints, places = np.empty(len(distinct), "<u4"), np.empty(len(distinct), "<u4")
    prints[slots] = mixed(distinct, 63).astype(np.uint32)
    places[slots] = first + n_null
    parts = [ids.astype(f"<u{width}"), stored, np.cumsum([0, *map(len, documents)]), prints, places,
             np.array([len(x) for x in index.levels], np.int64), *map(np.packbits, index.levels)]
    header = HEADER.pack(MAGIC, width, len(keys), n_null, len(distinct), len(ids), len(index.levels))
    return header + b"".join(x.tobytes() for x in parts)


def segments_of(raw: bytes) -> Iterator[Segment]:
    """The segments of one file."""
    at = 0
    while at < len(raw):
        segment = Segment(raw, at)
        at = segment.end
        yield segment


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes the token ids of all documents, each followed by ``end_id``, in ascending order of ``doc_id``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([segment_bytes(keys, documents)], pa.binary())], names=["segment"])

        keys, documents, size = [], [], 0
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for at, encoded in encode(batch.column("text").to_pylist(), tokenizer, end_id):
                keys += names[at : at + len(encoded)]
                documents += encoded
                size += sum(map(len, encoded))
                if size >= SEGMENT_TOKENS:
                    yield full()
                    keys, documents, size = [], [], 0
        if keys:
            yield full()

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.select("doc_id", "text").repartitionByRange(max(1, ceil(total / PARTITION_BYTES)), "doc_id").sortWithinPartitions("doc_id")
    # Spark's text writer passes bytes on as they are.
    ordered.mapInArrow(pack, "segment binary").select(F.col("segment").cast("string")).write.text(f"{path}/data")
    list_segments(docs.sparkSession, path).write.parquet(f"{path}/segments")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/data").select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def list_segments(spark: SparkSession, path: str) -> DataFrame:
    """(file, segment, first_id, last_id, n_docs, n_tokens, start), ``start`` being the tokens in all segments before."""

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file, raw in zip(batch["file"], batch["content"]):
                for k, s in enumerate(segments_of(raw)):
                    named = s.keys[s.n_null :]
                    rows.append((file, k, int(named[0]) if len(named) else None, int(named[-1]) if len(named) else None, s.n_docs, s.n_tokens))
            yield pd.DataFrame(rows, columns=["file", "segment", "first_id", "last_id", "n_docs", "n_tokens"]).astype({"first_id": "Int64", "last_id": "Int64"})

    found = _files(spark, path).mapInPandas(headers, "file string, segment int, first_id long, last_id long, n_docs long, n_tokens long")
    in_order = Window.orderBy("file", "segment")  # one row for each SEGMENT_TOKENS tokens at most
    return found.withColumn("start", F.sum("n_tokens").over(in_order) - F.col("n_tokens"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, raw in zip(batch.column("file").to_pylist(), batch.column("content")):
                for k, s in enumerate(segments_of(raw.as_buffer())):
                    # Ids that occur once are read through the index, the others in their stored order.
                    places = np.arange(s.n_docs)
                    single = np.flatnonzero(np.concatenate([s.keys[1:] != s.keys[:-1], [True]]) & np.concatenate([[True], s.keys[1:] != s.keys[:-1]]) & (places >= s.n_null))
                    places[single] = s.find(s.keys[single])
                    for part in range(0, s.n_docs, 2000):
                        at = places[part : part + 2000]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(s.keys[part : part + 2000], mask=np.arange(part, part + len(at)) < s.n_null),
                            pa.array([file] * len(at)), pa.array(np.full(len(at), k, np.int32)),
                            pa.array(s.bounds[at]), pa.array(s.bounds[at + 1] - s.bounds[at]),
                            pa.array([s.document(i).astype("<u4").tobytes() for i in at], pa.binary()),
                        ], names=["doc_id", "file", "segment", "place", "n_tokens", "ids"])

    rows = _files(spark, path).mapInArrow(documents, "doc_id long, file string, segment int, place long, n_tokens long, ids binary")
    starts = spark.read.parquet(f"{path}/segments").select("file", "segment", "start")
    return rows.join(F.broadcast(starts) if starts.count() <= 100_000 else starts, ["file", "segment"]).select(
        "doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids")


def find_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """(doc_id, ids) of some documents; only files whose id range can hold one of them are read."""
    wanted = np.array(sorted(set(doc_ids)), np.int64)
    segments = spark.read.parquet(f"{path}/segments")
    near = F.exists(F.array(*[F.lit(int(i)) for i in wanted]), lambda i: i.between(F.col("first_id"), F.col("last_id")))
    files = [r.file for r in segments.where(near).select("file").distinct().collect()] if len(wanted) else []

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(int(key), s.document(place).astype("<u4").tobytes())
                    for raw in batch["content"] for s in segments_of(raw) for key, place in zip(wanted, s.find(wanted)) if place >= 0]
            yield pd.DataFrame(rows, columns=["doc_id", "ids"])

    return _files(spark, path).where(F.col("file").isin(files)).mapInPandas(probe, "doc_id long, ids binary").dropDuplicates(["doc_id"])
