"""Finds stretches of text that repeat with a period, and cuts them to one period.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that holds at least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words and
that no neighbouring word extends: a loop of a generator, a menu printed again and
again, a word that a stuck key repeats.

The words of a document are compressed to a grammar by Re-Pair: pairs of symbols
that occur most often are replaced by a new symbol, round after round. Each symbol
then stands for a stretch of text, cut in two where its halves meet. A run lies
across the cut of the smallest symbol that contains it. So the runs across a cut
are searched once for each symbol, however often it occurs, and then hold at every
place where the symbol was put in; of overlapping finds with one period the longest
is the run. Pairs of words that occur once in a document lie in no run. They split
it before it is compressed, so that ordinary prose costs one pass.

A document is handled whole, in time that grows hardly faster than its length, and
nothing is shuffled.

Defined results for odd rows: a NULL or empty text has no runs and an empty
collapsed text; repeated rows are handled each on their own; an empty table gives
an empty one. Other columns pass through, unless they carry the name of an added one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MIN_WORDS = 24
MIN_PERIODS = 3

_SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)


def match_lengths(x: list[int]) -> np.ndarray:
    """For each position of ``x``, how many of the items from there on equal those from the start on."""
    n, found = len(x), [0] * len(x)
    left = right = 0
    for i in range(1, n):
        if i < right:
            known = found[i - left]
            if known < right - i:
                found[i] = known
                continue
        else:
            right = i
        left = i
        while right < n and x[right] == x[right - left]:
            right += 1
        found[i] = right - left
    return np.array(found, np.int64)


def _periods_after(x: list[int], cut: int) -> np.ndarray:
    """Rows (start, end, period) of runs that hold a whole period right after the cut."""
    n = len(x)
    period = np.arange(1, n - cut + 1)
    onwards = np.append(match_lengths(x[cut:])[1:], 0)
    backwards = match_lengths(x[:cut][::-1] + [-1] + x[::-1])[n + 1 - period]
    length = backwards + period + onwards
    at = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    return np.stack([cut - backwards, cut + period + onwards, period], axis=1)[at]


def runs_across(x: list[int], cut: int) -> np.ndarray:
    """Rows (start, end, period) of the runs within ``x`` that touch words on both sides of the cut.

    A run of three periods has one and a half of them on one side of the cut, so
    it holds a whole period right after or right before it.
    """
    after = _periods_after(x, cut)
    before = _periods_after(x[::-1], len(x) - cut)
    found = np.concatenate([after, np.stack([len(x) - before[:, 1], len(x) - before[:, 0], before[:, 2]], axis=1)])
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)  # multiples of a period cover the same stretch: the smallest counts
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[new]


def grammar(words: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """The symbols of the Re-Pair grammar of ``words``: (starts of all places, words up to the cut, words in all).

    Pairs that can't overlap each other are replaced in one round. What is left
    when no pair occurs twice is joined two by two up to a single symbol.
    """
    symbols, n_symbols = words, int(words.max()) + 1
    starts, sizes = np.arange(len(words)), np.ones(len(words), np.int64)
    while len(symbols) > 1:
        codes, kind, counts = np.unique(symbols[:-1] * n_symbols + symbols[1:], return_inverse=True, return_counts=True)
        repeated = counts > 1
        if repeated.any():
            left, right = codes // n_symbols, codes % n_symbols
            rank = np.empty(len(codes), np.int64)
            rank[np.lexsort((codes.astype(np.uint64) * _SCRAMBLE, -counts))] = np.arange(len(codes))
            as_left, as_right = np.full(n_symbols, len(codes)), np.full(n_symbols, len(codes))
            np.minimum.at(as_left, left, rank)
            np.minimum.at(as_right, right, rank)
            chosen = repeated & (rank <= as_right[left]) & (rank <= as_left[right])
            at = np.flatnonzero(chosen[kind])
            # In a row of one symbol pairs overlap: every other one is replaced.
            row = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - row) % 2 == 0]
            kind = kind[at]
        else:
            at = np.arange(0, len(symbols) - 1, 2)
            kind = at
        order = np.argsort(kind, kind="stable")
        bounds = np.flatnonzero(np.diff(kind[order], prepend=-1, append=-1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            place = at[order[a]]
            yield starts[at[order[a:b]]], int(sizes[place]), int(sizes[place] + sizes[place + 1])
        sizes[at] += sizes[at + 1]
        symbols = symbols.copy()
        symbols[at] = n_symbols + kind
        symbols, starts, sizes = (np.delete(x, at + 1) for x in (symbols, starts, sizes))
        used, symbols = np.unique(symbols, return_inverse=True)  # numbered anew, so that two fit in one integer
        n_symbols = len(used)


def _stretches(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches, long enough for a run, in which every pair of neighbours occurs twice."""
    todo = [(0, len(words))]
    while todo:
        start, end = todo.pop()
        if end - start < MIN_WORDS:
            continue
        pairs = words[start : end - 1] * _SCRAMBLE + words[start + 1 : end]
        order = np.argsort(pairs)
        same = pairs[order[1:]] == pairs[order[:-1]]
        twice = np.zeros(len(pairs) + 2, bool)
        twice[1 + order[1:][same]] = twice[1 + order[:-1][same]] = True
        edges = np.flatnonzero(twice[1:] != twice[:-1]).reshape(-1, 2) + [0, 1]
        if len(edges) == 1 and edges[0, 1] - edges[0, 0] == end - start:
            yield start, end
        else:
            todo += [(start + a, start + b) for a, b in edges.tolist() if b - a >= MIN_WORDS]


def find_runs(words: list[bytes]) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, by start and period."""
    found = [np.empty((0, 3), np.int64)]
    if len(words) >= MIN_WORDS:
        for start, end in _stretches(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)):
            numbers: dict[bytes, int] = {}
            ids = [numbers.setdefault(w, len(numbers)) for w in words[start:end]]
            for places, cut, size in grammar(np.array(ids)):
                if size >= MIN_WORDS:
                    across = runs_across(ids[places[0] : places[0] + size], cut)
                    shifted = np.repeat(across, len(places), axis=0)
                    shifted[:, :2] += np.tile(places + start, len(across))[:, None]
                    found.append(shifted)
    runs = np.concatenate(found)
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    # Per period, a find inside an earlier one is a part of the same run.
    reach = runs[:, 1] + runs[:, 2] * (len(words) + 1)
    runs = runs[reach > np.concatenate([[-1], np.maximum.accumulate(reach)[:-1]])] if len(runs) else runs
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, 1] -= runs[:, 0]
    return runs


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by spaces, without those that any run contains after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)] if len(runs) else words)


def _batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [pa.field(n, pa.int64()) for n in ("start", "length", "period")]
    for batch in found:
        texts = batch.column("text")
        kept = [(f.name, batch.column(i)) for i, f in enumerate(batch.schema) if f.name != "text"]
        runs, counts, n_words, short = [np.empty((0, 3), np.int64)], [], [], []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            runs.append(find_runs(words))
            counts.append(len(runs[-1]))
            n_words.append(len(words))
            short.append(collapsed(words, runs[-1]).decode())
        columns = np.concatenate(runs)
        lists = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *counts]), pa.int32()), pa.StructArray.from_arrays([pa.array(columns[:, i]) for i in range(3)], fields=fields))
        yield pa.RecordBatch.from_arrays(
            [c for _, c in kept] + [pa.array(n_words, pa.int64()), lists, pa.array(short, pa.string())],
            names=[n for n, _ in kept] + ["n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document all columns but the text, ``n_words``, ``runs`` and the ``collapsed`` text.

    ``runs`` are (start, length, period) in words from 0 on, by start and period.
    """
    rows = docs.drop("n_words", "runs", "collapsed")
    added = StructType.fromDDL("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return rows.mapInArrow(_batches, StructType(rows.drop("text").schema.fields + added.fields))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document how many runs it has, the one with most periods, and hashes of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one of the smallest period.
    """
    found = periodic_runs(docs.select("doc_id", "text"))
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    top = F.aggregate("runs", none, lambda best, r: F.when(more(best, r), r).otherwise(best))
    listed = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
