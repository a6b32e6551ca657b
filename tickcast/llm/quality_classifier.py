"""Scores the quality of texts with a linear model over hashed word n-grams.

A text becomes a sparse vector: its words and its pairs of neighbouring words are
hashed into ``1 << BITS`` places, their counts damped and the vector scaled to
length one. A run of letters or digits is a word, and so is a run of other signs,
so that signs stuck to a word don't hide it; all pairs of equal words are one
n-gram, so that a repeated word shows even if it was never seen. A logistic regression over
these vectors is trained with follow-the-regularised-leader updates, which keep a
learning rate for every place and leave places without evidence at exactly zero.
A score is the sparse dot product of a text with the weights.

Training reads at most ``MAX_EXAMPLES`` labelled texts, chosen by a hash of their
ids, so its time and memory have a bound whatever the size of the corpus. The
model has a fixed size; every text is then scored where it lies, without a shuffle.

Defined results for odd rows: a NULL or empty text gets the score of the model's
constant alone; a label that is NULL or belongs to no text is not learnt from;
texts that repeat an id each count as an example; without any example all scores
are 0.5; an empty table gives an empty one. Other columns pass through unless
they are named ``score``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 18
MAX_EXAMPLES = 16_384
EPOCHS = 6
#: Learning rate, its smoothing, and the penalties on the size and the square of weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
#: The place of the constant, after those of the n-grams.
CONSTANT = 1 << BITS
#: Hash of every pair of equal words: what matters there is that a word repeats, not which.
REPEAT = np.uint64(0xD1B54A32D192ED03)

_WORDS = re.compile(r"\w+|[^\w\s]+")


def vector(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text's words and word pairs, and their values; the constant comes last."""
    words = _WORDS.findall(text or "")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = np.where(hashes[:-1] == hashes[1:], REPEAT, (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[1:])
    places, counts = np.unique(np.concatenate([hashes, pairs]) >> np.uint64(64 - BITS), return_counts=True)
    values = np.sqrt(counts)
    values /= max(1.0, np.sqrt((values**2).sum()))
    return np.append(places.astype(np.int32), np.int32(CONSTANT)), np.append(values, 1.0).astype(np.float32)


def train(examples: Iterable[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights learnt from (places, values, label) by follow-the-regularised-leader updates."""
    examples = list(examples)
    gradients = np.zeros(CONSTANT + 1)  # sums of gradients, less what the weights already answer to
    squares = np.zeros(CONSTANT + 1)
    for _ in range(epochs):
        for places, values, label in examples:
            total, square = gradients[places], squares[places]
            w = -np.sign(total) * np.maximum(np.abs(total) - L1, 0) / ((BETA + np.sqrt(square)) / ALPHA + L2)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            gradients[places] = total + gradient - (np.sqrt(square + gradient**2) - np.sqrt(square)) / ALPHA * w
            squares[places] = square + gradient**2
    weights = -np.sign(gradients) * np.maximum(np.abs(gradients) - L1, 0) / ((BETA + np.sqrt(squares)) / ALPHA + L2)
    return weights.astype(np.float32)


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str | None, int]]:
    for batch in batches:
        yield from zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_examples: int = MAX_EXAMPLES) -> np.ndarray:
    """The weights of a model that tells texts labelled 1 from those labelled 0.

    ``labels`` holds doc_id and the column ``label``. The examples are those with
    the lowest hashes of their ids. One task learns from them in that order; only
    the weights, whose number is fixed, reach the driver.
    """
    key = F.xxhash64("doc_id")
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"), key.alias("key"))
        .orderBy("key", "doc_id", "label").limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_examples short rows

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Where ids repeat there may be more texts than labels chosen; the first ones count.
        weights = train((*vector(text), y) for text, y in islice(_texts(batches), max_examples))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], names=["weights"])

    in_order = examples.repartition(1).sortWithinPartitions("key", "doc_id", F.xxhash64("text"), "label").select("text", "label")
    learnt = in_order.mapInArrow(learn, "weights binary").first()  # no row where Spark sees that there are no examples
    return np.frombuffer(learnt["weights"], np.float32) if learnt else train([])


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per document all columns but the text, and ``score``: how likely its label is 1, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.drop("score")

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in found:
            sums = np.array([w[places] @ values for places, values in map(vector, batch.column("text").to_pylist())], np.float64)
            kept = [(f.name, batch.column(i)) for i, f in enumerate(batch.schema) if f.name != "text"]
            yield pa.RecordBatch.from_arrays(
                [c for _, c in kept] + [pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))], names=[n for n, _ in kept] + ["score"])

    return rows.mapInArrow(batches, rows.drop("text").schema.add("score", "double"))
