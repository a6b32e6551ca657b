"""Turns a raw document table into packed training sequences.

Five stages follow each other. Each gets the documents that the one before it
kept, and its result is written as Parquet and read again, so a lost executor or
a stopped run costs one stage at most. All stages but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.llm import line_dedup, mixing, packing, quality, simhash
from tickcast.llm.tokens import tokenizer_path
from tickcast.session import written_copy


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    return quality.keep_passing(docs)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that many sources share."""
    return line_dedup.without_shared_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents so that sources have their shares of words; some come more than once."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    pieces = written_copy(packing.token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2), "pieces")
    return packing.pack(pieces, pieces.count())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", strip_shared_lines),
    ("near-duplicates", drop_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written_copy(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
