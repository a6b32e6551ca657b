"""The operators of this package over a folder of corpus tables.

Each function takes the session and the folder and applies one operator to its
whole table, with the parameters used in production.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm import embedding_dedup, line_dedup, mixing, packing, perspectives, pseudonyms, quality, quality_classifier, simhash, suffix_dedup, token_files
from tickcast.llm.tables import corpus_table
from tickcast.llm.tokens import tokenizer_path
from tickcast.session import shared_dir, written_copy


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal embeddings among those with equal labels, and the one kept of each."""
    return embedding_dedup.near_duplicates(corpus_table(spark, tables_dir, "embeddings"), threshold=0.93)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that occur elsewhere."""
    found = suffix_dedup.drop_repeated_passages(corpus_table(spark, tables_dir, "documents"), length=400)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a training text for each of its participants."""
    return perspectives.perspectives(corpus_table(spark, tables_dir, "conversations"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1,024."""
    docs = corpus_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    digest = written_copy(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(digest, digest.count())


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as token-id files and reports what they hold of each document."""
    path = shared_dir(spark, "token-files")
    token_files.write_token_files(corpus_table(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(corpus_table(spark, tables_dir, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix(corpus_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return line_dedup.drop_shared_lines(corpus_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_removed_lines")


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with format-preserving pseudonyms in place of personal data."""
    # Who knows the key can undo the pseudonyms: without one of the user's, each run makes a secret one.
    key = spark.conf.get("spark.tickcast.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymize(corpus_table(spark, tables_dir, "documents"), key).select("doc_id", "text", "n_pseudonyms")


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measurements of all documents, the rules they fail, and the policy's verdict."""
    ledger = quality.rule_ledger(corpus_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), "failed_rules")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learnt quality score of every document; a fifth of the labels, by their ids, is held out to judge it."""
    docs, labels = (corpus_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality_classifier.fit(docs, labels.where(~held_out))
    scored = quality_classifier.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
