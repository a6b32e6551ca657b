"""Reads the corpus tables that the operators of this package work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet`` with its declared columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def held(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with the columns ``names`` as they are and all others in the struct ``others``, so that no other name can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*names, F.struct(F.lit(None).alias("none"), *others).alias("others"))


def released(rows: DataFrame, columns: list[str], *names: str) -> DataFrame:
    """The ``columns`` of a table that went through :func:`held`."""
    return rows.select(*[F.col(c if c in names else f"others.`{c}`").alias(c) for c in columns])
