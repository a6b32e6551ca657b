"""Removes boilerplate lines that many distinct sites share.

A line counts by how many sites carry it, not by how often it occurs, so that a
page's own refrain stays and a licence notice or menu goes. Per line hash, the
sites are gathered in HyperLogLog sketches that merge by aggregation. Where the
estimate lies so near the threshold that the sketch's error could decide, the
distinct sites are counted exactly. The first document that carries such a line
(by id) keeps it, so that no text vanishes from the corpus altogether.

Lines are the parts of a text between newlines; white space around them does not
count in comparisons, and lines without any other character are never removed.

Defined results for odd rows: a NULL text stays NULL; documents without a site
share one unnamed site; documents that repeat an id are treated as one document
that holds the lines of all; documents without an id never keep a shared line; an
empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.tables import held, released
from tickcast.session import written_copy

SKETCH_LG_K = 10
#: Five standard errors of a HyperLogLog sketch with 2^SKETCH_LG_K registers.
MARGIN = 5 * 1.04 / (1 << SKETCH_LG_K) ** 0.5
BLANKS = " \t\n\x0b\x0c\r"


def line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it; NULL for a blank line."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(bare != "", F.xxhash64(bare))


def document_lines(docs: DataFrame, site: str) -> DataFrame:
    """(doc_id, site, line) with the hash of every line that isn't blank."""
    return (
        docs.select("doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.explode(F.split("text", "\n")).alias("line"))
        .select("doc_id", "site", line_hash(F.col("line")).alias("line"))
        .where("line is not null")
    )


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first_doc) for every line hash that at least ``min_sites`` distinct sites carry."""
    spread = lines.groupBy("line").agg(F.min("doc_id").alias("first_doc"), F.hll_sketch_agg("site", SKETCH_LG_K).alias("sketch")).select(
        "line", "first_doc", F.hll_sketch_estimate("sketch").alias("sites")).where(F.col("sites") >= min_sites * (1 - MARGIN))
    spread = written_copy(spread, "line-spread")
    sure = F.col("sites") > min_sites * (1 + MARGIN)
    near = lines.join(spread.where(~sure), "line").groupBy("line", "first_doc", "site").count()
    exact = near.groupBy("line", "first_doc").count().where(F.col("count") >= min_sites)
    return spread.where(sure).select("line", "first_doc").unionAll(exact.select("line", "first_doc"))


def without_shared_lines(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """``docs`` without boilerplate lines; ``n_chars``, where there is one, follows the shorter text."""
    names = ("doc_id", "text", site)
    stripped = released(drop_shared_lines(held(docs, *names), min_sites, site), docs.columns, *names)
    return stripped.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else stripped


def drop_shared_lines(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """``docs`` without boilerplate lines, and ``n_removed_lines`` with how many each document lost."""
    docs = docs.drop("n_removed_lines")
    lines = written_copy(document_lines(docs, site), "document-lines")
    shared = shared_lines(lines, min_sites)
    removals = (
        lines.join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
        .groupBy("doc_id").agg(F.collect_set("line").alias("removed"))
    )
    all_lines = F.split("d.text", "\n")
    stays = lambda line: ~F.coalesce(F.array_contains("r.removed", line_hash(line)), F.lit(False))
    left = F.when(F.col("r.removed").isNotNull(), F.filter(all_lines, stays))
    return docs.alias("d").join(removals.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")), "left").select(
        *[(F.coalesce(F.array_join(left, "\n"), "d.text") if c == "text" else F.col(f"d.`{c}`")).alias(c) for c in docs.columns],
        F.coalesce(F.size(all_lines) - F.size(left), F.lit(0)).alias("n_removed_lines"),
    )
