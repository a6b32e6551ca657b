"""Mixes document sources to target weights by an exact cut in a random order.

Every document gets a hash-random key. Within a source, documents stand in the
order of their keys, and the source's budget in words decides how far down that
order the mix reads: whole passes over the source first, then documents up to
the point where the rest of the budget is spent. The keys are dealt into equal
ranges; sums per range and their running totals show in which range the cut
falls, and only that range is put in order. So no source, however large, is
sorted or summed in one task, and the texts are never shuffled: each document is
compared with its source's cut where it is read.

Defined results for odd rows: a NULL text has size 0; documents without a source
form a source of their own; rows that repeat or lack an id have keys of their own
by their texts, and only rows equal in both are taken together; a source without words gets the target 0; an empty table gives none.
Only ``doc_id``, ``text`` and ``source`` are read, other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.llm.tables import held, released
from tickcast.session import written_copy

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
RANGE_ROWS = 4096
KEY_SPAN = 1 << 40


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key(seed: int) -> Column:
    """A document's place in its source's random order, the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(KEY_SPAN))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its words and target.

    Sources in code-point order, NULL last, weigh 1, 2, 3, repeating. They share
    the words of all documents by weight, but none gets more than ``MAX_REPEATS``
    times its own; the excess goes to the others by weight. With the sources in
    order of cap over weight, those at their cap are the first ones, and the
    first source that stays below its cap sets the level for all after it. The
    windows here run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    by_cap = Window.orderBy("cap_level", "rank")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        per_source.withColumn("rank", rank)
        .withColumn("weight", (F.col("rank") - 1) % 3 + 1)
        .withColumn("cap", (MAX_REPEATS * F.col("source_size")).cast("double"))
        .withColumn("cap_level", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onwards))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("cap_level"), F.struct("cap_level", "rank", "level"))).over(everything)["level"])
        .withColumn("target", F.least(F.col("cap"), F.col("weight") * F.coalesce("level", F.lit(float("inf")))))
        .select("source", "source_size", "source_rows", "target")
    )


def source_cuts(sizes: DataFrame) -> DataFrame:
    """Per source the target, the whole passes and the place in the random order where the last pass ends.

    ``sizes`` holds doc_id, source, size and key. A document belongs to the last
    pass if the budget reaches at least its middle: the words taken then miss
    the target by half a document at most.
    """
    targets = source_targets(sizes)
    targets = (
        targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("n_ranges", F.ceil(F.col("source_rows") / RANGE_ROWS))
    )
    targets = written_copy(targets, "mix-targets")
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    ranged = sizes.alias("s").join(targets.alias("t"), same_source).select(
        "s.*", "t.rest", F.floor(F.col("key") * F.col("n_ranges") / KEY_SPAN).alias("range"))
    sums = ranged.groupBy("source", "range", "rest").agg(F.sum("size").alias("range_size"))
    in_order = Window.partitionBy("source").orderBy("range")
    started = sums.withColumn("start", F.sum("range_size").over(in_order) - F.col("range_size"))
    cut_range = started.where(F.col("start") <= F.col("rest")).groupBy("source").agg(F.max_by(F.struct("range", "start"), "range").alias("at"))
    inside = ranged.alias("s").join(cut_range.alias("t"), same_source & (F.col("s.range") == F.col("t.at.range")))
    by_key = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
    last_taken = (
        inside.select("s.*", "t.at.start")
        .withColumn("end", F.col("start") + F.sum("size").over(by_key))
        .where(F.col("end") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("source").agg(F.max(F.struct("key", "doc_id")).alias("last"))
    )
    return (
        targets.alias("t").join(cut_range.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
        .join(last_taken.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
        .select("t.source", "t.source_size", "t.target", "t.passes", "t.n_ranges",
                F.coalesce("c.at.range", F.lit(-1)).alias("cut_range"), F.col("l.last").alias("cut"))
    )


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes it."""
    key = random_key(seed)
    sizes = written_copy(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")), "mix-sizes")
    cuts = written_copy(source_cuts(sizes), "mix-cuts")
    added = ("size", "source_size", "target", "copies")
    rows = docs.drop(*added)
    position = F.floor(key * F.col("c.n_ranges") / KEY_SPAN)
    in_last_pass = (position < F.col("c.cut_range")) | (
        (position == F.col("c.cut_range")) & F.coalesce(F.struct(key.alias("key"), F.col("doc_id")) <= F.col("c.cut"), F.lit(False)))
    return rows.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source"))).select(
        "d.*",
        *([word_count(F.col("d.text")).alias("size")] if "text" in rows.columns else []),
        "c.source_size", "c.target",
        (F.col("c.passes") + in_last_pass.cast("long")).alias("copies"),
    )


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its columns unchanged."""
    names = ("doc_id", "text", "source")
    taken = mix(held(docs, *names), seed).where("copies > 0")
    return released(taken.select(*names, "others", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs.columns, *names)
