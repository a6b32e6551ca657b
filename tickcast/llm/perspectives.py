"""Renders a conversation once from the view of each participant.

For each participant, the dialogue becomes a training text in which that speaker
is the assistant and all others are users under their own names. Masks mark the
characters to train on: what the assistant says, and the mark that ends its turn.
System messages belong to nobody and are rendered as such in every view.

Conversations of more than ``PART_MESSAGES`` messages are cut into parts of that
many, so that no text or task grows with a conversation. Every participant gets a
view of every part, also of those in which they are silent: a participant's parts,
joined in order, are the whole dialogue. ``<|`` and ``|>`` inside messages and names
are taken apart by a space, so that only the marks added here are marks.

Defined results for odd rows: turns without a number come last; messages with
equal turn numbers are in order of their speakers; a NULL text is an empty
message; a NULL speaker is called "unknown"; repeated rows are repeated messages;
a conversation without any speaker but the system gives no text; an empty table gives an
empty one. Other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickcast.session import written_copy

PART_MESSAGES = 512
SYSTEM = "system"
END = "<|end|>\n"


def numbered(messages: DataFrame) -> DataFrame:
    """``messages`` with ``number``, their place in their conversation from 0 on.

    All messages are sorted together, so a conversation may spread over many
    tasks; the counts of the tasks before give the number at which each starts.
    """
    # Equal messages are told apart by their place in the table, or they would all sort into one task.
    keys = ["conv_id", "unnumbered", "turn", "speaker", "digest", "row"]
    rows = messages.withColumn("digest", F.xxhash64("content")).withColumn("row", F.monotonically_increasing_id())
    # The identifier counts up within each sorted task, whose own number is in the upper bits.
    ordered = written_copy(rows.orderBy(*keys).withColumn("at", F.monotonically_increasing_id()), "ordered-messages")
    ordered = ordered.withColumn("task", F.shiftright("at", 33))
    runs = ordered.groupBy("conv_id", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("task")) - F.col("n")
    runs = runs.select("conv_id", "task", (before - F.col("first")).alias("shift"))
    return ordered.alias("m").join(runs.alias("r"), F.col("m.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("m.task") == F.col("r.task"))).select(
        *[f"m.{c}" for c in messages.columns], (F.col("m.at") + F.col("r.shift")).alias("number"))


def in_parts(messages: DataFrame) -> DataFrame:
    """``messages`` with ``part`` and ``number``; rows without a number name the speakers of a long conversation in each part."""
    sizes = messages.groupBy("conv_id").count().where(F.col("count") > PART_MESSAGES)
    long = written_copy(sizes.select(F.col("conv_id").alias("long_id")), "long-conversations")
    whole = lambda rows: rows.select("*", F.lit(0).cast("long").alias("part"), F.lit(0).cast("long").alias("number"))
    if long.isEmpty():
        return whole(messages)
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    cut = written_copy(numbered(messages.join(long, is_long, "left_semi")), "numbered-messages")
    cut = cut.withColumn("part", F.floor(F.col("number") / PART_MESSAGES))
    # One message of each speaker stands for them in the parts where they are silent.
    speakers = cut.where(F.col("speaker") != SYSTEM).groupBy("conv_id", "speaker").agg(F.max("part").alias("last"))
    last = cut.groupBy("conv_id").agg(F.max("part").alias("parts"))
    present = speakers.alias("s").join(last.alias("l"), F.col("s.conv_id").eqNullSafe(F.col("l.conv_id"))).select(
        "s.conv_id", "s.speaker", F.explode(F.sequence(F.lit(0).cast("long"), "l.parts")).alias("part"))
    return whole(messages.join(long, is_long, "left_anti")).unionByName(cut).unionByName(present, allowMissingColumns=True)


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, part, participant, text, masks, n_turns); ``masks`` are (start, length) in characters of ``text``."""
    # Marks inside a message would end it early, so their opening is taken apart.
    content = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |"))
    messages = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).isNull().alias("unnumbered"), F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"), content.alias("content"))
    message = F.when(F.col("number").isNotNull(), F.struct("number", "unnumbered", "turn", "speaker", "content"))
    parts = in_parts(messages).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(message)).alias("messages"), F.collect_set(F.when(F.col("speaker") != SYSTEM, F.col("speaker"))).alias("speakers"))
    views = parts.withColumn("participant", F.explode("speakers"))

    def head(m: Column) -> Column:
        name = F.replace(m["speaker"], F.lit("|>"), F.lit("| >"))
        return (F.when(m["speaker"] == F.col("participant"), F.lit("<|assistant|>\n"))
                .when(m["speaker"] == SYSTEM, F.lit("<|system|>\n"))
                .otherwise(F.concat(F.lit("<|user "), name, F.lit("|>\n"))))

    def add(state: Column, m: Column) -> Column:
        head_length, body = F.length(head(m)), F.length(m["content"]) + len(END)
        span = F.struct((state["at"] + head_length).alias("start"), body.alias("length"))
        spans = F.when(m["speaker"] == F.col("participant"), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + head_length + body).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return views.select(
        "conv_id", "part", "participant",
        F.array_join(F.transform("messages", lambda m: F.concat(head(m), m["content"], F.lit(END))), "").alias("text"),
        F.aggregate("messages", start, add, lambda s: s["spans"]).alias("masks"),
        F.size("messages").alias("n_turns"),
    )
