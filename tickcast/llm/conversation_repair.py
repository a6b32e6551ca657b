"""Repairs conversations whose messages break the order of speakers, at the least cost.

A conversation should hold an optional system message and then any number of
exchanges of a user and an assistant. Messages may be kept, given another role,
deleted, or put in empty, each at a price (``DELETE``, ``REROLE``, ``INSERT``).
Blank messages and repeated ones have to go; one that breaks off may stay at the
price ``KEEP_TRUNCATED``. Of all cheapest repairs the one whose audit, the initials
of its edits in order, comes first in the alphabet is chosen.

Each way to repair the messages so far is one whole number: its upper digits are
the cost, and below them stand the letters of its audit, two octal digits for each
message with zeros for letters not used. The least number is then the cheapest
repair with the first audit, so a plain minimum over the few states that the order
of speakers can be in decides everything.

Messages are sorted once over all tasks and solved in blocks of a few hundred,
for every state that a block can begin in. What a block adds to a repair doesn't
depend on its neighbours, so a conversation of any length is put together from its
blocks' costs, and no task holds the texts of a whole conversation.

Defined results for odd rows: a NULL role or text counts as one space; messages
without a turn come first; messages with equal turns stay in the order of the
table; a NULL conversation is one of its own; a role without an initial of its own
can't be kept; an empty table gives an empty one. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.session import written_copy

DELETE, REROLE, INSERT, KEEP_TRUNCATED = 4, 3, 3, 3
#: Messages are solved in blocks of at most 2 ** BLOCK_BITS.
BLOCK_BITS = 8
BLANKS = " \t\n\x0b\x0c\r"
#: States are the initial of the last message, or empty before the first.
STATES = ("", "s", "u", "a")
ROLES = {"u": "user", "a": "assistant"}
#: The letters of an audit as octal digits, in the order of the alphabet; 0 is no letter.
LETTERS = str.maketrans({"0": "", "1": "D", "2": "I", "3": "K", "4": "R"})
#: What it takes to end a conversation in each state: the inserted roles.
ENDINGS = {"": "", "a": "", "u": "a", "s": "ua"}


def inserted_before(state: str, role: str) -> str | None:
    """The role to put in between ``state`` and a message of ``role``: empty if none is needed, None if none helps."""
    if role == "s":
        return "" if state == "" else None
    if role == "u":
        return "a" if state == "u" else ""
    return "" if state == "u" else "u"


@cache
def moves(initial: str, fault: str) -> dict[str, list[tuple[str, int, int]]]:
    """For each state, what may become of a message: (next state, cost, octal digits of its letters).

    Nothing is put in before a deleted message: after it costs the same and comes first in the alphabet.
    """
    found = {state: [(state, DELETE, 0o10)] for state in STATES}
    if fault in ("blank", "duplicate"):
        return found
    ways = [(initial, 0, 3)] if initial in ("s", "u", "a") else []
    for state in STATES:
        for role, cost, letter in ways + [("u", REROLE, 4), ("a", REROLE, 4)]:
            between = inserted_before(state, role)
            if between is not None:
                cost += KEEP_TRUNCATED * (fault == "truncated") + INSERT * len(between)
                found[state].append((role, cost, 0o20 + letter if between else letter * 8))
    return found


def solve(messages: list[tuple[str, str]], state: str) -> dict[str, int]:
    """The least number for each state that (initial, fault) messages can end in after ``state``."""
    best, top = {state: 0}, 6 * len(messages)
    for i, message in enumerate(messages, 1):
        following: dict[str, int] = {}
        ways = moves(*message)
        for before, number in best.items():
            for after, cost, letters in ways[before]:
                new = number + (cost << top) + (letters << top - 6 * i)
                if after not in following or new < following[after]:
                    following[after] = new
        best = following
    return best


def block_options(messages: list[tuple[str, str]]) -> list[tuple[str, str, int, int, str]]:
    """(state before, state after, cost, rank, letters) of the best ways through a block.

    ``rank`` orders the ways from one state by their letters.
    """
    top, found = 6 * len(messages), []
    for before in STATES:
        ways = [(number & (1 << top) - 1, number >> top, after) for after, number in solve(messages, before).items()]
        for rank, (digits, cost, after) in enumerate(sorted(ways)):
            found.append((before, after, cost, rank, f"{digits:0{top // 3}o}".translate(LETTERS)))
    return found


def choose(blocks: list[list[tuple[str, str, int, int]]]) -> list[tuple[str, str, int]]:
    """For each block of one conversation (state before, state after, roles to put in at its end) in the cheapest repair.

    ``blocks`` holds (state before, state after, cost, rank) of each in turn. The
    repairs so far are ranked by their audits. None of them is the beginning of
    another, as each has one letter besides insertions for every message; so the
    rank can stand for the audit.
    """
    best, steps = {"": (0, 0)}, []
    for options in blocks:
        ways: dict[str, tuple[int, int, int, str]] = {}
        for before, after, cost, rank in options:
            if before in best:
                new = (best[before][0] + cost, best[before][1], rank, before)
                ways[after] = min(new, ways.get(after, new))
        ranks = {way[1:3]: i for i, way in enumerate(sorted(ways.values(), key=lambda way: way[1:3]))}
        best = {after: (way[0], ranks[way[1:3]]) for after, way in ways.items()}
        steps.append(ways)
    after = min(best, key=lambda state: (best[state][0] + INSERT * len(ENDINGS[state]), best[state][1]))
    found, ending = [], len(ENDINGS[after])
    for ways in reversed(steps):
        before = ways[after][3]
        found.append((before, after, ending))
        after, ending = before, 0
    return found[::-1]


def apply_letters(first: int, state: str, initials: str, letters: str) -> Iterator[tuple[int, str | None, str]]:
    """(place, new role or None, letter) of the messages that a repaired block holds.

    Message ``i`` has place ``4 * (first + i) + 1``; those put in stand right before it, or after the last one.
    """
    i = after_last = 0
    for letter in letters:
        if letter != "D":
            role = initials[i] if letter == "K" else "a" if state == "u" else "u"
            after_last += i == len(initials)
            at = 4 * (first + i) + (letter != "I") if i < len(initials) else 4 * (first + i - 1) + 1 + after_last
            yield at, None if letter == "K" else ROLES[role], letter
            state = role
        i += letter != "I"


def faults(turns: DataFrame) -> DataFrame:
    """The messages in order: conv_id, turn, role, text, ``at`` (their place) and ``fault``.

    ``fault`` is blank, duplicate, truncated or empty. ``at`` counts up within a
    conversation, by one in each task.
    """
    space = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", "turn", space("role"), space("text")).withColumn("row", F.monotonically_increasing_id())
    in_order = rows.orderBy("conv_id", F.col("turn").asc_nulls_first(), "row").drop("row").withColumn("at", F.monotonically_increasing_id())
    rows = written_copy(in_order, "ordered-messages")
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    bare = F.btrim("text", F.lit(BLANKS))
    fault = (F.when(bare == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    return written_copy(rows.join(first, "at", "left").select(*rows.columns, fault.alias("fault")), "faulty-messages")


def _options(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for block in batch.to_pylist():
            messages = [(m["initial"], m["fault"]) for m in block["messages"]]
            initials = "".join(initial for initial, _ in messages)
            found += [(block["conv_id"], block["messages"][0]["at"], initials, *way) for way in block_options(messages)]
        yield _batch(found, OPTIONS)


def _choices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for blocks in batch.column("blocks").to_pylist():
            ways = choose([[(w["before"], w["after"], w["cost"], w["rank"]) for w in b["ways"]] for b in blocks])
            found += [(b["first"], *way) for b, way in zip(blocks, ways)]
        yield _batch(found, CHOICES)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        yield _batch([(r["conv_id"], *m) for r in rows for m in apply_letters(r["first"], r["before"], r["initials"], r["letters"])], EDITED)


OPTIONS = {"conv_id": "long", "first": "long", "initials": "string", "before": "string", "after": "string", "cost": "long", "rank": "long", "letters": "string"}
CHOICES = {"first": "long", "before": "string", "after": "string", "ending": "long"}
EDITED = {"conv_id": "long", "place": "long", "new_role": "string", "edit": "string"}
_ARROW = {"long": pa.int64(), "string": pa.string()}


def _batch(rows: list[tuple], columns: dict[str, str]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, _ARROW[t]) for v, t in zip(values, columns.values())], names=list(columns))


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def edits(messages: DataFrame) -> DataFrame:
    """The cheapest repair by blocks of :func:`faults`: conv_id, first (``at`` of the first message), initials, before, letters, cost."""
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?")
    blocks = messages.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", initial.alias("initial"), "fault"))).alias("messages"))
    options = written_copy(blocks.mapInArrow(_options, _schema(OPTIONS)), "repair-options")
    ways = options.groupBy("conv_id", "first").agg(F.collect_list(F.struct("before", "after", "cost", "rank")).alias("ways"))
    # A conversation gathers a few numbers for each block, not its messages.
    gathered = ways.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "ways"))).alias("blocks")).select("blocks")
    chosen = gathered.mapInArrow(_choices, _schema(CHOICES))
    ending = F.col("ending").cast("int")
    return options.join(chosen, ["first", "before", "after"]).select(
        "conv_id", "first", "initials", "before", F.concat("letters", F.repeat(F.lit("I"), ending)).alias("letters"),
        (F.col("cost") + INSERT * ending).alias("cost"))


def repaired(messages: DataFrame, found: DataFrame) -> DataFrame:
    """(conv_id, place, role, text, edit) of the messages that :func:`edits` of :func:`faults` leave, in order of ``place``."""
    kept = found.select("conv_id", "first", "before", "initials", "letters").mapInArrow(_edited, _schema(EDITED))
    texts = messages.select("at", F.col("role").alias("old_role"), F.col("text").alias("old_text"))
    return kept.join(texts, F.shiftright("place", 2) == F.col("at")).select(
        "conv_id", "place", F.coalesce("new_role", "old_role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("old_text")).alias("text"), "edit")


def digests(messages: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, joined by newlines, in order of ``place``.

    The hash of a text can only be built from its start on, so a conversation is
    read by one task; it is read in order, a batch at a time, and never gathered.
    """
    lines = messages.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or conversation != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield _batch(done, {"conv_id": "long", "sha256": "string"})
        if digest is not None:
            yield _batch([(current, digest.hexdigest())], {"conv_id": "long", "sha256": "string"})

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line").mapInArrow(read, "conv_id long, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost and audit of its repair, and a hash of what the repair leaves.

    ``gaps`` counts the turn numbers missing between the first and the last one,
    ``illegal`` the neighbours whose roles may not follow each other.
    """
    messages = faults(turns)
    found = written_copy(edits(messages), "repair-edits")
    turn_counts = messages.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    counts = turn_counts.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    lines = found.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "initials", "letters"))).alias("blocks"), F.sum("cost").alias("cost"))
    joined = lambda name: F.array_join(F.col(f"blocks.{name}"), "")
    pairs = F.regexp_count(joined("initials"), F.lit("(?=su|ua|au)"))
    audits = lines.select("conv_id", (F.length(joined("initials")) - 1 - pairs).cast("long").alias("illegal"), "cost", joined("letters").alias("audit"))
    same = lambda a, b: F.col(f"{a}.conv_id").eqNullSafe(F.col(f"{b}.conv_id"))
    return (
        counts.alias("c").join(audits.alias("a"), same("c", "a")).join(digests(repaired(messages, found)).alias("d"), same("c", "d"), "left")
        .select("c.*", "a.illegal", "a.cost", "a.audit", F.coalesce("d.sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
    )
