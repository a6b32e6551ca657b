"""Quality rules as a bitmask ledger.

Every document is measured once. Each rule that it fails sets one bit in
``failed_rules``; the bits and the measurements are stored together as the
ledger. Policies are versioned sets of rules: applying one, or asking what each
of its rules costs, reads the ledger's bits and never the texts again.

Words are runs of characters other than space, tab, newline, vertical tab, form
feed and carriage return. Defined results for odd rows: a NULL or empty text has
no words and fails ``few_words``; repeated rows are measured each on their own;
an empty table gives an empty ledger. Other columns of the input pass through
unless they carry a ledger column's name, in which case the ledger's wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals")

#: Rule name to bit number. Bits are never reused, so that old ledgers stay readable.
RULES = {"few_words": 0, "repeated_windows": 1, "symbols": 2, "repeated_lines": 3, "capitals": 4, "word_length": 5}

#: Policy version to the rules it enforces.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "repeated_lines", "capitals", "word_length"),
}


def rule_conditions() -> dict[str, Column]:
    """For each rule, the condition on the measurements under which a document fails it."""
    n = F.col("n_words")
    return {
        "few_words": n < 10,
        "repeated_windows": 100 * F.col("n_repeat_words") > 20 * n,
        "symbols": 10 * F.col("n_symbols") > 3 * n,
        "repeated_lines": (F.col("n_dup_lines") >= 3) & (100 * F.col("n_dup_lines") > 30 * F.col("n_lines")),
        "capitals": (F.col("n_letters") >= 40) & (2 * F.col("n_capitals") > F.col("n_letters")),
        "word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 20 * n),
    }


def repeated_window_words(words: list[bytes], width: int = WINDOW) -> int:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + h[k : k + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice).astype(np.int64)
    covered = np.cumsum(np.concatenate([starts, np.zeros(width, np.int64)]))
    covered[width:] -= covered[:-width].copy()
    return int(np.count_nonzero(covered[: len(words)]))


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    codes = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    capitals = int(codes[65:91].sum())
    return (
        len(words),
        len(text) - int(codes[9:14].sum() + codes[32]),
        int(sum(codes[ord(c)] for c in SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        capitals + int(codes[97:123].sum()),
        capitals,
    )


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [measure(t) for t in batch.column("text").to_pylist()]
        found = np.array(rows, np.int64).reshape(len(rows), len(MEASURES))
        kept = [(f, batch.column(i)) for i, f in enumerate(batch.schema) if f.name != "text"]
        yield pa.RecordBatch.from_arrays(
            [c for _, c in kept] + [pa.array(found[:, i]) for i in range(len(MEASURES))],
            names=[f.name for f, _ in kept] + list(MEASURES),
        )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Per document all columns but the text, the measurements and ``failed_rules`` (bits of ``RULES``)."""
    docs = docs.drop(*MEASURES, "failed_rules")
    schema = docs.drop("text").schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    conditions = rule_conditions()
    bits = F.lit(0).cast("long")
    for rule, bit in RULES.items():
        bits = bits.bitwiseOR(F.when(conditions[rule], F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return docs.mapInArrow(_measure_batches, schema).withColumn("failed_rules", bits)


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy enforces."""
    return sum(1 << RULES[r] for r in POLICIES[policy])


def passes(policy: str) -> Column:
    """True for ledger rows that fail no rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, that fail only it, and that stay without it.

    The ledger shrinks to one row for each combination of bits before the rules
    are told apart, so the cost hardly depends on the number of rules.
    """
    mask = policy_mask(policy)
    groups = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES[r]).cast("long").alias("bit")) for r in POLICIES[policy]])
    per_rule = groups.select("bits", "count", F.explode(rules).alias("r")).select("bits", "count", "r.*")
    total = lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0))
    return per_rule.groupBy("rule").agg(
        total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        total(F.col("bits") == F.col("bit")).alias("n_failed_only_this"),
        total((F.col("bits") == 0) | (F.col("bits") == F.col("bit"))).alias("n_kept_without_rule"),
    )


def keep_passing(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass the policy, with their columns unchanged.

    The texts travel beside their measurements, so nothing is joined or shuffled.
    """
    names = docs.columns
    held = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in names]).alias("document"))
    return rule_ledger(held).where(passes(policy)).select("document.*")
