"""Quality rules as a ledger: every rule judged once, policies applied later.

Each text is measured once and every rule sets one bit if the text fails it.
A policy is a named version of the rules in force. Applying another version,
or asking what one rule alone removes, reads the stored bits and never the
texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.llm.words import hashed_words, windows

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5

# Rules in bit order: name and the SQL condition on the measurements that fails
# a text. Append new rules at the end, so that stored ledgers stay readable.
RULES = (
    ("few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("exclamations", "10 * n_exclamations > 3 * n_words"),
    ("stutter", "10 * n_stutters > 3 * n_words"),
)

BASE_RULES = ("few_words", "repeated_words")

# Policy versions: the rules that remove a text.
POLICIES = {
    "v1": BASE_RULES,
    "v2": (*BASE_RULES, "symbols", "repeated_lines", "word_length", "exclamations", "stutter"),
}

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_exclamations",
    "n_stutters",
)


def rule_bits(rules: Sequence[str]) -> int:
    """The ledger bits of some rules."""
    order = [name for name, _ in RULES]
    return sum(1 << order.index(name) for name in rules)


def repeated_word_count(words: np.ndarray, width: int = WINDOW) -> int:
    """Words that lie in a ``width``-word window found more than once."""
    found = windows(words, width)
    ordered = np.sort(found)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(found, twice))
    covered = np.zeros(len(words), dtype=bool)
    for k in range(width):
        covered[starts + k] = True
    return int(covered.sum())


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for first, words, at in hashed_words(batch["text"]):
            for k, (i, j) in enumerate(zip(at[:-1], at[1:], strict=True)):
                text = batch["text"].iloc[first + k] or ""
                lines = [line for line in text.split("\n") if line.strip(SPACES)]
                rows.append(
                    (
                        j - i,
                        len(text) - sum(map(text.count, SPACES)),
                        sum(map(text.count, SYMBOLS)),
                        len(lines) - len(set(lines)),
                        repeated_word_count(words[i:j]),
                        len(lines),
                        text.count("!"),
                        int((words[i + 1 : j] == words[i : j - 1]).sum()) if j > i else 0,
                    )
                )
        measured = pd.DataFrame(rows, columns=list(MEASUREMENTS), dtype="int64")
        yield pd.concat([batch[["id"]].reset_index(drop=True), measured], axis=1)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, all measurements, and
    ``failed_rules`` with one bit for every rule of ``RULES`` it fails.

    Texts are measured whole. A null text measures as an empty one and so fails
    ``few_words``. Repeated rows and null ids are measured like any other.
    """
    measured = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        _measure, f"id {docs.schema[id_col].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASUREMENTS)
    )
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)) for k, (_, condition) in enumerate(RULES)]
    failed = sum(bits[1:], bits[0]).cast("long")
    return measured.withColumn("failed_rules", failed).withColumnRenamed("id", id_col)


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def rule_ablations(ledger: DataFrame) -> DataFrame:
    """For every policy and each of its rules: the texts that fail the rule, and
    those that it alone removes, which would return if it were dropped.

    Only the patterns of failed rules are counted over all texts; the policies
    are then applied to the patterns. Rules that no text fails count 0, unless
    the ledger is empty: then there are no rows.
    """
    patterns = ledger.groupBy("failed_rules").count()
    rules = F.array(
        *[
            F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(rule_bits([r])).alias("bit"), F.lit(rule_bits(names)).alias("mask"))
            for p, names in POLICIES.items()
            for r in names
        ]
    )
    failed = F.col("failed_rules").bitwiseAND(F.col("r.mask"))
    return (
        patterns.withColumn("r", F.explode(rules))
        .groupBy("r.policy", "r.rule")
        .agg(
            F.sum(F.when(failed.bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(failed == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this"),
        )
    )
