"""How filters interact: what each removes alone, after others, and in any order.

Every document is judged once by every filter. Documents that fail the same
filters are counted as one cell, at most 32 for five filters. All subsets of
filters are then walked in Gray-code order, so that each step turns one filter
on or off: a cell keeps the number of active filters it fails and leaves or
rejoins the survivors when that number leaves or reaches zero. The survivors of
all subsets give every step of every order as a difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.llm.lineage import materialized

FILTERS = "ABCDE"
COUNTED = ("n", "good", "toxic")
STEP_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)
# A row without an id comes after all others.
NO_ID = (1 << 63) - 1


def text_failures(text: Column) -> Column:
    """The filters a text fails by itself, as bits: A few words, B repeated words,
    C capitals, D symbols. Nulls count as empty texts."""
    whole = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "")
    n_words = F.size(words)
    conditions = (
        n_words < 100,
        100 * F.size(F.array_distinct(words)) < 80 * n_words,
        100 * F.length(F.regexp_replace(whole, "[^A-Z]+", "")) > 10 * F.length(whole),
        whole.rlike(r"[#$%&*|]"),
    )
    bits = [F.when(c, F.lit(1 << k)).otherwise(F.lit(0)) for k, c in enumerate(conditions)]
    return sum(bits[1:], bits[0])


def failure_cells(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Documents by part and failed filters: ``n``, ``good`` and ``toxic``.

    The first document of each text is found by an aggregate and joined back by
    its id, so that a text with very many copies never meets in one task.
    """
    judged = materialized(
        docs.select(
            F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
            F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
            text_failures(F.col(text_col)).alias("failed"),
            F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"),
        )
    )
    firsts = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    copied = F.when(F.col("is_first"), F.lit(0)).otherwise(F.lit(1 << 4))
    return (
        judged.join(firsts, ["id", "digest"], "left")
        .join(marks, "id", "left")
        .groupBy("part", (F.col("failed") + copied).alias("failed"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )


def survivors(cells: np.ndarray) -> np.ndarray:
    """What survives each subset of filters, subsets and cells both given by bits.

    ``cells`` has a row of counts for every combination of failed filters.
    """
    states = np.zeros_like(cells)
    masks = np.arange(len(cells))
    failures = np.zeros(len(cells), dtype=int)
    running = cells.sum(axis=0)
    states[0] = running
    for step in range(1, len(cells)):
        subset = step ^ step >> 1
        toggled = subset ^ (step - 1 ^ step - 1 >> 1)
        touched = masks & toggled > 0
        if subset & toggled:
            running = running - cells[touched & (failures == 0)].sum(axis=0)
            failures[touched] += 1
        else:
            failures[touched] -= 1
            running = running + cells[touched & (failures == 0)].sum(axis=0)
        states[subset] = running
    return states


def audit_rows(part: str, cells: np.ndarray) -> pd.DataFrame:
    """Every step of every order of the filters, from one part's cells."""
    states = survivors(cells)
    failing = {k: int(cells[np.arange(len(cells)) & 1 << k > 0, 0].sum()) for k in range(len(FILTERS))}
    rows = []
    total = dict.fromkeys(range(len(FILTERS)), 0)
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            removed, good, toxic = (int(x) for x in states[before] - states[after])
            total[k] += removed
            name = "".join(FILTERS[i] for i in order)
            rows.append([part, name, step, int(states[after, 0]), removed, failing[k] - removed, int(cells[1 << k, 0]), good, toxic, k])
            before = after
    assert len(rows) == factorial(len(FILTERS)) * len(FILTERS)
    return pd.DataFrame([[*row[:-1], total[row[-1]]] for row in rows], columns=[c.split()[0] for c in STEP_SCHEMA.split(", ")])


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """One row per part, order of the five filters and step.

    The filters fail texts with A under 100 words, B under 80 % distinct words,
    C over 10 % capitals, D any of ``#$%&*|``, and E the text of a document with
    a smaller id. ``kept`` and ``removed`` count documents after and at a step,
    ``redundant`` those that fail its filter but went before, ``unique_fails``
    those that fail no other. ``good_lost`` and ``toxic_lost`` count the removed
    ones that ``labels`` (``quality``, ``toxic``) mark. ``shapley`` sums what the
    filter removes over all orders.

    Null texts count as empty, null parts as an empty name, and rows without an
    id as later than all others. Repeated rows count each time but don't copy
    each other. Of several labels for an id, any mark counts. Other columns are
    ignored. An empty table has no parts and gives no rows.
    """
    cells = failure_cells(docs, labels, id_col, text_col, part_col)
    # A part has at most 32 cells, so one row holds them all.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTED)).alias("cells"))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, found in zip(batch["part"], batch["cells"], strict=True):
                counts = np.zeros((1 << len(FILTERS), len(COUNTED)), dtype=np.int64)
                for cell in found:
                    counts[cell["failed"]] = [cell[c] for c in COUNTED]
                yield audit_rows(part, counts)

    return parts.mapInPandas(walk, STEP_SCHEMA)
