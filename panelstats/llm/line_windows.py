"""Removing lines that repeat across documents, by windows of three lines.

Single lines repeat by chance, three in a row seldom do. Every window of three
consecutive lines is hashed, windows found more than once are traced to their
first place, and the lines that later places cover are removed. At least one
copy of every line stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.lineage import materialized


def repeated_line_positions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with ``covered``, the positions (from 0) of lines inside a later
    copy of a three-line window, as ``(id, covered)``; others have no row.

    The first place of a window is that with the smallest id, then position.
    Windows of blank lines only do not count. Two independent 64-bit hashes
    stand for a window.
    """
    lines = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.split(text_col, "\n", -1).alias("l")
    )
    windows = materialized(
        lines.filter("size(l) >= 3")
        .select("id", "l", F.explode(F.expr("sequence(0, size(l) - 3)")).alias("at"))
        .select("id", "at", *[F.expr(f"l[at + {k}]").alias(f"l{k}") for k in range(3)])
        .filter(r"concat(l0, l1, l2) rlike '\\S'")
        .select("id", "at", F.xxhash64("l0", "l1", "l2").alias("h"), F.xxhash64("l2", "l1", "l0", F.lit(1)).alias("g"))
    )
    repeated = (
        windows.groupBy("h", "g")
        .agg(F.min(F.struct("id", "at")).alias("first"), F.max(F.struct("id", "at")).alias("last"))
        .filter("first <> last")
        .select("h", "g", "first")
    )
    later = windows.join(repeated, ["h", "g"]).filter(F.struct("id", "at") != F.col("first"))
    return later.groupBy("id").agg(
        F.expr("array_distinct(flatten(collect_list(sequence(at, at + 2))))").alias("covered")
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", drop_emptied: bool = False
) -> DataFrame:
    """``docs`` without lines inside later copies of three-line windows.

    Columns and their order stay. A document whose lines are all copies keeps
    its row with an empty text, or goes if ``drop_emptied`` is set. One of fewer than three lines is never
    changed, nor is a null text or a row with a null id. Rows that share an id
    count as one document.
    """
    covered = repeated_line_positions(docs, id_col, text_col).select(F.col("id").alias("changed_id"), "covered")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    joined = rows.join(covered, F.col("row")[id_col] == F.col("changed_id"), "left")
    text = F.col("row")[text_col]
    lines = F.split(text, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "covered")
    rest = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    if drop_emptied:
        joined = joined.filter(F.col("covered").isNull() | (F.trim(rest) != ""))
    return joined.select(
        *[
            (F.when(F.col("covered").isNull(), text).otherwise(rest) if c == text_col else F.col("row")[c]).alias(c)
            for c in docs.columns
        ]
    )
