"""Per-export panels: long lines to one wide row per area and year, and the
period axis the dashboard compares against.

The pivot is a single conditional aggregation (one shuffle, map-side
combined), not three filtered slices joined back together. Exact copies of a
line never change a ``max_by`` pick, so the panel does not need a separate
de-duplication pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstats.functions.numeric import percent_change
from panelstats.operators.lines import SEXES, parsed_lines
from panelstats.operators.ranking import rank_within

PANEL_COLUMNS = ["source_file", "name", "period", "total", "men", "women"]
MEASURES = {"total": "Total", "men": "Hombres", "women": "Mujeres"}
MODES = ["level", "change"]


def _last_line_of(category: str) -> Column:
    """Ordering that is set only on lines of one category: the last line wins.

    A file is one batch, so its line number alone orders its lines; a plain
    bigint ordering keeps the aggregate hash-based (no sort)."""
    return F.when(F.col("sexo") == category, F.col("line_no"))


def pivot_lines(parsed: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Long to wide on ``keys``: within each key and category the line with the
    greatest line_no counts; keys whose counted ``Total`` line has no total
    disappear. ``carry`` columns are taken from the counted ``Total`` line.

    The category is the delivered ``sexo`` compared exactly, so ``'Total '``
    belongs to no category. Subtotal lines are dropped; lines with no code stay.
    """
    rows = parsed.filter(~F.col("is_subtotal") & F.col("sexo").isin(*SEXES))
    picks = [
        F.max_by(F.col("total"), _last_line_of(cat)).alias(out) for out, cat in MEASURES.items()
    ]
    picks += [F.max_by(F.col(c), _last_line_of("Total")).alias(c) for c in carry]
    return rows.groupBy(*keys).agg(*picks).filter(F.col("total").isNotNull())


def build_panel(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each export's area-by-year panel keyed by clean name (one shuffle)."""
    parsed = parsed_lines(lines, deliveries, distinct=False, by_file=True)
    return pivot_lines(parsed, ["source_file", "name", "period"]).select(*PANEL_COLUMNS)


def pivot_categories(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each export's panel keyed by padded code, so homonyms stay apart."""
    parsed = parsed_lines(lines, deliveries, distinct=False, by_file=True).filter(F.col("code").isNotNull())
    wide = pivot_lines(parsed, ["source_file", "code5", "period"], carry=["name"])
    return wide.select("source_file", "code5", "period", "name", "total", "men", "women")


def sort_panel(panel: DataFrame) -> DataFrame:
    """Canonical order as a position within each file: name in code-point
    order, then year; nulls last."""
    return rank_within(
        panel,
        ["source_file"],
        [F.col("name").asc_nulls_last(), F.col("period").asc_nulls_last()],
        "position",
    ).select(*PANEL_COLUMNS, "position")


def list_periods(panel: DataFrame) -> DataFrame:
    """Distinct non-null years of each file's panel with their row counts."""
    return (
        panel.filter(F.col("period").isNotNull())
        .groupBy("source_file", "period")
        .agg(F.count(F.lit(1)).alias("areas"))
    )


def previous_periods(periods: DataFrame) -> DataFrame:
    """Pair each year of each file with the previous year present in that file.

    The window runs over one file's distinct years, a group bounded by the
    number of years, not by the number of rows."""
    w = Window.partitionBy("source_file").orderBy("period")
    return periods.select("source_file", "period", F.lag("period").over(w).alias("prev_period"))


def previous_period_join(panel: DataFrame) -> DataFrame:
    """Attach the same area's total in the file's previous available year.

    The previous year comes from the file-wide axis; the area's own rows are
    scanned with a ``lag`` per (file, name), a group of at most one row per
    year, and the lagged total counts only when its year is that axis year.
    """
    axis = previous_periods(list_periods(panel))
    w = Window.partitionBy("source_file", "name").orderBy(F.col("period").asc_nulls_last())
    joined = panel.join(axis, ["source_file", "period"], "left")
    lag_period = F.lag("period").over(w)
    lag_total = F.lag("total").over(w)
    return joined.select(
        *PANEL_COLUMNS,
        "prev_period",
        F.when(lag_period == F.col("prev_period"), lag_total).alias("prev_total"),
    )


def percent_change_rows(joined: DataFrame) -> DataFrame:
    """Add the rounded percentage change against the previous available year."""
    return joined.withColumn("change", percent_change("total", "prev_total"))


def select_metric(changes: DataFrame) -> DataFrame:
    """The dashboard's year snapshot for every file, year and mode.

    ``level`` shows the population; ``change`` shows the percentage change, or
    falls back to the population (metric ``level_fallback``) in a file's first
    year. Rows without a value are dropped; infinities stay.
    """
    rows = changes.filter(F.col("period").isNotNull()).withColumn(
        "mode", F.explode(F.array(*[F.lit(m) for m in MODES]))
    )
    is_level = F.col("mode") == "level"
    first_year = F.col("prev_period").isNull()
    value = F.when(is_level | first_year, F.col("total")).otherwise(F.col("change"))
    metric = (
        F.when(is_level, F.lit("level"))
        .when(first_year, F.lit("level_fallback"))
        .otherwise(F.lit("change"))
    )
    return (
        rows.withColumn("value", value)
        .withColumn("metric", metric)
        .filter(F.col("value").isNotNull())
        .select("source_file", "period", "mode", "name", "total", "prev_total", "value", "metric")
    )


def period_slice(panel: DataFrame, period: int | None = None) -> DataFrame:
    """Each file's rows at ``period``, by default the greatest non-null year of its panel."""
    if period is not None:
        return panel.filter(F.col("period") == period).select(*PANEL_COLUMNS)
    latest = panel.groupBy("source_file").agg(F.max("period").alias("period"))
    return panel.join(latest, ["source_file", "period"], "inner").select(*PANEL_COLUMNS)
