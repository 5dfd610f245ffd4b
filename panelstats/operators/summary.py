"""Headline figures, data tables and colour ranges of each dashboard view.

Every headline figure of a view comes out of one aggregate (partial, then
final) over the snapshot rows; ties are broken by explicit struct orderings
instead of row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.functions.numeric import format_count, is_finite, trunc_long
from panelstats.operators.ranking import order_statistics, rank_within

VIEW_KEYS = ["source_file", "period", "mode"]


def largest_by(pick: Column | str, measure: str, tiebreak: str) -> Column:
    """``pick`` of the row with the greatest non-null measure; ties go to the
    smallest tiebreak in code-point order, and a null tiebreak loses."""
    m, t = F.col(measure), F.col(tiebreak)
    key = F.when(m.isNotNull(), F.struct(-m, t.isNull(), t))
    return F.min_by(F.col(pick) if isinstance(pick, str) else pick, key)


def smallest_by(pick: Column | str, measure: str, tiebreak: str) -> Column:
    """``pick`` of the row with the least non-null measure, same tie rule."""
    m, t = F.col(measure), F.col(tiebreak)
    key = F.when(m.isNotNull(), F.struct(m, t.isNull(), t))
    return F.min_by(F.col(pick) if isinstance(pick, str) else pick, key)


def _headline_aggs() -> list[Column]:
    return [
        trunc_long(F.sum("total")).alias("population"),
        F.count("name").alias("areas"),
        trunc_long(F.avg("total")).alias("mean_population"),
        largest_by("name", "total", "name").alias("largest_name"),
        trunc_long(F.max("total")).alias("largest_population"),
        smallest_by("name", "total", "name").alias("smallest_name"),
        trunc_long(F.min("total")).alias("smallest_population"),
    ]


def period_report(snapshot: DataFrame, period: int | None = None, mode: str | None = None) -> DataFrame:
    """One headline row per (file, year, mode): population, areas, mean, and
    the largest and smallest area by population (never by the change).

    ``period`` and ``mode`` choose one year and one of ``level`` and ``change``.
    The choice never alters a row, as changes are taken before it.
    """
    if period is not None:
        snapshot = snapshot.filter(F.col("period") == period)
    if mode is not None:
        snapshot = snapshot.filter(F.col("mode") == mode)
    return snapshot.groupBy(*VIEW_KEYS).agg(F.max("metric").alias("metric"), *_headline_aggs()).select(
        *VIEW_KEYS,
        "metric",
        "population",
        "areas",
        "mean_population",
        "largest_name",
        "largest_population",
        "smallest_name",
        "smallest_population",
    )


def summary_totals(snapshot: DataFrame) -> DataFrame:
    return period_report(snapshot).select(
        *VIEW_KEYS, "metric", "population", "areas", "mean_population"
    )


def extreme_entities(snapshot: DataFrame) -> DataFrame:
    return period_report(snapshot).select(
        *VIEW_KEYS,
        "largest_name",
        "largest_population",
        "smallest_name",
        "smallest_population",
    )


def kpi_labels(report: DataFrame) -> DataFrame:
    """Spanish-style labels of the headline counts (``1.234.567``)."""
    return report.select(
        *VIEW_KEYS,
        format_count("population").alias("population_label"),
        format_count("areas").alias("areas_label"),
        format_count("mean_population").alias("mean_label"),
        "largest_name",
        format_count("largest_population").alias("largest_label"),
        "smallest_name",
        format_count("smallest_population").alias("smallest_label"),
    )


def ranked_table(snapshot: DataFrame) -> DataFrame:
    """The data table: every area of a view by population, largest first,
    ties by name; the change column only in change mode."""
    ranked = rank_within(
        snapshot,
        VIEW_KEYS,
        [F.col("total").desc_nulls_last(), F.col("name").asc_nulls_last()],
        "position",
    )
    return ranked.select(
        *VIEW_KEYS,
        "metric",
        "position",
        "name",
        F.col("total").alias("population"),
        F.when(F.col("metric") == "change", F.col("value")).alias("change"),
    )


def value_range(coded: DataFrame, keys: list[str] | None = None, value: str = "value", upper: float = 0.95) -> DataFrame:
    """Outlier-resistant colour range per group: the least finite value and
    the exact ``upper`` percentile by linear interpolation between order
    statistics (NumPy's default), plus the number of values.

    The order statistics come from a distributed ranking, so a group of any
    size is never gathered into one task.
    """
    keys = keys or VIEW_KEYS
    finite = coded.filter(is_finite(value)).select(*keys, value)
    h = F.lit(upper) * (F.col("_n") - F.lit(1)).cast("double")
    lo_rank = F.floor(h).cast("long") + F.lit(1)
    hi_rank = F.least(lo_rank + F.lit(1), F.col("_n"))
    stats = order_statistics(
        finite, keys, value, {"_v_lo": lo_rank, "_v_hi": hi_rank}, [F.min(value).alias("vmin")]
    )
    vmax = F.col("_v_lo") + (h - F.floor(h)) * (F.col("_v_hi") - F.col("_v_lo"))
    return stats.select(*keys, "vmin", vmax.alias("vmax"), F.col("_n").alias("values"))


def value_range_approx(coded: DataFrame, keys: list[str] | None = None, value: str = "value", upper: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """The same range with ``percentile_approx`` for very large groups: one
    pass, bounded memory per group, a value that exists in the group."""
    keys = keys or VIEW_KEYS
    finite = coded.filter(is_finite(value))
    return finite.groupBy(*keys).agg(
        F.min(value).alias("vmin"),
        F.percentile_approx(value, upper, accuracy).alias("vmax_approx"),
        F.count(F.lit(1)).alias("values"),
    )
