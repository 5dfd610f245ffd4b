"""How areas develop: runs of losses, projections, and the balance of men and women.

All of it works on the national panel. An area has at most one row a year, so
windows over one area are small; anything wider is an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 5
# How many of an area's latest yearly changes a projection looks at.
LOOK_BACK = 10
# Each further year keeps this share of the growth of the year before.
DAMPING = 0.9


def numbered_periods(panel: DataFrame) -> DataFrame:
    """The panel's distinct years with their number and the one before. The
    window runs over the distinct years only."""
    order = Window.orderBy("period")
    years = panel.select("period").filter("period is not null").distinct()
    return years.select("period", F.row_number().over(order).alias("number"), F.lag("period").over(order).alias("before"))


def depopulation_streaks(panel: DataFrame) -> DataFrame:
    """Every unbroken run of years in which an area lost population.

    Years are those of the whole panel. An equal total ends a run, and so does
    a year in which the area has no row.
    """
    axis = numbered_periods(panel)
    by_year = Window.partitionBy("code5").orderBy("number")
    rows = panel.select("code5", "period", "total").join(axis, "period")
    steps = rows.select("*", F.lag("total").over(by_year).alias("from_total"), F.lag("period").over(by_year).alias("seen"))
    falling = steps.filter((F.col("seen") == F.col("before")) & (F.col("total") < F.col("from_total")))
    # Within a run, years and their places among the falling years advance together.
    runs = falling.withColumn("run", F.col("number") - F.row_number().over(by_year))
    last = axis.select(F.max("period")).scalar()
    return (
        runs.groupBy("code5", "run")
        .agg(
            F.min("before").alias("from_period"),
            F.max("period").alias("to_period"),
            F.count(F.lit(1)).alias("falls"),
            F.min_by("from_total", "period").alias("from_total"),
            F.max_by("total", "period").alias("to_total"),
        )
        .select(
            "code5",
            "from_period",
            "to_period",
            "falls",
            "from_total",
            "to_total",
            (F.col("from_total") - F.col("to_total")).alias("lost"),
            (F.col("to_period") == last).alias("ongoing"),
        )
    )


def yearly_growth(history: Column) -> Column:
    """The yearly growth of a ``history`` of (period, total), oldest first, as a
    logarithm: the middle one of its latest ``LOOK_BACK`` steps, so that a single
    correction or merger doesn't count. Figures of 0 are passed over."""
    known = F.filter(history, lambda h: h.total > 0)
    recent = F.slice(known, F.greatest(F.size(known) - LOOK_BACK, F.lit(1)), F.lit(LOOK_BACK + 1))
    steps = F.zip_with(
        F.slice(recent, F.lit(1), F.greatest(F.size(recent) - 1, F.lit(0))),
        F.slice(recent, F.lit(2), F.greatest(F.size(recent) - 1, F.lit(0))),
        lambda a, b: F.log(b.total / a.total) / (b.period - a.period),
    )
    ordered = F.array_sort(steps)
    n = F.size(ordered)
    middle = (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2
    return F.coalesce(middle, F.lit(0.0))


def projected_total(last_total: Column, growth: Column, years: Column) -> Column:
    """A total some years on, with growth that slows down."""
    effective = F.lit(DAMPING) * (1 - F.pow(F.lit(DAMPING), years)) / (1 - DAMPING)
    return last_total * F.exp(F.greatest(F.least(growth, F.lit(1.0)), F.lit(-1.0)) * effective)


def population_projection(panel: DataFrame) -> DataFrame:
    """Every area's total projected five years ahead, and the same for the
    latest five years from what was known before them.

    Run ``future`` may use every year; run ``backtest`` none of those that it
    projects. An area needs a figure in the last usable year and in two others.
    """
    years = numbered_periods(panel).select("period", (F.max("number").over(Window.partitionBy()) - F.col("number")).alias("back"))
    rows = panel.select("code5", "period", "total").join(years, "period")
    usable = rows.select("*", F.explode(F.array(F.lit("backtest"), F.lit("future"))).alias("run")).filter(
        (F.col("run") == "future") | (F.col("back") >= HORIZON)
    )
    histories = usable.groupBy("run", "code5").agg(
        F.array_sort(F.collect_list(F.struct("period", "total"))).alias("history"), F.min("back").alias("back")
    )
    is_future = F.col("run") == "future"
    histories = histories.filter(
        (F.col("back") == F.when(is_future, 0).otherwise(HORIZON)) & (F.size("history") >= 3)
    ).select("run", "code5", F.element_at("history", -1).alias("last"), yearly_growth(F.col("history")).alias("growth"))
    latest = years.filter(F.col("back") < HORIZON).select(F.lit("backtest").alias("run"), "period")
    next_years = years.filter("back = 0").select(
        F.lit("future").alias("run"), F.explode(F.sequence(F.col("period") + 1, F.col("period") + HORIZON)).alias("period")
    )
    actual = panel.select("code5", "period", F.col("total").alias("actual"))
    return (
        histories.join(latest.unionByName(next_years), "run")
        .join(actual, ["code5", "period"], "left")
        .select(
            "run",
            "code5",
            "period",
            F.col("last.total").alias("last_total"),
            projected_total(F.col("last.total"), F.col("growth"), F.col("period") - F.col("last.period")).alias("projected"),
            "actual",
        )
    )


def projection_errors(projection: DataFrame) -> DataFrame:
    """How far the backtest is off, by year: the median relative error of the
    projection and of assuming no change."""

    def error(of: str) -> Column:
        return F.median(F.abs(F.col(of) - F.col("actual")) / F.col("actual"))

    tested = projection.filter((F.col("run") == "backtest") & (F.col("actual") > 0))
    return tested.groupBy("period").agg(
        F.count(F.lit(1)).alias("areas"), error("projected").alias("error"), error("last_total").alias("error_unchanged")
    )


def sex_ratio_trend(panel: DataFrame) -> DataFrame:
    """Men per 100 women of every area and year, and of its province, with the
    provinces ranked by how much theirs moved from their first to their last year."""

    def ratio(men: str, women: str) -> Column:
        return F.when(F.col(women) != 0, F.col(men) / F.col(women) * 100)

    rows = panel.filter("men is not null and women is not null")
    by_year = rows.groupBy("province_code", "period").agg(F.sum("men").alias("all_men"), F.sum("women").alias("all_women"))
    by_year = by_year.select("province_code", "period", ratio("all_men", "all_women").alias("province_ratio"))
    known = F.when(F.col("province_ratio").isNotNull(), F.col("period"))
    shifts = by_year.groupBy("province_code").agg(
        (F.max_by("province_ratio", known) - F.min_by("province_ratio", known)).alias("province_shift")
    )
    # One row a province, so that a single window is small.
    order = Window.orderBy(F.abs("province_shift").desc_nulls_last(), "province_code")
    ranked = shifts.select(
        "*", F.when(F.col("province_shift").isNotNull(), F.row_number().over(order)).cast("long").alias("shift_rank")
    )
    return (
        rows.join(by_year, ["province_code", "period"])
        .join(ranked, "province_code")
        .select("code5", "period", "province_code", "name", ratio("men", "women").alias("ratio"), "province_ratio", "province_shift", "shift_rank")
    )
