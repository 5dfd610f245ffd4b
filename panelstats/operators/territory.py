"""Areas that end: who absorbed them, and series that no merger breaks.

Figures come from two registers, the current one and an archive of earlier
years. When an area ends, its people are counted by a neighbour from the next
year on, which shows as a rise of about the area's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstats.session import shared_dir

# How far, as a share of the ended area's last figure, a neighbour's rise may be off.
TOLERANCE = 0.2


def all_figures(panel: DataFrame, archive: DataFrame) -> DataFrame:
    """One total per area code and year: the national panel's, else the
    archive's latest entry that has one. Columns ``code, period, total``."""
    current = panel.select(F.col("code5").alias("code"), "period", "total", F.lit(None).cast("long").alias("count_id"))
    entered = archive.select("code", F.col("year").alias("period"), F.col("total").cast("double").alias("total"), "count_id")
    latest = F.max_by("total", F.col("count_id"))
    return (
        current.unionByName(entered)
        .filter(F.col("total").isNotNull() & F.col("period").isNotNull())
        .groupBy("code", "period")
        .agg(F.coalesce(F.max(F.when(F.col("count_id").isNull(), F.col("total"))), latest).alias("total"))
    )


def neighbours(borders: DataFrame) -> DataFrame:
    """Pairs of adjoining areas, each from both sides and once, as ``code, neighbour``."""
    pairs = borders.select(F.col("code_a").alias("code"), F.col("code_b").alias("neighbour"))
    back = borders.select(F.col("code_b").alias("code"), F.col("code_a").alias("neighbour"))
    return pairs.unionByName(back).filter("code <> neighbour").distinct()


def area_successors(figures: DataFrame, borders: DataFrame) -> DataFrame:
    """For every area whose figures end before the last year, the neighbour
    that absorbed it.

    A neighbour of the same province qualifies if it has figures in the area's
    last year and in the next one. The one whose rise is closest to the area's
    last figure is the successor (ties to the smaller code), unless the two
    differ by more than ``TOLERANCE``. An area that ended empty has none.
    """
    years = figures.select("period").distinct()
    # The window runs over the distinct years only.
    axis = years.select("period", F.lead("period").over(Window.orderBy("period")).alias("next_period"))
    ended = (
        figures.groupBy("code")
        .agg(F.max("period").alias("last_period"), F.max_by("total", "period").alias("last_total"))
        .join(axis.filter("next_period is not null").withColumnRenamed("period", "last_period"), "last_period")
    )

    def province(code: str) -> F.Column:
        return F.expr(f"left({code}, length({code}) - 3)")

    beside = ended.join(neighbours(borders), "code").filter(province("code") == province("neighbour"))
    before, after = (
        figures.select(F.col("code").alias("neighbour"), F.col("period").alias(period), F.col("total").alias(name))
        for period, name in (("last_period", "before"), ("next_period", "after"))
    )
    rises = beside.join(before, ["neighbour", "last_period"]).join(after, ["neighbour", "next_period"])
    rise = F.col("after") - F.col("before")
    closest = rises.groupBy("code").agg(
        F.min(F.struct(F.abs(rise - F.col("last_total")).alias("off"), F.col("neighbour"), rise.alias("rise"))).alias("best")
    )
    found = (F.col("last_total") != 0) & (F.col("best.off") <= TOLERANCE * F.col("last_total"))
    return ended.join(closest, "code", "left").select(
        "code",
        "last_period",
        "last_total",
        "next_period",
        F.when(found, F.col("best.neighbour")).alias("successor"),
        F.when(found, F.col("best.rise")).alias("rise"),
    )


def chain_ends(links: DataFrame) -> DataFrame:
    """The end of every chain of ``links`` (``code, successor``), as ``code, home``.

    Every pass lets each code skip to where its successor already leads, so the
    distance covered doubles and a chain of n links takes log2(n) passes.
    Chains must not run in circles.
    """
    shared_dir(links.sparkSession)
    homes = links.filter("successor is not null").select("code", F.col("successor").alias("home")).checkpoint()
    while True:
        further = homes.select(F.col("code").alias("home"), F.col("home").alias("further"))
        moved = homes.join(further, "home", "left").checkpoint()
        if moved.filter("further is not null").isEmpty():
            return homes
        homes = moved.select("code", F.coalesce("further", "home").alias("home"))


def constant_territory_series(figures: DataFrame, successors: DataFrame) -> DataFrame:
    """Totals by year of every area as it is in the end, with all areas that it
    absorbed, directly or through others. Each figure counts exactly once."""
    homes = chain_ends(successors.select("code", "successor"))
    settled = figures.join(homes, "code", "left").withColumn("home", F.coalesce("home", "code"))
    return settled.groupBy(F.col("home").alias("code"), "period").agg(
        F.sum("total").alias("total"), F.count(F.lit(1)).alias("members")
    )
