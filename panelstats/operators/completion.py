"""The national panel without holes, and areas that resemble each other.

An area has at most one row a year, so windows over one area are small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstats.session import shared_dir

# Areas that are compared with each other in one block, on average.
BLOCK_AREAS = 1000


def complete_panel(panel: DataFrame) -> DataFrame:
    """The panel with a row for every year from an area's first to its last.

    Years are those of the whole panel. Totals of skipped years lie on the
    straight line between the published ones around them. Where only men or
    only women are known, the others are the rest of the total; where neither
    are, the total is split as in the area's nearest year that has both (of two
    equally near, the earlier). Nothing is rounded.
    """
    axis = panel.select(F.col("period").alias("year")).distinct()
    by_year = Window.partitionBy("code5").orderBy("period")
    following = panel.select("*", F.lead(F.struct("period", "total")).over(by_year).alias("after"))
    until = F.coalesce(F.col("after.period") - 1, F.col("period"))
    rows = following.select("*", F.explode(F.sequence("period", until)).alias("year")).join(axis, "year", "left_semi")
    published = F.col("year") == F.col("period")
    way = (F.col("year") - F.col("period")) / (F.col("after.period") - F.col("period"))
    line = F.col("total") + (F.col("after.total") - F.col("total")) * way
    filled = rows.select(
        "code5",
        F.col("year").alias("period"),
        "province_code",
        "name",
        F.when(published, F.col("total")).otherwise(line).alias("total"),
        F.when(published, F.col("men")).alias("men"),
        F.when(published, F.col("women")).alias("women"),
        F.when(published, F.lit("published")).otherwise(F.lit("estimated")).alias("origin"),
    )
    return _with_both_sexes(filled, by_year)


def _with_both_sexes(rows: DataFrame, by_year: Window) -> DataFrame:
    whole = F.when(F.col("men") + F.col("women") > 0, F.struct("period", "men", "women"))
    known = rows.select(
        "*",
        F.last(whole, True).over(by_year).alias("before"),
        F.first(whole, True).over(by_year.rowsBetween(0, Window.unboundedFollowing)).alias("after"),
    )
    earlier = F.col("after").isNull() | (
        F.col("period") - F.col("before.period") <= F.col("after.period") - F.col("period")
    )
    nearest = F.when(F.col("before").isNotNull() & earlier, F.col("before")).otherwise(F.col("after"))

    def filled(sex: str, other: str) -> Column:
        rest = F.greatest(F.col("total") - F.col(other), F.lit(0.0))
        share = F.col("total") * F.col(f"nearest.{sex}") / (F.col("nearest.men") + F.col("nearest.women"))
        return F.when(F.col(sex).isNotNull(), F.col(sex)).when(F.col(other).isNotNull(), rest).otherwise(share).alias(sex)

    return known.withColumn("nearest", nearest).select(
        "code5", "period", "province_code", "name", "total", filled("men", "women"), filled("women", "men"), "origin"
    )


def _closest(asking: pd.DataFrame, there: pd.DataFrame, peers: int) -> pd.DataFrame:
    """The ``peers`` nearest areas of ``there`` for every area that asks, ties by code."""
    found = []
    if len(there):
        there = there.sort_values("code5")
        codes, points = there["code5"].to_numpy(), np.stack(there["logs"].to_numpy())
    else:
        asking = asking[:0]
    for code, logs in zip(asking["asker"], asking["point"], strict=True):
        distance = np.sqrt(np.square(points - logs).mean(axis=1))
        distance[codes == code] = np.inf
        order = np.argsort(distance, kind="stable")[:peers]
        found += [(code, codes[i], distance[i]) for i in order if distance[i] < np.inf]
    return pd.DataFrame(found, columns=["code5", "peer", "distance"])


def similar_areas(completed: DataFrame, peers: int = 5, block_areas: int = BLOCK_AREAS) -> DataFrame:
    """The areas most like each area in size and development, nearest first.

    Areas are points of the logarithms of their yearly totals, and their distance
    is the root of the mean squared difference. Only areas with a total above 0
    in every year take part. Two areas are never nearer than their mean
    logarithms, so areas are cut into blocks by that mean: the nearest ones of
    the own block show how far others can be, and only blocks within that reach
    are searched. The result is exact.
    """
    years = completed.select(F.count_distinct("period")).scalar()
    history = F.transform(F.array_sort(F.collect_list(F.struct("period", "total"))), lambda h: F.log(h.total))
    points = (
        completed.filter("total > 0")
        .groupBy("code5")
        .agg(history.alias("logs"))
        .filter(F.size("logs") == years)
        .withColumn("level", F.aggregate("logs", F.lit(0.0), lambda s, x: s + x) / F.size("logs"))
    )
    shared_dir(completed.sparkSession)
    points = points.checkpoint()
    blocks = max(1, round(points.count() / block_areas))
    inner = [k / blocks for k in range(1, blocks)]
    # One number a block.
    cuts = sorted(set(points.approxQuantile("level", inner, 0.1 / blocks))) if inner else []
    edges = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<double>")

    def block(level: Column) -> Column:
        return F.size(F.filter(edges, lambda cut: cut <= level))

    there = points.select("code5", "logs", "level", block(F.col("level")).alias("block"))

    def nearest(asking: DataFrame) -> DataFrame:
        def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            return _closest(left, right, peers)

        # New names for the same columns, as Spark can't tell a table's from its own copy's.
        asking = asking.select("block", F.col("code5").alias("asker"), F.col("logs").alias("point"))
        return asking.groupBy("block").cogroup(there.groupBy("block")).applyInPandas(
            run, "code5 string, peer string, distance double"
        )

    own = nearest(there).groupBy("code5").agg(
        F.when(F.count(F.lit(1)) >= peers, F.max("distance")).alias("reach")
    )
    # A little more than the reach, so that rounding loses no tie.
    reach = F.coalesce(F.col("reach") * (1 + 1e-9) + 1e-9, F.lit(float("inf")))
    asking = there.join(own, "code5", "left").select(
        "code5",
        "logs",
        F.explode(F.sequence(block(F.col("level") - reach), block(F.col("level") + reach))).alias("block"),
    )
    ranked = nearest(asking).withColumn(
        "rank", F.row_number().over(Window.partitionBy("code5").orderBy("distance", "peer"))
    )
    return ranked.filter(F.col("rank") <= peers).select("code5", "rank", "peer", "distance")
