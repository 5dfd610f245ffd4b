"""Population on a regular grid of longitude and latitude."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.functions.geometry import polygons

CELLS_A_DEGREE = 100


def _cell(degrees: Column) -> Column:
    """The cell that holds a coordinate, its lower edge included. Multiplying
    can round across an edge, so the edges themselves are compared."""
    near = F.floor(degrees * CELLS_A_DEGREE)
    step = F.when((near + 1) / CELLS_A_DEGREE <= degrees, 1).when(near / CELLS_A_DEGREE > degrees, -1).otherwise(0)
    return (near + step).cast("int")


def _first_centre(degrees: Column) -> Column:
    """The first cell whose centre is not below a coordinate."""
    return F.ceil(degrees * CELLS_A_DEGREE - 0.5).cast("int")


def _cells_between(start: Column, end: Column) -> Column:
    """The cells with their centre from ``start`` up to, not including, ``end``."""
    first, past = _first_centre(start), _first_centre(end)
    return F.when(first < past, F.sequence(first, past - 1))


def covered_cells(shapes: DataFrame) -> DataFrame:
    """The cells whose centre lies in an area's polygons: ``code5, x, y``, each once.

    ``shapes`` has ``code5`` and ``shape``, an array of polygons. Every edge of a
    ring is cut by the lines of centres that it crosses. Along such a line,
    every second stretch between the cuts lies within the ring.
    """
    rings = shapes.select("code5", F.posexplode("shape").alias("part", "rings")).select(
        "code5", "part", F.posexplode("rings").alias("ring", "points")
    )
    ends = F.arrays_zip(F.col("points").alias("a"), F.concat(F.expr("slice(points, 2, size(points))"), F.slice("points", 1, 1)).alias("b"))
    edges = rings.select("code5", "part", "ring", F.explode(ends).alias("edge")).select(
        "code5", "part", "ring", *[F.col(f"edge.{end}")[k].alias(f"{end}{axis}") for end in "ab" for k, axis in enumerate("xy")]
    )
    crossed = edges.select("*", F.explode(_cells_between(F.least("ay", "by"), F.greatest("ay", "by"))).alias("y"))
    at = F.col("ax") + ((F.col("y") + 0.5) / CELLS_A_DEGREE - F.col("ay")) * (F.col("bx") - F.col("ax")) / (F.col("by") - F.col("ay"))
    # One list for a ring and line, as long as the ring's edges that cross this line.
    cuts = crossed.groupBy("code5", "part", "ring", "y").agg(F.array_sort(F.collect_list(at)).alias("cuts"))
    stretches = F.transform(
        F.sequence(F.lit(0), F.size("cuts") - 2, F.lit(2)), lambda k: _cells_between(F.get("cuts", k), F.get("cuts", k + 1))
    )
    inside = cuts.select("code5", "part", "ring", "y", F.explode(F.flatten(F.filter(stretches, F.isnotnull))).alias("x"))
    # The first ring is the outline, further ones are holes.
    in_part = inside.groupBy("code5", "part", "x", "y").agg(F.min("ring").alias("least"), F.max("ring").alias("most"))
    return in_part.filter("least = 0 and most = 0").select("code5", "x", "y").distinct()


def population_grid(layer: DataFrame) -> DataFrame:
    """The people of all areas of a map, spread evenly over the cells whose
    centre an area covers. One too small to cover any lies in the cell of its
    first point. Areas without a polygon are left out."""
    shapes = layer.select("code5", "value", polygons(F.col("geometry")).alias("shape"))
    points = F.flatten(F.flatten(F.filter(F.col("shape"), F.isnotnull)))
    shapes = shapes.select("*", F.get(points, F.lit(0)).alias("point")).filter("point is not null")
    cells = covered_cells(shapes).groupBy("code5").agg(F.collect_list(F.struct("x", "y")).alias("cells"))
    own = F.array(F.struct(_cell(F.col("point")[0]).alias("x"), _cell(F.col("point")[1]).alias("y")))
    spread = shapes.select("code5", "value", own.alias("own")).join(cells, "code5", "left").withColumn("cells", F.coalesce("cells", "own"))
    shares = spread.select((F.col("value") / F.size("cells")).alias("share"), F.explode("cells").alias("cell"))
    return shares.groupBy("cell.x", "cell.y").agg(F.sum("share").alias("population"), F.count(F.lit(1)).alias("areas"))
