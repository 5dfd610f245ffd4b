"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.lineage import materialized


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect each node's neighbours to the smallest node around it.

    ``larger_only`` moves the neighbours above the node, otherwise those below
    it move together with the node itself. Alternating the two contracts every
    component to a star around its smallest node.
    """
    if larger_only:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes with their component's smallest node, as ``(node, component)``.

    ``edges`` has two long columns; direction, repeats and loops do not
    matter. A node that is the smallest of its component has no row, nor has
    a node without edges. Only two numbers a pass reach the driver.
    """
    a, b = edges.columns
    now = materialized(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct()
    )
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        now = materialized(_to_smallest(_to_smallest(now, True), False))
