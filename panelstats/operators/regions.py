"""Regions of adjoining areas: those that shrink, and those large enough for a map."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.operators.territory import neighbours
from panelstats.session import shared_dir

LEAST_POPULATION = 5000


def connected_regions(codes: DataFrame, links: DataFrame) -> DataFrame:
    """Every code with the smallest code that it reaches, as ``code, region``.

    ``links`` has ``code, neighbour`` from both sides and names only ``codes``.
    In each pass a code takes the smallest region around it and then that
    region's own region, so long chains of areas shorten quickly. The joins are
    merge joins, as broadcasts would take all areas through the driver in every pass.
    """
    now = codes.select("code", F.col("code").alias("region")).checkpoint()
    while True:
        around = links.join(now.select(F.col("code").alias("neighbour"), F.col("region").alias("near")).hint("merge"), "neighbour")
        least = around.groupBy("code").agg(F.min("near").alias("near"))
        taken = now.join(least.hint("merge"), "code", "left").select("code", "region", F.least("region", "near").alias("taken"))
        onward = now.select(F.col("code").alias("taken"), F.col("region").alias("onward"))
        moved = taken.join(onward.hint("merge"), "taken").select("code", F.col("region").alias("old"), F.least("taken", "onward").alias("region"))
        moved = moved.checkpoint()
        if moved.filter("old <> region").isEmpty():
            return moved.select("code", "region")
        now = moved.select("code", "region")


def shrinking_regions(panel: DataFrame, borders: DataFrame) -> DataFrame:
    """Areas with fewer people in the panel's last year than in its first, with
    the connected region of such areas that each belongs to. A region is named
    by its smallest code and may cross borders of provinces."""
    shared_dir(panel.sparkSession)
    first, last = (panel.select(edge("period")).scalar() for edge in (F.min, F.max))
    shrinking = (
        panel.groupBy(F.col("code5").alias("code"), "province_code")
        .agg(
            F.max(F.when(F.col("period") == first, F.col("total"))).alias("from_total"),
            F.max(F.when(F.col("period") == last, F.col("total"))).alias("to_total"),
        )
        .filter("to_total < from_total")
        .checkpoint()
    )
    links = neighbours(borders).join(shrinking.select("code").hint("merge"), "code", "left_semi")
    links = links.join(shrinking.select(F.col("code").alias("neighbour")).hint("merge"), "neighbour", "left_semi").checkpoint()
    members = shrinking.join(connected_regions(shrinking, links).hint("merge"), "code")
    sums = members.groupBy("region").agg(
        F.count(F.lit(1)).alias("region_areas"),
        F.count_distinct("province_code").alias("region_provinces"),
        F.sum("from_total").alias("region_from"),
        F.sum("to_total").alias("region_to"),
    )
    return members.select(F.col("code").alias("code5"), "region").join(sums.hint("merge"), "region").select("code5", *sums.columns)


def merge_small(totals: dict[str, float], borders: list[tuple[str, str, float]], least: float) -> dict[str, str]:
    """The region of every area, after the smallest region below ``least`` has
    again and again joined the one it shares the longest border with. Regions
    go by their smallest code, which also settles ties."""
    size, members = dict(totals), {code: [code] for code in totals}
    beside: dict[str, dict[str, float]] = {code: {} for code in totals}
    for a, b, length in borders:
        beside[a][b] = beside[b][a] = length
    small = [(total, code) for code, total in size.items() if total < least]
    heapify(small)
    while small:
        total, code = heappop(small)
        # Entries of regions that have changed since are out of date.
        if size.get(code) != total or not beside[code]:
            continue
        other = min(beside[code], key=lambda c: (-beside[code][c], c))
        kept, gone = sorted((code, other))
        size[kept] += size.pop(gone)
        members[kept] += members.pop(gone)
        for near, length in beside.pop(gone).items():
            del beside[near][gone]
            if near != kept:
                beside[kept][near] = beside[near][kept] = beside[kept].get(near, 0) + length
        if size[kept] < least:
            heappush(small, (size[kept], kept))
    return {code: region for region, codes in members.items() for code in codes}


def minimum_size_regions(panel: DataFrame, borders: DataFrame, least: float = LEAST_POPULATION) -> DataFrame:
    """The last year's areas, grouped within their province into regions of at
    least ``least`` inhabitants where neighbours allow it.

    Which region joins next depends on all joins before, so a province is worked
    on as a whole. It has at most 1,000 areas, as their codes differ in three digits.
    """
    last = panel.select(F.max("period")).scalar()
    areas = panel.filter(F.col("period") == last).select("code5", "province_code", "name", "total")
    pairs = borders.select(
        F.least("code_a", "code_b").alias("a"), F.greatest("code_a", "code_b").alias("b"), "length_m"
    )
    pairs = pairs.filter("a <> b").groupBy("a", "b").agg(F.coalesce(F.max("length_m"), F.lit(0)).alias("length"))
    ends = [areas.select(F.col("code5").alias(end), F.col("province_code").alias(f"province_{end}")) for end in "ab"]
    within = pairs.join(ends[0], "a").join(ends[1], "b").filter("province_a = province_b")

    def run(there: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
        totals = dict(zip(there["code5"], there["total"], strict=True))
        region = merge_small(totals, list(zip(lines["a"], lines["b"], lines["length"], strict=True)), least)
        there = there.assign(region=there["code5"].map(region))
        grouped = there.groupby("region")["total"]
        return there.assign(region_total=grouped.transform("sum"), region_areas=grouped.transform("size"))

    return areas.groupBy("province_code").cogroup(within.groupBy("province_a")).applyInPandas(
        run,
        "code5 string, province_code string, name string, total double, region string, region_total double, region_areas long",
    )
