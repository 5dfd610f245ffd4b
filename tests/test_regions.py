"""Shrinking and minimum-size regions, hand-worked and against plain versions."""

from __future__ import annotations

import random

from panelstats.operators.regions import merge_small, minimum_size_regions, shrinking_regions

BORDERS = "code_a string, code_b string, length_m long"
PANEL = "code5 string, period int, province_code string, name string, total double"


def test_shrinking_areas_join_over_shrinking_neighbours_only(spark):
    change = {"01001": -1, "01002": -5, "01003": 0, "02001": -1, "02002": -2, "02003": 3}
    rows = [(c, y, c[1], "A", 100.0 + d * (y > 2000)) for c, d in change.items() for y in (2000, 2010)]
    rows += [("02004", 2010, "2", "A", 1.0), ("02005", 2000, "2", "A", 9.0)]
    borders = [("01002", "01001", 1), ("01002", "01003", 1), ("01003", "02001", 1), ("02002", "01001", None), ("01001", "01002", 1), ("02005", "02001", 1)]
    found = {tuple(r) for r in shrinking_regions(spark.createDataFrame(rows, PANEL), spark.createDataFrame(borders, BORDERS)).collect()}
    assert found == {
        *((c, "01001", 3, 2, 300.0, 292.0) for c in ("01001", "01002", "02002")),
        ("02001", "02001", 1, 1, 100.0, 99.0),
    }


def test_a_long_chain_is_one_region(spark):
    codes = [f"{k:05d}" for k in random.Random(1).sample(range(1000), 60)]
    rows = [(c, y, "1", "A", 10.0 - y) for c in codes for y in (1, 2)]
    borders = [(a, b, 1) for a, b in zip(codes, codes[1:], strict=False)]
    found = shrinking_regions(spark.createDataFrame(rows, PANEL), spark.createDataFrame(borders, BORDERS)).collect()
    assert {r.region for r in found} == {min(codes)} and len(found) == 60


def test_areas_are_not_broadcast_to_find_regions(spark):
    rows = [(f"{k:05d}", y, "1", "A", 10.0 - y) for k in range(9) for y in (1, 2)]
    found = shrinking_regions(spark.createDataFrame(rows, PANEL), spark.createDataFrame([("00001", "00002", 1)], BORDERS))
    assert len(found.collect()) == 9
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_small_areas_join_their_longest_border(spark):
    rows = [("01001", 900.0), ("01002", 4500.0), ("01003", 7000.0), ("01004", 10.0), ("02001", 20.0), ("02002", 30.0)]
    rows = [(c, 2024, c[1], "A", t) for c, t in rows] + [("01009", 2023, "1", "A", 5.0)]
    borders = [("01001", "01002", None), ("01003", "01002", 50), ("02001", "01001", 900), ("02002", "02001", 5), ("01009", "01001", 99)]
    found = minimum_size_regions(spark.createDataFrame(rows, PANEL), spark.createDataFrame(borders, BORDERS)).collect()
    assert {(r.code5, r.region, r.region_total, r.region_areas) for r in found} == {
        ("01001", "01001", 5400.0, 2),
        ("01002", "01001", 5400.0, 2),
        ("01003", "01003", 7000.0, 1),
        ("01004", "01004", 10.0, 1),
        ("02001", "02001", 50.0, 2),
        ("02002", "02001", 50.0, 2),
    }


def replayed(totals, borders, least):
    """The same joins, with everything worked out anew before each."""
    region = {code: code for code in totals}
    while True:
        sizes, common = {}, {}
        for code, r in region.items():
            sizes[r] = sizes.get(r, 0) + totals[code]
        for a, b, length in borders:
            if region[a] != region[b]:
                for pair in ((region[a], region[b]), (region[b], region[a])):
                    common[pair] = common.get(pair, 0) + length
        small = [(size, r) for r, size in sizes.items() if size < least and any(a == r for a, _ in common)]
        if not small:
            return region
        _, joining = min(small)
        _, other = min((-length, b) for (a, b), length in common.items() if a == joining)
        region = {c: min(joining, other) if r in (joining, other) else r for c, r in region.items()}


def test_joins_equal_a_plain_replay():
    rng = random.Random(5)
    for _ in range(200):
        codes = [f"{k:05d}" for k in range(rng.randint(1, 14))]
        totals = {c: float(rng.choice((0, 1, 2, 5, 9))) for c in codes}
        pairs = {tuple(sorted(rng.sample(codes, 2))) for _ in range(2 * len(codes))} if len(codes) > 1 else set()
        borders = [(a, b, rng.randint(0, 3)) for a, b in pairs]
        assert merge_small(totals, borders, 12) == replayed(totals, borders, 12)
