"""The population grid against a test of every cell's centre."""

from __future__ import annotations

import json
import math
import random
from collections import Counter

import pytest

from panelstats.operators.grid import population_grid


def inside(ring, x, y):
    """Whether a ray from the point crosses the ring an odd number of times."""
    odd = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:], strict=False):
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            odd = not odd
    return odd


def star(rng, x, y, reach):
    """A ring around a point, with random distances."""
    turns = [k / 9 * 2 * math.pi for k in range(9)]
    ring = [[round(x + math.cos(t) * r, 6), round(y + math.sin(t) * r, 6)] for t in turns for r in [rng.uniform(0.3, 1) * reach]]
    return ring + ring[:1]


def grid(spark, rows):
    table = spark.createDataFrame(rows, "code5 string, value double, geometry string")
    return {(r.x, r.y): (r.population, r.areas) for r in population_grid(table).collect()}


def test_cells_equal_a_test_of_every_centre(spark):
    rng = random.Random(2)
    rows, expected, count = [], Counter(), Counter()
    for k in range(12):
        x, y = rng.uniform(-0.1, 0.1), rng.uniform(-0.1, 0.1)
        # The second part overlaps the first, and one hole reaches out of its ring.
        parts = [[star(rng, x, y, 0.06), star(rng, x + 0.03, y, 0.02)], [star(rng, x + 0.04, y, 0.03)]]
        covered = [
            (i, j)
            for i in range(-30, 30)
            for j in range(-30, 30)
            if any(
                inside(part[0], (i + 0.5) / 100, (j + 0.5) / 100)
                and not any(inside(hole, (i + 0.5) / 100, (j + 0.5) / 100) for hole in part[1:])
                for part in parts
            )
        ]
        rows.append((f"{k:05d}", 100.0, json.dumps({"type": "MultiPolygon", "coordinates": parts})))
        for cell in covered:
            expected[cell] += 100 / len(covered)
            count[cell] += 1
    found = grid(spark, rows)
    assert {cell: n for cell, (_, n) in found.items()} == count
    assert {cell: p for cell, (p, _) in found.items()} == pytest.approx(expected)


def test_small_areas_lie_in_the_cell_of_their_first_point(spark):
    # 0.29 * 100 is just below 29.
    tiny = [[[0.29, -0.001], [0.2901, -0.001], [0.2901, -0.0011], [0.29, -0.001]]]
    rows = [
        ("01001", 7.0, json.dumps({"type": "Polygon", "coordinates": tiny})),
        ("01002", 0.0, json.dumps({"type": "MultiPolygon", "coordinates": [[], tiny]})),
        ("01003", 5.0, json.dumps({"type": "Polygon", "coordinates": []})),
        ("01004", 5.0, json.dumps({"type": "Point", "coordinates": [0, 0]})),
        ("01005", 5.0, None),
    ]
    assert grid(spark, rows) == {(29, -1): (7.0, 2)}
