"""Completed panels and similar areas, hand-worked and against plain versions."""

from __future__ import annotations

import math
import random

import pytest

from panelstats.operators.completion import complete_panel, similar_areas

PANEL = "code5 string, period int, province_code string, name string, total double, men double, women double"


def completed(spark, rows):
    found = complete_panel(spark.createDataFrame(rows, PANEL)).collect()
    return {(r.code5, r.period): (r.name, r.total, r.men, r.women, r.origin) for r in found}


def test_skipped_years_lie_on_the_line_between_published_ones(spark):
    # 1997 is no year of the panel, and years before the first and after the last row stay out.
    rows = [("01001", 1996, "1", "A", 100.0, 40.0, 60.0), ("01001", 1999, "1", "B", 130.0, 65.0, 65.0)]
    rows += [("01002", y, "1", "C", 0.0, 0.0, 0.0) for y in (1995, 1996, 1998, 1999, 2000)]
    found = completed(spark, rows)
    assert len(found) == 8
    # 1998 is nearer to 1999 than to 1996, so its halves are those of 1999.
    assert found["01001", 1998] == ("A", 120.0, 60.0, 60.0, "estimated")
    assert found["01001", 1999] == ("B", 130.0, 65.0, 65.0, "published")


def test_missing_sexes_are_filled(spark):
    rows = [
        ("01001", 2000, "1", "A", 100.0, 30.0, None),
        ("01001", 2001, "1", "A", 10.0, 12.0, None),
        ("01001", 2002, "1", "A", 100.0, 25.0, 75.0),
        ("01001", 2003, "1", "A", 200.0, None, None),
        ("01001", 2004, "1", "A", 100.0, 50.0, 50.0),
        ("01002", 2004, "1", "B", 9.0, None, None),
    ]
    found = {key: row[2:4] for key, row in completed(spark, rows).items()}
    assert found == {
        ("01001", 2000): (30.0, 70.0),
        ("01001", 2001): (12.0, 0.0),
        ("01001", 2002): (25.0, 75.0),
        ("01001", 2003): (50.0, 150.0),
        ("01001", 2004): (50.0, 50.0),
        ("01002", 2004): (None, None),
    }


@pytest.mark.parametrize("block_areas", [7, 1000])
def test_similar_areas_equal_a_comparison_of_all_pairs(spark, block_areas):
    rng = random.Random(3)
    totals = {f"{k:05d}": [rng.lognormvariate(6, 1.5) for _ in range(4)] for k in range(60)}
    totals |= {f"9{k:04d}": [50.0] * 4 for k in range(12)}
    rows = [(code, 2000 + y, t) for code, years in totals.items() for y, t in enumerate(years)]
    rows += [("88888", 2000, 50.0), *(("77777", 2000 + y, 50.0 * (y > 0)) for y in range(4))]
    found = similar_areas(spark.createDataFrame(rows, "code5 string, period int, total double"), block_areas=block_areas).collect()

    def distance(a, b):
        return math.sqrt(sum(math.log(x / y) ** 2 for x, y in zip(totals[a], totals[b], strict=True)) / 4)

    assert len(found) == 5 * len(totals)
    for code in totals:
        expected = sorted((distance(code, other), other) for other in totals if other != code)[:5]
        got = sorted((r.rank, r.peer, r.distance) for r in found if r.code5 == code)
        assert [(r, p) for r, p, _ in got] == [(k + 1, p) for k, (_, p) in enumerate(expected)]
        assert [d for *_, d in got] == pytest.approx([d for d, _ in expected])


def test_few_areas_have_fewer_peers(spark):
    rows = [("01001", 2000, 100.0), ("01002", 2000, 200.0)]
    found = similar_areas(spark.createDataFrame(rows, "code5 string, period int, total double")).collect()
    assert {(r.code5, r.rank, r.peer, round(r.distance, 4)) for r in found} == {("01001", 1, "01002", 0.6931), ("01002", 1, "01001", 0.6931)}
    assert similar_areas(spark.createDataFrame([], "code5 string, period int, total double")).count() == 0
