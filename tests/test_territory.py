"""Ended areas and their successors, on small hand-worked registers."""

from __future__ import annotations

from panelstats.operators.territory import all_figures, area_successors, chain_ends, constant_territory_series

PANEL = "code5 string, period int, total double"
ARCHIVE = "count_id long, code string, name string, year int, total long"
BORDERS = "border_id long, code_a string, code_b string, length_m long"


def figures(spark, series):
    """``{code: {year: total}}`` as a table of figures."""
    rows = [(code, year, float(total)) for code, years in series.items() for year, total in years.items()]
    return spark.createDataFrame(rows, "code string, period int, total double")


def borders(spark, *pairs):
    return spark.createDataFrame([(k, a, b, None) for k, (a, b) in enumerate(pairs)], BORDERS)


def successors(spark, series, *pairs):
    rows = area_successors(figures(spark, series), borders(spark, *pairs)).collect()
    return {r.code: (r.last_period, r.last_total, r.next_period, r.successor, r.rise) for r in rows}


def test_the_current_register_wins_and_the_latest_correction_counts(spark):
    panel = spark.createDataFrame([("01001", 1996, 50.0)], PANEL)
    archive = [(1, "01001", "A", 1996, 7), (2, "01001", "A", 1990, 40), (5, "01001", "A", 1990, 42), (9, "01001", "A", 1990, None), (3, "01002", "B", 1990, None)]
    found = all_figures(panel, spark.createDataFrame(archive, ARCHIVE)).collect()
    assert {(r.code, r.period, r.total) for r in found} == {("01001", 1996, 50.0), ("01001", 1990, 42.0)}


def test_the_neighbour_with_the_closest_rise_absorbs_an_area(spark):
    series = {
        "01001": {1990: 180},
        "01002": {1990: 100, 1992: 104},
        "01003": {1990: 500, 1992: 671},
        # As close a rise, but in another province, without a border, or without a figure.
        "02001": {1990: 100, 1992: 280},
        "01004": {1990: 100, 1992: 280},
        "01005": {1992: 180},
    }
    pairs = [("01001", "01002"), ("01003", "01001"), ("01001", "01003"), ("01001", "02001"), ("01005", "01001"), ("01001", "01001")]
    # 1991 is no year of the register, so 1992 follows 1990.
    assert successors(spark, series, *pairs) == {"01001": (1990, 180.0, 1992, "01003", 171.0)}


def test_ties_limits_and_empty_areas(spark):
    def series(last, rise_a, rise_b):
        return {"01009": {1: last}, "01002": {1: 1000, 2: 1000 + rise_a}, "01001": {1: 1000, 2: 1000 + rise_b}}

    pairs = [("01009", "01001"), ("01009", "01002")]
    assert successors(spark, series(100, 90, 110), *pairs)["01009"][3:] == ("01001", 110.0)
    assert successors(spark, series(100, 80, 121), *pairs)["01009"][3:] == ("01002", 80.0)
    assert successors(spark, series(100, 79, 121), *pairs)["01009"][3:] == (None, None)
    assert successors(spark, series(0, 0, 5), *pairs)["01009"][3:] == (None, None)
    assert successors(spark, series(100, 100, 0))["01009"] == (1, 100.0, 2, None, None)


def test_chains_lead_to_their_end(spark):
    links = [(f"{k:02}", f"{k + 1:02}") for k in range(20)] + [("a", "b"), ("c", "b"), ("d", None)]
    ends = {r.code: r.home for r in chain_ends(spark.createDataFrame(links, "code string, successor string")).collect()}
    assert ends == {**{f"{k:02}": "20" for k in range(20)}, "a": "b", "c": "b"}


def test_series_follow_areas_into_their_final_territory(spark):
    series = {
        "01001": {1960: 10, 1968: 12},
        "01002": {1960: 100, 1968: 100, 1969: 112, 1974: 110},
        "01003": {1960: 500, 1968: 500, 1969: 500, 1974: 500, 1975: 610},
        "01004": {1960: 3, 1968: 1},
    }
    all_of_them = figures(spark, series)
    found = constant_territory_series(
        all_of_them, area_successors(all_of_them, borders(spark, ("01001", "01002"), ("01002", "01003")))
    ).collect()
    assert {(r.code, r.period): (r.total, r.members) for r in found} == {
        ("01003", 1960): (610.0, 3),
        ("01003", 1968): (612.0, 3),
        ("01003", 1969): (612.0, 2),
        ("01003", 1974): (610.0, 2),
        ("01003", 1975): (610.0, 1),
        ("01004", 1960): (3.0, 1),
        ("01004", 1968): (1.0, 1),
    }
    assert sum(r.total for r in found) == sum(sum(years.values()) for years in series.values())
