"""Streaks, projections and sex ratios on small hand-worked panels."""

from __future__ import annotations

from panelstats.operators.trends import depopulation_streaks, population_projection, projection_errors, sex_ratio_trend


def panel(spark, series):
    rows = [(code, year, float(total)) for code, years in series.items() for year, total in years.items()]
    return spark.createDataFrame(rows, "code5 string, period int, total double")


def test_streaks_end_at_equal_totals_and_missing_years(spark):
    series = {
        # 1997 is no year of the panel and ends nothing.
        "01001": {1996: 100, 1998: 90, 1999: 85, 2000: 85, 2001: 80},
        "01002": {1996: 50, 1998: 40, 2000: 30, 2001: 31},
        "01003": {1999: 7, 2000: 8},
    }
    found = {tuple(r) for r in depopulation_streaks(panel(spark, series)).collect()}
    assert found == {
        ("01001", 1996, 1999, 2, 100.0, 85.0, 15.0, False),
        ("01001", 2000, 2001, 1, 85.0, 80.0, 5.0, True),
        ("01002", 1996, 1998, 1, 50.0, 40.0, 10.0, False),
    }


def test_projections_use_no_later_year(spark):
    series = {
        "01001": {y: 1000 * 1.02 ** (y - 2000) for y in range(2000, 2016)},
        "01002": {y: 0 for y in range(2000, 2016)},
        "01003": {2009: 5, 2010: 6, 2015: 7},
        "01004": {2014: 5, 2015: 6},
    }
    changed = {c: {y: t if y < 2011 else 3 * t + 9 for y, t in years.items()} for c, years in series.items()}
    first, second = (
        {(r.run, r.code5, r.period): r for r in population_projection(panel(spark, s).repartition(3)).collect()} for s in (series, changed)
    )
    assert {key[:2] for key in first} == {("backtest", "01001"), ("backtest", "01002"), *(("future", f"0100{k}") for k in (1, 2, 3))}
    assert {key[2] for key in first if key[0] == "future"} == set(range(2016, 2021))
    for key, row in first.items():
        assert row.projected >= 0
        if key[0] == "backtest":
            assert row.projected == second[key].projected and row.actual == series[key[1]].get(key[2])
    grown = first["backtest", "01001", 2015]
    assert abs(grown.projected - grown.actual) < abs(grown.last_total - grown.actual) / 2
    errors = projection_errors(population_projection(panel(spark, series))).collect()
    assert len(errors) == 5 and all(r.areas == 1 and r.error < r.error_unchanged for r in errors)


def test_sex_ratios_and_the_shift_of_provinces(spark):
    rows = [
        ("01001", 1996, "1", "A", 90.0, 100.0),
        ("01001", 2024, "1", "A", 97.0, 100.0),
        ("02001", 1996, "2", "B", 5.0, 0.0),
        ("02001", 2000, "2", "B", 10.0, 10.0),
        ("03001", 2000, "3", "C", 5.0, 0.0),
        ("03001", 2001, "3", "C", None, 3.0),
    ]
    schema = "code5 string, period int, province_code string, name string, men double, women double"
    found = {(r.code5, r.period): tuple(r)[4:] for r in sex_ratio_trend(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        ("01001", 1996): (90.0, 90.0, 7.0, 1),
        ("01001", 2024): (97.0, 97.0, 7.0, 1),
        ("02001", 1996): (None, None, 0.0, 2),
        ("02001", 2000): (100.0, 100.0, 0.0, 2),
        ("03001", 2000): (None, None, None, None),
    }
