"""Golden cases on a small hand-written export and boundary file.

The export below is invented for the test: a Latin-1, semicolon-separated
file with a padded header, a province subtotal, an unpadded code, a missing
figure, a label without a code and trailing articles.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from panelstats.operators import panel, summary
from panelstats.operators.lines import usable_lines
from panelstats.operators.national import area_name_changes, homonym_names
from panelstats.sources import csv_exports
from panelstats.sources.tables import DELIVERIES_SCHEMA

EXPORT = """Municipios ;Sexo;Periodo;Total
12 Provincia;Total;2021;999.999
12001 Alfa, la;Total;2019;1.000
12001 Alfa, la;Total;2021;1.100
12001 Alfa, la;Hombres;2021;500
12001 Alfa, la;Mujeres;2021;600
12002 Beta/Bèta;Total;2019;800
12002 Beta/Bèta;Total;2021;801
12003 Eco, l';Total;2018;40
12003 Eco, l';Total;2019;
12003 Eco, l';Total;2021;50
3004 Cañada;Total;2019;2.200
3004 Cañada;Total;2021;1.100
Sin código;Total;2019;10
Sin código;Total;2021;12
"""

GEOJSON = {
    "type": "FeatureCollection",
    "features": [
        {"type": "Feature", "properties": {"mun_code": "12001"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"mun_code": "03004"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[2, 0], [3, 0], [3, 1], [2, 0]]]]}},
        {"type": "Feature", "properties": {"mun_code": "12999"},
         "geometry": {"type": "Polygon", "coordinates": [[[4, 0], [5, 0], [5, 1], [4, 0]]]}},
    ],
}

FILE = "padron_12_2025.csv"


@pytest.fixture(scope="module")
def golden(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    with open(os.path.join(folder, FILE), "w", encoding="iso-8859-1") as f:
        f.write(EXPORT)
    geo = os.path.join(folder, "limites")
    os.makedirs(geo)
    with open(os.path.join(geo, "12_20250301.geojson"), "w", encoding="utf-8") as f:
        json.dump(GEOJSON, f)
    when = dt.datetime(2025, 3, 1, 12, 0, 0)
    deliveries = spark.createDataFrame(
        [(1, FILE, "export", "12", when, when, 14)], DELIVERIES_SCHEMA
    )
    lines = csv_exports.register_lines_from_csv(spark, os.path.join(folder, FILE), deliveries)
    return {"folder": folder, "lines": lines, "deliveries": deliveries, "geo": geo}


def test_csv_keeps_file_and_line_numbers(golden):
    rows = golden["lines"].orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(2, 16))
    assert {r.source_file for r in rows} == {FILE}
    assert {r.batch_id for r in rows} == {1}
    assert rows[0].municipios == "12 Provincia"
    assert rows[10].municipios == "3004 Cañada"
    assert rows[8].total is None


def test_csv_trims_header_names(spark, golden):
    raw = csv_exports.read_stat_csv(spark, os.path.join(golden["folder"], FILE))
    assert raw.columns == ["source_file", "line_no", "Municipios", "Sexo", "Periodo", "Total"]


def test_csv_missing_path_fails(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        csv_exports.read_stat_csv(spark, "/nonexistent/panelstats/none.csv").count()


def _panel(golden):
    return panel.build_panel(golden["lines"], golden["deliveries"])


def test_panel_rows_and_order(golden):
    p = _panel(golden)
    assert p.count() == 10
    ordered = panel.sort_panel(p).orderBy("position").collect()
    names = []
    for r in ordered:
        if r.name not in names:
            names.append(r.name)
    assert names == ["Beta", "Cañada", "L'Eco", "La Alfa", "Sin código"]
    by_sex = [r for r in ordered if r.men is not None]
    assert [(r.name, r.period, r.men, r.women) for r in by_sex] == [("La Alfa", 2021, 500.0, 600.0)]
    periods = [r.period for r in panel.list_periods(p).orderBy("period").collect()]
    assert periods == [2018, 2019, 2021]


def test_change_uses_previous_year_of_the_file(golden):
    changes = panel.percent_change_rows(panel.previous_period_join(_panel(golden)))
    got = {r.name: r.change for r in changes.filter("period = 2021").collect()}
    assert got == {"Beta": 0.12, "Cañada": -50.0, "La Alfa": 10.0, "Sin código": 20.0, "L'Eco": None}


def _snapshot(golden):
    return panel.select_metric(panel.percent_change_rows(panel.previous_period_join(_panel(golden))))


def test_headline_rows(golden):
    report = {(r.period, r.mode): r for r in summary.period_report(_snapshot(golden)).collect()}
    level = report[(2021, "level")]
    assert (level.population, level.areas, level.mean_population) == (3063, 5, 612)
    assert (level.largest_name, level.largest_population) == ("Cañada", 1100)
    assert (level.smallest_name, level.smallest_population) == ("Sin código", 12)
    change = report[(2021, "change")]
    assert (change.metric, change.population, change.areas, change.mean_population) == ("change", 3013, 4, 753)
    first = report[(2018, "change")]
    assert (first.metric, first.population, first.areas, first.largest_name) == ("level_fallback", 40, 1, "L'Eco")


def test_names_on_lines_without_a_figure_count(spark):
    lines = [("01001 Alfa", ".."), ("01002 Beta", "5"), ("01002 Alfa", "..")]
    rows = [(1, "f", n, label, "Total", "2020", total) for n, (label, total) in enumerate(lines, 2)]
    schema = "batch_id long, source_file string, line_no long, municipios string, sexo string, periodo string, total string"
    files = spark.createDataFrame([(1, "f", "9", dt.datetime(2025, 1, 1))], "batch_id long, source_file string, province_code string, published_at timestamp")
    usable = usable_lines(spark.createDataFrame(rows, schema), files)
    assert [tuple(r) for r in homonym_names(usable).collect()] == [("Alfa", 2, ["01001", "01002"])]
    assert [tuple(r) for r in area_name_changes(usable).collect()] == [("01002", 2, ["Alfa", "Beta"], "Alfa")]
