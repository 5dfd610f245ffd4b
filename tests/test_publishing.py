"""Areas on the sphere, densities and GeoJSON files."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelstats.functions.geometry import area_km2
from panelstats.operators.publishing import (
    map_geojson,
    population_density,
    register_csv,
    register_rows,
    write_map_files,
    write_register_files,
)
from panelstats.session import new_output_dir

SQUARE = [[0, 0], [0.01, 0], [0.01, 0.01], [0, 0.01], [0, 0]]
HOLE = [[0.002, 0.002], [0.004, 0.002], [0.004, 0.004], [0.002, 0.004], [0.002, 0.002]]


def geometry(kind, coordinates):
    return json.dumps({"type": kind, "coordinates": coordinates})


def areas(spark, *geometries):
    rows = spark.createDataFrame([(k, g) for k, g in enumerate(geometries)], "k int, geometry string")
    return [r[0] for r in rows.orderBy("k").select(area_km2(F.col("geometry"))).collect()]


def test_areas_with_holes_parts_and_reversed_rings(spark):
    turned = SQUARE[2:-1] + SQUARE[:3]
    square, hole, backwards, from_elsewhere, holed, parts, point, nothing, empty = areas(
        spark,
        geometry("Polygon", [SQUARE]),
        geometry("Polygon", [HOLE]),
        geometry("Polygon", [SQUARE[::-1]]),
        geometry("Polygon", [turned]),
        geometry("Polygon", [SQUARE, HOLE[::-1]]),
        geometry("MultiPolygon", [[SQUARE, HOLE], [SQUARE], [[[*p, 12.5] for p in HOLE]]]),
        geometry("Point", [0, 0]),
        None,
        geometry("Polygon", []),
    )
    assert square == pytest.approx(1.2364, abs=5e-5)
    assert [backwards, from_elsewhere] == pytest.approx([square] * 2)
    assert holed == pytest.approx(square - hole) and parts == pytest.approx(2 * square)
    assert (point, nothing, empty) == (None, None, 0.0)


def test_density_is_null_without_an_area(spark):
    panel = spark.createDataFrame(
        [(c, 2020, "A", 100.0) for c in ("01001", "01002", "01003", "01004")], "code5 string, period int, name string, total double"
    )
    flat = geometry("Polygon", [[[0, 0], [1, 0], [0, 0]]])
    chosen = [("01001", geometry("Polygon", [SQUARE])), ("01002", flat), ("01003", None)]
    found = {r.code5: r.density for r in population_density(panel, spark.createDataFrame(chosen, "mun_code string, geometry string")).collect()}
    assert found == {"01001": pytest.approx(100 / 1.2364, rel=1e-4), "01002": None}


def test_map_files_parse_and_keep_every_character(spark):
    schema = "province_code string, code5 string, period int, name string, value double, vmin double, vmax double, position double, geometry string"
    shape = geometry("Polygon", [SQUARE])
    rows = [
        ("1", "01002", 2024, 'Peña "d\'Or"\t\\', 5.0, 1.0, 9.0, 0.5, shape),
        ("1", "01001", 2024, "A", 1.5, None, None, None, None),
        ("12", "12001", 2024, "C", 7.0, 1.0, 9.0, 0.75, shape),
    ]
    files = map_geojson(spark.createDataFrame(rows, schema)).collect()
    parsed = {r.province_code: json.loads(r.body) for r in files}
    assert {r.province_code: (r.period, r.features) for r in files} == {"1": (2024, 2), "12": (2024, 1)}
    for province, body in parsed.items():
        expected = [
            {
                "type": "Feature",
                "properties": dict(zip(("mun_code", "name", "value", "vmin", "vmax", "position"), (r[1], *r[3:8]), strict=True)),
                "geometry": r[8] and json.loads(r[8]),
            }
            for r in sorted(rows)
            if r[0] == province
        ]
        assert body == {"type": "FeatureCollection", "features": expected}
    target = new_output_dir(spark, "map_files_test")
    write_map_files(spark.createDataFrame(files), target)
    written = {p.parent.name: json.loads(p.read_text("utf-8")) for p in Path(target).glob("*/part-*")}
    assert written == {f"province_code={p}": body for p, body in parsed.items()}


def test_register_files_in_the_delivered_layout(spark):
    figures = [
        ("01002", "Total", 2024, 1234.5),
        ("01001", "Mujeres", 2024, 999.0),
        ("01001", "Total", 2023, 12345678.0),
        ("01001", "Total", 2024, 1000.0),
        ("12001", "Hombres", 2024, 0.0),
    ]
    labels = [
        ("01001", "Old", 1, "a", 1),
        ("01001", "Alfa, la", 2, "a", 1),
        ("01002", 'Peña; "d\'Or" Ł\U0001f600', 1, "a", 1),
        ("12001", "C", 1, "a", 1),
    ]
    rows = register_rows(
        spark.createDataFrame(figures, "code5 string, sex string, period int, total double"),
        spark.createDataFrame(labels, "code5 string, label string, published_at int, source_file string, line_no long"),
    )
    found = {r.province_code: (r.lines, r.body) for r in register_csv(rows).collect()}
    assert found == {
        "1": (
            4,
            "Municipios;Sexo;Periodo;Total\n01001 Alfa, la;Total;2024;1.000\n01001 Alfa, la;Total;2023;12.345.678\n"
            '01001 Alfa, la;Mujeres;2024;999\n"01002 Peña; ""d\'Or"" ??";Total;2024;1.234,5\n',
        ),
        "12": (1, "Municipios;Sexo;Periodo;Total\n12001 C;Hombres;2024;0\n"),
    }
    target = new_output_dir(spark, "register_files_test")
    write_register_files(rows, target)
    written = {p.parent.name: p.read_bytes() for p in Path(target).glob("*/part-*")}
    assert written == {f"province_code={p}": body.encode("latin-1") for p, (_, body) in found.items()}
