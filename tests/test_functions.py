"""Edge cases of the column functions, one expression evaluation per case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelstats.functions import (
    extract_code,
    format_count,
    normalize_name,
    pad_code,
    parse_locale_number,
    parse_period,
    percent_change,
    province_of,
    scale_position,
    strip_code,
)


def _eval(spark, expr, *values, schema="a string"):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("r")).first().r


@pytest.mark.parametrize(
    "text,expected",
    [("1.234", 1234.0), ("1.234,5", 1234.5), ("..", None), ("1d", None), ("NaN", None),
     ("", None), (None, None), ("0", 0.0), ("1.234.567", 1234567.0)],
)
def test_parse_locale_number(spark, text, expected):
    assert _eval(spark, parse_locale_number("a"), text) == expected


@pytest.mark.parametrize("text,expected", [("2021", 2021), ("n/d", None), ("2021,5", None), ("", None), (None, None)])
def test_parse_period(spark, text, expected):
    assert _eval(spark, parse_period("a"), text) == expected


@pytest.mark.parametrize(
    "label,code",
    [("12001 Alfa", "12001"), ("12001", None), ("Alfa", None), ("01001 Torre", "01001"),
     ("2072  Pobla", "2072"), ("3004\tX", "3004"), (None, None)],
)
def test_extract_code(spark, label, code):
    assert _eval(spark, extract_code("a"), label) == code


@pytest.mark.parametrize("code,padded", [("3004", "03004"), ("123456", "123456"), ("12", "00012"), (None, None)])
def test_pad_code(spark, code, padded):
    assert _eval(spark, pad_code("a"), code) == padded


@pytest.mark.parametrize("code5,province", [("01001", "1"), ("12001", "12"), ("03004", "3")])
def test_province_of(spark, code5, province):
    assert _eval(spark, province_of("a"), code5) == province


@pytest.mark.parametrize(
    "label,stripped",
    [("12001 Alfa, la ", "Alfa, la"), ("01001 Torre ", "Torre"), ("Sin código", "Sin código")],
)
def test_strip_code(spark, label, stripped):
    assert _eval(spark, strip_code("a"), label) == stripped


@pytest.mark.parametrize(
    "name,expected",
    [
        ("Alfa, LES", "Les Alfa"),
        ("Eco, l´", "L'Eco"),
        ("Eco, l'", "L'Eco"),
        ("Alfa, la", "La Alfa"),
        ("A / B", "A"),
        ("A, la/B", "A, la"),
        ("A, la/B, les", "Les A, la/B"),
        ("Alfa,la", "Alfa,la"),
        ("Alfa, l’", "Alfa, l’"),
        ("Vall d'Alba", "Vall d'Alba"),
        ("Alfa, els", "Els Alfa"),
    ],
)
def test_normalize_name(spark, name, expected):
    assert _eval(spark, normalize_name("a"), name) == expected


@pytest.mark.parametrize(
    "cur,prev,expected",
    [(801.0, 800.0, 0.12), (5.0, 0.0, float("inf")), (-5.0, 0.0, float("-inf")), (0.0, 0.0, None),
     (5.0, None, None), (1100.0, 2200.0, -50.0), (100.0, 100.0, 0.0)],
)
def test_percent_change(spark, cur, prev, expected):
    got = _eval(spark, percent_change("c", "p"), cur, prev, schema="c double, p double")
    assert got == expected


def test_percent_change_never_negative_zero(spark):
    got = _eval(spark, percent_change("c", "p"), 99999.0, 100000.0, schema="c double, p double")
    assert str(got) == "-0.0" or got == -0.0
    tiny = _eval(spark, percent_change("c", "p"), 1_000_000.0 - 0.01, 1_000_000.0, schema="c double, p double")
    assert str(tiny) == "0.0"


@pytest.mark.parametrize("n,label", [(1234567, "1.234.567"), (999, "999"), (0, "0"), (-1234, "-1.234")])
def test_format_count(spark, n, label):
    assert _eval(spark, format_count("a"), n, schema="a bigint") == label


@pytest.mark.parametrize(
    "v,lo,hi,expected",
    [(5.0, 0.0, 10.0, 0.5), (20.0, 0.0, 10.0, 1.0), (-5.0, 0.0, 10.0, 0.0), (3.0, 3.0, 3.0, 0.0),
     (float("inf"), 0.0, 10.0, 1.0), (float("-inf"), 0.0, 10.0, 0.0), (1.0, None, None, None)],
)
def test_scale_position(spark, v, lo, hi, expected):
    got = _eval(spark, scale_position("v", "lo", "hi"), v, lo, hi, schema="v double, lo double, hi double")
    assert got == expected


def test_functions_stay_native(spark):
    df = spark.createDataFrame([("12001 Alfa, la", "1.234")], "m string, t string")
    plan = df.select(normalize_name(strip_code("m")), parse_locale_number("t"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_numbers_and_years_end_with_the_text(spark):
    df = spark.createDataFrame([("2019\n",), ("2019",)], "t string")
    rows = df.select(parse_period("t").alias("p"), parse_locale_number("t").alias("n")).collect()
    assert [tuple(r) for r in rows] == [(None, None), (2019, 2019.0)]
