"""Loader table steps on small hand-made rows, including odd ones: a null
code, a category with a trailing space, NaN and infinite measures."""

from __future__ import annotations

import json
import math
import os
import tempfile

from panelstats.operators import frames


def test_trim_headers(spark):
    df = spark.createDataFrame([(1, 2)], "` Municipios ` int, `Total\t` int")
    assert frames.trim_headers(df).columns == ["Municipios", "Total"]


def test_drop_subtotals_keeps_rows_without_code(spark):
    df = spark.createDataFrame([("12",), ("12001",), (None,), ("012",)], "code string")
    kept = sorted((r["code"] for r in frames.drop_subtotals(df, "code", ["12"]).collect()), key=str)
    assert kept == ["012", "12001", None]


def test_select_category_exact_or_stripped(spark):
    df = spark.createDataFrame(
        [("A", "Total", 1.0), ("A", "Total ", 2.0), ("A", "Hombres", 3.0)], "name string, sexo string, total double"
    )
    exact = frames.select_category(df, "sexo", "Total", "total", "pop", keys=["name"]).collect()
    stripped = frames.select_category(df, "sexo", "Total", "total", "pop", keys=["name"], strip=True).collect()
    assert [tuple(r) for r in exact] == [("A", 1.0)]
    assert sorted(tuple(r) for r in stripped) == [("A", 1.0), ("A", 2.0)]


def test_drop_missing_drops_null_and_nan_keeps_infinity(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("b", None), ("c", float("nan")), ("d", float("inf"))], "name string, value double"
    )
    got = {r["name"]: r["value"] for r in frames.drop_missing(df, ["value"]).collect()}
    assert got.keys() == {"a", "d"} and math.isinf(got["d"])
