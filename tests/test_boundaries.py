"""Boundary files and map layers against a brute-force version.

The expected rows are computed in plain Python: each body is parsed with
``json``, features are chosen per code by (fetched_at, path, position), and
the national colour range is NumPy's linear 95th percentile. The register
side (current panel) comes from the DuckDB SQL that the SQL tests already
check. Both the small tables and the copy with odd rows (cut-off bodies,
null geometry, unpadded and missing codes, repeated features) are used.
"""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelstats.operators import national
from panelstats.plans import jobs
from panelstats.plans.reference_sql import CURRENT_PANEL_SQL
from panelstats.sources import tables

from table_checks import data_dir, duck_over

FOLDERS = ["sf0.001", "odd"]


def _files(base: str) -> list[dict]:
    return pq.read_table(os.path.join(base, "boundary_files.parquet")).to_pylist()


def _parse(body: str):
    try:
        return json.loads(body)
    except ValueError:
        return None


def _problem(body: str) -> str | None:
    doc = _parse(body)
    if doc is None:
        return "invalid_json"
    if not isinstance(doc, dict) or not isinstance(doc.get("features"), list):
        return "not_feature_collection"
    return None


def _as_text(v):
    return v if isinstance(v, str) or v is None else json.dumps(v)


def _features(base: str) -> list[dict]:
    out = []
    for f in _files(base):
        if _problem(f["body"]):
            continue
        for i, feat in enumerate(json.loads(f["body"])["features"]):
            props = feat.get("properties")
            geom = feat.get("geometry")
            out.append({
                "path": f["path"],
                "fetched_at": f["fetched_at"],
                "position": i,
                "mun_code": None if props is None else _as_text(props.get("mun_code")),
                "properties": props,
                "geometry_type": None if geom is None else geom.get("type"),
                "geometry": geom,
            })
    return out


def _chosen(base: str) -> dict[str, object]:
    best = {}
    for f in _features(base):
        if f["mun_code"] is None:
            continue
        rank = (f["fetched_at"], f["path"], f["position"])
        if f["mun_code"] not in best or rank > best[f["mun_code"]][0]:
            best[f["mun_code"]] = (rank, f["geometry"])
    return {code: geom for code, (_, geom) in best.items()}


def _geom(text):
    return None if text is None else json.loads(text)


def _same_props(spark_map, props) -> bool:
    if props is None:
        return spark_map is None
    if set(spark_map or {}) != set(props):
        return False
    for k, v in props.items():
        got = spark_map[k]
        if isinstance(v, str) or v is None:
            if got != v:
                return False
        elif json.loads(got) != v:
            return False
    return True


@pytest.fixture(scope="module", params=FOLDERS)
def base(request):
    return data_dir(request.param)


def test_quarantine_matches_python_json(spark, base):
    got = {
        r["path"]: (r["reason"], r["body_chars"])
        for r in jobs.quarantine_bad_boundary_files(spark, base).collect()
    }
    want = {
        f["path"]: (_problem(f["body"]), len(f["body"]))
        for f in _files(base)
        if _problem(f["body"])
    }
    assert got == want


def _current_panel(base: str) -> list[dict]:
    con = duck_over(base)
    cur = con.execute(CURRENT_PANEL_SQL)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def test_boundary_coverage(spark, base):
    got = {
        r["code"]: (r["in_register"], r["features"], r["status"])
        for r in jobs.boundary_coverage(spark, base).collect()
    }
    register = {r["code5"] for r in _current_panel(base)}
    counts = {}
    for f in _features(base):
        if f["mun_code"] is not None:
            counts[f["mun_code"]] = counts.get(f["mun_code"], 0) + 1
    want = {}
    for code in register | set(counts):
        n = counts.get(code, 0)
        status = "both" if code in register and n else ("register_only" if code in register else "boundary_only")
        want[code] = (code in register, n, status)
    assert got == want


def test_national_map_layer(spark, base):
    panel = _current_panel(base)
    latest = max(r["period"] for r in panel if r["period"] is not None)
    rows = [r for r in panel if r["period"] == latest]
    by_province = {}
    for r in rows:
        by_province.setdefault(r["province_code"], []).append(r["total"])
    ranges = {
        p: (min(v), float(np.percentile(np.array(v, dtype=float), 95)))
        for p, v in by_province.items()
    }
    chosen = _chosen(base)
    want = {}
    for r in rows:
        if r["code5"] not in chosen:
            continue
        lo, hi = ranges[r["province_code"]]
        pos = 0.0 if hi == lo else min(max((r["total"] - lo) / (hi - lo), 0.0), 1.0)
        want[r["code5"]] = (r["province_code"], r["period"], r["name"], r["total"], lo, hi, pos, chosen[r["code5"]])
    got = {
        r["code5"]: (r["province_code"], r["period"], r["name"], r["value"], r["vmin"], r["vmax"], r["position"], _geom(r["geometry"]))
        for r in jobs.national_map_layer(spark, base).collect()
    }
    assert set(got) == set(want)
    for code, w in want.items():
        g = got[code]
        assert g[:4] == w[:4], code
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(g[4:7], w[4:7])), code
        assert g[7] == w[7], code


def test_layer_rows_are_the_matched_coded_rows(spark, base):
    coded = {
        (r["source_file"], r["period"], r["mode"], r["name"]): r["code"]
        for r in jobs.attach_codes(spark, base).collect()
    }
    chosen = _chosen(base)
    want = {k for k, code in coded.items() if code in chosen}
    layer = jobs.choropleth_layer(spark, base).collect()
    got = {(r["source_file"], r["period"], r["mode"], r["name"]): r for r in layer}
    assert set(got) == want
    for key, r in got.items():
        assert _geom(r["geometry"]) == chosen[coded[key]]
        assert r["legend"] == ("Poblacion" if r["metric"] in ("level", "level_fallback") else "Variacion (%)")
        assert r["title"] == f"{r['legend']} por municipio — {r['period']}"
        assert r["hover_population"] == f"{round(r['population']):,}"
        if math.isfinite(r["value"]):
            assert float(r["hover_value"]) == pytest.approx(r["value"], abs=0.05 + 1e-9)
            assert r["hover_value"].split(".")[1].isdigit() and len(r["hover_value"].split(".")[1]) == 1


def test_map_labels_cover_joined_rows(spark, base):
    joined = jobs.join_boundaries(spark, base).select("source_file", "period", "mode", "name")
    labels = jobs.map_labels(spark, base).select("source_file", "period", "mode", "name")
    assert joined.exceptAll(labels).count() == 0
    assert labels.exceptAll(joined).count() == 0
    assert labels.groupBy("source_file", "period", "mode", "name").count().filter(F.col("count") > 1).count() == 0


def test_coverage_counts_repeated_features(spark):
    panel = spark.createDataFrame([("12001",), ("12002",)], "code5 string")
    features = spark.createDataFrame(
        [("12001",), ("12001",), ("3004",), (None,)], "mun_code string"
    )
    got = {r["code"]: (r["in_register"], r["features"], r["status"]) for r in national.boundary_coverage(panel, features).collect()}
    assert got == {
        "12001": (True, 2, "both"),
        "12002": (True, 0, "register_only"),
        "3004": (False, 1, "boundary_only"),
    }


def test_join_boundaries_matches_chosen_features(spark, base):
    coded = {
        (r["source_file"], r["period"], r["mode"], r["name"]): (r["code"], r["value"])
        for r in jobs.attach_codes(spark, base).collect()
    }
    chosen = _chosen(base)
    want = {k: (code, value, chosen[code]) for k, (code, value) in coded.items() if code in chosen}
    got = {
        (r["source_file"], r["period"], r["mode"], r["name"]): (r["code"], r["value"], _geom(r["geometry"]))
        for r in jobs.join_boundaries(spark, base).collect()
    }
    assert got.keys() == want.keys()
    for key, (code, value, geom) in want.items():
        g = got[key]
        assert g[0] == code and g[2] == geom, key
        assert g[1] == value or (math.isnan(g[1]) and math.isnan(value)), key
