"""Properties: number labels parse back to their value, panels do not depend
on how the input is partitioned, and panel keys are unique.

Each hypothesis example is a whole batch of values checked in one Spark job.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelstats.functions.labels import extract_code, pad_code
from panelstats.functions.numeric import format_count, parse_locale_number
from panelstats.operators import panel as pn
from panelstats.sources import tables

from table_checks import data_dir, spark_rows

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10**15), min_size=1, max_size=200))
def test_count_labels_parse_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n long")
    back = df.select("n", parse_locale_number(format_count("n")).alias("back")).collect()
    assert all(r["back"] == float(r["n"]) for r in back)


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789", min_size=1, max_size=8), min_size=1, max_size=100))
def test_padded_codes_keep_their_digits(spark, codes):
    df = spark.createDataFrame([(c + " Nombre",) for c in codes], "label string")
    rows = df.select(extract_code("label").alias("code"), pad_code(extract_code("label")).alias("code5")).collect()
    for r, c in zip(rows, codes):
        assert r["code"] == c
        assert r["code5"] == c.rjust(5, "0")


def test_panel_does_not_depend_on_partitioning(spark):
    base = data_dir("odd")
    lines = tables.read_table(spark, base, "register_lines")
    files = tables.deliveries(spark, base)
    one = pn.build_panel(lines.coalesce(1), files)
    many = pn.build_panel(lines.repartition(13, "municipios"), files)
    assert spark_rows(one) == spark_rows(many)


def test_panel_keys_are_unique(spark):
    base = data_dir("odd")
    panel = pn.build_panel(tables.register_lines(spark, base), tables.deliveries(spark, base))
    dupes = panel.groupBy("source_file", "name", "period").count().filter(F.col("count") > 1)
    assert dupes.count() == 0
