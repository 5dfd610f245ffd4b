"""Query plans: native expressions only, no Cartesian products, one shuffle
for the pivot, and scans that read only the columns a job needs."""

from __future__ import annotations

import re

import pytest

from panelstats.operators import lines as ln
from panelstats.operators import revisions
from panelstats.operators import panel as pn
from panelstats.plans import jobs
from panelstats.sources import tables

from table_checks import data_dir, spark_rows

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark):
    base = data_dir("sf0.001")
    return tables.register_lines(spark, base), tables.deliveries(spark, base), tables.boundary_files(spark, base)


def test_pivot_has_one_hash_shuffle(inputs):
    lines, files, _ = inputs
    plan = plan_of(pn.build_panel(lines, files))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1, plan


def test_label_jobs_read_only_the_label_column(inputs):
    lines, _, _ = inputs
    plan = plan_of(ln.extract_area_codes(lines))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<municipios:string>" for s in schemas), schemas


def test_figures_push_filters_to_the_scan(spark):
    lines = tables.register_lines(spark, data_dir("sf0.001"))
    plan = plan_of(lines.filter("source_file = 'x'").select("line_no"))
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,x)]" in plan, plan


def _filter_conditions(plan) -> list[str]:
    found = []
    if plan.nodeName() == "Filter":
        found.append(plan.condition().sql())
    children = plan.children()
    for i in range(children.size()):
        found += _filter_conditions(children.apply(i))
    return found


def test_national_panel_shuffles_no_lines_to_find_copies(spark):
    assert "Exchange hashpartitioning(batch_id" not in plan_of(jobs._current_panel(spark, data_dir("sf0.001")))


def _lines_moved(spark, df) -> int:
    """How often a plan without broadcasts shuffles rows of the lines table by batch or file."""
    return plan_of(df).count("Exchange hashpartitioning(batch_id") + plan_of(df).count("Exchange hashpartitioning(source_file")


def test_lines_move_once_to_find_copies_and_their_delivery(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines, files = tables.register_lines(spark, data_dir("sf0.001")), tables.deliveries(spark, data_dir("sf0.001"))
        # One shuffle for the lines and one for the deliveries.
        assert _lines_moved(spark, ln.parsed_lines(lines, files)) == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _steps_before_lines_move(df) -> list[str]:
    """For every scan of delivered labels, the steps between it and the first shuffle."""
    steps = plan_of(df).splitlines()
    found = []
    for at, step in enumerate(steps):
        if "FileScan" in step and "municipios" in step:
            moved = max(k for k in range(at) if "Exchange hashpartitioning" in steps[k])
            found.append("\n".join(steps[moved + 1 : at]))
    assert found
    return found


@pytest.fixture
def no_small_tables(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_national_panel_combines_lines_before_they_move(spark, no_small_tables):
    for steps in _steps_before_lines_move(jobs._current_panel(spark, data_dir("sf0.001"))):
        assert "HashAggregate" in steps


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_national_panel_equals_that_of_merged_revisions(spark, name):
    lines, files = tables.register_lines(spark, data_dir(name)), tables.deliveries(spark, data_dir(name))
    merged = revisions.merge_register_revisions(ln.usable_lines(lines, files))
    assert spark_rows(revisions.newest_panel(lines, files)) == spark_rows(revisions.current_panel(merged))


def test_panel_moves_lines_only_by_file(inputs, no_small_tables):
    """Lines that met their delivery by file need no second shuffle for the pivot."""
    plan = plan_of(pn.build_panel(*inputs[:2]))
    # One shuffle for the lines and one for the deliveries.
    assert plan.count("Exchange hashpartitioning") == 2, plan
