"""The dashboard refresh writes every output, and each written output has
the rows of the job that computes it on its own."""

from __future__ import annotations

from panelstats.plans import jobs

from table_checks import data_dir


def test_refresh_writes_every_output_with_job_row_counts(spark):
    base = data_dir("sf0.001")
    written = {r["output"]: r["rows"] for r in jobs.dashboard_refresh(spark, base).collect()}
    assert set(written) == {"panel", "snapshot", "period_report", "ranked_table", "features", "choropleth_layer"}
    assert written["panel"] == jobs.build_panel(spark, base).count()
    assert written["snapshot"] == jobs.select_metric(spark, base).count()
    assert written["period_report"] == jobs.period_report(spark, base).count()
    assert written["ranked_table"] == jobs.ranked_table(spark, base).count()
    assert written["choropleth_layer"] == jobs.choropleth_layer(spark, base).count()
    features = jobs.ingest_boundaries(spark, base)
    assert written["features"] == features.filter("mun_code IS NOT NULL").select("mun_code").distinct().count()


def test_chosen_year_equals_the_jobs_it_combines(spark):
    """A choice of year and metric shows the same values as the views of all years."""
    base = data_dir("sf0.001")

    def view(df, *columns, key=("source_file", "period", "mode", "name")):
        return {tuple(r[k] for k in key): tuple(r[c] for c in columns) for r in df.collect()}

    chosen = jobs.chosen_year_dashboard(spark, base, 2015, "change").collect()
    snapshot = view(jobs.select_metric(spark, base).filter("period = 2015 and mode = 'change'"), "metric", "total", "value")
    assert {(r.source_file, r.period, r.mode, r.name): (r.metric, r.total, r.value) for r in chosen} == snapshot
    ranks = view(jobs.ranked_table(spark, base), "position")
    places = view(jobs.scale_positions(spark, base), "code", "vmin", "vmax", "position")
    drawn = view(jobs.join_boundaries(spark, base), "geometry")
    for r in chosen:
        key = (r.source_file, r.period, r.mode, r.name)
        assert (r["rank"],) == ranks[key]
        assert (r.code, r.vmin, r.vmax, r.scale_position) == places.get(key, (None,) * 4)
        assert (r.geometry,) == drawn.get(key, (None,))
    assert {r.geometry is None for r in chosen} == {True, False}


def test_without_a_year_each_export_shows_its_latest(spark):
    base = data_dir("sf0.001")
    chosen = jobs.chosen_year_dashboard(spark, base, None, "level").select("source_file", "period", "name", "total")
    assert sorted(chosen.collect()) == sorted(jobs.period_slice(spark, base).select("source_file", "period", "name", "total").collect())
