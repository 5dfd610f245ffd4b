"""Jobs over a folder of register tables.

Each function takes a session and the folder holding the tables of
``sources.tables`` (``<name>.parquet``) and returns the result as a DataFrame. Jobs whose output is a stored table (panels, current
figures, headline rows, map layers, features) write it under the session's
shared folder (``spark.checkpoint.dir``) and return the written table, which
also cuts the lineage for anything built on top of it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.functions.labels import strip_code
from panelstats.operators import completion
from panelstats.operators import deliveries as deliv
from panelstats.operators import grid
from panelstats.operators import lines as ln
from panelstats.operators import maps
from panelstats.operators import national as nat
from panelstats.operators import panel as pn
from panelstats.operators import publishing as pub
from panelstats.operators import regions
from panelstats.operators import revisions as rev
from panelstats.operators import summary as summ
from panelstats.operators import territory as terr
from panelstats.operators import trends
from panelstats.operators.near_copies import near_copy_exports as find_near_copies
from panelstats.plans import ingest
from panelstats.plans.storage import read_written, save_and_reload, write_table
from panelstats.session import new_output_dir
from panelstats.sources import boundaries as bnd
from panelstats.sources import tables
from panelstats.streaming import register as streams


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.register_lines(spark, base_dir), tables.deliveries(spark, base_dir)


# --- lines ---------------------------------------------------------------


def parse_register_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.parse_register_lines(*_inputs(spark, base_dir))


def dedupe_double_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.dedupe_double_loads(tables.register_lines(spark, base_dir))


def quarantine_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.quarantine_bad_lines(*_inputs(spark, base_dir))


def extract_area_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.extract_area_codes(tables.register_lines(spark, base_dir))


def normalize_area_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.normalize_area_names(tables.register_lines(spark, base_dir))


def ingest_register_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every delivered batch into a fresh lines table (with quarantine and
    batch log) and return the typed lines."""
    target = new_output_dir(spark, "register")
    lines, files = _inputs(spark, base_dir)
    ingest.ingest_register_lines(spark, lines, files, target)
    return ingest.ingested_lines(spark, target)


def _usable(spark: SparkSession, base_dir: str) -> DataFrame:
    return ln.usable_lines(*_inputs(spark, base_dir))


# --- per-export panels and dashboard views ------------------------------


def _panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return pn.build_panel(*_inputs(spark, base_dir))


def _reused_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-export panel written once and read back. Views that read the
    panel more than once (rows and period axis) read the files instead of
    parsing and pivoting the lines again; the table is not split by period,
    since these views read every year."""
    return save_and_reload(_panel(spark, base_dir), new_output_dir(spark, "panel_views"))


def build_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-export panel, written stored by period."""
    return save_and_reload(_panel(spark, base_dir), new_output_dir(spark, "panel"), ["period"])


def pivot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return pn.pivot_categories(*_inputs(spark, base_dir))


def sex_breakdown_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return nat.sex_breakdown_check(pn.pivot_categories(*_inputs(spark, base_dir)))


def sort_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return pn.sort_panel(_reused_panel(spark, base_dir))


def list_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return pn.list_periods(_panel(spark, base_dir))


def previous_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return pn.previous_periods(pn.list_periods(_panel(spark, base_dir)))


def previous_period_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return pn.previous_period_join(_reused_panel(spark, base_dir))


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return pn.percent_change_rows(pn.previous_period_join(_reused_panel(spark, base_dir)))


def percent_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return _changes(spark, base_dir).select(
        "source_file", "name", "period", "total", "prev_period", "prev_total", "change"
    )


def _snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return pn.select_metric(_changes(spark, base_dir))


def select_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    return _snapshot(spark, base_dir)


def period_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return pn.period_slice(_panel(spark, base_dir))


def summary_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.summary_totals(_snapshot(spark, base_dir))


def extreme_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.extreme_entities(_snapshot(spark, base_dir))


def period_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline rows for every export, year and metric, written as a table."""
    report = summ.period_report(_snapshot(spark, base_dir))
    return save_and_reload(report, new_output_dir(spark, "period_report"))


def kpi_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.kpi_labels(summ.period_report(_snapshot(spark, base_dir)))


def ranked_table(spark: SparkSession, base_dir: str) -> DataFrame:
    snapshot = save_and_reload(_snapshot(spark, base_dir), new_output_dir(spark, "snapshot_views"))
    return summ.ranked_table(snapshot)


def code_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return maps.code_lookup(*_inputs(spark, base_dir))


def _coded(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, files = _inputs(spark, base_dir)
    return maps.attach_codes(_snapshot(spark, base_dir), maps.code_lookup(lines, files))


def _reused_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coded snapshot rows written once and read back, for maps that read
    them several times (ranking for the range, positions, layer rows)."""
    return save_and_reload(_coded(spark, base_dir), new_output_dir(spark, "coded_views"))


def attach_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _coded(spark, base_dir)


def value_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.value_range(_reused_coded(spark, base_dir))


def value_range_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.value_range_approx(_coded(spark, base_dir))


def scale_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    coded = _reused_coded(spark, base_dir)
    return maps.scale_positions(coded, summ.value_range(coded)).select(
        "source_file", "period", "mode", "name", "code", "value", "vmin", "vmax", "position"
    )


# --- boundaries and maps -------------------------------------------------


def ingest_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of every valid boundary file, written as a table."""
    features = bnd.ingest_boundaries(tables.boundary_files(spark, base_dir))
    return save_and_reload(features, new_output_dir(spark, "features"))


def quarantine_bad_boundary_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return bnd.quarantine_bad_boundary_files(tables.boundary_files(spark, base_dir))


def _chosen_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the boundary files once into one feature per code, stored, so
    every map reuses the written table instead of re-parsing GeoJSON."""
    features = bnd.ingest_boundaries(tables.boundary_files(spark, base_dir))
    return save_and_reload(maps.latest_features(features), new_output_dir(spark, "chosen_features"))


def join_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    drawn = maps.join_boundaries(_reused_coded(spark, base_dir), _chosen_features(spark, base_dir))
    return drawn.select("source_file", "period", "mode", "name", "code", "value", "geometry")


def map_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels need only to know that a feature exists, so the match is a semi
    join on the feature codes and no geometry is read."""
    codes = _chosen_features(spark, base_dir).select(F.col("mun_code").alias("code"))
    drawn = _coded(spark, base_dir).join(codes, ["code"], "left_semi")
    return maps.with_map_labels(drawn).select(
        "source_file",
        "period",
        "mode",
        "name",
        "legend",
        "title",
        "hover_name",
        "hover_population",
        "hover_value",
    )


def choropleth_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map layers of every export, year and metric.

    The layer is stored as two tables: its rows keyed by code, stored by
    period, and the features parsed once. The returned layer joins them, so
    each polygon is written once rather than once per file, year and mode.
    """
    chosen = _chosen_features(spark, base_dir)
    rows = maps.choropleth_rows(_reused_coded(spark, base_dir), chosen)
    stored = save_and_reload(rows, new_output_dir(spark, "choropleth"), ["period"])
    return maps.attach_geometry(stored, chosen)


def chosen_year_dashboard(spark: SparkSession, base_dir: str, year: int | None = 2015, mode: str = "change") -> DataFrame:
    """Everything the dashboard shows for one year and metric, for every export:
    each area's rank, value, colour position and polygon. The headline rows for
    the same choice are written beside it.

    Without a ``year`` each export shows its latest. The choice is made after
    changes are taken, so it never alters a value. Areas that can't be drawn stay.
    """
    changes = _changes(spark, base_dir)
    if year is None:
        latest = changes.groupBy("source_file").agg(F.max("period").alias("period"))
        chosen = pn.select_metric(changes).join(latest, ["source_file", "period"], "left_semi")
    else:
        chosen = pn.select_metric(changes).filter(F.col("period") == year)
    out = new_output_dir(spark, "chosen_year")
    chosen = save_and_reload(chosen.filter(F.col("mode") == mode), os.path.join(out, "snapshot"))
    write_table(summ.period_report(chosen), os.path.join(out, "headline"))

    coded = maps.attach_codes(chosen, maps.code_lookup(*_inputs(spark, base_dir)), keep_unmatched=True)
    coded = save_and_reload(coded, os.path.join(out, "coded"))
    ranges = summ.value_range(coded.filter("code is not null"))
    placed = maps.scale_positions(coded.filter("code is not null"), ranges)
    placed = placed.unionByName(coded.filter("code is null"), allowMissingColumns=True)
    ranks = summ.ranked_table(chosen).select(*summ.VIEW_KEYS, "name", F.col("position").alias("rank"))
    on = [placed[c].eqNullSafe(ranks[c]) for c in (*summ.VIEW_KEYS, "name")]
    rows = placed.join(ranks, on).select(*[placed[c] for c in placed.columns], ranks["rank"])
    return maps.join_boundaries(rows, _chosen_features(spark, base_dir), keep_undrawn=True).select(
        *summ.VIEW_KEYS,
        "metric",
        F.col("rank").cast("long").alias("rank"),
        "name",
        "code",
        "total",
        "value",
        "vmin",
        "vmax",
        F.col("position").alias("scale_position"),
        "geometry",
    )


# --- deliveries ------------------------------------------------------------


def validate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, files = _inputs(spark, base_dir)
    return deliv.validate_deliveries(files, lines)


def out_of_order_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return deliv.out_of_order_arrivals(tables.deliveries(spark, base_dir))


def latest_export_per_province(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, files = _inputs(spark, base_dir)
    return deliv.latest_export_per_province(files, lines)


def latest_province_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, files = _inputs(spark, base_dir)
    return deliv.latest_panels(files, lines)


def default_dashboard_view(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, files = _inputs(spark, base_dir)
    return deliv.default_dashboard_view(files, lines)


def detect_resent_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return deliv.detect_resent_exports(*_inputs(spark, base_dir))


def near_copy_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_near_copies(*_inputs(spark, base_dir))


def export_revision_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return deliv.export_revision_summary(*_inputs(spark, base_dir))


def subtotal_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return nat.subtotal_reconciliation(ln.parsed_lines(*_inputs(spark, base_dir)))


def code_format_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return nat.code_format_variants(ln.parsed_lines(*_inputs(spark, base_dir)))


def homonym_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return nat.homonym_names(_usable(spark, base_dir))


def area_name_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return nat.area_name_changes(_usable(spark, base_dir))


# --- national register -----------------------------------------------------


def merge_register_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert every usable line into an empty current table and write it."""
    stored = rev.merge_into_current(None, rev.figure_lines(_usable(spark, base_dir)))
    written = save_and_reload(stored, new_output_dir(spark, "current"))
    return written.select(*rev.CURRENT_COLUMNS)


def revision_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return rev.revision_log(_usable(spark, base_dir))


def _current_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return rev.newest_panel(*_inputs(spark, base_dir))


def current_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The national panel by code, written stored by period."""
    return save_and_reload(
        _current_panel(spark, base_dir), new_output_dir(spark, "current_panel"), ["period"]
    )


def _stored_current_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The national panel written once (not split by period) for the jobs
    below that read it more than once: rows, national year axis, latest year."""
    return save_and_reload(_current_panel(spark, base_dir), new_output_dir(spark, "current_views"))


def current_percent_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return rev.current_percent_change(_stored_current_panel(spark, base_dir))


def province_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return nat.province_report(_current_panel(spark, base_dir))


def population_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return nat.population_rollup(_current_panel(spark, base_dir))


def area_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return nat.area_lifecycle(_stored_current_panel(spark, base_dir))


def approx_area_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return nat.approx_area_count(_current_panel(spark, base_dir))


def top_growth_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return nat.top_growth_areas(rev.current_percent_change(_stored_current_panel(spark, base_dir)))


def province_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return nat.province_share(_stored_current_panel(spark, base_dir))


def area_growth_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return nat.area_growth_summary(_current_panel(spark, base_dir))


def national_map_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    return nat.national_map_layer(
        _stored_current_panel(spark, base_dir), _chosen_features(spark, base_dir)
    )


def publish_map_geojson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each province's latest population map as one GeoJSON file, and its text."""
    target = new_output_dir(spark, "map_geojson")
    files = save_and_reload(pub.map_geojson(national_map_layer(spark, base_dir)), os.path.join(target, "table"))
    pub.write_map_files(files, os.path.join(target, "files"))
    return files


def publish_register_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each province's current figures as one file in the layout they were
    delivered in, and its text."""
    target = new_output_dir(spark, "register_csv")
    lines = ln.labelled_lines(*_inputs(spark, base_dir)).filter("not is_subtotal and code is not null")
    lines = lines.select("*", strip_code("municipios", F.col("code")).alias("label")).drop("municipios")
    lines = save_and_reload(lines, os.path.join(target, "lines"))
    rows = pub.register_rows(rev.merge_register_revisions(lines), lines)
    rows = save_and_reload(rows, os.path.join(target, "rows"))
    pub.write_register_files(rows, os.path.join(target, "files"))
    return pub.register_csv(rows)


def population_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest population on a grid of hundredths of a degree."""
    return grid.population_grid(national_map_layer(spark, base_dir))


def population_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return pub.population_density(_current_panel(spark, base_dir), _chosen_features(spark, base_dir))


def boundary_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    features = bnd.ingest_boundaries(tables.boundary_files(spark, base_dir))
    return nat.boundary_coverage(_current_panel(spark, base_dir), features)


# --- areas over time ---------------------------------------------------------


def depopulation_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.depopulation_streaks(_stored_current_panel(spark, base_dir))


def sex_ratio_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.sex_ratio_trend(_stored_current_panel(spark, base_dir))


def population_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected totals of every area, written beside the backtest's errors."""
    target = new_output_dir(spark, "projection")
    projection = trends.population_projection(_stored_current_panel(spark, base_dir))
    projection = save_and_reload(projection, os.path.join(target, "areas"))
    write_table(trends.projection_errors(projection), os.path.join(target, "errors"))
    return projection


def complete_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The national panel with estimates for the years that areas skip."""
    return completion.complete_panel(_stored_current_panel(spark, base_dir))


def similar_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every area's five peers by size and development."""
    completed = save_and_reload(complete_panel(spark, base_dir), new_output_dir(spark, "complete_panel"))
    return completion.similar_areas(completed)


def shrinking_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected areas that have fewer people than when the register began."""
    return regions.shrinking_regions(_stored_current_panel(spark, base_dir), tables.area_borders(spark, base_dir))


def minimum_size_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's areas grouped into regions of at least 5,000 inhabitants."""
    return regions.minimum_size_regions(_stored_current_panel(spark, base_dir), tables.area_borders(spark, base_dir))


def _all_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures of the current register and the archive, written once and read back."""
    figures = terr.all_figures(_current_panel(spark, base_dir), tables.archive_counts(spark, base_dir))
    return save_and_reload(figures, new_output_dir(spark, "all_figures"))


def area_successors(spark: SparkSession, base_dir: str) -> DataFrame:
    return terr.area_successors(_all_figures(spark, base_dir), tables.area_borders(spark, base_dir))


def constant_territory_series(spark: SparkSession, base_dir: str) -> DataFrame:
    figures = _all_figures(spark, base_dir)
    successors = terr.area_successors(figures, tables.area_borders(spark, base_dir))
    return terr.constant_territory_series(figures, successors)


# --- streams ---------------------------------------------------------------


def stream_register_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the upsert stream over every arrived line and return the current table."""
    state = new_output_dir(spark, "register_stream")
    query = streams.register_upsert_stream(
        spark,
        tables.table_path(base_dir, "register_lines"),
        tables.deliveries(spark, base_dir),
        state,
    )
    query.awaitTermination()
    return streams.current_figures(spark, state)


def feed_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the feed stream over every arrived line and return the daily volume."""
    state = new_output_dir(spark, "feed_stream")
    files = tables.deliveries(spark, base_dir)
    query = streams.feed_volume_stream(
        spark, tables.table_path(base_dir, "register_lines"), files, state
    )
    query.awaitTermination()
    return streams.feed_daily_volume(spark, files, state)


# --- everything at once ------------------------------------------------------


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regenerate every dashboard output for all exports: panel, headline rows,
    data tables and map layers. Returns one row per written output with its
    path and row count."""
    out = new_output_dir(spark, "dashboard")
    panel = save_and_reload(_panel(spark, base_dir), os.path.join(out, "panel"), ["period"])
    changes = pn.percent_change_rows(pn.previous_period_join(panel))
    snapshot = save_and_reload(pn.select_metric(changes), os.path.join(out, "snapshot"), ["period"])
    lines, files = _inputs(spark, base_dir)
    outputs = {
        "panel": panel,
        "snapshot": snapshot,
        "period_report": summ.period_report(snapshot),
        "ranked_table": summ.ranked_table(snapshot),
    }
    coded = save_and_reload(
        maps.attach_codes(snapshot, maps.code_lookup(lines, files)), os.path.join(out, "coded")
    )
    chosen = save_and_reload(
        maps.latest_features(bnd.ingest_boundaries(tables.boundary_files(spark, base_dir))),
        os.path.join(out, "features"),
    )
    # Map layers are stored as their rows keyed by code plus the features
    # table, which holds each polygon once (see ``choropleth_layer``).
    outputs["features"] = chosen
    outputs["choropleth_layer"] = maps.choropleth_rows(coded, chosen)
    written = []
    for name, df in outputs.items():
        path = os.path.join(out, name)
        if name not in ("panel", "snapshot", "features"):
            write_table(df, path, ["period"] if "period" in df.columns else ())
        stored = read_written(spark, path, df)
        written.append(
            stored.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("output"), F.lit(path).alias("path"), "rows"
            )
        )
    result = written[0]
    for df in written[1:]:
        result = result.unionByName(df)
    return result
