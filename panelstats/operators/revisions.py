"""The national register: revisions across deliveries merged into one current
figure per area, sex and year, and the panel built from those figures.

Later exports revise earlier figures and the capital's feed re-sends its
latest years many times, so one key can collect thousands of lines. The
merge is a ``max_by`` aggregate, which combines map-side before the shuffle;
the revision log orders lines in range partitions rather than in a per-key
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstats.functions.labels import province_of
from panelstats.functions.numeric import parse_locale_number, percent_change
from panelstats.operators.lines import SEXES, described, sex_of
from panelstats.operators.panel import MEASURES
from panelstats.operators.ranking import ordered_rows, with_previous, with_running_sum
from panelstats.session import shared_dir

FIGURE_KEY = ["code5", "sex", "period"]
CURRENT_COLUMNS = [
    "code5",
    "sex",
    "period",
    "name",
    "total",
    "source_file",
    "published_at",
    "versions",
]
# The stored current table also keeps the winning line number, so a later
# merge can break ties between lines of the same file exactly.
STORED_CURRENT_COLUMNS = CURRENT_COLUMNS + ["line_no"]

PANEL_COLUMNS = ["code5", "period", "province_code", "name", "total", "men", "women"]


def figure_lines(ingested: DataFrame) -> DataFrame:
    """Lines that carry an area figure: not subtotals, with a code and a total."""
    return ingested.filter(
        ~F.col("is_subtotal") & F.col("code").isNotNull() & F.col("total").isNotNull()
    )


def _winner() -> F.Column:
    """The newest line. What orders lines comes first, so each field is kept and sent only once."""
    return F.max(F.struct("published_at", "source_file", "line_no", "name", "total")).alias("w")


def merge_register_revisions(ingested: DataFrame) -> DataFrame:
    """One current figure per (code5, sex, period): the line with the greatest
    (published_at, source_file, line_no) wins; versions counts its lines."""
    return merge_into_current(None, figure_lines(ingested)).select(*CURRENT_COLUMNS)


def merge_into_current(current: DataFrame | None, new_lines: DataFrame) -> DataFrame:
    """Upsert figure lines into a stored current table (``STORED_CURRENT_COLUMNS``).

    A key changes only when an incoming line is newer than its stored winner;
    ``versions`` adds the incoming distinct lines. ``new_lines`` must hold
    each (batch_id, line_no) once and none already merged.
    """
    incoming = new_lines.groupBy(*FIGURE_KEY).agg(
        _winner(),
        F.count(F.lit(1)).alias("versions"),
    )
    candidates = incoming.select(*FIGURE_KEY, "w.*", "versions")
    if current is not None:
        candidates = newest_figures(
            current.select(*STORED_CURRENT_COLUMNS).unionByName(candidates.select(*STORED_CURRENT_COLUMNS))
        )
    return candidates.select(*STORED_CURRENT_COLUMNS)


def newest_figures(merged: DataFrame) -> DataFrame:
    """One stored row per key out of several that were merged apart from each other."""
    newest = merged.groupBy(*FIGURE_KEY).agg(
        _winner(),
        F.sum("versions").alias("versions"),
    )
    return newest.select(*FIGURE_KEY, "w.*", "versions").select(*STORED_CURRENT_COLUMNS)


def current_panel(current: DataFrame) -> DataFrame:
    """The national panel keyed by code: one row per (code5, period) that has a
    Total figure, with men and women from the same key."""
    sex = F.col("sex")
    wide = current.groupBy("code5", "period").agg(
        F.max(F.when(sex == "Total", F.col("name"))).alias("name"),
        F.max(F.when(sex == "Total", F.col("total"))).alias("total"),
        F.max(F.when(sex == "Hombres", F.col("total"))).alias("men"),
        F.max(F.when(sex == "Mujeres", F.col("total"))).alias("women"),
        F.max((sex == "Total").cast("int")).alias("_has_total"),
    )
    return wide.filter(F.col("_has_total") == 1).select(
        "code5",
        "period",
        province_of("code5").alias("province_code"),
        "name",
        "total",
        "men",
        "women",
    )


def newest_panel(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``current_panel`` straight from delivered lines, without the figures' versions.

    A file gives an area's total, men and women of a year in lines of their own.
    They become one row before labels are read and deliveries joined, in an
    aggregate over numbers only, which needs no sorting. Copies of a line never
    change which one is newest, so none are looked for.
    """
    figures = lines.select(
        "source_file",
        "batch_id",
        "municipios",
        "periodo",
        "line_no",
        sex_of("sexo").alias("sex"),
        parse_locale_number("total").alias("total"),
    ).filter(F.col("sex").isin(*SEXES))
    picks = []
    for out, sex in MEASURES.items():
        at = F.when((F.col("sex") == sex) & F.col("total").isNotNull(), F.col("line_no"))
        picks += [F.max(at).alias(f"{out}_line"), F.max_by("total", at).alias(out)]
    by_label = figures.groupBy("source_file", "batch_id", "municipios", "periodo").agg(*picks)
    rows = described(by_label, deliveries).filter("delivered and not is_subtotal")

    def newest(out: str, *carry: str) -> F.Column:
        order = F.struct("published_at", "source_file", f"{out}_line", *carry, out)
        # Tested here, as a filter would be pushed down and read the label of every line.
        figure = F.expr(f"code is not null and period is not null and {out}_line is not null")
        return F.max(F.when(figure, order)).alias(f"_{out}")

    wide = rows.groupBy("code5", "period").agg(newest("total", "name"), newest("men"), newest("women"))
    return wide.filter("_total is not null").select(
        "code5", "period", province_of("code5").alias("province_code"), "_total.name", "_total.total", "_men.men", "_women.women"
    )


def national_axis(panel: DataFrame) -> DataFrame:
    """Distinct non-null years of the national panel with the previous one.
    The window runs over the distinct years only."""
    years = panel.select("period").filter(F.col("period").isNotNull()).distinct()
    return years.select("period", F.lag("period").over(Window.orderBy("period")).alias("prev_period"))


def current_percent_change(panel: DataFrame) -> DataFrame:
    """Change of every area against the previous year present anywhere in the
    national panel; an area missing from that year gets null."""
    axis = national_axis(panel)
    w = Window.partitionBy("code5").orderBy(F.col("period").asc_nulls_last())
    joined = panel.join(axis, ["period"], "left")
    lag_period = F.lag("period").over(w)
    prev_total = F.when(lag_period == F.col("prev_period"), F.lag("total").over(w))
    rows = joined.select("code5", "period", "name", "total", "prev_period", prev_total.alias("prev_total"))
    return rows.withColumn("change", percent_change("total", "prev_total"))


def revision_log(ingested: DataFrame) -> DataFrame:
    """Every change of a published figure, in publication order per key.

    Lines are sorted once by key and (published_at, source_file, line_no), over
    as many tasks as it takes, so a key with very many re-sends is spread too.
    Each line is compared with the one before; those that change the total stay
    and are counted.
    """
    shared_dir(ingested.sparkSession)
    # Written first, as dealing rows out by range reads them once more to find the ranges.
    lines = figure_lines(ingested).select(
        *FIGURE_KEY, "published_at", "source_file", "line_no", "total"
    ).checkpoint()
    order = [F.col("published_at").asc(), F.col("source_file").asc(), F.col("line_no").asc()]
    compared = with_previous(ordered_rows(lines, FIGURE_KEY, order), FIGURE_KEY, "total", "old_total")
    changed = compared.filter(F.col("old_total").isNull() | (F.col("old_total") != F.col("total")))
    logged = changed.withColumn("_one", F.lit(1).cast("long")).checkpoint()
    return with_running_sum(logged, FIGURE_KEY, "_one", "revision_no").select(
        *FIGURE_KEY,
        "revision_no",
        "source_file",
        "published_at",
        "line_no",
        "old_total",
        F.col("total").alias("new_total"),
    )
