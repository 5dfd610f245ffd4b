"""National views over the current panel and data-quality checks over lines.

Groups here are areas (a bounded number of years each), provinces and years;
large ones are handled by partial aggregation, two-stage top-k or the
distributed ranking, never by gathering a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.functions.numeric import is_finite, round_half_even, scale_position, trunc_long
from panelstats.operators.ranking import top_k_within
from panelstats.operators.summary import largest_by, smallest_by, value_range

# Relative standard error target of the distinct-count sketches: 2^14
# registers give about 0.8%, and small sets are counted exactly.
HLL_LG_CONFIG_K = 14


def province_report(panel: DataFrame) -> DataFrame:
    """Headline figures per (province, year); ties go to the smallest code."""
    rows = panel.filter(F.col("period").isNotNull())
    return rows.groupBy("province_code", "period").agg(
        trunc_long(F.sum("total")).alias("population"),
        F.count("code5").alias("areas"),
        trunc_long(F.avg("total")).alias("mean_population"),
        largest_by(F.struct("code5", "name"), "total", "code5").alias("_largest"),
        trunc_long(F.max("total")).alias("largest_population"),
        smallest_by(F.struct("code5", "name"), "total", "code5").alias("_smallest"),
        trunc_long(F.min("total")).alias("smallest_population"),
    ).select(
        "province_code",
        "period",
        "population",
        "areas",
        "mean_population",
        F.col("_largest.code5").alias("largest_code"),
        F.col("_largest.name").alias("largest_name"),
        "largest_population",
        F.col("_smallest.code5").alias("smallest_code"),
        F.col("_smallest.name").alias("smallest_name"),
        "smallest_population",
    )


def population_rollup(panel: DataFrame) -> DataFrame:
    """Totals per year at national, province and area level in one grouping
    pass (a rollup over province and code), replacing delivered subtotals."""
    rows = panel.filter(F.col("period").isNotNull())
    rolled = rows.rollup("period", "province_code", "code5").agg(
        F.sum("total").alias("total"),
        F.sum("men").alias("men"),
        F.sum("women").alias("women"),
        F.count("code5").alias("areas"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("area"))
        .when(F.col("_gid") == 1, F.lit("province"))
        .when(F.col("_gid") == 3, F.lit("national"))
    )
    unit = (
        F.when(F.col("_gid") == 0, F.col("code5"))
        .when(F.col("_gid") == 1, F.col("province_code"))
    )
    return rolled.filter(F.col("_gid").isin(0, 1, 3)).select(
        "period", level.alias("level"), unit.alias("unit"), "total", "men", "women", "areas"
    )


def area_lifecycle(panel: DataFrame) -> DataFrame:
    """First and last year of each area, its number of years, and the national
    years it skips in between. The national year list is a scalar subquery
    over the distinct years, evaluated once and shipped to every task."""
    years = panel.select("period").filter(F.col("period").isNotNull())
    axis = years.select(F.sort_array(F.collect_set("period")).alias("axis")).scalar()
    per_area = panel.filter(F.col("period").isNotNull()).groupBy("code5").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("periods"),
        F.collect_set("period").alias("_present"),
    ).withColumn("_axis", axis)
    missing = F.filter(
        F.col("_axis"),
        lambda p: (p > F.col("first_period"))
        & (p < F.col("last_period"))
        & ~F.array_contains(F.col("_present"), p),
    )
    return per_area.select(
        "code5", "first_period", "last_period", "periods", missing.alias("missing_periods")
    )


def approx_area_count(panel: DataFrame) -> DataFrame:
    """Approximate distinct areas and names per year from mergeable HLL sketches."""
    rows = panel.filter(F.col("period").isNotNull())
    return rows.groupBy("period").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("code5", HLL_LG_CONFIG_K)).alias("areas_approx"),
        F.hll_sketch_estimate(F.hll_sketch_agg("name", HLL_LG_CONFIG_K)).alias("names_approx"),
    )


def top_growth_areas(changes: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` strongest growths and declines (ties to the smaller
    code), from a two-stage top-k that splits each year into hash buckets."""
    finite = changes.filter(is_finite("change"))
    both = finite.withColumn("direction", F.explode(F.array(F.lit("growth"), F.lit("decline"))))
    key = F.when(F.col("direction") == "growth", -F.col("change")).otherwise(F.col("change"))
    ranked = top_k_within(
        both.withColumn("_key", key),
        ["period", "direction"],
        [F.col("_key").asc(), F.col("code5").asc()],
        k,
        "rank",
        salt_col="code5",
    )
    return ranked.select(
        "period", "direction", F.col("rank").cast("int").alias("rank"), "code5", "name", "total", "change"
    )


def national_map_layer(panel: DataFrame, chosen_features: DataFrame) -> DataFrame:
    """The latest national year as map rows: each province's colour range over
    all its areas, then the boundary match on the padded code."""
    latest = panel.select(F.max("period")).scalar()
    rows = panel.filter(F.col("period") == latest).select(
        "province_code", "code5", "period", "name", F.col("total").alias("value")
    )
    ranges = value_range(rows, keys=["province_code"])
    positioned = rows.join(ranges.select("province_code", "vmin", "vmax"), ["province_code"], "left")
    positioned = positioned.withColumn("position", scale_position("value", "vmin", "vmax"))
    drawn = positioned.join(chosen_features, positioned["code5"] == chosen_features["mun_code"], "inner")
    return drawn.select(
        "province_code", "code5", "period", "name", "value", "vmin", "vmax", "position", "geometry"
    )


def boundary_coverage(panel: DataFrame, features: DataFrame) -> DataFrame:
    """Codes of the register against codes of the boundary files, as text."""
    register = panel.select(F.col("code5").alias("code")).distinct().withColumn("in_register", F.lit(True))
    drawn = (
        features.filter(F.col("mun_code").isNotNull())
        .groupBy(F.col("mun_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("features"))
    )
    both = register.join(drawn, ["code"], "full_outer")
    in_register = F.coalesce("in_register", F.lit(False))
    features_n = F.coalesce("features", F.lit(0)).cast("long")
    status = (
        F.when(in_register & (features_n > 0), F.lit("both"))
        .when(in_register, F.lit("register_only"))
        .otherwise(F.lit("boundary_only"))
    )
    return both.select("code", in_register.alias("in_register"), features_n.alias("features"), status.alias("status"))


def _area_lines(ingested: DataFrame) -> DataFrame:
    """Area lines of usable lines: not subtotals and with a code. Usable lines
    always have a label, hence a name. The code test is on the unpadded
    code, which is null exactly when the padded one is and costs fewer
    regex evaluations once the filter is pushed into the parse."""
    return ingested.filter(~F.col("is_subtotal") & F.col("code").isNotNull())


def homonym_names(ingested: DataFrame) -> DataFrame:
    """Names used by two or more area codes (compared exactly)."""
    per_name = _area_lines(ingested).groupBy("name").agg(
        F.sort_array(F.collect_set("code5")).alias("codes")
    )
    return per_name.select("name", F.size("codes").cast("long").alias("code_count"), "codes").filter(
        F.col("code_count") >= 2
    )


def area_name_changes(ingested: DataFrame) -> DataFrame:
    """Codes delivered under two or more names, with the latest name."""
    per_code = _area_lines(ingested).groupBy("code5").agg(
        F.sort_array(F.collect_set("name")).alias("names"),
        F.max_by(F.col("name"), F.struct("published_at", "source_file", "line_no")).alias("latest_name"),
    )
    return per_code.select(
        "code5", F.size("names").cast("long").alias("name_count"), "names", "latest_name"
    ).filter(F.col("name_count") >= 2)


def code_format_variants(parsed: DataFrame) -> DataFrame:
    """Areas whose code is written in two or more forms (``3004``/``03004``).
    ``parsed`` holds one row per (batch_id, line_no)."""
    rows = parsed.filter(~F.col("is_subtotal") & F.col("code").isNotNull())
    per_code = rows.groupBy("code5").agg(
        F.sort_array(F.collect_set("code")).alias("forms"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("source_file").alias("files"),
    )
    return per_code.filter(F.size("forms") >= 2).select("code5", "forms", "lines", "files")


def sex_breakdown_check(wide: DataFrame) -> DataFrame:
    """Panel rows whose men and women do not add up to the total."""
    diff = F.col("total") - F.col("men") - F.col("women")
    rows = wide.filter(
        F.col("men").isNotNull()
        & F.col("women").isNotNull()
        & ((F.col("men") + F.col("women")) != F.col("total"))
    )
    return rows.select(
        "source_file", "code5", "period", "name", "total", "men", "women", diff.alias("difference")
    )


def subtotal_reconciliation(parsed: DataFrame) -> DataFrame:
    """Each export's delivered subtotal against the sum of its areas, per sex
    and year; the last line counts, both for the subtotal and for each area."""
    keys = ["source_file", "sex", "period"]
    last = F.struct("line_no", "batch_id")
    subtotals = (
        parsed.filter(F.col("is_subtotal"))
        .groupBy(*keys)
        .agg(F.max_by(F.col("total"), last).alias("subtotal"))
        .filter(F.col("subtotal").isNotNull())
    )
    per_area = (
        parsed.filter(~F.col("is_subtotal") & F.col("code").isNotNull())
        .groupBy(*keys, "code5")
        .agg(F.max_by(F.col("total"), last).alias("total"))
    )
    sums = per_area.groupBy(*keys).agg(
        F.sum("total").alias("areas_sum"), F.count("total").alias("areas")
    )
    s = sums.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "areas_sum", "areas")
    on = None
    for k in keys:
        cond = subtotals[k].eqNullSafe(s[f"_s_{k}"])
        on = cond if on is None else on & cond
    joined = subtotals.join(s, on, "left")
    areas_sum = F.coalesce("areas_sum", F.lit(0.0))
    difference = F.col("subtotal") - areas_sum
    return joined.select(
        "source_file",
        "sex",
        "period",
        "subtotal",
        areas_sum.alias("areas_sum"),
        F.coalesce("areas", F.lit(0)).cast("long").alias("areas"),
        difference.alias("difference"),
        (difference == 0).alias("matches"),
    )


def province_share(panel: DataFrame) -> DataFrame:
    """Each area's share of its province's population per year, in percent
    rounded as the dashboard rounds; null when the province total is zero.

    The province totals are a partial-then-final aggregate (one row per
    province and year) joined back on its key, so a province holding most
    areas is never gathered into one task as a window partition would be.
    """
    rows = panel.filter(F.col("period").isNotNull())
    totals = rows.groupBy("province_code", "period").agg(F.sum("total").alias("province_total"))
    joined = rows.join(totals, ["province_code", "period"], "inner")
    share = F.when(
        F.col("province_total") != 0,
        round_half_even(F.col("total") / F.col("province_total") * F.lit(100.0)),
    )
    return joined.select(
        "code5", "period", "province_code", "name", "total", "province_total", share.alias("share")
    )


def area_growth_summary(panel: DataFrame) -> DataFrame:
    """Per area: first and last year present, population in each, number of
    years, and the compound annual growth rate between them in percent
    (rounded as the dashboard rounds). The rate is null for a single year or
    a first population that is not positive. One hash aggregate per area."""
    rows = panel.filter(F.col("period").isNotNull())
    per_area = rows.groupBy("code5").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.min_by("total", "period").alias("first_total"),
        F.max_by("total", "period").alias("last_total"),
        F.count(F.lit(1)).alias("periods"),
    )
    span = (F.col("last_period") - F.col("first_period")).cast("double")
    rate = F.when(
        (span > 0) & (F.col("first_total") > 0),
        round_half_even(
            (F.pow(F.col("last_total") / F.col("first_total"), F.lit(1.0) / span) - F.lit(1.0))
            * F.lit(100.0)
        ),
    )
    return per_area.select(
        "code5",
        "first_period",
        "last_period",
        "first_total",
        "last_total",
        "periods",
        rate.alias("annual_growth"),
    )
