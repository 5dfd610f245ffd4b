"""Outputs for other tools: densities, GeoJSON files and the register's own CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.functions.geometry import area_km2
from panelstats.functions.labels import province_of
from panelstats.operators.lines import SEXES

CSV_COLUMNS = ("Municipios", "Sexo", "Periodo", "Total")


def population_density(panel: DataFrame, chosen: DataFrame) -> DataFrame:
    """Inhabitants per square kilometre of every panel row whose area has a
    polygon. Today's boundary serves all years, and is measured once an area."""
    measured = chosen.select(F.col("mun_code").alias("code5"), area_km2(F.col("geometry")).alias("area_km2"))
    density = F.when(F.col("area_km2") != 0, F.col("total") / F.col("area_km2"))
    return panel.join(measured.filter("area_km2 is not null"), "code5").select(
        "code5", "period", "name", "total", "area_km2", density.alias("density")
    )


def map_geojson(layer: DataFrame) -> DataFrame:
    """Each province's map rows as the text of one GeoJSON FeatureCollection,
    its features ordered by code. Geometries are passed on as they are."""
    properties = F.to_json(
        F.struct(F.col("code5").alias("mun_code"), "name", "value", "vmin", "vmax", "position"), {"ignoreNullFields": "false"}
    )
    feature = F.concat(
        F.lit('{"type":"Feature","properties":'), properties, F.lit(',"geometry":'), F.coalesce("geometry", F.lit("null")), F.lit("}")
    )
    in_order = F.array_sort(F.collect_list(F.struct("code5", feature.alias("feature"))))
    return (
        layer.groupBy("province_code", "period")
        .agg(in_order.alias("features"))
        .select(
            "province_code",
            "period",
            F.size("features").cast("long").alias("features"),
            F.concat(
                F.lit('{"type":"FeatureCollection","features":['), F.array_join("features.feature", ","), F.lit("]}")
            ).alias("body"),
        )
    )


def write_map_files(files: DataFrame, path: str) -> None:
    """One UTF-8 file per province, in the folder ``province_code=<code>``."""
    files.select("province_code", "body").write.partitionBy("province_code").text(path)


def count_text(total: Column) -> Column:
    """A count in the register's writing, with all of its decimals: ``1.234,5``."""
    # Doubles from ten million on print with an exponent, decimals don't.
    plain = F.coalesce(total.cast("string").try_cast("decimal(38,12)").cast("string"), F.format_string("%.0f", total))
    whole = F.regexp_replace(F.substring_index(plain, ".", 1), r"(?<=\d)(?=(?:\d{3})+$)", ".")
    decimals = F.when(F.instr(plain, ".") > 0, F.rtrim(F.substring_index(plain, ".", -1), F.lit("0"))).otherwise("")
    return F.when(decimals == "", whole).otherwise(F.concat(whole, F.lit(","), decimals))


def register_rows(figures: DataFrame, labelled: DataFrame) -> DataFrame:
    """Current figures as lines of the statistics office's files, with the
    columns to order them by.

    ``labelled`` has the lines that name areas: ``code5, label, published_at,
    source_file, line_no``. An area's latest line names it in all of its rows.
    Characters that Latin-1 lacks become question marks.
    """
    labels = labelled.groupBy("code5").agg(F.max_by("label", F.struct("published_at", "source_file", "line_no")).alias("label"))
    label = F.regexp_replace(F.concat_ws(" ", "code5", "label"), r"[^\x{0}-\x{FF}]", "?")
    return figures.join(labels, "code5").select(
        province_of("code5").alias("province_code"),
        "code5",
        F.array_position(F.array(*map(F.lit, SEXES)), F.col("sex")).alias("sex_order"),
        "period",
        label.alias("Municipios"),
        F.col("sex").alias("Sexo"),
        F.col("period").cast("string").alias("Periodo"),
        count_text(F.col("total")).alias("Total"),
    )


def register_csv(rows: DataFrame) -> DataFrame:
    """Each province's ``register_rows`` as the text of one file."""

    def field(name: str) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(F.col(name), F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(F.col(name).rlike('[;"\r\n]'), quoted).otherwise(F.col(name))

    line = F.concat_ws(";", *map(field, CSV_COLUMNS))
    ordered = F.array_sort(F.collect_list(F.struct("code5", "sex_order", (-F.col("period")).alias("back"), line.alias("line"))))
    return rows.groupBy("province_code").agg(ordered.alias("lines")).select(
        "province_code",
        F.size("lines").cast("long").alias("lines"),
        F.concat(F.lit(";".join(CSV_COLUMNS) + "\n"), F.array_join("lines.line", "\n"), F.lit("\n")).alias("body"),
    )


def write_register_files(rows: DataFrame, path: str) -> None:
    """One Latin-1 CSV file per province, in the folder ``province_code=<code>``."""
    together = rows.repartition("province_code").sortWithinPartitions(
        "province_code", "code5", "sex_order", F.col("period").desc()
    )
    together.select("province_code", *CSV_COLUMNS).write.partitionBy("province_code").options(
        sep=";", header=True, encoding="ISO-8859-1", lineSep="\n", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
