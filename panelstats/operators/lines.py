"""Typed register lines: parsing, double-load removal and quarantine.

A delivered line is text only. ``parsed_lines`` turns it into a code, padded
code, display name, sex, year, head count and a subtotal flag in a single
projection over the scan plus one join to the (small) deliveries table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.functions.labels import (
    article_base,
    extract_code,
    normalize_name,
    pad_code,
    strip_code,
    trailing_article,
    trim_ws,
)
from panelstats.functions.numeric import is_unparseable_number, parse_locale_number, parse_period

# The three categories of the register's sex column.
SEXES = ["Total", "Hombres", "Mujeres"]

PARSED_COLUMNS = [
    "batch_id",
    "line_no",
    "source_file",
    "code",
    "code5",
    "name",
    "sex",
    "period",
    "total",
    "is_subtotal",
]

INGESTED_COLUMNS = [
    "batch_id",
    "line_no",
    "source_file",
    "published_at",
    "code",
    "code5",
    "name",
    "sex",
    "period",
    "total",
    "is_subtotal",
]

RAW_COLUMNS = ["batch_id", "source_file", "line_no", "municipios", "sexo", "periodo", "total"]


def dedupe_double_loads(lines: DataFrame) -> DataFrame:
    """Keep one copy of rows that are equal in every column (a file loaded twice)."""
    return lines.select(*RAW_COLUMNS).distinct()


def parsed_lines(lines: DataFrame, deliveries: DataFrame, distinct: bool = True, by_file: bool = False) -> DataFrame:
    """Parse raw lines into typed fields, keeping the raw text alongside.

    With ``distinct`` the result has one row per (batch_id, line_no); callers
    whose aggregates are insensitive to exact copies pass ``False`` and save
    a shuffle. ``by_file`` is that of ``described``. Extra columns: ``sexo``
    (raw), ``total_text``, ``municipios``, ``periodo``, ``published_at``,
    ``province_code`` and ``delivered``.
    """
    if distinct:
        lines = lines.repartition("batch_id").dropDuplicates(["batch_id", "line_no"])
    return described(lines, deliveries, by_file).select(
        "batch_id",
        "line_no",
        "source_file",
        "code",
        "code5",
        "name",
        sex_of("sexo").alias("sex"),
        "period",
        parse_locale_number("total").alias("total"),
        "is_subtotal",
        "sexo",
        "municipios",
        "periodo",
        F.col("total").alias("total_text"),
        "published_at",
        "province_code",
        "delivered",
    )


def sex_of(text: str) -> F.Column:
    """The category without white space around it. Most lines have none, and
    comparing is much cheaper than trimming."""
    c = F.col(text)
    return F.when(c.isin(*SEXES), c).otherwise(trim_ws(c))


def described(rows: DataFrame, deliveries: DataFrame, by_file: bool = False) -> DataFrame:
    """Rows of delivered files with what their label and year say, and their
    delivery. ``rows`` have ``batch_id``, ``source_file``, ``municipios`` and
    ``periodo``; their columns are kept.

    With ``by_file`` rows meet their delivery by file, so that they already lie
    right for an aggregate within files."""
    files = deliveries.select(
        "batch_id",
        F.struct("source_file", "province_code", "published_at").alias("_delivery"),
    )
    # A batch is one delivery. By this key alone, lines that were brought together
    # to find copies already lie right for the join.
    on = "batch_id"
    if by_file:
        files = files.withColumnRenamed("batch_id", "_batch")
        # As a range, the batch is no second key to shuffle by.
        on = (F.col("source_file") == F.col("_delivery.source_file")) & F.col("batch_id").between(F.col("_batch"), F.col("_batch"))
    delivered = F.col("_delivery.source_file") == F.col("source_file")
    joined = rows.join(files, on, "left").select(
        *rows.columns,
        F.when(delivered, F.col("_delivery.province_code")).alias("province_code"),
        F.when(delivered, F.col("_delivery.published_at")).alias("published_at"),
        delivered.alias("delivered"),
    )
    # Three projections, each referring to the previous one's columns, so
    # every regex runs once per row (an expensive expression used several
    # times is not inlined into the next projection).
    with_code = joined.select("*", extract_code("municipios").alias("code"))
    step1 = with_code.select("*", strip_code("municipios", F.col("code")).alias("_stripped"))
    step2 = step1.select(
        "*",
        pad_code("code").alias("code5"),
        trailing_article("_stripped").alias("_article"),
        article_base("_stripped").alias("_base"),
    )
    return step2.select(
        *rows.columns,
        "code",
        "code5",
        normalize_name("_stripped", F.col("_article"), F.col("_base")).alias("name"),
        parse_period("periodo").alias("period"),
        F.coalesce(F.col("code5") == pad_code("province_code"), F.lit(False)).alias("is_subtotal"),
        "published_at",
        "province_code",
        F.coalesce("delivered", F.lit(False)).alias("delivered"),
    )


def parse_register_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One typed row per distinct (batch_id, line_no)."""
    return parsed_lines(lines, deliveries).select(*PARSED_COLUMNS)


def quarantine_reason(parsed: DataFrame) -> F.Column:
    """The first check a parsed line fails, or null for a usable line."""
    return (
        F.when(~F.col("delivered"), F.lit("no_delivery"))
        .when(F.col("municipios").isNull(), F.lit("no_label"))
        .when(F.col("sex").isNull() | ~F.col("sex").isin(*SEXES), F.lit("bad_sex"))
        .when(F.col("period").isNull(), F.lit("bad_period"))
        .when(is_unparseable_number("total_text"), F.lit("bad_total"))
    )


def with_quarantine_reason(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("reason", quarantine_reason(parsed))


def quarantine_bad_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines that cannot enter the panel, raw text unchanged, with a reason."""
    checked = with_quarantine_reason(parsed_lines(lines, deliveries))
    return checked.filter(F.col("reason").isNotNull()).select(
        "batch_id",
        "line_no",
        "source_file",
        "municipios",
        "sexo",
        "periodo",
        F.col("total_text").alias("total"),
        "reason",
    )


def is_usable(reason: str) -> F.Column:
    """Whether a checked line can be loaded; one with an unreadable total can, as a missing figure."""
    return F.col(reason).isNull() | (F.col(reason) == "bad_total")


def usable_lines(lines: DataFrame, deliveries: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed, deduplicated lines that can be loaded, with ``published_at``. One
    with an unreadable total still tells its area's name. ``distinct`` is that
    of ``parsed_lines``."""
    return labelled_lines(lines, deliveries, distinct).select(*INGESTED_COLUMNS)


def labelled_lines(lines: DataFrame, deliveries: DataFrame, distinct: bool = True) -> DataFrame:
    """``usable_lines`` with the ``municipios`` text as delivered."""
    checked = with_quarantine_reason(parsed_lines(lines, deliveries, distinct))
    return checked.filter(is_usable("reason")).select(*INGESTED_COLUMNS, "municipios")


def extract_area_codes(lines: DataFrame) -> DataFrame:
    """Every distinct label with its code and padded code."""
    labels = lines.select("municipios").filter(F.col("municipios").isNotNull()).distinct()
    coded = labels.select("municipios", extract_code("municipios").alias("code"))
    return coded.select("municipios", "code", pad_code("code").alias("code5"))


def normalize_area_names(lines: DataFrame) -> DataFrame:
    """Every distinct label with its stripped text and display name."""
    labels = lines.select("municipios").filter(F.col("municipios").isNotNull()).distinct()
    stripped = labels.select("municipios", strip_code("municipios").alias("stripped"))
    parts = stripped.select(
        "*",
        trailing_article("stripped").alias("_article"),
        article_base("stripped").alias("_base"),
    )
    return parts.select(
        "municipios",
        "stripped",
        normalize_name("stripped", F.col("_article"), F.col("_base")).alias("name"),
    )
