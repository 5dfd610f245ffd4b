"""Delivered statistical exports as CSV files.

The office writes Latin-1, semicolon-separated files with a header line.
Every field is read as text (numbers are parsed later, cell by cell), header
names are trimmed, and each row keeps its file name and line number: the
header is line 1, so data starts at line 2.

Line numbers are computed without gathering a file into one task: each file
split numbers its own rows, and a small per-split count table supplies the
offset of every split within its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstats.operators.frames import trim_headers
from panelstats.session import shared_dir

# Header names of the register export and the column each one feeds.
REGISTER_HEADER = {"Municipios": "municipios", "Sexo": "sexo", "Periodo": "periodo", "Total": "total"}


def _reader(spark: SparkSession, sep: str, encoding: str):
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
    )


def read_stat_csv(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read CSV exports as text with ``source_file`` and ``line_no`` columns.

    Without ``schema`` the header of the files names the columns (trimmed of
    surrounding whitespace); with one, its field names are used in order. A
    missing path raises Spark's ``PATH_NOT_FOUND`` error. Blank lines are
    skipped by the CSV reader and are not counted.
    """
    if schema is None:
        names = trim_headers(_reader(spark, sep, encoding).csv(path)).columns
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    else:
        schema = T.StructType([T.StructField(f.name.strip(), T.StringType()) for f in schema.fields])
    rows = _reader(spark, sep, encoding).schema(schema).csv(path)
    shared_dir(spark)
    tagged = rows.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    ).checkpoint(eager=True)
    splits = tagged.groupBy("_path", "_start").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = tagged.join(offsets.drop("_n"), ["_path", "_start"], "inner")
    line_no = (F.col("_id") - F.col("_first") + F.col("_before") + F.lit(2)).cast("long")
    file_name = F.regexp_extract(F.col("_path"), r"([^/]+)$", 1)
    return numbered.select(
        F.url_decode(file_name).alias("source_file"),
        line_no.alias("line_no"),
        *[F.col(f"`{f.name}`") for f in schema.fields],
    )


def register_lines_from_csv(
    spark: SparkSession, path: str | list[str], deliveries: DataFrame, **options
) -> DataFrame:
    """Delivered register CSV files in the ``register_lines`` layout, with the
    batch id of each file taken from the deliveries table by file name."""
    raw = read_stat_csv(spark, path, **options)
    renamed = raw.select(
        "source_file",
        "line_no",
        *[F.col(f"`{header}`").alias(col) for header, col in REGISTER_HEADER.items()],
    )
    batches = deliveries.select("source_file", "batch_id")
    return renamed.join(batches, ["source_file"], "left").select(
        "batch_id", "source_file", "line_no", "municipios", "sexo", "periodo", "total"
    )
