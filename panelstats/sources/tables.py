"""Declared schemas and readers for the register tables.

Every reader declares its schema instead of inferring it, so a scan never
needs a sampling pass and column pruning reaches the Parquet footer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per data line of a delivered CSV file; every field as delivered text.
REGISTER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("municipios", T.StringType()),
        T.StructField("sexo", T.StringType()),
        T.StructField("periodo", T.StringType()),
        T.StructField("total", T.StringType()),
    ]
)

# One row per delivered file.
DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("province_code", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_lines", T.LongType()),
    ]
)

# One row per downloaded GeoJSON file, the body as UTF-8 text.
BOUNDARY_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("province_code", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# One row per figure of the archived yearly register; corrections have greater numbers.
ARCHIVE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("count_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("total", T.LongType()),
    ]
)

# One row per common border of two areas, by padded code.
AREA_BORDERS_SCHEMA = T.StructType(
    [
        T.StructField("border_id", T.LongType()),
        T.StructField("code_a", T.StringType()),
        T.StructField("code_b", T.StringType()),
        T.StructField("length_m", T.LongType()),
    ]
)

SCHEMAS = {
    "register_lines": REGISTER_LINES_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "boundary_files": BOUNDARY_FILES_SCHEMA,
    "archive_counts": ARCHIVE_COUNTS_SCHEMA,
    "area_borders": AREA_BORDERS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def register_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "register_lines")


def deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "deliveries")


def boundary_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "boundary_files")


def archive_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "archive_counts")


def area_borders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "area_borders")
