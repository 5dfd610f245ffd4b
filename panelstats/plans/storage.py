"""Writing job outputs as Parquet tables and reading them back.

A written table is also how long plans cut their lineage: downstream steps
read the files instead of recomputing the upstream plan after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df``, by default over an earlier table. Rows are first brought
    together by ``partition_by``, so that files grow with the data and not with
    tasks times values; a value with many rows still has several writers."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written from ``like`` with ``like``'s schema and column
    order (partition columns keep their declared types, e.g. text codes)."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def save_and_reload(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    write_table(df, path, partition_by)
    return read_written(df.sparkSession, path, df)
