"""Incremental, restart-safe load of delivered register lines.

Layout under the target folder, one partition per load run:

- ``lines/load_id=<run>``: typed usable lines of the run's batches;
- ``quarantine/load_id=<run>``: raw lines that failed a check, with a reason;
- ``batches/load_id=<run>``: the batches the run loaded with the number of
  their lines it saw, written last.

The ``batches`` log is the commit record. A run skips every batch that has no
more lines than the log says, and readers only see what the log names, so a run
that stopped half-way leaves nothing visible and its batches are loaded again
by the next run. A batch that has grown, or whose delivery row came after its
lines, is loaded anew and replaces what was there. Rerunning over the same
input loads nothing twice.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstats.operators.lines import INGESTED_COLUMNS, is_usable, parsed_lines, with_quarantine_reason

QUARANTINE_COLUMNS = [
    "batch_id",
    "line_no",
    "source_file",
    "municipios",
    "sexo",
    "periodo",
    "total",
    "reason",
]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("delivered", T.BooleanType()),
        T.StructField("load_no", T.LongType()),
        T.StructField("load_id", T.StringType()),
    ]
)


@dataclass(frozen=True)
class IngestResult:
    load_id: str
    batches: int


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def _remove_own_staging(spark: SparkSession, path: str) -> None:
    """Delete the staging folder this run created (and nothing else)."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def loaded_batches(spark: SparkSession, target: str) -> DataFrame:
    """The committed log: one row per loaded batch with its latest run."""
    path = os.path.join(target, "batches")
    if not _exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    latest = F.max(F.struct("load_no", "lines", "delivered", "load_id")).alias("latest")
    return log.groupBy("batch_id").agg(latest).select("batch_id", *[f"latest.{c}" for c in LOG_SCHEMA.names[1:]])


def _committed(spark: SparkSession, target: str, table: str, schema: T.StructType) -> DataFrame:
    path = os.path.join(target, table)
    full = T.StructType(list(schema.fields) + [T.StructField("load_id", T.StringType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], full).drop("load_id")
    loads = loaded_batches(spark, target).select("batch_id", "load_id")
    rows = spark.read.schema(full).parquet(path)
    return rows.join(loads, ["batch_id", "load_id"], "left_semi").drop("load_id")


def ingest_register_lines(
    spark: SparkSession, lines: DataFrame, deliveries: DataFrame, target: str
) -> IngestResult:
    """Load every batch of ``lines`` that the log at ``target`` lacks or that
    has changed since. Lines whose only fault is an unreadable total are loaded
    with a null total, and quarantined too."""
    log = loaded_batches(spark, target)
    load_no = (log.agg(F.max("load_no")).first()[0] or 0) + 1
    present = (
        lines.groupBy("batch_id")
        .agg(F.countDistinct("line_no").alias("lines"))
        .join(deliveries.select("batch_id", F.lit(True).alias("delivered")).distinct(), "batch_id", "left")
        .withColumn("delivered", F.coalesce("delivered", F.lit(False)))
    )
    changed = present.join(log.select("batch_id", "lines", "delivered"), ["batch_id", "lines", "delivered"], "left_anti")
    fresh = lines.join(changed.select("batch_id"), "batch_id", "left_semi")
    load_id = uuid.uuid4().hex
    checked = with_quarantine_reason(parsed_lines(fresh, deliveries)).withColumn(
        "load_id", F.lit(load_id)
    )
    # Parse once, persist the checked rows, then split them into two tables.
    stage = os.path.join(target, "_staging", load_id)
    checked.write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    staged.filter(is_usable("reason")).select(*INGESTED_COLUMNS, "load_id").write.mode(
        "append"
    ).partitionBy("load_id").parquet(os.path.join(target, "lines"))
    staged.filter(F.col("reason").isNotNull()).select(
        "batch_id",
        "line_no",
        "source_file",
        "municipios",
        "sexo",
        "periodo",
        F.col("total_text").alias("total"),
        "reason",
        "load_id",
    ).write.mode("append").partitionBy("load_id").parquet(os.path.join(target, "quarantine"))
    # The commit record goes last: only now do readers see this run.
    batches = changed.select(
        "batch_id", "lines", "delivered", F.lit(load_no).cast("long").alias("load_no"), F.lit(load_id).alias("load_id")
    )
    batches.write.mode("append").partitionBy("load_id").parquet(os.path.join(target, "batches"))
    n = loaded_batches(spark, target).filter(F.col("load_id") == load_id).count()
    _remove_own_staging(spark, stage)
    return IngestResult(load_id=load_id, batches=n)


def ingested_lines(spark: SparkSession, target: str) -> DataFrame:
    """The typed lines table of every committed run."""
    schema = T.StructType(
        [
            T.StructField("batch_id", T.LongType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("published_at", T.TimestampType()),
            T.StructField("code", T.StringType()),
            T.StructField("code5", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("sex", T.StringType()),
            T.StructField("period", T.IntegerType()),
            T.StructField("total", T.DoubleType()),
            T.StructField("is_subtotal", T.BooleanType()),
        ]
    )
    return _committed(spark, target, "lines", schema).select(*INGESTED_COLUMNS)


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("batch_id", T.LongType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("municipios", T.StringType()),
            T.StructField("sexo", T.StringType()),
            T.StructField("periodo", T.StringType()),
            T.StructField("total", T.StringType()),
            T.StructField("reason", T.StringType()),
        ]
    )
    return _committed(spark, target, "quarantine", schema).select(*QUARANTINE_COLUMNS)
