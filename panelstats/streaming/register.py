"""Streaming jobs over arriving register lines.

``register_upsert_stream`` keeps the current figures up to date as lines
arrive; ``feed_volume_stream`` keeps daily counts of the capital's feed.
Both read lines as a file stream with the declared schema and checkpoint their
progress, so a stop and restart at any point neither loses nor double-counts a
line.

A micro-batch's work doesn't grow with history. Lines seen before are dropped
by keyed state, of which a micro-batch reads only its own keys; the state lies
on disk, with its changes in the checkpoint. Each micro-batch writes what its
own lines add up to, as a table of its own, and readers merge these.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelstats.operators.lines import parsed_lines, with_quarantine_reason
from panelstats.operators.revisions import (
    CURRENT_COLUMNS,
    figure_lines,
    merge_into_current,
    newest_figures,
)
from panelstats.sources.tables import REGISTER_LINES_SCHEMA
from panelstats.streaming import epochs as ep

LINE_KEY = ["batch_id", "line_no"]

# Keeps keyed state on executors' disks instead of in their memory.
STATE_STORE = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)

STORED_CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("code5", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("versions", T.LongType()),
        T.StructField("line_no", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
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

DAY_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("late_lines", T.LongType()),
    ]
)


def utc_day(moment: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(moment) / 86_400).cast("int")
    return F.date_add(F.to_date(F.lit("1970-01-01")), days)


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Register lines as a file stream with the declared (all-text) schema."""
    reader = spark.readStream.schema(REGISTER_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(ep.stream_source_path(spark, source))


def _start(
    lines: DataFrame, apply: Callable[[DataFrame, int], None], state: str, available_now: bool
) -> StreamingQuery:
    """Start a stream that applies each micro-batch of lines not seen before."""
    spark = lines.sparkSession
    writer = lines.dropDuplicates(LINE_KEY).writeStream.foreachBatch(lambda df, epoch: apply(df, int(epoch)))
    writer = writer.option("checkpointLocation", os.path.join(state, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A query keeps the settings it was started with.
    name, provider = STATE_STORE
    before = spark.conf.get(name)
    spark.conf.set(name, provider)
    try:
        return writer.start()
    finally:
        spark.conf.set(name, before)


def upsert_batch(spark: SparkSession, fresh: DataFrame, deliveries: DataFrame, state: str, epoch: int) -> None:
    """Write the current figures among one micro-batch of new raw lines, and its unusable lines."""
    stage = os.path.join(state, "_staging")
    checked = with_quarantine_reason(parsed_lines(fresh, deliveries, distinct=False))
    ep.write_epoch(checked, stage, epoch)
    staged = ep.read_epoch(spark, stage, epoch, checked)
    ep.write_epoch(
        staged.filter(F.col("reason").isNotNull()).select(
            "batch_id", "line_no", "source_file", "municipios", "sexo", "periodo",
            F.col("total_text").alias("total"), "reason",
        ),
        os.path.join(state, "quarantine"),
        epoch,
    )
    usable = figure_lines(staged.filter(F.col("reason").isNull()))
    ep.write_epoch(merge_into_current(None, usable), os.path.join(state, "current"), epoch)
    ep.remove_own_epoch(spark, stage, epoch)


def register_upsert_stream(
    spark: SparkSession,
    source: str,
    deliveries: DataFrame,
    state: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the upsert stream; ``state`` holds checkpoint, quarantine and the
    current figures of each micro-batch."""
    lines = line_stream(spark, source, max_files_per_trigger)
    return _start(lines, lambda df, epoch: upsert_batch(spark, df, deliveries, state, epoch), state, available_now)


def current_figures(spark: SparkSession, state: str) -> DataFrame:
    """The current table as of the last micro-batch: for every key the newest
    figure that any of them wrote."""
    written = ep.read_epochs_before(spark, os.path.join(state, "current"), STORED_CURRENT_SCHEMA, 2**62)
    return newest_figures(written).select(*CURRENT_COLUMNS)


def stream_quarantine(spark: SparkSession, state: str) -> DataFrame:
    table = os.path.join(state, "quarantine")
    return ep.read_epochs_before(spark, table, QUARANTINE_SCHEMA, 2**62)


# --- the capital's feed ----------------------------------------------------


def _feed_deliveries(deliveries: DataFrame) -> DataFrame:
    late = F.col("received_at") > F.col("published_at") + F.expr("INTERVAL 1 DAY")
    return deliveries.filter(F.col("kind") == "feed").select(
        "batch_id",
        utc_day("published_at").alias("day"),
        F.coalesce(late, F.lit(False)).alias("late"),
    )


def feed_batch(fresh: DataFrame, deliveries: DataFrame, state: str, epoch: int) -> None:
    """Count one micro-batch's new feed lines by day."""
    counts = (
        fresh.join(_feed_deliveries(deliveries), ["batch_id"], "inner")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("late").alias("late_lines"))
    )
    ep.write_epoch(counts, os.path.join(state, "counts"), epoch)


def feed_volume_stream(
    spark: SparkSession,
    source: str,
    deliveries: DataFrame,
    state: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    lines = line_stream(spark, source, max_files_per_trigger).select(*LINE_KEY)
    return _start(lines, lambda df, epoch: feed_batch(df, deliveries, state, epoch), state, available_now)


def feed_daily_volume(spark: SparkSession, deliveries: DataFrame, state: str) -> DataFrame:
    """Per publication day of feed deliveries: files, declared lines, and the
    distinct and late lines counted so far by the stream."""
    days = (
        deliveries.filter(F.col("kind") == "feed")
        .groupBy(utc_day("published_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("declared_lines").alias("declared"))
    )
    written = ep.read_epochs_before(spark, os.path.join(state, "counts"), DAY_COUNT_SCHEMA, 2**62)
    counts = written.groupBy("day").agg(F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"))
    joined = days.join(counts, ["day"], "left")
    return joined.select(
        "day",
        F.col("files").cast("long"),
        F.col("declared").cast("long"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"),
    )
