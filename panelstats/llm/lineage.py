"""Cutting lineage, so that a lost executor never restarts a long plan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelstats.session import shared_dir


def materialized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it from the shared checkpoint folder from then on.

    Spark removes the files when the result is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
