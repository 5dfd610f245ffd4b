"""From raw documents to packed training sequences, a stage at a time.

Every stage takes (spark, documents, folder of tables) and returns the documents
it keeps, with their columns; the last returns the pieces of the sequences. Each
result is written before the next stage starts, so a lost executor never costs
more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelstats.llm.benchmark_leaks import benchmark_leaks
from panelstats.llm.importance import resample
from panelstats.llm.line_windows import drop_repeated_lines
from panelstats.llm.near_duplicates import near_duplicates
from panelstats.llm.packing import pack_documents
from panelstats.llm.queries import read, vocabulary_ranks
from panelstats.session import new_output_dir


def keep_target_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resemble those labelled as good and not toxic."""
    return resample(docs, read(spark, folder, "labels")).filter("kept").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that earlier ones hold; those left empty go."""
    return drop_repeated_lines(docs, drop_emptied=True)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    copies = near_duplicates(docs.select("doc_id", "text")).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaking = benchmark_leaks(docs, read(spark, folder, "benchmark")).select("doc_id")
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1,024 tokens, as pieces of documents."""
    return pack_documents(docs, vocabulary_ranks())


STAGES = [
    ("quality classifier", keep_target_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    target = new_output_dir(spark, "corpus_pipeline")
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
