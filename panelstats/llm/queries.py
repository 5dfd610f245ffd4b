"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its result."""

from __future__ import annotations

import os
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from panelstats.llm.filter_audit import audit_filters
from panelstats.llm.importance import resample
from panelstats.llm.language_mixture import identify_languages, learn_languages
from panelstats.llm.line_windows import drop_repeated_lines
from panelstats.llm.near_duplicates import near_duplicates
from panelstats.llm.packing import pack_documents, read_ranks
from panelstats.llm.page_text import extract_main_text
from panelstats.llm.personal_data import find_personal_data
from panelstats.llm.quality_rules import BASE_RULES, passes, rule_ablations, rule_bits, rule_ledger
from panelstats.llm.secret_scan import scan_secrets
from panelstats.llm.vector_codes import encode_vectors
from panelstats.llm.web_archive import read_archive, write_archive
from panelstats.plans.storage import save_and_reload, write_table
from panelstats.session import new_output_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it stays."""
    return near_duplicates(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled
    documents; ``held_out`` marks the third that taught nothing."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    languages, model = learn_languages(docs.filter(~held_out))
    return identify_languages(docs, languages, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def _span_digest(found: DataFrame, spans: str, kinds: Sequence[str]) -> DataFrame:
    """A span column as counts by kind, a digest of the spans of these ``kinds``,
    and all spans as text."""

    def joined(some: str) -> str:
        return f"array_join(transform({some}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base = f"filter({spans}, s -> s.kind in ({', '.join(map(repr, kinds))}))"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter({spans}, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in kinds],
        F.expr(f"sha2({joined(base)}, 256)").alias("base_sha256"),
        F.expr(joined(spans)).alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern
    spans, and all spans with those of costly values."""
    return _span_digest(scan_secrets(read(spark, folder, "documents")), "secrets", ("assign", "access", "hex"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by pattern, a digest of the
    pattern spans, and all spans with those known by their context."""
    found = find_personal_data(read(spark, folder, "documents"))
    return _span_digest(found, "found", ("email", "ip", "card", "phone"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code and error, the error of its label, and a digest of
    the codebooks."""
    coded, codebooks = encode_vectors(read(spark, folder, "embeddings"))
    # Written first, so that joining the sums back reads codes and not vectors,
    # and so that the sums' size is known when the join is planned.
    target = new_output_dir(spark, "vector_codes")
    coded = save_and_reload(coded, f"{target}/codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    by_label = save_and_reload(by_label, f"{target}/labels")
    digest = sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What every filter removes at every step of every order, by language."""
    return audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failed rules and the current policy's
    verdict, written beside what each rule of each policy removes."""
    target = new_output_dir(spark, "quality_rules")
    ledger = save_and_reload(rule_ledger(read(spark, folder, "documents")), os.path.join(target, "ledger"))
    write_table(rule_ablations(ledger), os.path.join(target, "ablations"))
    base_failed = F.col("failed_rules").bitwiseAND(F.lit(rule_bits(BASE_RULES))) != 0
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        passes("v2").alias("kept"),
        "failed_rules",
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read(spark, folder, "pages").select("page_id", "url", "html"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and return what reading them back gives."""
    target = new_output_dir(spark, "web_archive")
    index = write_archive(read(spark, folder, "pages"), target)
    return read_archive(index, target).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier three-line windows."""
    return drop_repeated_lines(read(spark, folder, "documents"))


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log importance for the labelled target, and whether the draw takes it."""
    drawn = resample(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return drawn.select("doc_id", "log_importance", "kept")


def vocabulary_ranks() -> dict[bytes, int]:
    """The byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 1,024 tokens."""
    return pack_documents(read(spark, folder, "documents"), vocabulary_ranks())
