"""Choosing documents like a target by importance resampling.

Hashed words, word pairs and word beginnings give one generative model of all
texts and one of labelled target texts, which state how often texts hold each
of them. The ratio of the two is a document's importance, and a Gumbel top-k
draws documents by it without replacement. Runs of punctuation count as words,
so that markup and shouting tell as much as the vocabulary. Beginnings join the
forms of an inflected word, each of which may be too rare to tell anything.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.llm.lineage import materialized
from panelstats.llm.words import WORDS_AND_MARKS, hashed_words, windows

BUCKETS = 1 << 16
GRAMS = 3 * BUCKETS
# Characters of a word's beginning.
BEGINNING = 4
# Weights are whole multiples of 1 / UNIT, so that sums don't depend on their order.
UNIT = 1 << 16
KEY_BITS, DIGIT_BITS = 48, 16


def ngrams(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of texts: the buckets of every text's distinct n-grams,
    words before pairs before word beginnings, and where each text's buckets
    begin. A word that comes three times in a row counts as the same pair,
    whatever the word is. A beginning comes once for each distinct longer word
    that has it, so that the forms of an inflected word add up."""
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    for _, (words, beginnings), at in hashed_words(texts, lower=True, kinds=WORDS_AND_MARKS, beginning=BEGINNING):
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        pairs = (windows(words, 2) >> shift).astype(np.int64)
        same = words[1:] == words[:-1]
        pairs[:-1][same[1:] & same[:-1]] = 0
        buckets = (words >> shift).astype(np.int64)
        longer = beginnings != words
        begun = (text * GRAMS + 2 * BUCKETS + (beginnings >> shift).astype(np.int64))[longer]
        found = [(text * GRAMS + buckets) * BUCKETS]
        found.append((text[:-1] * GRAMS + BUCKETS + pairs)[text[1:] == text[:-1]] * BUCKETS)
        found.append(begun * BUCKETS + buckets[longer])
        ordered = np.sort(np.concatenate(found))
        distinct = ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]] // BUCKETS
        yield distinct % GRAMS, np.searchsorted(distinct, np.arange(len(at)) * GRAMS)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, GRAMS), dtype=np.int64)
    for batch in batches:
        for into, texts in zip(counts, (batch["text"], batch["text"][batch["is_target"]]), strict=True):
            for grams, _ in ngrams(texts):
                into += np.bincount(grams, minlength=GRAMS)
    found = np.flatnonzero(counts[0])
    yield pd.DataFrame({"bucket": found, "n": counts[0, found], "n_target": counts[1, found]})


def learn_importance(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target: str = "quality = 1 and toxic = 0",
    most_labelled: int = 20_000,
    prior: float = 1.0,
    least_ratio: float = 2.0,
) -> np.ndarray:
    """The log importance of every n-gram bucket: words, pairs, then beginnings.

    All of ``docs`` teach the raw model. The target model learns from documents
    whose row in ``labels`` meets ``target``, at most ``most_labelled`` of them,
    taken in the order of a hash. Ratios are taken relative to their median in
    target text, so long texts are neither favoured nor punished. ``prior``
    n-grams at ratio one are added to each bucket. A factor of ``least_ratio``
    and what three standard deviations of the count explain are taken off, so
    rare n-grams say nothing and texts that taught the model score like others.
    """
    is_target = F.min(F.coalesce(F.expr(target), F.lit(False)))
    chosen = (
        labels.groupBy(F.col(id_col).alias("id")).agg(is_target.alias("is_target")).filter("is_target and id is not null")
    )
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(most_labelled)
    texts = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id", "left")
        .select("text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    )
    parts = texts.mapInPandas(_count, "bucket long, n long, n_target long")
    learned = parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).toArrow().to_pandas()
    raw, seen, weights = np.zeros((3, GRAMS))
    raw[learned["bucket"]], seen[learned["bucket"]] = learned["n"], learned["n_target"]
    for part in (slice(at, at + BUCKETS) for at in range(0, GRAMS, BUCKETS)):
        if not seen[part].any():
            continue
        expected = raw[part] * seen[part].sum() / raw[part].sum()
        ratio = np.log((seen[part] + prior) / (expected + prior))
        order = np.argsort(ratio)
        below = np.cumsum(seen[part][order])
        ratio -= ratio[order][np.searchsorted(below, below[-1] / 2)]
        noise = np.log(least_ratio) + 3 / np.sqrt(expected + prior)
        weights[part] = np.sign(ratio) * np.maximum(0, np.abs(ratio) - noise)
    return np.rint(weights * UNIT).astype(np.int64)


def log_importance(docs: DataFrame, text: Column, weights: np.ndarray) -> Column:
    """Each text's log importance, in units of 1 / ``UNIT``; 0 for a null or empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pd.Series) -> pd.Series:
        found = [np.zeros(0, dtype=np.int64)]
        for grams, at in ngrams(texts):
            sums = np.append(0, np.cumsum(shared.value[grams]))
            found.append(sums[at[1:]] - sums[at[:-1]])
        return pd.Series(np.concatenate(found))

    return F.pandas_udf(score, "long")(text)


def gumbel(id_col: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the id alone."""
    uniform = (F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(keys: DataFrame, k: int) -> int:
    """The ``k``-th largest of a table's one column of whole numbers from 0 to
    2**48. Counts by digit find it; 65,536 numbers a pass reach the driver."""
    (name,) = keys.columns
    prefix = 0
    for shift in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        here = keys.filter(F.shiftright(name, shift + DIGIT_BITS) == prefix)
        digits = here.groupBy(F.shiftright(name, shift).alias("digit")).count().toPandas().sort_values("digit", ascending=False)
        above = digits["count"].cumsum()
        at = int((above < k).sum())
        k -= int(above.iloc[at] - digits["count"].iloc[at])
        prefix = int(digits["digit"].iloc[at])
    return prefix


def resample(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_size: int | None = None,
    least_importance: float = -2.3,
    sharpness: float = 3.0,
    seed: int = 7,
    **learning,
) -> DataFrame:
    """``docs`` with ``log_importance`` and ``kept``, whether the draw takes a row.

    The draw takes the ``sample_size`` rows with the largest sum of Gumbel noise
    and ``sharpness`` times the log importance; the greater the factor, the
    less chance decides. Without a size it takes as many as there are
    documents with a log importance of ``least_importance`` or more, so the
    sample grows with the corpus. Rows equal in that sum are taken together.

    Whole texts are read. A null or empty text has importance 0 and so is kept
    like a short one; without labels everything has. Columns already named
    ``log_importance`` or ``kept`` are replaced. Repeated rows share their noise.
    """
    weights = learn_importance(docs, labels, id_col, text_col, **learning)
    score = log_importance(docs, F.col(text_col), weights)
    noise = F.coalesce(gumbel(F.col(id_col).cast("string"), seed), F.lit(0.0))

    def key(importance: Column) -> Column:
        total = F.floor(importance * sharpness) + F.floor(noise * UNIT) + (1 << (KEY_BITS - 1))
        return F.greatest(F.lit(0), F.least(F.lit((1 << KEY_BITS) - 1), total))

    scored = materialized(docs.select(F.col(id_col), score.alias("s")).select("s", key(F.col("s")).alias("key")))
    if sample_size is None:
        sample_size = scored.filter(F.col("s") >= int(least_importance * UNIT)).count()
    sample_size = min(sample_size, scored.count())
    least = kth_largest(scored.select("key"), sample_size) if sample_size else 1 << KEY_BITS
    others = [c for c in docs.columns if c not in ("log_importance", "kept")]
    return docs.select(*others, score.alias("log_importance")).select(
        *others,
        (F.col("log_importance") / UNIT).alias("log_importance"),
        (key(F.col("log_importance")) >= least).alias("kept"),
    )
