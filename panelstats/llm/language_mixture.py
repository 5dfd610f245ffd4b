"""Language identification of texts that may mix languages.

Letter trigrams of labelled texts give each language a probability model. For
a new text, expectation-maximisation finds the language proportions under
which its trigrams are most likely, and a penalty on the number of languages
decides which of them are really there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
BLOCK_CHARS = 1 << 18
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Buckets of all letter trigrams of a text, in lower case, where one blank
    stands for whatever is between two words. Empty if there is no letter."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, dtype=np.int64)
    codes = np.where(letter, codes, np.uint32(32))
    kept = letter.copy()  # and the last blank before each word, and that after the text
    kept[:-1] |= letter[1:]
    kept[-1] = True
    codes = codes[kept]
    joined = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    joined ^= joined >> np.uint32(15)
    joined *= np.uint32(0x2C1B3C6D)
    return (joined >> np.uint32(17)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            into = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
            grams = trigrams(text)
            for at in range(0, len(grams), BLOCK_CHARS):
                np.add.at(into, grams[at : at + BLOCK_CHARS], 1)
    for lang, into in counts.items():
        yield pd.DataFrame({"lang": lang, "bucket": np.flatnonzero(into), "n": into[into > 0]})


def learn_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """The languages, sorted, and the probability of every trigram bucket in
    each, counted over all labelled texts.

    Rows without a language or text teach nothing. Only the finished counts
    reach the driver, ``BUCKETS`` numbers a language.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    parts = rows.mapInPandas(_count, "lang string, bucket long, n long")
    learned = parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(learned["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[learned["bucket"], np.searchsorted(languages, learned["lang"])] += learned["n"]
    return languages, (counts / counts.sum(axis=0)).astype(np.float32)


def proportions(likely: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Mixture weights of the columns of ``likely`` (trigrams by languages)
    that maximise the likelihood, and its logarithm."""
    share = np.full(likely.shape[1], 1 / likely.shape[1], dtype=np.float32)
    for _ in range(steps):
        new = share * (likely.T @ (1 / (likely @ share))) / len(likely)
        moved = np.abs(new - share).max()
        share = new
        if moved < 1e-3:
            break
    return share, float(np.log(likely @ share).sum(dtype=np.float64))


def mixture(grams: np.ndarray, model: np.ndarray, penalty: float) -> dict[int, float]:
    """Language indexes with their proportions, the largest first.

    Languages are added from the most to the least present while each raises
    the likelihood by more than ``penalty`` times the logarithm of the length.
    """
    likely = model[grams] * np.float32(BUCKETS)
    order = np.argsort(-proportions(likely)[0], kind="stable")
    single = np.log(likely).sum(axis=0, dtype=np.float64)
    first = int(single.argmax())
    order = [first, *(int(i) for i in order if i != first)]
    chosen, score = {first: 1.0}, float(single[first])
    for n in range(2, len(order) + 1):
        share, value = proportions(likely[:, order[:n]])
        if value - score <= penalty * log(len(grams) + 1):
            break
        score = value
        chosen = {i: float(s) for i, s in zip(order, share, strict=False)}
    return dict(sorted(chosen.items(), key=lambda x: (-x[1], x[0])))


def identify_languages(
    docs: DataFrame,
    languages: Sequence[str],
    model: np.ndarray,
    id_col: str = "doc_id",
    text_col: str = "text",
    penalty: float = 6.0,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred`` (the language with the
    largest proportion), ``score`` (that proportion) and ``languages`` (all
    languages found, with their proportions).

    Whole texts are read. A null text, one without letters, or an empty model
    gives ``und`` with score 0. Equal proportions go to the first language in
    order. Repeated rows and null ids pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = list(languages)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                grams = trigrams(text)
                found.append(mixture(grams, shared.value, penalty) if len(grams) and names else {})
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "lang_pred": [names[next(iter(x))] if x else UNKNOWN for x in found],
                    "score": [min(1.0, next(iter(x.values()))) if x else 0.0 for x in found],
                    "languages": [[{"lang": names[i], "share": s} for i, s in x.items()] for x in found],
                }
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInPandas(run, f"id {kind}, lang_pred string, score double, languages array<struct<lang:string,share:double>>")
        .withColumnRenamed("id", id_col)
    )
