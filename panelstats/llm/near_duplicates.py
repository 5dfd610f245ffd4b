"""Near-duplicate documents by MinHash bands and odd sketches.

Every text becomes a set of word shingles. MinHash samples of the set give
band keys (texts that share a key are candidates) and are folded into an odd
sketch, a bitmap that keeps the parity of the samples hashed to each bit. The
bits in which two sketches differ estimate high similarities closely, so most
false candidates go without their texts being read. A second bitmap holds the
parity of the whole set. Two sets differ in at least as many shingles as these
bitmaps in bits, which rules out pairs just below the threshold and never a link.
What remains is confirmed on the full shingle sets.

Only links that can still join two groups are examined: first every text with
the one that is smallest in most of its buckets, then, in buckets that still hold
several groups, the texts outside the largest group with all others. A group
of n copies costs n comparisons, not n squared.

Pages of one template share buckets without being similar enough to form a
group. In crowded buckets, texts therefore meet only if they share one of their
rarest shingles. Similar sets always do, while a template's own shingles are not
among the rarest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.llm.components import connected_components
from panelstats.llm.lineage import materialized
from panelstats.llm.words import hashed_words, mix, shingle_set

# A pair at similarity s shares a band with probability 1 - (1 - s**ROWS)**BANDS:
# at 0.75 it is missed 5 times in a million, at 0.8 less than once in ten million.
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
PARITY_BITS = 1024

# Texts in a bucket with several groups from which it is crowded.
CROWDED = 64
# Shingles are counted in so many bins to tell rare ones; the counts fit any driver.
RARITY_BINS = 1 << 18

_FACTORS = np.random.default_rng(21).integers(1, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SALTS = np.random.default_rng(22).integers(1, 1 << 63, SAMPLES, dtype=np.uint64)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SAMPLES`` hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (_FACTORS[:, None] * short[None, at : at + 2048]).min(axis=1), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key a band, for an array of texts by samples."""
    parts = mix(samples.astype(np.uint64) + _SALTS).reshape(len(samples), BANDS, ROWS)
    return mix(parts.sum(axis=2, dtype=np.uint64)).view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """The parity bitmaps of each text's samples, as rows of 64-bit integers."""
    bits = (mix(samples.astype(np.uint64) ^ _SALTS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flat = (bits + np.arange(len(samples))[:, None] * SKETCH_BITS).ravel()
    odd = np.bincount(flat, minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(samples), SKETCH_BITS // 64)


def set_parity(shingles: np.ndarray) -> np.ndarray:
    """The parity bitmap of all shingles of a text, as 64-bit integers."""
    bits = (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(bits, minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_differing_bits(threshold: float) -> int:
    """Sketch bits in which a pair at ``threshold`` may differ, six standard
    deviations of the samples above its mean."""
    apart = SAMPLES * (1 - threshold) + 6 * sqrt(SAMPLES * threshold * (1 - threshold))
    return ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * apart)))


def _describe(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, words, at in hashed_words(batch["text"], lower=True):
                sets = [shingle_set(words[i:j], width) for i, j in zip(at[:-1], at[1:], strict=True)]
                samples = np.stack([min_hashes(s) for s in sets])
                yield pd.DataFrame(
                    {
                        "id": batch["id"].iloc[first : first + len(sets)],
                        "n_shingles": [len(s) for s in sets],
                        "set_hash": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                        "bands": list(band_keys(samples)),
                        "sketch": list(odd_sketches(samples)),
                        "parity": [set_parity(s) for s in sets],
                    }
                )

    return run


def _similar(width: int, percent: int):
    """Keep pairs whose full shingle sets reach ``percent``. Rows arrive sorted
    by the second text, whose set is kept while it repeats."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, known = None, None
        for batch in batches:
            keep = []
            for text, other in zip(batch["text_a"], batch["text_b"], strict=True):
                if other != last:
                    ((_, words, _),) = hashed_words([other], lower=True)
                    last, known = other, shingle_set(words, width)
                ((_, words, _),) = hashed_words([text], lower=True)
                own = shingle_set(words, width)
                common = len(np.intersect1d(own, known, assume_unique=True))
                keep.append(common > 0 and 100 * common >= percent * (len(own) + len(known) - common))
            yield batch.loc[keep, ["a", "b"]]

    return run


def _rarity_bins(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(RARITY_BINS)).astype(np.int64)


def _shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """In how many texts the shingles of each bin occur, counted once a shingle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(RARITY_BINS, dtype=np.int64)
        for batch in batches:
            for _, words, at in hashed_words(batch["text"], lower=True):
                for i, j in zip(at[:-1], at[1:], strict=True):
                    total += np.bincount(_rarity_bins(shingle_set(words[i:j], width)), minlength=RARITY_BINS)
        yield pd.DataFrame({"bin": np.flatnonzero(total), "n": total[total > 0]})

    counted = texts.select("text").mapInPandas(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(RARITY_BINS, dtype=np.int64)
    counts[counted["bin"]] = counted["n"]
    return counts


def rarest_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``texts`` (``id, component, text``) with a row for each of their rarest
    shingles, as ``key``: so many that two sets whose similarity reaches
    ``percent`` have one of these in common."""
    shared = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, width))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, words, at in hashed_words(batch["text"], lower=True):
                for k, (i, j) in enumerate(zip(at[:-1], at[1:], strict=True)):
                    own = shingle_set(words[i:j], width)
                    # Any order will do if it is the same for all texts.
                    order = np.lexsort((own, shared.value[_rarity_bins(own)]))
                    keys = own[order[: len(own) - -(-percent * len(own) // 100) + 1]].view(np.int64)
                    row = batch.iloc[first + k]
                    yield pd.DataFrame({"key": keys, "id": row["id"], "component": row["component"]})

    return texts.mapInPandas(find, "key long, id long, component long")


def _differing_bits(left: Column, right: Column, bits: int) -> Column:
    return reduce(lambda x, y: x + y, (F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(bits // 64)))


def _differing_bits_of_all(left: Column, right: Column) -> Column:
    """The same by a loop over the arrays: slower, but of little code for any length."""
    apart = F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(apart, F.lit(0), lambda x, y: x + y)


def _may_be_similar(left: str, right: str, percent: int) -> Column:
    """Whether the bitmaps of two texts leave room for a similarity of ``percent``.

    The few pairs whose sketches agree are compared by a loop. With all bits written
    out, Spark's code for a join would be too long for Java to compile, and every
    pair many times slower."""
    a, b = F.col(left), F.col(right)
    samples_agree = _differing_bits(a.sketch, b.sketch, SKETCH_BITS) <= most_differing_bits(percent / 100)
    sets_agree = (100 + percent) * _differing_bits_of_all(a.parity, b.parity) <= (100 - percent) * (
        a.n_shingles + b.n_shingles
    )
    return samples_agree & sets_agree


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """One row per row of ``docs`` with its group of near-duplicates.

    Returns the id column, ``n_shingles`` (size of the text's set),
    ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (whether the row has that id). Two texts are linked when their
    sets' Jaccard similarity is ``threshold`` or more, a whole percentage.
    Words are compared with A-Z lowered.

    A null text or one without words has an empty set and no links. Rows that
    share an id count as one document. A row with a null id gets the component
    of its exact copies, or null and ``kept`` if there is none with an id.
    """
    percent = round(100 * threshold)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = materialized(
        source.mapInPandas(
            _describe(width), "id long, n_shingles long, set_hash binary, bands array<long>, sketch array<long>, parity array<long>",
        )
    )
    filled = described.filter("n_shingles > 0")
    classes = filled.groupBy("set_hash").agg(F.min("id").alias("rep"))
    reps = filled.join(classes.select(F.col("rep").alias("id"), "set_hash"), ["id", "set_hash"], "left_semi")

    keys = reps.select("id", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    shared = materialized(keys.join(buckets.select("key", "first"), "key").distinct())
    needed = shared.select("id").distinct()
    bitmaps = materialized(
        reps.join(needed, "id", "left_semi").select("id", F.struct("sketch", "parity", "n_shingles").alias("bitmaps"))
    )
    texts = materialized(source.join(needed, "id", "left_semi").distinct())

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b")
            .mapInPandas(_similar(width, percent), "a long, b long")
        )

    def with_bitmaps(pairs: DataFrame) -> DataFrame:
        return pairs.join(bitmaps.select(F.col("id").alias("a"), F.col("bitmaps").alias("bitmaps_a")), "a").join(
            bitmaps.select(F.col("id").alias("b"), F.col("bitmaps").alias("bitmaps_b")), "b"
        )

    named_by = shared.filter("id <> first").groupBy("id", "first").count()
    nearest = named_by.groupBy(F.col("id").alias("a")).agg(F.max(F.struct("count", (-F.col("first")).alias("back"))).alias("top"))
    to_first = nearest.select("a", (-F.col("top.back")).alias("b"))
    likely = with_bitmaps(to_first).filter(_may_be_similar("bitmaps_a", "bitmaps_b", percent)).select("a", "b")
    stars = materialized(confirmed(likely))
    groups = connected_components(stars)

    def grouped(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
        found = components.select(F.col("node").alias(node), "component")
        return rows.join(found, node, "left").withColumn("component", F.coalesce("component", node))

    members = grouped(shared.select("key", "id"), groups, "id")

    def contested(rows: DataFrame) -> DataFrame:
        """Rows of keys that several groups share, with the key's largest group and size."""
        sizes = rows.groupBy("key", "component").count()
        mixed = (
            sizes.groupBy("key")
            .agg(F.count("*").alias("n"), F.sum("count").alias("size"), F.max(F.struct("count", "component")).alias("top"))
            .filter("n > 1")
            .select("key", "size", F.col("top.component").alias("largest"))
        )
        return rows.join(mixed, "key").select("key", "id", "component", "size", "largest")

    by_band = materialized(contested(members))
    crowded = by_band.filter(F.col("size") > CROWDED).select("id", "component").distinct().join(texts, "id")
    by_shingle = contested(rarest_shingles(materialized(crowded), width, percent))
    open_rows = materialized(by_band.filter(F.col("size") <= CROWDED).union(by_shingle).join(bitmaps, "id"))
    left = open_rows.filter("component <> largest").select(
        "key", F.col("id").alias("a"), F.col("component").alias("of_a"), F.col("bitmaps").alias("bitmaps_a")
    )
    right = open_rows.select(
        "key",
        F.col("id").alias("b"),
        F.col("component").alias("of_b"),
        F.col("bitmaps").alias("bitmaps_b"),
        (F.col("component") == F.col("largest")).alias("in_largest"),
    )
    across = (
        left.join(right, "key")
        .filter((F.col("of_a") != F.col("of_b")) & (F.col("in_largest") | (F.col("a") < F.col("b"))))
        .filter(_may_be_similar("bitmaps_a", "bitmaps_b", percent))
        .select("a", "b")
        .distinct()
    )
    links = stars.union(confirmed(across))
    final = connected_components(links)

    named = grouped(classes.select("set_hash", F.col("rep").alias("node_id")), final, "node_id")
    return (
        described.select("id", "n_shingles", "set_hash")
        .join(named.select("set_hash", "component"), "set_hash", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
