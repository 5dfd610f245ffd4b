"""Short codes for vectors: each part of a vector becomes the number of its
nearest codebook entry.

The codebooks are learned in whole numbers, so every machine gets the same
ones. The nearest entry is searched in a geometric near-neighbour access tree:
a node holds a few split entries, and for each of them the least and greatest
distance to the entries below every branch. A query's distances to the splits
rule out whole branches. Those bounds are rounded outwards and a branch goes only
if it is strictly farther, so that ties, decided on exact whole-number distances,
never depend on the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS = 8
LEAF = 24
# Scaled components up to here keep squared distances of long parts within 64 bits.
LARGEST = 1 << 26


@dataclass
class Branch:
    """Entries of a codebook: the node's own, and those below its branches."""

    own: np.ndarray
    below: list[Branch] = field(default_factory=list)
    # By split and branch, the distances of the entries below; rounded outwards.
    least: np.ndarray | None = None
    greatest: np.ndarray | None = None


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries."""
    total = np.zeros((len(points), len(entries)), dtype=np.int64)
    for k in range(points.shape[1]):
        apart = points[:, k, None] - entries[None, :, k]
        total += apart * apart
    return total


def _down(squares: np.ndarray) -> np.ndarray:
    return np.nextafter(np.sqrt(squares.astype(float)) * (1 - 1e-12), -np.inf)


def _up(squares: np.ndarray) -> np.ndarray:
    return np.nextafter(np.sqrt(squares.astype(float)) * (1 + 1e-12), np.inf)


def access_tree(codebook: np.ndarray, among: np.ndarray | None = None) -> Branch:
    """The search tree over a codebook's entries (or those ``among`` them)."""
    among = np.arange(len(codebook)) if among is None else among
    if len(among) <= LEAF:
        return Branch(among)
    # Splits far from each other: each time the entry farthest from those chosen.
    chosen = [0]
    squares = squared_distances(codebook[among], codebook[among[:1]])
    while len(chosen) < SPLITS:
        far = squares.min(axis=1)
        far[chosen] = -1
        chosen.append(int(far.argmax()))
        squares = np.hstack([squares, squared_distances(codebook[among], codebook[among[chosen[-1:]]])])
    rest = np.setdiff1d(np.arange(len(among)), chosen)
    home = squares[rest].argmin(axis=1)
    groups = [rest[home == k] for k in range(SPLITS) if (home == k).any()]
    return Branch(
        among[chosen],
        [access_tree(codebook, among[g]) for g in groups],
        np.stack([_down(squares[g].min(axis=0)) for g in groups], axis=1),
        np.stack([_up(squares[g].max(axis=0)) for g in groups], axis=1),
    )


def nearest_entries(points: np.ndarray, codebook: np.ndarray, tree: Branch) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, ties to the lower number, and its squared distance."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    found = np.full(len(points), len(codebook))

    def visit(node: Branch, rows: np.ndarray) -> None:
        squares = squared_distances(points[rows], codebook[node.own])
        for k, entry in enumerate(node.own):
            closer = (squares[:, k] < best[rows]) | (squares[:, k] == best[rows]) & (entry < found[rows])
            best[rows[closer]], found[rows[closer]] = squares[closer, k], entry
        if not node.below:
            return
        near, far = _down(squares), _up(squares)
        # The likeliest branch first, as what it finds rules out others.
        gap = np.stack([np.maximum(near - node.greatest[:, b], node.least[:, b] - far).max(axis=1) for b in range(len(node.below))])
        first = gap.argmin(axis=0)
        for is_first in (True, False):
            for b, branch in enumerate(node.below):
                left = ((first == b) == is_first) & (gap[b] <= _up(best[rows]))
                if left.any():
                    visit(branch, rows[left])

    if len(points):
        visit(tree, np.arange(len(points)))
    return found, best


def scaled(vector: Column | str, scale: int) -> Column:
    """A vector in whole numbers, or null if a component is missing or not finite."""
    v = F.col(vector) if isinstance(vector, str) else vector
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable & (F.size(v) > 0), whole)


def _matrix(vectors: pd.Series, parts: int) -> np.ndarray:
    """Vectors by part: an array of parts, rows and places."""
    rows = np.stack(vectors.to_numpy()).astype(np.int64)
    if np.abs(rows).max() > LARGEST:
        raise ValueError(f"a scaled component exceeds {LARGEST}; use a smaller scale")
    return rows.reshape(len(rows), parts, -1).transpose(1, 0, 2)


def learn_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks of ``vectors`` (``id``, ``whole``), as parts by entries by places.

    They start as the parts of the rows with the smallest ids. A round assigns
    all vectors and moves each entry to the floor of its parts' mean. A task
    sends one sum an entry, so what reaches the driver never grows with the rows.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "whole").limit(entries).toPandas()
    if not len(first):
        return np.zeros((parts, 0, 0), dtype=np.int64)
    codebooks = _matrix(first["whole"], parts)
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast((codebooks, [access_tree(c) for c in codebooks]))

        def add_up(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            books, trees = shared.value
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
            for batch in batches:
                if len(batch):
                    for p, points in enumerate(_matrix(batch["whole"], len(books))):
                        found, _ = nearest_entries(points, books[p], trees[p])
                        np.add.at(sums[p], found, points)
                        counts[p] += np.bincount(found, minlength=len(books[p]))
            if counts.any():
                part, entry = np.nonzero(counts)
                yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])})

        schema = "part long, entry long, n long, sums array<long>"
        places = range(codebooks.shape[2])
        totals = (
            vectors.select("whole")
            .mapInPandas(add_up, schema)
            .groupBy("part", "entry")
            .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in places]).alias("sums"))
            .toPandas()
        )
        codebooks = codebooks.copy()
        codebooks[totals["part"], totals["entry"]] = np.stack(totals["sums"].to_numpy()) // totals["n"].to_numpy()[:, None]
    return codebooks


def encode_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> tuple[DataFrame, np.ndarray]:
    """``table`` with its vectors replaced by ``code`` and ``error``, and the codebooks.

    A component ``x`` counts as ``floor(scale * x)``. Vectors are cut into
    ``parts`` equal parts, each with a codebook of up to ``entries`` (at most
    256) entries. ``code`` holds two hexadecimal digits a part; ``error`` is the
    squared distance to the entries, summed over the parts.

    Rows go whose vector is null, empty, of another length than that with the
    smallest id, or holds a null or non-finite component. Repeated rows count
    each time. Null ids come last. Columns already named ``code`` or ``error``
    are replaced. An empty table gives an empty result and empty codebooks.
    """
    carried = [c for c in table.columns if c not in (vector_col, "code", "error")]
    rows = table.select(F.struct(*carried).alias("row"), F.col(id_col).alias("id"), scaled(vector_col, scale).alias("whole"))
    rows = rows.filter(F.col("whole").isNotNull())
    length = rows.agg(F.min_by(F.size("whole"), F.struct(F.col("id").isNull(), "id", "whole"))).first()[0] or 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    rows = rows.filter(F.size("whole") == length)
    codebooks = learn_codebooks(rows.select("id", "whole"), parts, entries, rounds)
    shared = table.sparkSession.sparkContext.broadcast((codebooks, [access_tree(c) for c in codebooks]))

    def encode(vectors: pd.Series) -> pd.DataFrame:
        books, trees = shared.value
        if not len(vectors):
            return pd.DataFrame({"code": pd.Series(dtype=str), "error": pd.Series(dtype="int64")})
        points = _matrix(vectors, len(books))
        nearest = [nearest_entries(points[p], books[p], trees[p]) for p in range(len(books))]
        codes = np.stack([found for found, _ in nearest], axis=1).astype(np.uint8)
        return pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": sum(d for _, d in nearest)})

    coded = rows.select("row", F.pandas_udf(encode, "code string, error long")("whole").alias("coded"))
    return coded.select("row.*", "coded.*"), codebooks
