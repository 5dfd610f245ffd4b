"""Vector codes against an exhaustive search over all entries."""

from __future__ import annotations

import random
from math import floor, inf, nan

import numpy as np
import pytest
from made_up_rows import table

from panelstats.llm.vector_codes import access_tree, encode_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts, entries, rounds, scale):
    """Codes and errors in plain Python, with every entry tried for every part."""
    whole = {i: [floor(scale * x) for x in v] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((x - y) ** 2 for x, y in zip(part, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        chosen = {(i, p): nearest(v[p], p)[1] for i, v in cut.items() for p in range(parts)}
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut[i][p] for i in cut if chosen[i, p] == k]
                if own:
                    books[p][k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = {i: [nearest(v[p], p) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_equal_an_exhaustive_search(spark):
    rng = random.Random(3)
    vectors = [(i, [rng.choice((-0.5, 0.25, 0.3, rng.gauss(0, 1))) for _ in range(8)]) for i in range(300)]
    vectors = [(i, np.array(v, dtype=np.float32).tolist()) for i, v in vectors]
    unusable = [(-5, None, 1), (-4, [None] + [0.0] * 7, 1), (-3, [nan] * 8, None), (-2, [inf] + [0.0] * 7, 1), (-1, [], 1)]
    docs = table(spark, [*unusable, *[(i, v, None) for i, v in vectors]], SCHEMA).repartition(5)
    coded, codebooks = encode_vectors(docs, parts=2, entries=60, rounds=3)
    codes, books = plain_codes(vectors, 2, 60, 3, 1024)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == codes
    assert codebooks.tolist() == books


@pytest.mark.parametrize("spread", [2, 50, 100_000])
def test_the_tree_loses_no_nearest_entry(spread):
    """Few different components give many ties and equal entries."""
    rng = np.random.default_rng(spread)
    codebook, points = rng.integers(-spread, spread, (256, 4)), rng.integers(-spread, spread, (2000, 4))
    squares = ((points[:, None] - codebook[None]) ** 2).sum(axis=2)
    found, least = nearest_entries(points, codebook, access_tree(codebook))
    assert (found == squares.argmin(axis=1)).all() and (least == squares.min(axis=1)).all()


def test_odd_tables(spark):
    empty, codebooks = encode_vectors(table(spark, [], SCHEMA))
    assert empty.columns == ["vec_id", "label", "code", "error"] and empty.count() == 0 and codebooks.size == 0
    same = [(1, [0.5] * 4, 1), (1, [0.5] * 4, 1), (None, [0.5] * 4, None)]
    clash = [(*r, "old", {"a": 1}) for r in same]
    coded, _ = encode_vectors(table(spark, clash, f"{SCHEMA}, code string, whole map<string,int>"))
    assert [(r.code, r.error, r.whole) for r in coded.collect()] == [("00000000", 0, {"a": 1})] * 3
