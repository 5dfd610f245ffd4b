"""Made-up texts and small tables for the tests of this folder."""

from __future__ import annotations

import random

SYLLABLES = "ba ko ti ru me la so ne di fu pa gi".split()


def prose(seed: int, words: int) -> str:
    """Made-up text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


# Rows with nulls, without words, with a very long word and repeated.
ODD = [(90, None), (91, ""), (92, " \n\t"), (None, "a row without an id"), (93, "é" * 5000), (94, "x"), (94, "x")]
