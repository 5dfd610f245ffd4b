"""A bitmap of hashes, to find the few of many values that can match a table.

Its size is fixed, whatever the table's, so it can always go to every task.
Other values may pass as well; a join on the hash then settles which belong.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def hash_filter(hashes: DataFrame) -> Broadcast:
    """The bitmap of the only column of ``hashes``, 64-bit values spread evenly."""
    (name,) = hashes.columns
    place = F.shiftrightunsigned(name, 64 - BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({name}, {64 - BITS}) & 63 as int))")
    words = hashes.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bitmap = np.zeros(1 << BITS - 6, dtype=np.int64)
    bitmap[words["word"]] = words["bits"]
    return hashes.sparkSession.sparkContext.broadcast(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def may_match(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of some unsigned 64-bit values can be in the table."""
    return bitmap[(values >> np.uint64(64 - BITS)).astype(np.int64)] > 0
