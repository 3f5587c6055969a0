"""A bit table of everything that occurs often enough, for passes that build on each other.

A prefix of a frequent term is frequent too, and so is a part of a frequent phrase. A pass over a
corpus can thus leave out whatever the pass before it found to be rare. What is frequent travels to
the tasks as one bit for each hash. The table has a fixed size: if a corpus outgrows it, hashes share
bits and rare items slip through to the exact counts, but no frequent one is ever left out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 1 << 27
PAGE_BITS = 1 << 15


def frequent_bits(counted: DataFrame, count: str, at_least: int) -> np.ndarray:
    """The bits of all values of ``hash`` whose ``count`` column adds up to ``at_least``."""
    place = F.col("hash").bitwiseAND(TABLE_BITS - 1)
    pages = counted.groupBy("hash").agg(F.sum(count).alias("total")).where(F.col("total") >= at_least) \
        .groupBy(F.shiftright(place, 15).alias("page")).agg(F.bitmap_construct_agg(place.bitwiseAND(PAGE_BITS - 1)).alias("bits"))
    table = np.zeros((TABLE_BITS // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for page, bits in pages.collect():
        table[page] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def is_frequent(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes.astype(np.uint64) & np.uint64(TABLE_BITS - 1)
    return (table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
