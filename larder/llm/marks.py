"""Bitmaps that tell tasks which hashes belong to a set, such as the shingles that many documents have."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits for each hash; about one in so many other hashes is marked by mistake.
BITS_PER_HASH = 32
# 32 MB at most go to every task. With over 8 million hashes more others are marked by mistake.
SMALLEST, LARGEST = 1 << 16, 1 << 28


def marked_hashes(hashes: DataFrame) -> np.ndarray:
    """Packed bitmap of the distinct 64-bit values in the only column of ``hashes``, its size following their number."""
    hashes = hashes.toDF("hash")
    bits = min(LARGEST, max(SMALLEST, 1 << (BITS_PER_HASH * hashes.count() - 1).bit_length()))
    place = F.col("hash").bitwiseAND(bits - 1)
    words = hashes.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[words["word"].to_numpy(int)] = words["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint8)


def is_marked(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``hashes`` the bitmap marks: all that it was made of, and a few others."""
    places = hashes.view(np.uint64) & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1
