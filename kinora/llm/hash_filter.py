"""Filters that tell, inside tasks, which hashes occur often in a whole corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.llm.tables import stored

#: A filter has 16 bits for each frequent hash, and 32 MB at most. Beyond 16 million of them it lets
#: more rare ones pass.
BITS_EACH, MOST_BITS = 16, 1 << 28


def frequent_hashes(hashes: DataFrame, min_count: int) -> np.ndarray:
    """Bits, in words of 64, for the slots of those ``(hash, n)`` that occur ``min_count`` times in all.

    Tasks look them up with :func:`contains`. The bits are few enough to be broadcast. Hashes must be
    spread evenly over 64 bits.
    """
    often = stored(hashes.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("hash"),
                   "frequent-hashes")
    wanted = min(max(BITS_EACH * often.count(), 64), MOST_BITS)
    width = (wanted - 1).bit_length()
    slots = often.select(F.shiftrightunsigned("hash", 64 - width).alias("slot"))
    found = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")).toArrow()
    bits = np.zeros((1 << width) // 64, dtype=np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def contains(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be frequent; all that are, and few others."""
    slots = hashes >> np.uint64(64 - (64 * len(bits) - 1).bit_length())
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
