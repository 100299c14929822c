"""Which of many 64-bit keys may be in a set: a bit table small enough to send to every task.

A key of the set always passes. Others pass with a chance of about 1 in ``BITS_PER_KEY``, and
more often once the set outgrows ``MAX_BITS``. Callers use the table to leave work out that
cannot matter, and count exactly afterwards, so its size changes costs and never results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
#: The largest table: 32 MB.
MAX_BITS = 1 << 28


def key_filter(keys: DataFrame, max_bits: int = MAX_BITS) -> np.ndarray:
    """The bit table of the bigint column ``key``. Spark sets the bits; the driver receives
    the table's words that are not zero. ``keys`` is read twice."""
    size = 64
    wanted = min(max_bits, BITS_PER_KEY * keys.count())
    while size < wanted:
        size *= 2
    slot = F.col("key").bitwiseAND(F.lit(size - 1))
    words = (keys.select(slot.alias("slot"))
             .groupBy(F.shiftright("slot", 6).alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
             .toArrow())
    table = np.zeros(size // 64, np.int64)
    table[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return table.view(np.uint64)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of the uint64 ``keys`` passes."""
    slot = keys & np.uint64(len(table) * 64 - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
