"""A sieve for joins in which few rows have a partner.

The keys that have one set bits in a bitmap of a fixed size, whatever the corpus. Tasks test
their rows against it and send only those that may match to the exact join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap as a power of two: 16 MB.
BITS = 27


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """The bitmap of the 64-bit hashes in the column ``key``; at most ``2**BITS / 64`` rows come to the driver."""
    place = F.shiftrightunsigned("key", 64 - BITS)
    bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned(key, {64 - BITS}) & 63))")
    rows = keys.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (BITS - 6), np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def may_match(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the bitmap; every key that is passes."""
    at = keys.view(np.uint64) >> np.uint64(64 - BITS)
    return ((table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).astype(bool)
