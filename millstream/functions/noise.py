"""Repeatable pseudo-random numbers derived from a seed and a row identity.

``rand()`` depends on partitioning, so masks would change between reruns.
Hashing the seed with the columns that identify a reading gives the same
number for the same reading on every run and every cluster layout. Anyone
who knows the seed can recompute (and undo) the noise, so treat it as a secret.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unit(seed: int, salt: str, *identity) -> Column:
    """Uniform double in (0, 1) from a 63-bit hash of seed, salt and identity."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *identity)
    # take 53 bits of the hash as the mantissa of a double in [0, 1), then shift off 0
    bits = F.shiftright(h, 11)
    bits = F.when(bits < 0, bits + F.lit(1 << 53)).otherwise(bits)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def uniform_int(seed: int, low: int, high: int, *identity) -> Column:
    """Integer uniform in [low, high) from seed and identity columns."""
    if high <= low:
        raise ValueError("noise range must have high > low")
    width = high - low
    h = F.xxhash64(F.lit(int(seed)), F.lit("int"), *identity)
    return (F.pmod(h, F.lit(width)) + F.lit(low)).cast("long")


def gaussian(seed: int, *identity) -> Column:
    """Standard normal draw (Box-Muller over two independent hashes)."""
    u1 = _unit(seed, "g1", *identity)
    u2 = _unit(seed, "g2", *identity)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
