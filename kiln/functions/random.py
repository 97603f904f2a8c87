"""Seeded randomness that depends only on (seed, purpose, key), never on partitioning or row order.

``rand(seed)`` changes when the input is split differently; hashing the row key does not, so splits,
shuffles and draws repeat exactly on any cluster layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 53
SCALE = float(2**BITS)


def seeded_bits(seed: int, purpose: str, *keys) -> Column:
    """A 53-bit non-negative integer hash of the seed, a purpose tag and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.shiftrightunsigned(h, 64 - BITS)


def seeded_uniform(seed: int, purpose: str, *keys) -> Column:
    """A uniform double in [0, 1) derived from the key columns."""
    return seeded_bits(seed, purpose, *keys).cast("double") / F.lit(SCALE)


def seeded_normal(seed: int, purpose: str, *keys) -> Column:
    """A standard normal draw by the Box-Muller transform of two seeded uniforms."""
    u1 = F.lit(1.0) - seeded_uniform(seed, purpose + ":u1", *keys)  # in (0, 1], so log is finite
    u2 = seeded_uniform(seed, purpose + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
